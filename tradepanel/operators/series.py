"""Transform panel rows into one row per time series.

A *history* stores a series in a single row: `months` and `amounts` are arrays sorted by month,
with no gap filling, and the optional `exog` holds each month's exogenous values. Rows are
deduplicated, so a history's length is bounded by its month range, even if a row was loaded many
times. Lookback calculations can then be written as row-level expressions.

A *case* is a history plus the `month_id` to forecast and, for a holdout month, the actual value
`y_true`.
"""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

from tradepanel.columns import (
    SERIES_KEY,
    all_not_null,
    prepend_key_hash,
    quoted,
    require_columns,
)
from tradepanel.functions import arrays
from tradepanel.functions.codes import series_id
from tradepanel.functions.months import calendar_features
from tradepanel.functions.numbers import to_double, to_integer
from tradepanel.operators.grouping import aggregate_by_key_range
from tradepanel.settings import (
    DEFAULT_SETTINGS,
    ForecastSettings,
    ForecastWindow,
    PanelColumns,
)
from tradepanel.workspace import materialize

SERIES_MONTH_KEY = [*SERIES_KEY, "month_id"]
CORE_COLUMNS = [*SERIES_MONTH_KEY, "trade_value", "row_no"]

_PARTNER_ORDER = ["reporter", "country_id", "product_id_hs4", "trade_flow_name"]
_WIDE_FIELDS = ["row_no", "trade_value", "exog"]


class EmptyRangeError(ValueError):
    """Raised when the panel has no rows in a required month range."""


def coerce_panel(
    panel: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the core columns with standard names and types, then exogenous columns as doubles.

    Measures that are not finite numbers become null, and rows with a null key column are dropped.
    """
    column_names = settings.columns
    *core_cols, load_order_col = astuple(column_names)
    exog_cols = settings.exogenous_columns
    if exog_cols is None:
        exog_cols = exogenous_columns(panel, column_names)
    require_columns(panel, [*core_cols, *exog_cols], "the panel")
    if conflicting_cols := [name for name in exog_cols if name in CORE_COLUMNS]:
        raise ValueError(
            f"Exogenous columns may not be named like core ones: {conflicting_cols}"
        )
    types = {field.name: field.dataType for field in panel.schema}

    measure_cols = [column_names.value, *exog_cols]
    casts = {
        name: to_double(name, types[name])
        for name in measure_cols
        if not isinstance(types[name], DoubleType)
    }
    for name, integer_type in ((column_names.month, "int"), (load_order_col, "bigint")):
        if name in types and not isinstance(types[name], IntegralType):
            casts[name] = to_integer(name, types[name], integer_type)

    def finite_or_null(name: str) -> str:
        return f"IF(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"

    fallback_order = f"coalesce({finite_or_null(column_names.value)}, double('inf'))"
    return (
        panel.withColumns(casts)
        .selectExpr(
            *[
                f"CAST({quoted(name)} AS STRING) AS {key}"
                for name, key in zip(core_cols, SERIES_KEY)
            ],
            f"CAST({quoted(column_names.month)} AS INT) AS month_id",
            f"{finite_or_null(column_names.value)} AS trade_value",
            f"{quoted(load_order_col) if load_order_col in types else fallback_order} AS row_no",
            *[f"{finite_or_null(name)} AS {quoted(name)}" for name in exog_cols],
        )
        .filter(all_not_null(SERIES_MONTH_KEY))
    )


def exogenous_columns(
    panel: DataFrame, column_names: PanelColumns = DEFAULT_SETTINGS.columns
) -> list[str]:
    """Return the panel's non-core column names, in schema order."""
    return [name for name in panel.columns if name not in astuple(column_names)]


def require_months(
    panel: DataFrame, first_month: int, last_month: int, purpose: str
) -> None:
    """Raise if a coerced panel has no rows in the range. The scan stops at the first match."""
    if panel.filter(F.col("month_id").between(first_month, last_month)).isEmpty():
        raise EmptyRangeError(
            f"The panel has no {purpose} rows in {first_month} to {last_month}"
        )


def first_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate by series and month, keeping the first row loaded even if its value is null."""
    return rows.groupBy(*SERIES_MONTH_KEY).agg(
        F.min_by("trade_value", "row_no").alias("trade_value"),
        F.min("row_no").alias("row_no"),
    )


def collect_histories(
    rows: DataFrame, exog_cols: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate coerced rows into one history per series, adding `exog` if `exog_cols` is given.

    Rows with exogenous values are wide, so they are shuffled only once. Their histories are
    range-partitioned by reporter and partner, keeping each partner's series adjacent so that
    their shared values compress well.
    """
    fields = {"month_id": "months", "trade_value": "amounts"}
    if exog_cols is None:
        # A series' months are in different partitions, so map-side aggregation has nothing to
        # combine. Repartition first to skip it.
        narrow_df = first_rows(rows).repartition(*SERIES_KEY)
        histories = narrow_df.groupBy(*prepend_key_hash(SERIES_KEY)).agg(
            _collect_sorted_history(*fields)
        )
    else:
        fields["exog"] = "exog"
        wide_df = rows.selectExpr(
            *CORE_COLUMNS, f"{arrays.to_double_array(exog_cols)} AS exog"
        )
        histories = aggregate_by_key_range(
            wide_df,
            _PARTNER_ORDER,
            _collect_deduplicated_histories,
            _deduplicate_wide_rows,
        )
    return histories.selectExpr(
        *SERIES_KEY, *[f"history.{field} AS {name}" for field, name in fields.items()]
    )


def _collect_sorted_history(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields))).alias("history")


def _collect_deduplicated_histories(rows: DataFrame) -> DataFrame:
    dedup_expr = "filter(history, (entry, at) -> at = 0 OR entry.month_id > history[at - 1].month_id)"
    # Like `prepend_key_hash`, but the upper 32 bits come from the partner hash.
    partner_hash = F.shiftleft(F.xxhash64("reporter", "country_id"), 32)
    key_hash = partner_hash.bitwiseOR(F.shiftrightunsigned(F.xxhash64(*SERIES_KEY), 32))
    return (
        rows.groupBy(key_hash.alias("key_hash"), *SERIES_KEY)
        .agg(_collect_sorted_history("month_id", *_WIDE_FIELDS))
        .withColumn("history", F.expr(dedup_expr))
    )


def _deduplicate_wide_rows(rows: DataFrame) -> DataFrame:
    first_row = F.min(F.struct(*_WIDE_FIELDS)).alias("first")
    return (
        rows.groupBy(*prepend_key_hash(SERIES_MONTH_KEY))
        .agg(first_row)
        .select(*SERIES_MONTH_KEY, "first.*")
    )


def build_histories(panel: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Build one history per series from a coerced panel's rows in the month range."""
    return collect_histories(
        panel.filter(F.col("month_id").between(first_month, last_month))
    )


def build_forecast_cases(
    panel: DataFrame, window: ForecastWindow, exog_cols: Sequence[str] | None = None
) -> DataFrame:
    """Build a target-month case for every series with training history, including stale series."""
    train_df = panel.filter(
        F.col("month_id").between(window.first_month, window.last_month)
    )
    return collect_histories(train_df, exog_cols).withColumn(
        "month_id", F.lit(window.target_month)
    )


def build_holdout_cases(
    panel: DataFrame,
    windows: Sequence[ForecastWindow],
    exog_cols: Sequence[str] | None = None,
    materialize_histories: bool = False,
) -> DataFrame:
    """Build a case with `y_true` per window for each series with training rows and a target row.

    The panel is shuffled once, and each window slices its history from the same arrays. Set
    `materialize_histories` if the cases will be read repeatedly; all windows share one copy.
    """
    first_month = min(window.first_month for window in windows)
    last_month = max(window.target_month for window in windows)
    rows = panel.filter(F.col("month_id").between(first_month, last_month))
    full_histories = collect_histories(rows, exog_cols)
    window_bounds = ", ".join(f"""struct(
            {window.target_month} AS month_id,
            CAST(array_position(months, {window.target_month}) AS INT) AS target_at,
            size(filter(months, month -> month < {window.first_month})) AS skipped,
            size(filter(months, month -> month <= {window.last_month})) AS reached
        )""" for window in windows)
    history_cols = ["months", "amounts"] + ([] if exog_cols is None else ["exog"])
    return (
        (materialize(full_histories) if materialize_histories else full_histories)
        .selectExpr("*", f"inline(array({window_bounds}))")
        .filter("target_at > 0 AND reached > skipped")
        .selectExpr(
            *SERIES_KEY,
            *[
                f"slice({name}, skipped + 1, reached - skipped) AS {name}"
                for name in history_cols
            ],
            "month_id",
            "get(amounts, target_at - 1) AS y_true",
        )
    )


def split_train_test(panel: DataFrame, window: ForecastWindow) -> DataFrame:
    """Return one row per series and month, labeled train or test, for series in both splits."""
    require_months(panel, window.first_month, window.last_month, "training")
    require_months(panel, window.target_month, window.target_month, "test")
    observations_expr = (
        "arrays_zip(concat(months, array(month_id)), concat(amounts, array(y_true)))"
    )
    is_test = F.col("month_id") == window.target_month
    return (
        build_holdout_cases(panel, [window])
        .selectExpr(
            *SERIES_KEY, f"inline({observations_expr}) AS (month_id, trade_value)"
        )
        .select(
            *SERIES_MONTH_KEY,
            series_id().alias("series_id"),
            F.when(is_test, "test").otherwise("train").alias("split_name"),
            "trade_value",
        )
    )


def with_last_observation(histories: DataFrame) -> DataFrame:
    """Add each history's last month and its last non-null value, which may be from earlier."""
    non_null_months = "filter(months, (month, at) -> amounts[at] IS NOT NULL)"
    return histories.selectExpr(
        "*",
        f"{arrays.element_from_end('months')} AS last_obs_month",
        f"{arrays.element_from_end(arrays.drop_nulls('amounts'))} AS last_obs_value",
        f"{arrays.element_from_end(non_null_months)} AS value_month",
    )


def with_history_length(histories: DataFrame) -> DataFrame:
    """Add `n_rows`, the length of the history, including null values."""
    return histories.withColumn("n_rows", F.size("amounts").cast("bigint"))


def build_rolling_features(
    panel: DataFrame,
    first_month: int,
    last_month: int,
    lags: Sequence[int] = DEFAULT_SETTINGS.target_lags,
    window_sizes: Sequence[int] = (3, 6),
) -> DataFrame:
    """Compute each row's calendar flags, plus lags and moving averages from preceding rows only."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_id")
    features = calendar_features("month_id")
    for lag in lags:
        features[f"lag_{lag}"] = F.coalesce(
            F.lag("trade_value", lag).over(series_window), F.lit(0.0)
        )
    for size in window_sizes:
        moving_avg = F.avg("trade_value").over(series_window.rowsBetween(-size, -1))
        features[f"ma{size}"] = F.when(
            F.row_number().over(series_window) > size, moving_avg
        )
    deduplicated_df = first_rows(
        panel.filter(F.col("month_id").between(first_month, last_month))
    )
    return deduplicated_df.drop("row_no").withColumns(features)
