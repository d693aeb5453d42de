"""Select the exogenous columns and lags that correlate most strongly with trade.

The operators take histories whose `exog` arrays hold the values of `columns`, in that order.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.columns import SERIES_KEY, quoted
from tradepanel.functions import arrays
from tradepanel.operators import rank_correlation, rank_sketches
from tradepanel.operators.joins import materialize_lookup
from tradepanel.operators.rankings import top_n_per_group
from tradepanel.operators.series import exogenous_columns
from tradepanel.settings import DEFAULT_SETTINGS, ForecastSettings

# Default grouping key. Series in the same group share a feature selection and a model.
PER_REPORTER = ("reporter",)

# Correlations are rounded before ranking so that floating-point noise cannot reorder ties.
SCORE_DECIMALS = 9


def detect_candidates(panel: DataFrame) -> DataFrame:
    """Count the numeric values per reporter in each exogenous column of a coerced panel."""
    columns = exogenous_columns(panel)
    counts_sql = ", ".join(f"count({quoted(name)})" for name in columns)
    return (
        panel.groupBy("reporter")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"CAST(array({counts_sql}) AS ARRAY<BIGINT>) AS counts"),
        )
        .select("*", F.posexplode("counts").alias("position", "n_numeric"))
        .select(
            "reporter",
            F.get(_name_array(columns), "position").alias("column_name"),
            (F.col("position") + 1).alias("column_no"),
            "n_rows",
            "n_numeric",
            (F.col("n_numeric") > 0).alias("is_candidate"),
        )
    )


def build_lagged_pairs(
    histories: DataFrame, lags: Sequence[int], by: Sequence[str] = PER_REPORTER
) -> DataFrame:
    """Pair trade values with lagged exogenous values, one run per series (see `rank_correlation`).

    Pairs are stored as indices to avoid copying the exogenous values for each lag. Slots are
    ordered by lag, then by column.
    """
    lagged_indices_sql = ", ".join(f"position - {lag}" for lag in lags)
    return histories.selectExpr(
        *by,
        "amounts AS ys",
        "exog AS figures",
        f"flatten(transform(amounts, (amount, position) -> array({lagged_indices_sql}))) AS sources",
        f"xxhash64({', '.join(SERIES_KEY)}) AS row_hash",
    )


def _iter_lagged_slots(
    column_count: int, lags: Sequence[int], histories: pa.Table
) -> Iterator[tuple]:
    """Yield the slots of `build_lagged_pairs` within a task, to avoid sending values once per lag."""
    y, exog_values = (
        pc.list_flatten(histories[name]).to_numpy() for name in ("amounts", "figures")
    )
    exog_by_column = exog_values.reshape(-1, column_count).T.copy()
    lengths = pc.list_value_length(histories["amounts"]).to_numpy()
    position = np.arange(len(y)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    valid_indices = np.flatnonzero(~np.isnan(y))
    sorted_indices = valid_indices[np.argsort(y[valid_indices])]
    for lag_index, lag in enumerate(lags):
        target_indices = sorted_indices[position[sorted_indices] >= lag]
        lagged_indices = target_indices - lag
        amounts = y[target_indices]
        for slot, column in enumerate(exog_by_column, lag_index * column_count):
            yield slot, column.take(lagged_indices), amounts


def compute_lagged_spearman(
    histories: DataFrame,
    columns: Sequence[str],
    settings: ForecastSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = PER_REPORTER,
    approximate: bool = False,
) -> DataFrame:
    """Compute the Spearman correlation of trade with each column and lag, pooled per group.

    The result is exact unless `approximate` is set. Pairs with too few observations or a constant
    variable are excluded. `histories` is read more than once and should be materialized. Each task
    packs or sketches every group in its partition, so partitions should contain few groups, as
    with the range partitioning from `series.collect_histories`.
    """
    lags = settings.exogenous_lags
    column_count = len(columns)
    if not columns:
        types = {"column_name": "STRING", "column_no": "INT", "lag_rows": "INT"}
        types |= {"n_pairs": "BIGINT", "rho": "DOUBLE"}
        null_columns = [
            f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in types.items()
        ]
        return histories.selectExpr(*by, *null_columns).filter("false")
    if approximate:
        flattened = histories.select(*by, "amounts", F.flatten("exog").alias("figures"))
        correlations = rank_sketches.approximate_spearman(
            flattened, by, partial(_iter_lagged_slots, column_count, lags)
        )
    else:
        correlations = rank_correlation.spearman(
            build_lagged_pairs(histories, lags, by), by
        )
    column_index = F.col("slot") % column_count
    lag_index = (F.col("slot") / column_count).cast("int")
    return correlations.filter(
        (F.col("n_pairs") >= settings.min_pairs) & F.col("rho").isNotNull()
    ).select(
        *by,
        F.get(_name_array(columns), column_index).alias("column_name"),
        (column_index + 1).alias("column_no"),
        F.get(F.lit(list(lags)), lag_index).alias("lag_rows"),
        "n_pairs",
        "rho",
    )


def select_top_pairs(
    histories: DataFrame,
    columns: Sequence[str],
    settings: ForecastSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = PER_REPORTER,
) -> DataFrame:
    """Select each group's most correlated (column, lag) pairs, breaking ties by column order, then lag."""
    abs_correlation = F.round(F.abs("rho"), SCORE_DECIMALS)
    ranked = top_n_per_group(
        compute_lagged_spearman(histories, columns, settings, by),
        by,
        [abs_correlation.desc(), "column_no", "lag_rows"],
        settings.exogenous_count,
        "pair_rank",
    )
    return ranked.select(*by, "pair_rank", "column_name", "lag_rows", "rho")


def feature_name() -> Column:
    """Return the feature name for a (column, lag) pair."""
    return F.format_string("exog_lag_%s_L%d", "column_name", "lag_rows")


def with_selected_pairs(
    histories: DataFrame,
    pairs: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = PER_REPORTER,
) -> DataFrame:
    """Add `pairs`, an array of the group's selected pairs in rank order, or null if it has none."""
    column_index = (
        F.array_position(_name_array(columns), F.col("column_name")).cast("int") - 1
    )
    pair = F.struct(
        "pair_rank",
        feature_name().alias("feature_name"),
        column_index.alias("position"),
        "lag_rows",
    )
    pairs_by_group = pairs.groupBy(*by).agg(
        F.sort_array(F.collect_list(pair)).alias("pairs")
    )
    return histories.join(materialize_lookup(pairs_by_group), list(by), "left")


def pair_values_sql(n_rows: str) -> str:
    """Build SQL for the feature value of each of `pairs`, given the first `n_rows` of the history.

    If the lagged row or its value is missing, fall back to the latest non-null value, then to 0.
    """
    lagged_sql = f"get(get(exog, {n_rows} - pair.lag_rows), pair.position)"
    column_sql = (
        f"transform(slice(exog, 1, {n_rows}), figures -> get(figures, pair.position))"
    )
    latest_sql = arrays.element_from_end(arrays.drop_nulls(column_sql))
    return f"transform(pairs, pair -> coalesce({lagged_sql}, {latest_sql}, 0D))"


def build_latest_features(
    histories: DataFrame, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per series and selected pair, with its feature value for the next time step."""
    features_sql = f"arrays_zip(pairs.pair_rank, pairs.feature_name, {pair_values_sql('size(amounts)')})"
    return with_selected_pairs(histories, pairs, columns).selectExpr(
        *SERIES_KEY,
        f"inline({features_sql}) AS (pair_rank, feature_name, feature_value)",
    )


def _name_array(columns: Sequence[str]) -> Column:
    return F.lit(list(columns)).cast("array<string>")
