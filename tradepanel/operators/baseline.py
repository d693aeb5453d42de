"""Baseline forecasts and guardrails for the corrections applied to them.

These operators take histories or cases (see `series`) and add columns. None requires a shuffle.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import tradepanel
from tradepanel.columns import SERIES_KEY
from tradepanel.functions import arrays, forecast_batches, forecasts
from tradepanel.functions.errors import apply_residual
from tradepanel.functions.months import shift_month
from tradepanel.settings import DEFAULT_SETTINGS, ForecastSettings
from tradepanel.workspace import materialize

CANDIDATES = list(forecasts.candidate_forecasts("factors"))

# Long series are corrected on a log scale, so their baseline needs a positive lower bound.
MIN_BASELINE = 1e-8

# Materialize a recursive forecast at this step interval to keep its query plan small.
_STEPS_PER_PLAN = 4


def compute_seasonal_factors(histories: DataFrame) -> DataFrame:
    """Return twelve rows per series with the multiplicative factor of each calendar month."""
    return histories.selectExpr(
        *SERIES_KEY,
        f"posexplode({forecasts.seasonal_factors()}) AS (position, season_factor)",
    ).selectExpr(*SERIES_KEY, "position + 1 AS month_num", "season_factor")


def compute_same_month_medians(histories: DataFrame) -> DataFrame:
    """Return the median of the latest three values per series and calendar month with data."""
    month_struct = (
        f"struct(month_num, {forecasts.same_month_values('month_num')} AS latest)"
    )
    return (
        histories.selectExpr(
            *SERIES_KEY,
            f"inline(transform(sequence(1, 12), month_num -> {month_struct}))",
        )
        .filter("size(latest) > 0")
        .selectExpr(
            *SERIES_KEY,
            "month_num",
            "size(latest) AS n_values",
            f"{arrays.median('latest')} AS same_month_med3",
        )
    )


def compute_drift_forecasts(histories: DataFrame) -> DataFrame:
    """Return the recent log trend and its one-step forecast for series with sufficient data."""
    return histories.filter(
        f"size(amounts) >= {forecasts.DRIFT_WINDOW_SIZE} AND {forecasts.LAST_VALUE} IS NOT NULL"
    ).selectExpr(
        *SERIES_KEY,
        f"{forecasts.LAST_VALUE} AS last_y",
        f"{forecasts.drift_slope()} AS slope",
        f"{forecasts.drift()} AS drift_last",
    )


def with_candidate_forecasts(cases: DataFrame, batched: bool = False) -> DataFrame:
    """Add the seven candidate forecasts and the `season_factor` of the target month.

    By default, Spark interprets the expressions row by row. If `batched`, a vectorized Arrow UDF
    computes them instead, which is faster but needs Python workers.
    """
    if batched:
        cloudpickle.register_pickle_by_value(tradepanel)
        schema = ", ".join(f"{name} DOUBLE" for name in [*CANDIDATES, "season_factor"])
        candidates_udf = F.arrow_udf(forecast_batches.candidates, schema)
        return cases.select(
            "*", F.inline(F.array(candidates_udf("months", "amounts", "month_id")))
        )
    fields = forecasts.candidate_forecasts("factors")
    fields["season_factor"] = f"factors[{forecasts.TARGET_MONTH} - 1]"
    fields_sql = ", ".join(f"{expr} AS {name}" for name, expr in fields.items())
    # A single-row generator stops Spark inlining these expressions into downstream filters
    # and projections.
    return cases.selectExpr(
        "*",
        f"inline(transform(array({forecasts.seasonal_factors()}), factors -> struct({fields_sql})))",
    )


def has_sufficient_history(settings: ForecastSettings) -> Column:
    """Return whether a history has enough rows for its forecast to be corrected."""
    return F.size("amounts") > settings.short_series_rows


def with_baseline(
    cases: DataFrame,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    is_long: Column | None = None,
    batched: bool = False,
) -> DataFrame:
    """Add the candidate forecasts, their non-null count and their median as `base`.

    For short series, `base` is floored at 0. For long series it must be positive, and falls back
    to the last value. `is_long` overrides the default `has_sufficient_history` condition.
    """
    non_null_candidates = arrays.drop_nulls(f"array({', '.join(CANDIDATES)})")
    median = F.col("median_candidate")
    base = (
        F.when(median > 0, median)
        .when(
            has_sufficient_history(settings) if is_long is None else is_long,
            F.greatest("last_y", F.lit(MIN_BASELINE)),
        )
        .otherwise(0.0)
    )
    return (
        with_candidate_forecasts(cases, batched)
        .selectExpr(
            "*",
            f"size({non_null_candidates}) AS n_candidates",
            f"{arrays.median(non_null_candidates)} AS median_candidate",
        )
        .withColumn("base", base)
    )


def with_sparsity_stats(
    histories: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag mostly-zero series, and add the median and mean of recent positive values."""
    recent = forecasts.recent_positive_values()
    return histories.selectExpr(
        "*",
        f"CAST(size({arrays.filter_positive('amounts')}) AS BIGINT) AS n_positive",
        f"coalesce({arrays.median(recent)}, 0D) AS recent_median",
        f"coalesce({arrays.mean(recent)}, 0D) AS recent_mean",
    ).withColumn(
        "is_rare", F.col("n_positive") / F.size("amounts") < settings.rare_share
    )


def forecast_with_guardrails(
    cases: DataFrame,
    corrections: DataFrame | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply each series' log correction `delta` to its baseline, defaulting to 0 if missing."""
    df = with_sparsity_stats(with_baseline(cases, settings), settings)
    delta = F.lit(0.0)
    if corrections is not None:
        df = df.join(corrections.select(*SERIES_KEY, "delta"), SERIES_KEY, "left")
        delta = F.coalesce("delta", delta)
    df = df.withColumns({"delta": delta, "is_long": has_sufficient_history(settings)})
    return with_prediction(df, settings)


def with_prediction(
    df: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add `corrected`, null for short series, and the final forecast `y_pred`.

    Log corrections are unstable on mostly-zero series, so their corrected forecast is clamped
    between a fraction of the recent median and a multiple of the last value. `df` needs `base`,
    `delta`, `is_long`, `last_y` and the columns added by `with_sparsity_stats`.
    """
    unclamped = apply_residual("base", "delta", settings.log_offset)
    floor = F.greatest(
        F.col("recent_median") * settings.rare_floor, F.lit(MIN_BASELINE)
    )
    clamped = F.least(
        F.greatest(unclamped, floor), F.col("last_y") * settings.rare_growth_cap
    )
    corrected = (
        F.when(~F.col("is_long"), None)
        .when(F.col("is_rare"), clamped)
        .otherwise(unclamped)
    )
    df = df.withColumn("corrected", corrected)
    return df.withColumn("y_pred", blend_forecasts(settings.blend_weight))


def blend_forecasts(weight: float) -> Column:
    """Return a non-negative blend of `corrected` and `base`, with `weight` on `corrected`."""
    corrected = F.col("corrected")
    base = F.col("base")
    blended = F.greatest(corrected * weight + base * (1 - weight), F.lit(0.0))
    return base if weight == 0 else F.when(corrected.isNull(), base).otherwise(blended)


def recursive_forecast(
    histories: DataFrame,
    last_month: int,
    horizon: int,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast `horizon` months after `last_month`, feeding each baseline into the next step."""
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    for step in range(1, horizon + 1):
        cases = histories.withColumn("month_id", F.lit(shift_month(last_month, step)))
        histories = with_baseline(cases, settings).selectExpr(
            *SERIES_KEY,
            "concat(months, array(month_id)) AS months",
            "concat(amounts, array(base)) AS amounts",
        )
        if step % _STEPS_PER_PLAN == 0:
            histories = materialize(histories)
    steps = f"sequence(1, {horizon}), {arrays.tail('months', horizon)}"
    return histories.selectExpr(
        *SERIES_KEY,
        f"inline(arrays_zip({steps}, {arrays.tail('amounts', horizon)}))"
        " AS (horizon, month_id, y_pred)",
    )
