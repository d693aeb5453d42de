"""Point-in-time backtesting: forecast past months using only data published by their deadlines.

Backtesting on the current panel introduces look-ahead bias, since data arrives months late and
is revised. Here each fact keeps its full version history, so one pass over the feeds covers every
deadline. A month's deadline is its last day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.columns import FACT_KEY, SERIES_KEY, prepend_key_hash, union_by_name
from tradepanel.functions import arrays
from tradepanel.functions.errors import smape
from tradepanel.functions.months import month_id_of_date, shift_month
from tradepanel.operators import baseline, feeds, series
from tradepanel.settings import DEFAULT_SETTINGS, ForecastSettings

# Smaller sMAPE improvements are treated as floating-point noise.
MIN_LEAD = 1e-6


def replay_deadlines(
    lines: DataFrame,
    extract_rows: DataFrame,
    first_month: int,
    target_months: Sequence[int],
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the baseline with the naive last-value forecast per reporter and target month."""
    all_cases = build_point_in_time_cases(
        lines, extract_rows, first_month, target_months
    )
    cases = series.with_last_observation(all_cases).filter(
        F.col("last_obs_value").isNotNull()
    )
    smape_improvement = F.col("smape_naive") - F.col("smape_baseline")
    return (
        baseline.with_baseline(cases, settings, batched=True)
        .groupBy("reporter", "month_id")
        .agg(
            F.max("last_obs_month").alias("known_through"),
            F.count("*").alias("n_series"),
            smape("base", "y_true").alias("smape_baseline"),
            smape("last_obs_value", "y_true").alias("smape_naive"),
        )
        .withColumn(
            "beats_naive", F.coalesce(smape_improvement > MIN_LEAD, F.lit(False))
        )
    )


def build_point_in_time_cases(
    lines: DataFrame,
    extract_rows: DataFrame,
    first_month: int,
    target_months: Sequence[int],
) -> DataFrame:
    """Build the as-of history for each series and target month that has a final value, `y_true`."""
    if not target_months:
        raise ValueError("At least one target month must be named")
    is_final = F.col("known_until").isNull() & F.col("amount").isNotNull()
    as_of_sql = """filter(states, state -> state.month_id < month_id
        AND state.known_from <= month_id
        AND coalesce(state.known_until > month_id, true))"""
    history_sql = arrays.bind(
        "past", as_of_sql, "struct(past.month_id AS months, past.amount AS amounts)"
    )
    arrivals = _aggregate_arrivals(
        lines, extract_rows, first_month, min(target_months), max(target_months)
    )
    return (
        _with_version_history(arrivals).filter(
            F.col("month_id").isin(*target_months) & is_final
        )
        # A single-row generator stops Spark from inlining these expressions into later filters.
        .selectExpr(
            *SERIES_KEY, f"inline(array({history_sql}))", "month_id", "amount AS y_true"
        )
    )


def _aggregate_arrivals(
    lines: DataFrame,
    extract_rows: DataFrame,
    first_month: int,
    first_target: int,
    last_target: int,
) -> DataFrame:
    """Aggregate each feed's updates to one row per fact and interval between deadlines.

    The feeds are aggregated separately. Finding the latest version requires a sort aggregate,
    while the far more numerous customs lines use a hash aggregate that holds only their totals.
    """
    arrival_month = F.greatest(month_id_of_date("landed_at"), F.lit(first_target))
    known_from = F.least(arrival_month, F.lit(shift_month(last_target, 1))).alias(
        "known_from"
    )
    in_period = F.col("month_id").between(first_month, last_target)
    updates = feeds.contributions(lines, extract_rows, known_from).filter(in_period)
    line_totals = (
        updates.filter(F.col("line_value").isNotNull())
        .groupBy(*FACT_KEY, "known_from")
        .agg(F.sum("line_value").alias("line_value"))
    )
    latest_versions = (
        updates.filter(F.col("version").isNotNull())
        .groupBy(*prepend_key_hash(SERIES_KEY), "month_id", "known_from")
        .agg(F.max("version").alias("version"))
        .drop("key_hash")
    )
    return union_by_name([line_totals, latest_versions])


def _with_version_history(arrivals: DataFrame) -> DataFrame:
    """Add each fact's `amount` after an arrival, its `known_until` and the cumulative `states`.

    `states` lists each version of the series' monthly values with its validity interval. If two
    arrivals share a deadline, the first has an empty interval and is never selected. The windows
    share a sort order, so each task sorts once and then collects one series at a time.
    """
    fact_window = Window.partitionBy("key_hash", *SERIES_KEY, "month_id").orderBy(
        "known_from"
    )
    running_fact_window = fact_window.rowsBetween(Window.unboundedPreceding, 0)
    running_series_window = (
        Window.partitionBy("key_hash", *SERIES_KEY)
        .orderBy("month_id", "known_from")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    amount = feeds.harmonized_value(
        F.sum("line_value").over(running_fact_window),
        F.max("version").over(running_fact_window),
    )
    state = F.struct("month_id", "known_from", "known_until", "amount")
    return (
        arrivals.repartition(*SERIES_KEY)
        .withColumn("key_hash", F.xxhash64(*SERIES_KEY))
        .withColumns(
            {"amount": amount, "known_until": F.lead("known_from").over(fact_window)}
        )
        .withColumn("states", F.collect_list(state).over(running_series_window))
    )
