"""Streaming jobs that incrementally update forecasts and their scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.columns import SERIES_KEY, SUBMISSION_KEY
from tradepanel.functions.months import next_month_id
from tradepanel.operators import baseline, series, submissions
from tradepanel.operators.rankings import top_n_per_group
from tradepanel.settings import DEFAULT_SETTINGS, ForecastSettings
from tradepanel.sources.stored_table import StoredTable, build_partition_filter
from tradepanel.streaming.batch_log import BatchLog
from tradepanel.streaming.runner import (
    StreamingJob,
    apply_changes,
    for_each_batch,
    with_batch_id,
)

# A month of data covers nearly every partner, so use hash buckets to avoid one file per partner.
HISTORY_PARTS = 128


def start_baselines(
    panel: DataFrame,
    folder: str,
    first_month: int,
    interval: str | None = None,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> StreamingJob:
    """Start a job that maintains each series' baseline for the month after its last observation.

    Histories are stored as rows rather than in the state store, so the batch logic applies
    unchanged. Each batch appends its rows, reads the history for its partners, and appends new
    forecasts for the affected series. Deduplication keeps the lowest `row_no` per series and month,
    and the latest forecast per series.
    """
    spark = panel.sparkSession

    def compute_baselines(df: DataFrame) -> DataFrame:
        histories_df = series.with_last_observation(
            series.with_history_length(series.collect_histories(df))
        )
        targets_df = histories_df.withColumn(
            "month_id", next_month_id("last_obs_month")
        )
        return baseline.with_baseline(targets_df, settings).select(
            *SERIES_KEY, "n_rows", "last_obs_month", "month_id", "base"
        )

    coerced_df = series.coerce_panel(panel, settings)
    observations_df = coerced_df.filter(F.col("month_id") >= first_month).select(
        *series.CORE_COLUMNS
    )
    partition_cols = ["reporter", "country_id"]
    history_log = BatchLog(
        spark,
        f"{folder}/history",
        observations_df.schema,
        partition_cols,
        series.first_rows,
        HISTORY_PARTS,
    )
    schema = with_batch_id(compute_baselines(observations_df), 0).schema
    forecast_log = BatchLog(
        spark, f"{folder}/forecasts", schema, ["reporter"], _get_latest_per_series
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_log.add(series.first_rows(batch_df), batch_id)
        keys_df = batch_df.select(*SERIES_KEY).distinct()
        affected_df = history_log.related(batch_df, batch_id + 1).join(
            keys_df, SERIES_KEY, "left_semi"
        )
        forecast_log.add(
            with_batch_id(compute_baselines(affected_df), batch_id), batch_id
        )

    query = for_each_batch(observations_df, folder, interval, process_batch)
    return StreamingJob(query, lambda: forecast_log.read().drop("batch_id"))


def _get_latest_per_series(forecasts: DataFrame) -> DataFrame:
    return top_n_per_group(forecasts, SERIES_KEY, [F.desc("batch_id")], 1, "age").drop(
        "age"
    )


def start_submission_scores(
    actuals_df: DataFrame,
    submissions_df: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Start a job that scores each entry per reporter as actuals are published and revised.

    Affected reporters are rescored from their stored actuals, so a revision replaces the previous
    value. Unmatched entries are also stored; otherwise a retraction could leave a reporter with
    no rows to overwrite its stale score partition.
    """
    spark = actuals_df.sparkSession
    latest_df = submissions.latest_figures(actuals_df)
    actuals_table = StoredTable(spark, f"{folder}/figures", ["country1"]).create(
        latest_df.schema
    )

    def compute_scores() -> DataFrame:
        return (
            submissions.entry_forecasts(submissions_df)
            .join(actuals_table.read(), SUBMISSION_KEY, "left")
            .groupBy("entry_name", "country1")
            .agg(*submissions.match_scores())
        )

    scores_table = StoredTable(spark, f"{folder}/scores", ["country1"]).create(
        compute_scores().schema
    )

    def apply_updates(updates_df: DataFrame) -> None:
        actuals_table.upsert(updates_df, SUBMISSION_KEY)
        scores_table.replace_partitions(
            compute_scores().filter(build_partition_filter(updates_df, ["country1"]))
        )

    query = apply_changes(latest_df, folder, interval, apply_updates)
    return StreamingJob(
        query, lambda: scores_table.read().filter(F.col("n_matched") > 0)
    )
