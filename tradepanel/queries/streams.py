"""Run each streaming job over all available input in a data directory and return its output table.

Every call starts from scratch in a new working directory. To resume a previous run or to run
continuously, start the job from `tradepanel.streaming` with your own directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators import macro
from tradepanel.queries import campaign
from tradepanel.sources import schemas
from tradepanel.sources.tables import read_table, read_tables, stream_table
from tradepanel.streaming import customs, extracts, forecasts, prices
from tradepanel.workspace import new_work_folder


def stream_prepare_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prepared HS4 table, including each partner-month once it exceeds 200 products."""
    return customs.start_prepared_trade(
        stream_table(spark, data_dir, "customs_lines", schemas.CUSTOMS_LINES),
        read_table(spark, data_dir, "hs4_names"),
        new_work_folder(spark, "prepared-trade"),
    ).finish()


def stream_enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid customs line with its product name and its partner's macro indicators."""
    return customs.start_enriched_lines(
        stream_table(spark, data_dir, "customs_lines", schemas.CUSTOMS_LINES),
        read_table(spark, data_dir, "hs4_names"),
        macro.partner_figures(
            *read_tables(spark, data_dir, "indicators_long", "reer_wide")
        ),
        new_work_folder(spark, "enriched-lines"),
    ).finish()


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customs feed's volume, late lines and incomplete lines per arrival date."""
    return customs.start_delivery_monitor(
        stream_table(spark, data_dir, "customs_lines", schemas.CUSTOMS_LINES),
        new_work_folder(spark, "deliveries"),
    ).finish()


def stream_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all monthly extracts into the yearly tables and summarize the table contents."""
    job = extracts.start_file_loader(
        stream_table(spark, data_dir, "extract_lines", schemas.EXTRACT_LINES),
        new_work_folder(spark, "extract-files"),
    )
    return extracts.describe_tables(job.finish())


def stream_distinct_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned extract rows, regardless of how late the duplicates arrive."""
    return extracts.start_deduplication(
        stream_table(spark, data_dir, "extract_rows", schemas.EXTRACT_ROWS),
        new_work_folder(spark, "distinct-extracts"),
    ).finish()


def stream_month_end_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end prices per commodity, applying revisions and late-arriving observations."""
    return prices.start_month_end_prices(
        stream_table(spark, data_dir, "commodity_obs", schemas.COMMODITY_OBS),
        read_table(spark, data_dir, "commodity_catalog"),
        new_work_folder(spark, "month-end-prices"),
    ).finish()


def stream_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline forecast for the month after its latest observation."""
    return forecasts.start_baselines(
        stream_table(spark, data_dir, "trade_panel", schemas.TRADE_PANEL),
        new_work_folder(spark, "baselines"),
        campaign.FIRST_MONTH,
    ).finish()


def stream_submission_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each submission per reporter against the latest published actuals."""
    return forecasts.start_submission_scores(
        stream_table(spark, data_dir, "published_actuals", schemas.PUBLISHED_ACTUALS),
        read_table(spark, data_dir, "submission_rows"),
        new_work_folder(spark, "scores"),
    ).finish()
