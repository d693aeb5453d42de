"""Streaming jobs that watch a directory for new files and incrementally update a stored table.

With a trigger `interval`, such as "5 minutes", a job runs until stopped. Without one, it processes
the files that arrived since its last run with the same `folder`, then exits. A backlog is processed
in micro-batches of `files_per_batch` files, so a failure replays only one batch. The drop folder
holds CSV extracts; all other jobs read Parquet files and reject other formats.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradepanel.operators.customs import MIN_PRODUCTS
from tradepanel.operators.extract_files import EXTRACT_YEARS
from tradepanel.plans.enrichment import MacroSources, macro_figures
from tradepanel.plans.output import Reports
from tradepanel.sources import inputs, schemas
from tradepanel.sources.commodities import read_catalog
from tradepanel.sources.tables import stream_files
from tradepanel.streaming import customs, extracts, forecasts, prices

FILES_PER_BATCH = 1000


def watch_customs(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    names: str | None = None,
    min_products: int = MIN_PRODUCTS,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Update the prepared HS4 table as customs lines arrive."""
    lines = stream_files(spark, arrivals, schemas.CUSTOMS_LINES, files_per_batch)
    hs4_names = inputs.HS4_NAMES.read_if_given(spark, names)
    job = customs.start_prepared_trade(lines, hs4_names, folder, min_products, interval)
    return {"prepared": job.finish()}


def watch_and_enrich_lines(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    sources: MacroSources,
    names: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Append new customs lines with product names and macro indicators; quarantine invalid ones."""
    lines = stream_files(spark, arrivals, schemas.CUSTOMS_LINES, files_per_batch)
    hs4_names = inputs.HS4_NAMES.read_if_given(spark, names)
    indicators = macro_figures(spark, sources)
    enriched_df = customs.start_enriched_lines(
        lines, hs4_names, indicators, folder, interval
    ).finish()
    return {
        "enriched": enriched_df,
        "quarantine": customs.get_quarantine_store(spark, folder).read(),
    }


def watch_deliveries(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Maintain daily counts of total, late and incomplete customs lines."""
    lines = stream_files(spark, arrivals, schemas.CUSTOMS_LINES, files_per_batch)
    return {"days": customs.start_delivery_monitor(lines, folder, interval).finish()}


def watch_drop_folder(
    spark: SparkSession,
    drop_folder: str,
    folder: str,
    years: Sequence[int] = EXTRACT_YEARS,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Load each incoming monthly CSV extract into the yearly tables once."""
    lines = extracts.watch_drop_folder(spark, drop_folder, files_per_batch)
    loaded_df = extracts.start_file_loader(lines, folder, years, interval).finish()
    skipped_df = extracts.skipped_files(spark, folder).read()
    return {"tables": extracts.describe_tables(loaded_df), "skipped_files": skipped_df}


def watch_extract_rows(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Append incoming extract rows, deduplicating redelivered rows."""
    rows = stream_files(spark, arrivals, schemas.EXTRACT_ROWS, files_per_batch)
    return {"rows": extracts.start_deduplication(rows, folder, interval).finish()}


def watch_prices(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    catalog: str | None = None,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Update month-end prices for the commodities in the catalog as observations arrive."""
    observations = stream_files(spark, arrivals, schemas.COMMODITY_OBS, files_per_batch)
    commodity_series = read_catalog(spark, catalog)
    job = prices.start_month_end_prices(
        observations, commodity_series, folder, interval
    )
    return {"prices": job.finish()}


def watch_panel(
    spark: SparkSession,
    arrivals: str,
    folder: str,
    first_month: int,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Update each series' next-month baseline forecast as its panel rows arrive."""
    rows = stream_files(spark, arrivals, schemas.TRADE_PANEL, files_per_batch)
    return {
        "baselines": forecasts.start_baselines(
            rows, folder, first_month, interval
        ).finish()
    }


def watch_actuals(
    spark: SparkSession,
    arrivals: str,
    submissions: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> Reports:
    """Update submission scores as actuals and corrections are published."""
    actuals_df = stream_files(
        spark, arrivals, schemas.PUBLISHED_ACTUALS, files_per_batch
    )
    submissions_df = inputs.SUBMISSION.read(spark, submissions)
    job = forecasts.start_submission_scores(
        actuals_df, submissions_df, folder, interval
    )
    return {"scores": job.finish()}
