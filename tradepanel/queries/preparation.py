"""Queries that transform the raw feeds into prepared trade tables."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators import customs, extract_files, extracts, feeds, lost_lines
from tradepanel.operators.extract_files import COMBINED, MONTHLY, ROW_COLUMNS
from tradepanel.plans import upkeep
from tradepanel.plans.preparation import prepare_customs
from tradepanel.queries import campaign
from tradepanel.sources.tables import read_table, read_tables, table_path
from tradepanel.workspace import new_work_folder


def prepare_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly HS4 table with product names, for partners with more than 200 products.

    See `plans.preparation.prepare_customs` for the job with file I/O and reports.
    """
    return customs.prepare_trade(
        *read_tables(spark, data_dir, "customs_lines", "hs4_names")
    )


def export_prepared_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prepared trade as CSV per reporter and year, then read back and summarize the files."""
    reports = prepare_customs(
        spark,
        table_path(data_dir, "customs_lines"),
        new_work_folder(spark, "export"),
        table_path(data_dir, "hs4_names"),
    )
    return reports["prepared_tables"].withColumnRenamed("table", "table_name")


def merge_monthly_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all valid monthly CSV extracts, handling differing encodings and column orders.

    See `plans.preparation.merge_monthly_extracts` for the job with file I/O and reports.
    """
    lines = read_table(spark, data_dir, "extract_lines")
    return extract_files.load_extracts(lines, [MONTHLY]).select(
        "file_name", "line_no", "reporter", "file_year", "flow", *ROW_COLUMNS
    )


def repair_combined_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realign the shifted headers of the combined extracts and return their bulk-quantity rows.

    See `plans.preparation.repair_combined_extracts` for the job with file I/O and reports.
    """
    lines = read_table(spark, data_dir, "extract_lines")
    return extract_files.load_extracts(lines, [COMBINED]).select(
        "file_name", "line_no", "reporter", "ref_year", "flow", *ROW_COLUMNS
    )


def audit_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding, header, ragged lines and load status of each file in the drop folder.

    See `plans.preparation.audit_drop_folder` for the job with file I/O and reports.
    """
    return extract_files.audit_files(read_table(spark, data_dir, "extract_lines"))


def quarantine_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract data lines excluded from the enriched tables, with rejection reasons.

    See `plans.preparation.quarantine_extract_lines` for the job with file I/O and reports.
    """
    return lost_lines.find_dropped_lines(read_table(spark, data_dir, "extract_lines"))


def normalize_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map extract rows to the standard schema, keeping partners with over 200 products per flow.

    See `plans.preparation.normalize_extracts` for the job with file I/O and reports.
    """
    return extracts.normalize_extracts(read_table(spark, data_dir, "extract_rows"))


def harmonize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both feeds into one HS4 fact table with standardized codes, deduplicated by key."""
    return feeds.harmonize(
        *read_tables(spark, data_dir, "customs_lines", "extract_rows")
    )


def upsert_extract_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the campaign's deliveries in order and return the extract table's current values.

    See `plans.upkeep.merge_extract_delivery` for the job with file I/O and reports.
    """
    store = upkeep.get_extract_store(spark, new_work_folder(spark, "extracts"))
    extract_rows = read_table(spark, data_dir, "extract_rows")
    for delivery in upkeep.split_deliveries(extract_rows, campaign.DELIVERY_CUTOFFS):
        upkeep.upsert_delivery(store, delivery)
    return upkeep.read_current_values(store)


def refresh_late_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the HS4 table with lines that arrived since its initial load and return the changes.

    See `plans.upkeep.refresh_prepared_trade` for the job with file I/O and reports.
    """
    lines, product_names = read_tables(spark, data_dir, "customs_lines", "hs4_names")
    store = upkeep.get_trade_store(spark, new_work_folder(spark, "trade"))
    initial_lines = lines.filter(upkeep.landed_before(campaign.INITIAL_LOAD_DATE))
    store.replace_partitions(customs.prepare_trade(initial_lines, product_names))
    return upkeep.refresh_months(
        store, lines, product_names, since=campaign.INITIAL_LOAD_DATE
    )
