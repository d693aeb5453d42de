"""Jobs that transform raw customs and extract files into prepared trade tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.operators import customs, extract_files, extracts, lost_lines, rankings
from tradepanel.operators.customs import MIN_PRODUCTS
from tradepanel.operators.extract_files import (
    BULK_QUANTITY,
    COMBINED,
    EXTRACT_YEARS,
    MONTHLY,
)
from tradepanel.operators.rankings import SCORED_PARTNERS
from tradepanel.plans.output import JobOutput, Reports
from tradepanel.sources import inputs, sinks
from tradepanel.sources.csv_tables import UnreadableFileError
from tradepanel.sources.drop_folder import read_lines
from tradepanel.sources.inputs import ByTable
from tradepanel.workspace import materialize


def load_customs_files(
    spark: SparkSession,
    lines: str,
    output: str,
    strict: bool = False,
    reporters: ByTable = None,
) -> Reports:
    """Ingest plain or compressed customs CSV files, loading or reporting every line.

    Valid lines are written to the Parquet table `customs_lines`, which other jobs can read. A line
    with an unpaired quote goes to `rejected_lines`, or fails the job if `strict` is set. Files in
    other formats are reported by name, and a file missing a required column raises an error.
    """
    out = JobOutput(spark, output, lines)
    reason = "unpaired quote"
    result = inputs.CUSTOMS_LINES.load(
        spark, [lines], reporters=reporters, reject_lines=True
    )
    if strict and (bad_row := result.rejected.first()):
        raise UnreadableFileError(
            bad_row.file_name, f"{reason} in {bad_row.line_text!r}"
        )
    out.warn_of_files("unreadable_files", result.unreadable)
    loaded_df = out.write_parquet("customs_lines", result.rows)
    rejected_with_reason = result.rejected.withColumn("reason", F.lit(reason))
    rejected_df = out.write_parquet("rejected_lines", rejected_with_reason)
    counts = (
        loaded_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(reason IS NULL) AS n_loaded"),
            F.expr("count(reason) AS n_rejected"),
        )
    )
    out.report("loaded_files", counts)
    return out.reports


def prepare_customs(
    spark: SparkSession,
    lines: str,
    output: str,
    names: str | None = None,
    min_products: int = MIN_PRODUCTS,
    reporters: ByTable = None,
) -> Reports:
    """Aggregate customs lines into HS4 tables with product names, one per reporter and year.

    `reporters` maps file name patterns to reporters, for files that do not specify a reporter.
    """
    out = JobOutput(spark, output, lines, names)
    trade_df = customs.prepare_trade(
        inputs.CUSTOMS_LINES.read(spark, lines, reporters),
        inputs.HS4_NAMES.read_if_given(spark, names),
        min_products,
    )
    out.write_trade("prepared", trade_df, sinks.table_name_by_year())
    return out.reports


def rank_partners(
    spark: SparkSession,
    lines: str,
    output: str,
    count: int = SCORED_PARTNERS,
    min_products: int = MIN_PRODUCTS,
    reporters: ByTable = None,
) -> Reports:
    """Write each reporter's top partners across all prepared years."""
    out = JobOutput(spark, output, lines)
    lines_df = inputs.CUSTOMS_LINES.read(spark, lines, reporters)
    top_partners = out.report(
        "top_partners", rankings.top_partners_overall(lines_df, count, min_products)
    )
    sinks.write_table(
        top_partners, out.path("top_partners"), ["reporter", "partner_rank"]
    )
    return out.reports


def audit_drop_folder(
    spark: SparkSession,
    drop_folder: str,
    output: str,
    years: Sequence[int] = EXTRACT_YEARS,
) -> Reports:
    """Report each drop folder file's encoding, header, ragged lines and whether it is loadable."""
    out = JobOutput(spark, output, drop_folder)
    out.report(
        "file_audit", extract_files.audit_files(read_lines(spark, drop_folder), years)
    )
    return out.reports


def quarantine_extract_lines(
    spark: SparkSession,
    drop_folder: str,
    output: str,
    years: Sequence[int] = EXTRACT_YEARS,
    min_products: int = MIN_PRODUCTS,
) -> Reports:
    """Quarantine extract lines excluded from the enriched tables, and report the loss per file."""
    out = JobOutput(spark, output, drop_folder)
    dropped_df = lost_lines.find_dropped_lines(
        read_lines(spark, drop_folder), years, min_products
    )
    out.report(
        "lost_by_file",
        lost_lines.summarize_dropped_lines(out.write_parquet("quarantine", dropped_df)),
    )
    return out.reports


def merge_monthly_extracts(
    spark: SparkSession,
    drop_folder: str,
    output: str,
    years: Sequence[int] = EXTRACT_YEARS,
    expected_reporters: Sequence[str] = (),
) -> Reports:
    """Merge monthly CSV extracts into one table per reporter, year and flow, keeping all columns.

    Invalid files are reported and skipped. For each expected or observed reporter, years and flows
    with no files are also reported and skipped; their tables from earlier runs are left unchanged.
    """
    out = JobOutput(spark, output, drop_folder)
    lines = read_lines(spark, drop_folder, "*_HS4.csv")
    files = extract_files.describe_files(lines, [MONTHLY], years)
    out.warn("skipped_monthly_files", extract_files.skipped_files(files))
    out.warn(
        "tables_without_files",
        extract_files.absent_tables(files, years, expected_reporters),
    )
    valid_df = extract_files.loadable_rows(extract_files.parse_lines(lines, files))
    _write_all_fields(valid_df, out.path("merged"))
    return out.reports


def repair_combined_extracts(
    spark: SparkSession,
    drop_folder: str,
    output: str,
    bulk_quantity: float = BULK_QUANTITY,
) -> Reports:
    """Realign combined extracts, filter to bulk quantities and split by year and flow."""
    out = JobOutput(spark, output, drop_folder)
    lines = read_lines(spark, drop_folder, "*_combined*.csv")
    files = extract_files.describe_files(lines, [COMBINED])
    out.warn("skipped_combined_files", extract_files.skipped_files(files))
    parsed_df = extract_files.parse_lines(lines, files)
    counts = parsed_df.groupBy("file_name").agg(
        F.count("*").alias("rows_before"),
        F.count_if(extract_files.passes_quantity_filter(bulk_quantity)).alias(
            "rows_after"
        ),
    )
    out.report("quantity_filter", counts)
    _write_all_fields(
        extract_files.loadable_rows(parsed_df, bulk_quantity), out.path("repaired")
    )
    return out.reports


def _write_all_fields(df: DataFrame, output_dir: str) -> None:
    table_name = sinks.table_name("reporter", "year", "flow").alias("table")
    materialized_df = materialize(df.select(table_name, "reporter", "names", "fields"))
    wide_df = extract_files.spread_fields(materialized_df, "table", "reporter")
    sinks.write_tables(wide_df, output_dir, F.col("table"), keep_other_tables=True)


def normalize_extracts(
    spark: SparkSession,
    extract_rows: Sequence[str],
    output: str,
    min_products: int = MIN_PRODUCTS,
    reporters: ByTable = None,
) -> Reports:
    """Convert merged or repaired extracts to the standard schema, per reporter, year and flow."""
    out = JobOutput(spark, output, *extract_rows)
    extracts_df = inputs.EXTRACT_ROWS.load(
        spark, extract_rows, reporters=reporters
    ).rows
    normalized_df = extracts.normalize_extracts(extracts_df, min_products)
    written_df = out.write_trade(
        "normalized", normalized_df, sinks.table_name_by_year_and_flow()
    )
    input_counts = extracts_df.groupBy("reporter").agg(
        F.count("*").alias("rows_before")
    )
    output_counts = written_df.groupBy("reporter").agg(F.count("*").alias("rows_after"))
    out.report(
        "product_filter", input_counts.join(output_counts, "reporter", "left").fillna(0)
    )
    return out.reports
