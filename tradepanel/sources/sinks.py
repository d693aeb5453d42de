"""Write results as UTF-8 CSV tables and JSON reports.

An output folder has one `table=NAME` partition per table, such as table=QBA_2023_export. Every file
includes a header and all columns, so it can be read independently.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradepanel.columns import SUBMISSION_KEY, ColumnOrName, as_column
from tradepanel.functions.codes import sanitize_path_segment
from tradepanel.functions.months import extract_year
from tradepanel.sources import csv_tables, files
from tradepanel.sources.csv_tables import MULTILINE_MARKER
from tradepanel.sources.inputs import SUBMISSION_HEADER

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SUBMISSION_HEADER_LINE = ",".join(f'"{name}"' for name in SUBMISSION_HEADER) + "\n"


def table_name(*parts: ColumnOrName) -> Column:
    """Build a table name expression by joining the sanitized values with underscores."""
    return F.concat_ws(
        "_", *[sanitize_path_segment(as_column(part).cast("string")) for part in parts]
    )


def table_name_by_year() -> Column:
    """Build a table name expression from the reporter and year."""
    return table_name("reporter", extract_year("month_id"))


def table_name_by_year_and_flow() -> Column:
    """Build a table name expression from the reporter, year and trade flow."""
    return table_name("reporter", extract_year("month_id"), F.lower("trade_flow_name"))


def write_tables(
    df: DataFrame,
    folder: str,
    table_col: Column,
    sort_by: Sequence[str] = (),
    keep_other_tables: bool = False,
) -> None:
    """Write `df` as CSV, partitioned by `table_col`.

    Overwrites the whole folder, or only the tables in `df` if `keep_other_tables` is set. Large
    tables are written in parallel as multiple files, globally sorted if `sort_by` is given.
    """
    df = df.withColumn("table", table_col)
    df = df.orderBy("table", *sort_by) if sort_by else df.hint("rebalance", "table")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_tables else "static")
        .partitionBy("table")
        .csv(folder, **_CSV_OPTIONS)
    )
    _write_multiline_marker(df.sparkSession, folder)


def read_written_tables(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_tables` using `schema` plus the `table` partition column."""
    read_schema = StructType([*schema.fields, StructField("table", StringType())])
    return spark.read.csv(folder, read_schema, multiLine=True, **_CSV_OPTIONS)


def write_table(df: DataFrame, folder: str, sort_by: Sequence[str]) -> None:
    """Overwrite a folder with a single sorted CSV table."""
    df.orderBy(*sort_by).write.mode("overwrite").csv(folder, **_CSV_OPTIONS)
    _write_multiline_marker(df.sparkSession, folder)


def _write_multiline_marker(spark: SparkSession, folder: str) -> None:
    files.write_text(
        spark, f"{folder}/{MULTILINE_MARKER}", "Quoted fields may hold line breaks.\n"
    )


def write_submission(df: DataFrame, folder: str) -> None:
    """Write the five-column submission with all fields quoted and values to two decimal places."""
    submission_df = df.orderBy(*SUBMISSION_KEY).select(_submission_fields())
    submission_df.write.mode("overwrite").csv(folder, quoteAll=True, **_CSV_OPTIONS)


def write_single_file_submissions(
    df: DataFrame, folder: str, table_col: Column
) -> None:
    """Write one submission file, NAME.csv, per value of `table_col` to a new folder.

    Tasks write key ranges in parallel, and the part files are concatenated byte for byte after a
    single header. The output is therefore deterministic regardless of input partitioning.
    """
    spark = df.sparkSession
    with files.staging_folder(spark, folder) as staging_path:
        (
            df.select(table_col.alias("table"), *_submission_fields())
            .orderBy("table", *SUBMISSION_HEADER)
            .write.mode("append")
            .partitionBy("table")
            .csv(
                staging_path,
                quoteAll=True,
                compression="none",
                **_CSV_OPTIONS | {"header": False},
            )
        )
        for name, paths in groupby(
            files.list_files(spark, staging_path), csv_tables.table_name
        ):
            files.concatenate(
                spark, paths, f"{folder}/{name}.csv", _SUBMISSION_HEADER_LINE
            )


def write_empty_submission(spark: SparkSession, path: str) -> None:
    """Write a header-only submission file."""
    files.write_text(spark, path, _SUBMISSION_HEADER_LINE)


def _submission_fields() -> list[Column]:
    fields = [*map(F.col, SUBMISSION_KEY), F.format_string("%.2f", "trade_value")]
    return [field.alias(name) for field, name in zip(fields, SUBMISSION_HEADER)]


def write_report(report_df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with a sorted JSON Lines report, then read it back and return it."""
    report_df.orderBy(*report_df.columns).write.mode("overwrite").json(
        folder, ignoreNullFields=False
    )
    return report_df.sparkSession.read.json(folder, schema=report_df.schema)
