"""Streaming jobs that process incoming extract files and rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.columns import FACT_KEY, union_by_name
from tradepanel.functions.codes import is_single_partner, normalize_flow
from tradepanel.functions.numbers import total
from tradepanel.operators import extract_files, extracts
from tradepanel.operators.extract_files import EXTRACT_YEARS, MONTHLY
from tradepanel.sources import drop_folder, schemas
from tradepanel.sources.schemas import BIGINT, INT, TEXT
from tradepanel.sources.stored_table import StoredTable
from tradepanel.sources.tables import build_file_stream_reader
from tradepanel.streaming.batch_log import BatchLog
from tradepanel.streaming.runner import StreamingJob, for_each_batch, with_batch_id

YEARLY_TABLE_KEY = ["reporter", "file_year", "flow"]

_LOADED_ROWS_SCHEMA = schemas.schema(
    file_name=TEXT,
    line_no=BIGINT,
    reporter=TEXT,
    file_year=INT,
    flow=TEXT,
    **{name: schemas.EXTRACT_ROWS[name].dataType for name in extract_files.ROW_COLUMNS},
    batch_id=BIGINT,
)
_SKIPPED_FILES_SCHEMA = schemas.schema(
    file_name=TEXT, kind=TEXT, skip_reason=TEXT, batch_id=BIGINT
)


def watch_drop_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the monthly extracts in a folder. Files are never split across batches."""
    return drop_folder.scan_lines(
        spark, build_file_stream_reader(spark, files_per_batch), folder, "*_HS4.csv"
    )


def skipped_files(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of files skipped by `start_file_loader`, each with a `skip_reason`."""
    return StoredTable(spark, f"{folder}/skipped", ["batch_id"])


def start_file_loader(
    lines_df: DataFrame,
    folder: str,
    years: Sequence[int] = EXTRACT_YEARS,
    interval: str | None = None,
) -> StreamingJob:
    """Start a job that appends monthly extract rows to tables by reporter, year and flow.

    `lines_df` must come from `watch_drop_folder` or contain the numbered lines of complete files.
    Each batch writes its own partitions within the tables, so a replay cannot load a file twice.
    """
    spark = lines_df.sparkSession
    loaded_table = StoredTable(
        spark, f"{folder}/rows", [*YEARLY_TABLE_KEY, "batch_id"]
    ).create(_LOADED_ROWS_SCHEMA)
    skipped_table = skipped_files(spark, folder).create(_SKIPPED_FILES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = (
            batch_df
            if "line_no" in batch_df.columns
            else drop_folder.number_lines(batch_df)
        )
        files_df = extract_files.describe_files(numbered_df, [MONTHLY], years)
        valid_df = extract_files.loadable_rows(
            extract_files.parse_lines(numbered_df, files_df)
        )
        loaded_table.replace_partitions(
            with_batch_id(valid_df, batch_id).select(_LOADED_ROWS_SCHEMA.names)
        )
        skipped_table.replace_partitions(
            with_batch_id(extract_files.skipped_files(files_df), batch_id)
        )

    query = for_each_batch(lines_df, folder, interval, process_batch)
    return StreamingJob(query, lambda: loaded_table.read().drop("batch_id"))


def describe_tables(loaded_df: DataFrame) -> DataFrame:
    """Return the file count, row count and total value for each yearly table."""
    return loaded_df.groupBy(*YEARLY_TABLE_KEY).agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count("*").alias("n_rows"),
        total("primary_value").alias("total_value"),
    )


def start_deduplication(
    df: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Start a job that cleans and deduplicates extract rows, however late duplicates arrive.

    Each batch is deduplicated internally and against the rows that earlier batches stored for the
    same reporters and months. Streaming `dropDuplicates` would cause skew by sending every copy of
    a heavily duplicated row to one task, and would keep a second copy of the table as state.
    """
    cleaned_df = (
        extracts.to_standard_schema(df)
        .withColumns(
            {
                "trade_flow_name": normalize_flow("trade_flow_name"),
                "country_id": F.upper("country_id"),
            }
        )
        .filter(is_single_partner("country_id"))
        .select(*FACT_KEY, "trade_value", "quantity")
    )
    batch_log = BatchLog(
        df.sparkSession, f"{folder}/rows", cleaned_df.schema, ["reporter", "month_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.add(
            _subtract_by_aggregation(batch_df, batch_log.related(batch_df, batch_id)),
            batch_id,
        )

    return StreamingJob(
        for_each_batch(cleaned_df, folder, interval, process_batch), batch_log.read
    )


def _subtract_by_aggregation(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute `subtract` as a single aggregation, so duplicates are combined before the shuffle."""
    return (
        union_by_name([batch_df, existing_df.withColumn("is_stored", F.lit(True))])
        .groupBy(*batch_df.columns)
        .agg(F.count("is_stored").alias("n_stored"))
        .filter(F.col("n_stored") == 0)
        .drop("n_stored")
    )
