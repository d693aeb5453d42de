"""Read a data folder with one Parquet file or folder per input, such as `customs_lines.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tradepanel.sources.csv_tables import UnreadableFileError
from tradepanel.sources.files import list_files, literal_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir` in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that accepts new files older than Spark's default one-week limit."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder using an explicit schema.

    Other formats are rejected because a stream would match CSV columns by position, not by name.
    """
    for file in list_files(spark, path):
        if not file.lower().endswith(".parquet"):
            hint = "convert it first; load-customs-files does that for customs lines"
            raise UnreadableFileError(
                file, f"this job watches Parquet files only, so {hint}"
            )
    return build_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table from `data_dir` as a stream."""
    # A stream needs a folder or a glob; this glob matches the table whether it is file or folder.
    return stream_files(
        spark, f"{literal_path(str(data_dir))}/{{{name}.parquet}}", schema
    )
