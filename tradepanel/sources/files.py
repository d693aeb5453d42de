"""File utilities built on the Hadoop FileSystem that Spark resolves for each path."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> JavaObject:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a glob pattern, without recursing into them."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def commit_file(spark: SparkSession, staged_path: str, path: str) -> None:
    """Rename a staged file to its final path, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = _qualify_path(spark, staged_path)
    target = _qualify_path(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, options)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder that scans of `parent` ignore, and delete it on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def concatenate(
    spark: SparkSession, part_paths: Iterable[str], path: str, header: str
) -> None:
    """Write `header` and then the part files to a new file, streaming the bytes within the JVM."""
    file_system, hadoop_path = _resolve_path(spark, path)
    output_stream = file_system.create(hadoop_path, False)
    try:
        output_stream.write(bytearray(header.encode()))
        for part_path in part_paths:
            part_file_system, part_hadoop_path = _resolve_path(spark, part_path)
            input_stream = part_file_system.open(part_hadoop_path)
            try:
                input_stream.transferTo(output_stream)
            finally:
                input_stream.close()
    finally:
        output_stream.close()


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI path without a trailing slash."""
    return _qualify_path(spark, path).toUri().getRawPath().rstrip("/")


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is `folder` or one of its descendants."""
    child, parent = (
        f"{_qualify_path(spark, p).toString().rstrip('/')}/" for p in (path, folder)
    )
    return child.startswith(parent)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted data files under a path or glob. Spark lists large trees in parallel."""
    return input_paths(spark.read.option("recursiveFileLookup", True).text(path))


def input_paths(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(path_of, df.inputFiles()))


def path_of(uri: str) -> str:
    """Decode and normalize a URI. Without a host, listings use file:///a but scans use file:/a."""
    return unquote(uri).replace(":///", ":/", 1)


def literal_path(path: str) -> str:
    """Escape glob characters so that readers match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
