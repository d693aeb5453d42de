"""Read CSV files with differing headers and encodings, resolving columns by name.

Spark resolves the columns of a multi-file scan by position and corrupts bytes that do not match
the configured encoding. A single distributed pass therefore detects each file's layout (header,
encoding and presence of malformed lines), and each layout is then read in a separate scan.

By default each line is one record, so large files can be split across tasks and an unbalanced quote
cannot corrupt adjacent records. Multiline fields are opt-in: globally through a Spark setting, or
per directory through a marker file that this library's writers create.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.columns import (
    MissingColumnsError,
    as_column,
    disambiguate_names,
    create_local_df,
    union_by_name,
)
from tradepanel.functions import csv_lines
from tradepanel.sources import files, schemas

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
MULTILINE_SETTING = "spark.tradepanel.csvMultiLine"
MULTILINE_MARKER = "_MULTILINE"

# Metadata columns added to every row: source file, table name, a sort key for file order, and the
# raw line if it was rejected.
FILE_PATH = "_file_path"
TABLE_NAME = "_table_name"
FILE_ORDER = "_file_order"
REJECTED_LINE = "_rejected_line"

_URI, _SURPLUS = "_uri", "_surplus"
# Disable quoting and use a delimiter that never occurs in text, so the scan returns raw data lines.
_RAW_LINE_OPTIONS = {"sep": "\uffff\ufffe\uffff", "quote": ""}


class UnreadableFileError(ValueError):
    """Raised when a file cannot be read in full and a partial read would give incorrect results."""

    def __init__(self, path: str, reason: str):
        super().__init__(f"Cannot read {path}: {reason}")


@dataclass(frozen=True)
class _CsvLayout:
    names: tuple[str, ...] = ()
    is_utf8: bool = True
    has_multiline_fields: bool = False
    is_damaged: bool = False


@dataclass(frozen=True)
class CsvTables:
    """Rows from the readable files as strings, and the failure reason for each unreadable file."""

    rows: DataFrame
    unreadable: dict[str, str]


def table_name(path: str) -> str:
    """Derive the table name from a partition directory like table=QBA_2023, or the file stem."""
    *_, directory, file_name = path.split("/")
    if directory.startswith("table="):
        return directory.removeprefix("table=")
    return re.sub(r"(?i)\.[^.]*(\.gz|\.bz2)?$", "", file_name)


def read_csv_tables(
    spark: SparkSession,
    paths: Sequence[str],
    required: Sequence[str],
    renames: Mapping[str, str],
    skip_unreadable: bool = False,
    reject_lines: bool = False,
    keep_extra_field: bool = False,
) -> CsvTables:
    """Union CSV files by column name after applying `renames`, filling missing columns with null.

    A file with a missing `required` column or a line with unbalanced quotes raises an error, unless
    `skip_unreadable` is set and at least one file is readable. With `reject_lines`, a malformed
    line is instead returned as a row with only its raw text. Fields beyond the header are dropped;
    with `keep_extra_field`, the first is appended to the last column, so that an unquoted 1,000 is
    not parsed as 1.
    """
    layouts = _detect_layouts(spark, paths)
    layouts_by_path = {files.path_of(uri): layout for uri, layout in layouts.items()}
    source_names = {new: old for old, new in renames.items()}
    paths_by_layout = defaultdict(list)
    reasons = {}
    errors = []
    for path in paths:
        layout = layouts_by_path.get(path, _CsvLayout())
        columns = {renames.get(name, name) for name in layout.names}
        if missing := [
            source_names.get(name, name) for name in required if name not in columns
        ]:
            reasons[path] = f"no {', '.join(missing)}"
            errors.append(MissingColumnsError(path, missing))
        elif layout.is_damaged and not reject_lines:
            hint = f"if fields span lines, set {MULTILINE_SETTING}"
            reasons[path] = f"a line has an unpaired quote; {hint}"
            errors.append(UnreadableFileError(path, reasons[path]))
        else:
            paths_by_layout[layout].append(path)
    if errors and not (skip_unreadable and paths_by_layout):
        raise errors[0]

    df = union_by_name(
        _scan(spark, layout_paths, layout, renames, keep_extra_field)
        for layout, layout_paths in paths_by_layout.items()
    )
    file_metadata = [
        (uri, path, table_name(path)) for uri, path in zip(layouts, layouts_by_path)
    ]
    schema = f"{_URI} STRING, {FILE_PATH} STRING, {TABLE_NAME} STRING"
    file_metadata_df = F.broadcast(create_local_df(spark, file_metadata, schema))
    return CsvTables(df.join(file_metadata_df, _URI).drop(_URI), reasons)


def _detect_layouts(spark: SparkSession, paths: Sequence[str]) -> dict[str, _CsvLayout]:
    """Detect each non-empty file's layout, keyed by URI. Each distinct header is collected once."""
    raw_line = F.col("value").cast("binary")
    indexed_line = F.struct(F.monotonically_increasing_id(), raw_line.alias("raw"))
    header_groups = (
        spark.read.text(list(map(files.literal_path, paths)))
        .select(
            F.col("_metadata.file_path").alias("uri"),
            csv_lines.is_utf8(raw_line).alias("is_utf8"),
            csv_lines.has_balanced_quotes(raw_line).alias("has_paired_quotes"),
            F.when(F.col("_metadata.file_block_start") == 0, indexed_line).alias(
                "line"
            ),
        )
        .groupBy("uri")
        .agg(
            # Including collect_set makes Spark use hash aggregation instead of sorting every line.
            F.array_min(F.collect_set("is_utf8")).alias("is_utf8"),
            F.count_if(~F.col("has_paired_quotes")).alias("n_unpaired"),
            F.min("line")["raw"].alias("header"),
        )
        .groupBy("header", "is_utf8")
        .agg(F.collect_list(F.struct("uri", "n_unpaired")).alias("members"))
    )
    global_multiline = spark.conf.get(MULTILINE_SETTING, "false").lower() == "true"

    @cache
    def is_multiline_enabled(directory: str) -> bool:
        dataset_dir = re.sub(r"/table=[^/]*$", "", directory)
        return global_multiline or files.exists(
            spark, f"{dataset_dir}/{MULTILINE_MARKER}"
        )

    layouts = {}
    for header, is_utf8, file_stats in header_groups.collect():
        header_text = bytes(header).decode("utf-8-sig" if is_utf8 else "latin-1")
        columns = tuple(next(csv.reader([header_text]), []))
        for uri, n_unpaired in file_stats:
            directory = files.path_of(uri).rpartition("/")[0]
            multiline = (
                n_unpaired > 0
                and n_unpaired % 2 == 0
                and is_multiline_enabled(directory)
            )
            layouts[uri] = _CsvLayout(
                columns, is_utf8, multiline, n_unpaired > 0 and not multiline
            )
    return layouts


def _scan(
    spark: SparkSession,
    paths: Sequence[str],
    layout: _CsvLayout,
    renames: Mapping[str, str],
    keep_extra_field: bool,
) -> DataFrame:
    """Read files of one layout as strings, validating lines of malformed files before parsing."""
    source_names = disambiguate_names(name or "unnamed" for name in layout.names)
    columns = disambiguate_names(renames.get(name, name) for name in source_names)
    extra_columns = [_SURPLUS] if keep_extra_field else []
    schema = schemas.schema(**dict.fromkeys(source_names + extra_columns, schemas.TEXT))
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
    )
    reader = spark.read.options(
        header=True, encoding="UTF-8" if layout.is_utf8 else "ISO-8859-1"
    )
    paths = list(map(files.literal_path, paths))
    if layout.is_damaged:
        line = F.col("line")
        is_valid = csv_lines.has_balanced_quotes(F.col("line"))
        parsed = F.from_csv(F.when(is_valid, line), schema.toDDL(), {"escape": '"'})
        df = reader.csv(paths, "line STRING", **_RAW_LINE_OPTIONS)
        fields = F.inline_outer(F.array(parsed)), F.when(~is_valid, line)
    else:
        df = reader.csv(
            paths, schema, escape='"', multiLine=layout.has_multiline_fields
        )
        fields = "*", F.lit(None).cast("string")
    df = df.select(*fields, "_metadata.file_path", sort_key)
    df = df.toDF(*columns, *extra_columns, REJECTED_LINE, _URI, FILE_ORDER)
    if not keep_extra_field:
        return df
    last_column = as_column(columns[-1])
    merged_value = F.coalesce(F.concat(last_column, F.lit(","), _SURPLUS), last_column)
    return df.withColumn(columns[-1], merged_value).drop(_SURPLUS)
