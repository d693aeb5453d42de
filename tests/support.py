"""Shared test helpers."""

import csv
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradepanel.functions.months import shift_month
from tradepanel.sources import schemas


def create_duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per table in `data_dir` and disk spill disabled."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def create_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from rows. Columns missing from a dict row are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[dict | tuple], schema: StructType) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def create_panel_df(
    spark: SparkSession, values_by_product: Mapping[str, Iterable]
) -> DataFrame:
    """Create a panel with one contiguous monthly series per product, starting in January 2021."""
    rows = [
        (offset, "QBA", product, "XAV", "Export", shift_month(202101, offset), value)
        for product, values in values_by_product.items()
        for offset, value in enumerate(values)
    ]
    return create_df(spark, rows, schemas.TRADE_PANEL)


def write_files(directory: Path, contents: Mapping[str, str | bytes]) -> None:
    """Write files under `directory`, keyed by relative path. Text is encoded as UTF-8."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def list_data_files(directory: Path) -> list[Path]:
    """Recursively list the Spark part files under `directory`, sorted by path."""
    return sorted(directory.rglob("part-*"))


def read_csv_files(directory: Path) -> list[dict[str, str]]:
    """Read Spark's CSV output with the csv module, as a downstream consumer would."""
    return [
        row
        for path in list_data_files(directory)
        for row in csv.DictReader(io.StringIO(path.read_text(encoding="utf-8")))
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"Nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"Values differ in {name}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so floating-point error cannot misalign matching rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, ignoring column and row order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_table(actual.toArrow().select(expected.columns), expected.toArrow())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    """Order by non-numeric values first so floating-point error cannot misalign matching rows."""
    labels = [str(value) for value in row if not isinstance(value, int | float | None)]
    numbers = [
        float(f"{value:.8g}") + 0.0 if isinstance(value, int | float) else math.inf
        for value in row
    ]
    return labels, numbers, [value is None for value in row]
