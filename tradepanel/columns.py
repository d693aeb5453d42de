"""Shared table keys and helpers for columns and schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ColumnOrName = Column | str

# Grouping key for counting distinct products per reporter, month and partner.
PARTNER_MONTH_KEY = ["reporter", "month_id", "country_id", "country_name"]

# Unique key of the prepared trade table.
HS4_KEY = [
    "reporter",
    "month_id",
    "trade_flow_name",
    "country_id",
    "country_name",
    "product_id_hs4",
]

# Unique key of a trade fact once partners are identified by code alone.
FACT_KEY = ["reporter", "month_id", "trade_flow_name", "country_id", "product_id_hs4"]

# Key identifying a monthly time series.
SERIES_KEY = ["reporter", "product_id_hs4", "country_id", "trade_flow_name"]

# Series key using the submission format's column names.
SUBMISSION_KEY = ["country1", "country2", "product_code", "trade_flow"]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(
            f"Missing required columns in {source}: {', '.join(self.missing)}"
        )


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` listing all missing columns if `df` lacks any of `names`."""
    existing_columns = set(df.columns)
    missing = [name for name in names if name not in existing_columns]
    if missing:
        raise MissingColumnsError(source, missing)


def quoted(name: str) -> str:
    """Quote a column name for use in SQL, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def disambiguate_names(names: Iterable[str]) -> list[str]:
    """Append underscores to duplicate names, comparing case-insensitively as Spark does."""
    unique_names = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def as_column(column: ColumnOrName) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark knows its size and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prepend_key_hash(key_columns: Sequence[str]) -> list[ColumnOrName]:
    """Prepend a hash of the grouping columns, `key_hash`, to speed up sort-based aggregation.

    The groups are unchanged. Sorting is only fast when the leading column has high cardinality,
    and every key here starts with the low-cardinality reporter column.
    """
    return [F.xxhash64(*key_columns).alias("key_hash"), *key_columns]


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all named columns are non-null.

    Unlike `dropna`, it is pushed down to the Parquet scan.
    """
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))
