"""Join lookup tables to trade data whose join keys may be heavily skewed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tradepanel.columns import create_local_df, quoted
from tradepanel.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.tradepanel.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a join hint based on its measured size.

    Spark estimates an aggregate's size from its input, so it would shuffle all trade rows even
    for a tiny lookup, such as one row per partner and month. A lookup within the limit is
    broadcast, which avoids shuffling the large side. A larger one uses a sort-merge join.
    Because it is read from a checkpoint, both sides are then plain shuffles, which is the only
    plan shape in which adaptive query execution splits a skewed partition across tasks.
    """
    return with_join_hint(materialize(lookup))


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Add the `materialize_lookup` join hint to a table backed by a checkpoint, file or local rows."""
    row_size_sql = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_field_size_sql, lookup.schema)]
    )
    size_bytes = lookup.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]
    limit_bytes = int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return lookup.hint("broadcast" if size_bytes <= limit_bytes else "merge")


def join_lookup(df: DataFrame, lookup: DataFrame, join_key: Sequence[str]) -> DataFrame:
    """Left join a lookup with unique keys to `df`, appending its non-key columns.

    Existing columns with the same names are replaced, so the operation is idempotent.
    """
    lookup_columns = [name for name in lookup.columns if name not in join_key]
    base_columns = [name for name in df.columns if name not in lookup_columns]
    joined = df.selectExpr(*map(quoted, base_columns)).join(
        lookup, list(join_key), "left"
    )
    return joined.selectExpr(*map(quoted, base_columns + lookup_columns))


def filter_by_group_keys(
    df: DataFrame, by: Sequence[str], keys: Iterable[tuple]
) -> DataFrame:
    """Filter to one batch of group keys. The fixed batch size bounds the size of the broadcast."""
    batch_keys = create_local_df(df.sparkSession, keys, df.select(*by).schema)
    return df.join(F.broadcast(batch_keys), list(by), "left_semi")


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"16 + coalesce(octet_length(to_json({name})), 0)"
