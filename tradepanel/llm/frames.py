"""DataFrame and Arrow batch utilities shared by the corpus operators."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

import tradepanel
from tradepanel.workspace import materialize

# Limit the bytes processed at a time so that NumPy's temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(tradepanel)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices that fit in SLICE_BYTES or contain a single row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            midpoint = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame, func: Callable[..., Sequence], output_ddl: str
) -> DataFrame:
    """Map each slice to new rows. `func` takes its arrays and returns a sequence per output column."""
    arrow_schema = ddl_to_arrow_schema(output_ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(list(func(*batch.columns)), schema=arrow_schema)

    return df.mapInArrow(process_batches, output_ddl)


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Append the columns in `output_ddl`, which `func` computes for each row from `inputs`."""
    added_schema = StructType.fromDDL(output_ddl)
    arrow_schema = ddl_to_arrow_schema(output_ddl)
    n_cols = len(df.columns)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in added_names
    ]
    fields = [df.schema[i] for i in passthrough_indices] + added_schema.fields
    # Use positional column names internally to avoid name collisions and quoting.
    positional_schema = StructType(
        [StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
    )
    names = positional_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            computed = pa.record_batch(
                list(func(*batch.columns[n_cols:])), schema=arrow_schema
            )
            yield pa.record_batch(
                batch.select(passthrough_indices).columns + computed.columns,
                names=names,
            )

    input_df = df.select("*", *inputs).toDF(
        *(f"c{i}" for i in range(n_cols + len(inputs)))
    )
    return input_df.mapInArrow(process_batches, positional_schema).toDF(
        *(field.name for field in fields)
    )


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add working columns without name collisions."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse `pack_columns`, keeping only the working columns named in `result_cols`."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *result_cols)


def checkpoint_and_clean_shuffle(
    df: DataFrame, tasks: float | None = None
) -> DataFrame:
    """Checkpoint a DataFrame and have Spark remove the shuffle files it no longer needs.

    The partition count is tuned for the largest table. For smaller ones, pass `tasks` to coalesce
    the result to that many partitions, or to the number of cores if that is higher.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads this setting when a DataFrame is created, so create a new one with select.
        checkpointed_df = materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed_df
        if tasks is None
        else checkpointed_df.coalesce(max(math.ceil(tasks), n_cores))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
