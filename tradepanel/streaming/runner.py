"""Shared helpers for starting streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming query and a callable that reads its current output."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for a job started without a trigger interval to terminate, and return its result."""
        self.query.awaitTermination()
        return self.result()


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its ID.

    The query triggers at every `interval`; without one, it processes all available data and stops.
    The last batch may be replayed after a restart.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` partition column so that a replayed batch overwrites its own output."""
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def apply_changes(
    aggregated_df: DataFrame,
    folder: str,
    interval: str | None,
    apply_updates: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Call `apply_updates` with the aggregate rows inserted or updated by each micro-batch.

    The batch is materialized first, so its stateful operators run only once even if it is read
    repeatedly. This also lets `apply_updates` run in the caller's session, where adaptive query
    execution is enabled.
    """
    spark = aggregated_df.sparkSession
    last_batch_path = f"{folder}/last_batch"

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.write.mode("overwrite").parquet(last_batch_path)
        apply_updates(spark.read.schema(batch_df.schema).parquet(last_batch_path))

    with _use_rocksdb_state_store(spark):
        return for_each_batch(aggregated_df, folder, interval, process_batch)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless the session already configures a provider.

    State never expires in these jobs, so it is kept off the JVM heap.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
