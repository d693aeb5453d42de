"""Log-structured storage for micro-batches, with cost roughly proportional to batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepanel.columns import create_local_df
from tradepanel.sources import files

COMPACTION_FACTOR = 8


@dataclass(frozen=True)
class BatchLog:
    """A log of micro-batches stored as Parquet segments with tiered compaction.

    Each batch is written to its own segment folder. Every 8th batch is compacted with the previous
    7, every 64th with the previous 63, and so on. Write amplification and segment count grow
    logarithmically with the number of batches. A batch never overwrites a segment that the previous
    state depends on, so it can be safely replayed. Folders freed by compaction are reused later.

    Attributes:
        part_by: Hash partitioning columns, which `related` uses for partition pruning.
        combine: Merges rows from different batches during compaction and on read.
        max_parts: Optional number of hash buckets, to avoid small files with high-cardinality keys.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    part_by: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    max_parts: int | None = None

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch, or overwrite the latest batch on replay."""
        old_segments = self._runs(batch_id)
        new_segments = self._runs(batch_id + 1)
        (target_segment,) = new_segments - old_segments
        if segments_to_compact := old_segments - new_segments:
            df = self.combine(df.unionByName(self._scan(segments_to_compact)))
        partitioned_df = df.withColumn("part", self._part()).hint("rebalance", "part")
        writer = partitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("part").parquet(target_segment)
        files.write_text(self.spark, f"{self.folder}/_batches", str(batch_id + 1))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        n_batches = int(files.read_text(self.spark, f"{self.folder}/_batches") or 0)
        return self._combined(n_batches)

    def related(self, df: DataFrame, n_batches: int) -> DataFrame:
        """Read the first `n_batches` batches, pruned to the partitions that `df` hashes to."""
        partition_rows = (
            df.select(self._part()).distinct().collect() if n_batches else []
        )
        return self._combined(
            n_batches, {partition_id for (partition_id,) in partition_rows}
        )

    def _part(self) -> Column:
        key_hash = F.xxhash64(*self.part_by)
        return F.pmod(key_hash, F.lit(self.max_parts)) if self.max_parts else key_hash

    def _part_at(self, path: str) -> int:
        """Return the partition ID for a path, even if it was written without `max_parts`."""
        partition_id = int(path.rpartition("=")[2])
        return partition_id % self.max_parts if self.max_parts else partition_id

    def _runs(self, n_batches: int) -> set[str]:
        """Return the paths of the segments that cover the first `n_batches` batches."""
        segments, segment_size = set(), 1
        while n_batches:
            n_batches, n_segments = divmod(n_batches, COMPACTION_FACTOR)
            segments |= {
                f"{self.folder}/of_{segment_size}_no_{index}"
                for index in range(n_segments)
            }
            segment_size *= COMPACTION_FACTOR
        return segments

    def _combined(
        self, n_batches: int, partition_ids: set[int] | None = None
    ) -> DataFrame:
        segments = self._runs(n_batches)
        return (
            self.combine(self._scan(segments, partition_ids))
            if len(segments) > 1
            else self._scan(segments, partition_ids)
        )

    def _scan(
        self, segments: set[str], partition_ids: set[int] | None = None
    ) -> DataFrame:
        """Read the given segments, optionally restricted to `partition_ids`.

        Filters a directory listing because a glob with thousands of partitions overflows the stack.
        """
        patterns = [
            f"{files.literal_path(segment)}/part=*" for segment in sorted(segments)
        ]
        paths = [
            path
            for pattern in patterns
            for path in files.expand_glob(self.spark, pattern)
        ]
        paths = [
            path
            for path in paths
            if partition_ids is None or self._part_at(path) in partition_ids
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(files.literal_path, paths))
