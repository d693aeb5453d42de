"""Aggregate by high-cardinality keys, keeping partition size independent of table size.

Spark partially aggregates each input split before the shuffle. When that barely reduces the row
count, a task buffers or spills its whole split, which is many times larger in memory than in Parquet.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 100 MB per task for a panel with thirty columns.
ROWS_PER_TASK = 300_000

# Minimum row count for a hot key. Counts are estimated by sampling one in SAMPLE_STEP rows.
HOT_KEY_ROWS = 50_000
SAMPLE_STEP = 1000

Transform = Callable[[DataFrame], DataFrame]


def aggregate_by_key_range(
    df: DataFrame,
    key: Sequence[str],
    aggregate: Transform,
    pre_aggregate: Transform = lambda df: df,
) -> DataFrame:
    """Range-partition by `key` and apply `aggregate`, which must group by `key` or a finer grain.

    Rows are shuffled once, unaggregated, with a partition count based on the estimated row count.
    Hot keys would skew a partition, so their rows go through `pre_aggregate` and `aggregate`
    without repartitioning. Sampling only affects how rows are routed. `df` is read several times.
    """
    key_hash = F.xxhash64(*key)
    estimated_rows, hot_key_hashes = (
        df.select(key_hash.alias("key_hash"))
        .sample(1 / SAMPLE_STEP, seed=0)
        .groupBy("key_hash")
        .agg((F.count("*") * SAMPLE_STEP).alias("n"))
        .agg(
            F.sum("n"),
            F.collect_list(F.when(F.col("n") >= HOT_KEY_ROWS, F.col("key_hash"))),
        )
        .first()
    )
    min_partitions = math.ceil((estimated_rows or 0) / ROWS_PER_TASK)
    n_partitions = max(min_partitions, df.sparkSession.sparkContext.defaultParallelism)
    if not hot_key_hashes:
        return aggregate(df.repartitionByRange(n_partitions, *key))
    is_hot_key = key_hash.isin(hot_key_hashes)
    non_hot_result = aggregate(
        df.filter(~is_hot_key).repartitionByRange(n_partitions, *key)
    )
    return non_hot_result.unionByName(aggregate(pre_aggregate(df.filter(is_hot_key))))
