"""A partitioned Parquet table updated through dynamic partition overwrites."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tradepanel.sources import files

_STAGED, _SETTLED = "staged", "settled"


def build_partition_filter(df: DataFrame, partition_by: Sequence[str]) -> Column:
    """Build a partition-pruning predicate that matches the partitions present in `df`.

    Collects one row per partition to the driver. The per-column predicates are logically redundant,
    but unlike the composite predicate they also enable row group skipping in unpartitioned tables.
    """
    partition_key = F.concat_ws("/", *partition_by)
    partitions = (
        df.select(*partition_by).distinct().select("*", partition_key).collect()
    )
    predicates = [
        column.isin(list({partition[index] for partition in partitions}))
        for index, column in enumerate([*map(F.col, partition_by), partition_key])
    ]
    return reduce(and_, predicates)


@dataclass(frozen=True)
class StoredTable:
    """A single-writer Parquet table with non-null partition columns.

    Updates read and write only the affected partitions. External readers see plain Parquet,
    since they ignore paths that start with an underscore. There is no read isolation: affected
    partitions may be missing until an update completes.
    """

    spark: SparkSession
    folder: str
    partition_by: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._schema() is not None

    def create(self, schema: StructType) -> "StoredTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            files.write_text(self.spark, f"{self.folder}/_schema.json", schema.json())
        return self

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(f"There is no stored table in {self.folder}")
        df = self.spark.read.schema(schema).parquet(self.folder).select(*schema.names)
        # Partition paths do not distinguish empty strings from nulls.
        string_partition_cols = [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]
        return df.fillna("", string_partition_cols) if string_partition_cols else df

    def replace_partitions(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the partitions present in `df`, which must not be derived from this table.

        Rows are rebalanced into a few evenly sized files unless `regroup` is false.
        """
        self.create(df.schema)
        self._write(df.hint("rebalance", *self.partition_by) if regroup else df)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in `df` with `merge_fn(existing_df, df)`.

        Spark overwrites a partition by deleting it and then moving the new one in, so a failure in
        between would lose the existing rows. The merged result is therefore fully staged first,
        and the next merge completes any interrupted commit. `merge_fn` must be idempotent so that
        an interrupted call can be safely retried.
        """
        self._publish_staged()
        existing_df = (
            self.read().filter(build_partition_filter(df, self.partition_by))
            if self.exists()
            else None
        )
        if existing_df is None or existing_df.isEmpty():
            self.replace_partitions(merge_fn(df.limit(0), df))
            return
        merged_df = merge_fn(existing_df, df).hint("rebalance", *self.partition_by)
        merged_df.write.mode("overwrite").parquet(f"{self.folder}/_staging")
        files.write_text(self.spark, f"{self.folder}/_state", _STAGED)
        self._publish_staged()

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert `df` on `key_cols`. Keys in `df` must be unique and non-null."""
        self.merge(
            df,
            lambda existing_df, new_df: new_df.unionByName(
                existing_df.join(new_df, list(key_cols), "left_anti")
            ),
        )

    def _publish_staged(self) -> None:
        if files.read_text(self.spark, f"{self.folder}/_state") == _STAGED:
            self._write(
                self.spark.read.schema(self._schema()).parquet(
                    f"{self.folder}/_staging/*"
                )
            )
            files.write_text(self.spark, f"{self.folder}/_state", _SETTLED)

    def _write(self, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.folder)

    def _schema(self) -> StructType | None:
        schema_json = files.read_text(self.spark, f"{self.folder}/_schema.json")
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None
