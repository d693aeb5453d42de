"""Output paths and writers for job results and reports."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.columns import create_local_df
from tradepanel.sources import files, sinks

log = logging.getLogger(__name__)

# A job's return type: its persisted reports, keyed by name.
Reports = dict[str, DataFrame]


class JobOutput:
    """An output directory with one subdirectory per result, and reports under `reports`.

    A job overwrites only its own subdirectories, so jobs can share an output directory. Result
    paths must not overlap an input, or a rerun could overwrite its input or read its own output.
    """

    def __init__(self, spark: SparkSession, output_dir: str, *input_paths: str | None):
        self.spark = spark
        self.reports: Reports = {}
        self._folder = output_dir
        self._inputs = input_paths

    def path(self, name: str) -> str:
        """Return the output path for a result, raising if it overlaps an input."""
        spark, path = self.spark, f"{self._folder}/{name}"
        for source in filter(None, self._inputs):
            if files.is_within(spark, path, source) or files.is_within(
                spark, source, path
            ):
                raise ValueError(
                    f"The output {path} must be kept apart from the input {source}"
                )
        return path

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report and add it to `reports`."""
        self.reports[name] = sinks.write_report(df, self.path(f"reports/{name}"))
        return self.reports[name]

    def warn(self, name: str, issues: DataFrame) -> None:
        """Write a report of non-fatal issues, and log a warning if it is not empty."""
        if count := self.report(name, issues).count():
            log.warning(
                "%s: %d, listed in %s", name, count, self.path(f"reports/{name}")
            )

    def warn_of_files(self, name: str, reasons: Mapping[str, str]) -> None:
        """Report skipped files through `warn`, given a mapping of path to reason."""
        self.warn(
            name,
            create_local_df(self.spark, reasons.items(), "path STRING, reason STRING"),
        )

    def write_parquet(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def write_trade(
        self, name: str, trade_df: DataFrame, table_name: Column
    ) -> DataFrame:
        """Write trade rows as CSV tables, read them back, report a summary and return the rows."""
        sinks.write_tables(trade_df, self.path(name), table_name)
        written_df = sinks.read_written_tables(
            self.spark, self.path(name), trade_df.schema
        )
        product_count = F.expr(
            "nb_product" if "nb_product" in trade_df.columns else "bigint(NULL)"
        )
        summary = written_df.groupBy("table").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("country_id").alias("n_partners"),
            F.min(product_count).alias("min_nb_product"),
            F.max(product_count).alias("max_nb_product"),
        )
        self.report(f"{name}_tables", summary)
        return written_df
