"""Incrementally update stored tables with revised and late-arriving rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.columns import FACT_KEY, HS4_KEY
from tradepanel.functions.codes import sanitize_path_segment
from tradepanel.functions.months import extract_year
from tradepanel.operators import customs, extracts
from tradepanel.operators.customs import MIN_PRODUCTS
from tradepanel.plans.output import Reports
from tradepanel.sources import inputs
from tradepanel.sources.stored_table import StoredTable, build_partition_filter
from tradepanel.workspace import materialize

# Absolute tolerance for comparing stored and recomputed sums.
VALUE_TOLERANCE = 0.001

_MEASURES = ["trade_value", "quantity"]


def merge_extract_delivery(spark: SparkSession, delivery: str, table: str) -> Reports:
    """Upsert a delivery of extract rows into a stored table."""
    store = get_extract_store(spark, table)
    upsert_delivery(store, inputs.EXTRACT_ROWS.read(spark, delivery))
    return {"stored_rows": store.read().groupBy(*store.partition_by).count()}


def refresh_prepared_trade(
    spark: SparkSession,
    lines: str,
    table: str,
    since: date,
    names: str | None = None,
    min_products: int = MIN_PRODUCTS,
) -> Reports:
    """Refresh a stored HS4 table with the customs lines that landed on or after `since`."""
    all_lines = inputs.CUSTOMS_LINES.read(spark, lines)
    hs4_names = inputs.HS4_NAMES.read_if_given(spark, names)
    store = get_trade_store(spark, table)
    return {"changes": refresh_months(store, all_lines, hs4_names, since, min_products)}


def landed_before(day: date) -> Column:
    """Return a predicate matching rows that landed before the start of `day`."""
    return F.col("landed_at") < F.lit(day.isoformat()).cast("timestamp_ntz")


def split_deliveries(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows by arrival time into one batch ending before each cutoff, plus the remainder."""
    bounds = [F.lit(False), *map(landed_before, sorted(cutoffs)), F.lit(True)]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in zip(bounds, bounds[1:])
    ]


def get_extract_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of current extract values, partitioned by reporter, year and flow."""
    return StoredTable(spark, path, ["reporter", "year", "flow"])


def upsert_delivery(store: StoredTable, delivery: DataFrame) -> None:
    """Insert a delivery's new records and update the revised ones.

    The latest version by `landed_at` is kept, so upserts are idempotent and order-independent.
    """

    def with_partition_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *FACT_KEY,
            *_MEASURES,
            "landed_at",
            extract_year("month_id").alias("year"),
            sanitize_path_segment(F.lower("trade_flow_name")).alias("flow"),
        )

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return with_partition_columns(
            extracts.latest_revisions(existing_df.unionByName(incoming_df), *_MEASURES)
        )

    store.merge(
        with_partition_columns(
            extracts.revisions(extracts.keep_valid_quantities(delivery))
        ),
        merge_latest,
    )


def read_current_values(store: StoredTable) -> DataFrame:
    """Read the current version of each record, with its arrival date."""
    return store.read().select(
        *FACT_KEY, *_MEASURES, F.to_date("landed_at").alias("landed_on")
    )


def get_trade_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the prepared trade table, partitioned by reporter and month."""
    return StoredTable(spark, path, ["reporter", "month_id"])


def refresh_months(
    store: StoredTable,
    lines: DataFrame,
    names: DataFrame | None,
    since: date,
    min_products: int = MIN_PRODUCTS,
) -> DataFrame:
    """Recompute partitions with lines that landed on or after `since`, and return the changes.

    One late line can push a partner over the threshold and change the product count on all its
    rows, so each affected reporter-month is rebuilt from all of its `lines`. The rebuild does not
    depend on stored data, so a refresh is idempotent and safe to retry after an interruption.
    """
    partition_filter = build_partition_filter(
        lines.filter(~landed_before(since)), store.partition_by
    )
    recomputed_df = materialize(
        customs.prepare_trade(lines.filter(partition_filter), names, min_products)
    )
    changes = materialize(
        _diff_snapshots(
            store.create(recomputed_df.schema).read().filter(partition_filter),
            recomputed_df,
        )
    )
    store.replace_partitions(recomputed_df)
    return changes


def _diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def prefix_measures(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *HS4_KEY,
            f"trade_value AS {prefix}_value",
            f"nb_product AS {prefix}_nb_product",
        )

    is_changed = (F.abs(F.col("new_value") - F.col("old_value")) > VALUE_TOLERANCE) | (
        F.col("new_nb_product") != F.col("old_nb_product")
    )
    change_type = F.when(F.col("old_nb_product").isNull(), "insert").when(
        is_changed, "update"
    )
    return (
        prefix_measures(new_df, "new")
        .join(prefix_measures(old_df, "old"), HS4_KEY, "left")
        .select(
            *HS4_KEY,
            change_type.alias("change_type"),
            "old_value",
            "new_value",
            "old_nb_product",
            "new_nb_product",
        )
        .filter(F.col("change_type").isNotNull())
    )
