"""Aggregate detailed customs lines into a monthly HS4-level table with product names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.columns import (
    HS4_KEY,
    PARTNER_MONTH_KEY,
    all_not_null,
    prepend_key_hash,
    require_columns,
)
from tradepanel.functions.codes import hs4_prefix
from tradepanel.functions.numbers import total

# Partners are modelled only in months in which they trade more than this many HS4 products.
MIN_PRODUCTS = 200

# Required key columns. Lines with a null in any of them are dropped.
LINE_KEYS = ["month_id", "trade_flow_name", "country_id", "country_name", "product_id"]

PREPARED_COLUMNS = [*HS4_KEY, "trade_value", "nb_product", "product_name_hs4"]


def prepare_trade(
    lines: DataFrame, product_names: DataFrame | None, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Aggregate lines to HS4, apply the product count threshold and add product names."""
    return prepare_totals(aggregate_hs4(lines), product_names, min_products)


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Drop lines with null keys and select the HS4 key and trade value."""
    require_columns(lines, ["reporter", *LINE_KEYS, "trade_value"], "the customs lines")
    return (
        lines.filter(all_not_null(LINE_KEYS))
        .withColumn("product_id_hs4", hs4_prefix("product_id"))
        .select(*HS4_KEY, "trade_value")
    )


def aggregate_hs4(lines: DataFrame) -> DataFrame:
    """Sum trade value by month, flow, partner and HS4 product."""
    return sum_per_key(filter_complete_lines(lines))


def sum_per_key(rows: DataFrame) -> DataFrame:
    """Sum trade value by HS4 key. Accepts individual rows or partial sums."""
    return rows.groupBy(*HS4_KEY).agg(total("trade_value").alias("trade_value"))


def prepare_totals(
    totals: DataFrame, product_names: DataFrame | None, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Build the prepared table from HS4 totals, which must cover complete partner-months."""
    filtered = filter_by_product_count(with_product_count(totals), min_products)
    return with_product_names(filtered, product_names).select(*PREPARED_COLUMNS)


def with_product_count(totals: DataFrame) -> DataFrame:
    """Add `nb_product`, the distinct product count per partner-month across all flows.

    Each window partition has one row per flow and HS4 code, so its size is bounded by the number
    of codes, regardless of how many lines the partner has.
    """
    partner_month_window = Window.partitionBy(*PARTNER_MONTH_KEY)
    product_rank = F.dense_rank().over(partner_month_window.orderBy("product_id_hs4"))
    return totals.withColumn(
        "nb_product", F.max(product_rank).over(partner_month_window).cast("bigint")
    )


def filter_by_product_count(
    rows: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Keep rows whose `nb_product` is strictly greater than `min_products`."""
    return rows.filter(F.col("nb_product") > min_products)


def deduplicate_product_names(product_names: DataFrame) -> DataFrame:
    """Keep the last entry by `row_no` for each HS4 code, even if its name is null."""
    require_columns(
        product_names,
        ["row_no", "product_id_hs4", "product_name_hs4"],
        "the product names",
    )
    return product_names.groupBy("product_id_hs4").agg(
        F.max_by("product_name_hs4", "row_no").alias("product_name_hs4")
    )


def with_product_names(rows: DataFrame, product_names: DataFrame | None) -> DataFrame:
    """Add `product_name_hs4`, which is null for unknown codes or if no lookup is given.

    The lookup is read directly from a file, so Spark knows its size and broadcasts it if small.
    """
    if product_names is None:
        return rows.withColumn("product_name_hs4", F.lit(None).cast("string"))
    return rows.join(deduplicate_product_names(product_names), "product_id_hs4", "left")


def aggregate_partner_months(lines: DataFrame) -> DataFrame:
    """Compute product counts, the HS4 row count and trade values per partner-month.

    This single aggregation backs the reports on the prepared table, and Spark prunes the measures
    that a report does not use. The collected sets hold four-character codes, so their size is
    bounded by the number of codes, and they are partially aggregated before the shuffle.
    """
    product = F.col("product_id_hs4")
    flow = F.col("trade_flow_name")

    def count_distinct(value: Column) -> Column:
        return F.size(F.collect_set(value)).cast("bigint")

    return (
        filter_complete_lines(lines)
        .groupBy(*prepend_key_hash(PARTNER_MONTH_KEY))
        .agg(
            count_distinct(product).alias("nb_product"),
            count_distinct(F.when(flow == "Exports", product)).alias("nb_export"),
            count_distinct(F.when(flow == "Imports", product)).alias("nb_import"),
            count_distinct(F.struct(product, flow)).alias("n_rows"),
            total("trade_value").alias("total_value"),
            total(F.when(flow == "Exports", F.col("trade_value"))).alias(
                "export_value"
            ),
            total(F.when(flow == "Imports", F.col("trade_value"))).alias(
                "import_value"
            ),
        )
        .drop("key_hash")
    )
