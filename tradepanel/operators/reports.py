"""Descriptive reports on trade."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.columns import PARTNER_MONTH_KEY
from tradepanel.functions.months import month_index, extract_year
from tradepanel.functions.numbers import total
from tradepanel.operators import customs
from tradepanel.operators.customs import MIN_PRODUCTS


def compute_product_diversity(
    lines: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Count products per partner-month, overall and by flow, and flag those above the threshold."""
    above_threshold = (F.col("nb_product") > min_products).alias("kept")
    return customs.aggregate_partner_months(lines).select(
        *PARTNER_MONTH_KEY, "nb_product", "nb_export", "nb_import", above_threshold
    )


def compute_trade_balance(
    lines: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Compute prepared exports, imports and the trade balance per reporter and year."""
    return (
        customs.filter_by_product_count(
            customs.aggregate_partner_months(lines), min_products
        )
        .groupBy("reporter", extract_year("month_id").alias("trade_year"))
        .agg(*[total(name).alias(name) for name in ("export_value", "import_value")])
        .withColumn("balance", F.col("export_value") - F.col("import_value"))
    )


def compute_monthly_totals(
    lines: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Sum prepared trade value per reporter and month, across all flows."""
    return (
        customs.filter_by_product_count(
            customs.aggregate_partner_months(lines), min_products
        )
        .groupBy("reporter", "month_id")
        .agg(total("total_value").alias("total_value"))
    )


def sweep_thresholds(lines: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Report how much of each reporter's trade would be retained at each product threshold."""
    min_products = F.explode(F.lit(list(thresholds))).alias("min_products")
    retained_stats = (
        customs.aggregate_partner_months(lines)
        .select("*", min_products)
        .filter(F.col("nb_product") > F.col("min_products"))
        .groupBy("reporter", "min_products")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("country_id").alias("n_partners"),
            F.count("*").alias("n_partner_months"),
            F.sum("total_value").alias("total_value"),
        )
    )
    reporter_thresholds = (
        lines.select("reporter").distinct().select("reporter", min_products)
    )
    return reporter_thresholds.join(
        retained_stats, ["reporter", "min_products"], "left"
    ).fillna(0)


def get_partner_history(
    lines: DataFrame,
    product_names: DataFrame,
    country_id: str,
    min_products: int = MIN_PRODUCTS,
) -> DataFrame:
    """Return one partner's prepared rows, numbered per reporter by month, product, flow and name.

    Rows are numbered within each month and offset by the row count of earlier months, so that no
    single task has to sort a reporter's whole history.
    """
    prepared = customs.prepare_trade(
        lines.filter(F.col("country_id") == country_id), product_names, min_products
    )
    month_key = ["reporter", "month_id"]
    running_window = Window.partitionBy("reporter").orderBy("month_id")
    offsets = (
        prepared.groupBy(*month_key)
        .count()
        .select(
            *month_key,
            (F.sum("count").over(running_window) - F.col("count")).alias("offset"),
        )
    )
    month_window = Window.partitionBy(*month_key).orderBy(
        "product_id_hs4", "trade_flow_name", "country_name"
    )
    return prepared.join(offsets, month_key).select(
        *month_key,
        "product_id_hs4",
        "trade_flow_name",
        "country_id",
        "country_name",
        "product_name_hs4",
        "trade_value",
        (F.col("offset") + F.row_number().over(month_window)).alias("row_position"),
    )


def compute_product_trends(facts: DataFrame) -> DataFrame:
    """Compute each product's monthly total, year-over-year growth and trailing 12-month total.

    Each window partition has one row per month, and the frames span calendar months, not rows.
    """
    product_key = ["reporter", "trade_flow_name", "product_id_hs4"]
    product_window = Window.partitionBy(*product_key).orderBy("month_no")
    value = F.col("total_value")
    year_ago_value = F.col("year_ago_value")
    return (
        facts.groupBy(*product_key, "month_id")
        .agg(total("trade_value").alias("total_value"))
        .withColumn("month_no", month_index("month_id"))
        .withColumns(
            {
                "year_ago_value": F.max(value).over(
                    product_window.rangeBetween(-12, -12)
                ),
                "trailing_value": F.sum(value).over(
                    product_window.rangeBetween(-11, 0)
                ),
            }
        )
        .select(
            *product_key,
            "month_id",
            value,
            year_ago_value,
            F.when(year_ago_value > 0, value / year_ago_value - 1).alias("growth"),
            "trailing_value",
        )
    )
