"""Top-N partner rankings by trade value.

Every ranking first aggregates to one row per partner, and Spark keeps only each partition's top
rows before the window shuffle, so no ranking window processes raw trade rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.columns import SERIES_KEY, ColumnOrName, all_not_null
from tradepanel.functions.codes import hs4_prefix
from tradepanel.functions.numbers import total
from tradepanel.operators import customs
from tradepanel.operators.customs import MIN_PRODUCTS
from tradepanel.operators.joins import materialize_lookup

# Number of partners included in the modelling panel and in forecast scoring, respectively.
PANEL_PARTNERS = 30
SCORED_PARTNERS = 20

MONTH_FLOW_KEY = ["reporter", "month_id", "trade_flow_name"]
MONTHLY_PARTNER_KEY = [*MONTH_FLOW_KEY, "country_id", "country_name"]


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= count)


def top_partners_monthly(trade: DataFrame, count: int = PANEL_PARTNERS) -> DataFrame:
    """Return the top partners per month and flow, breaking ties by ascending name, then code."""
    totals = _sum_by_key(
        trade.filter(all_not_null(MONTHLY_PARTNER_KEY)), MONTHLY_PARTNER_KEY
    )
    return _top_n_by_value(
        totals, MONTH_FLOW_KEY, count, ties=["country_name", "country_id"]
    )


def top_partners_overall(
    lines: DataFrame, count: int = SCORED_PARTNERS, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Return each reporter's top partners over all customs lines that pass the preparation filters."""
    filtered = customs.filter_by_product_count(
        customs.aggregate_partner_months(lines), min_products
    )
    return _top_n_by_value(
        _sum_by_key(filtered, ["reporter", "country_id"], "total_value"),
        ["reporter"],
        count,
    )


def top_partners_by_product(
    panel: DataFrame, months: Sequence[int], count: int = SCORED_PARTNERS
) -> DataFrame:
    """Return the top partners per product and flow for each of the given months."""
    totals = _sum_by_key(
        panel.filter(F.col("month_id").isin(*months)), [*SERIES_KEY, "month_id"]
    )
    return _top_n_by_value(totals, [*MONTH_FLOW_KEY, "product_id_hs4"], count)


def compute_submission_scope(
    lines: DataFrame,
    first_month: int,
    last_month: int,
    min_products: int = MIN_PRODUCTS,
    count: int = SCORED_PARTNERS,
) -> DataFrame:
    """Return the partners a submission must cover: the top `count` per flow in the ranking period.

    A partner qualifies with at least `min_products` products in the period, across both flows.
    """
    partners = (
        _sum_by_product(lines, first_month, last_month)
        .groupBy("reporter", "country_id")
        .agg(
            F.count("*").alias("nb_product"),
            F.sum("Export").alias("Export"),
            F.sum("Import").alias("Import"),
        )
    )
    totals = (
        partners.filter(F.col("nb_product") >= min_products)
        .unpivot(
            ["reporter", "country_id", "nb_product"],
            None,
            "trade_flow_name",
            "total_value",
        )
        .filter(F.col("total_value").isNotNull())
        .select(
            "reporter", "trade_flow_name", "country_id", "nb_product", "total_value"
        )
    )
    return _top_n_by_value(totals, ["reporter", "trade_flow_name"], count)


def get_products_in_scope(
    lines: DataFrame, scope: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Break down the totals from `compute_submission_scope` into `trade_value` per product."""
    totals = _sum_by_product(lines, first_month, last_month).unpivot(
        ["reporter", "country_id", "product_id_hs4"],
        None,
        "trade_flow_name",
        "trade_value",
    )
    join_key = ["reporter", "trade_flow_name", "country_id"]
    scope_lookup = materialize_lookup(scope.select(*join_key))
    return totals.dropna(subset="trade_value").join(scope_lookup, join_key, "left_semi")


def _sum_by_product(lines: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Sum `Export` and `Import` values per partner and product; a flow with no lines is null."""
    flow = F.col("trade_flow_name")
    value = F.coalesce("trade_value", F.lit(0.0))
    return (
        lines.filter(
            F.col("month_id").between(first_month, last_month)
            & flow.isin("Exports", "Imports")
            & all_not_null(["country_id", "product_id"])
        )
        .withColumn("country_id", F.upper("country_id"))
        .withColumn("product_id_hs4", hs4_prefix("product_id"))
        .groupBy("reporter", "country_id", "product_id_hs4")
        .agg(
            F.sum(F.when(flow == "Exports", value)).alias("Export"),
            F.sum(F.when(flow == "Imports", value)).alias("Import"),
        )
    )


def _sum_by_key(
    df: DataFrame, key: Sequence[str], value_column: str = "trade_value"
) -> DataFrame:
    return df.groupBy(*key).agg(total(value_column).alias("total_value"))


def _top_n_by_value(
    totals: DataFrame,
    by: Sequence[str],
    count: int,
    ties: Sequence[str] = ("country_id",),
) -> DataFrame:
    return top_n_per_group(
        totals, by, [F.desc("total_value"), *ties], count, "partner_rank"
    )
