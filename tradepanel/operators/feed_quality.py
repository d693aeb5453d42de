"""Data-quality reports on the raw feeds and the prepared data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.columns import quoted
from tradepanel.functions.codes import WORLD, hs4_prefix
from tradepanel.functions.months import extract_year
from tradepanel.functions.numbers import total
from tradepanel.operators import customs, extracts
from tradepanel.operators.customs import MIN_PRODUCTS
from tradepanel.operators.feeds import stack_feeds
from tradepanel.operators.macro import INDICATOR_COLUMNS


def build_feed_inventory(lines: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Count each feed's rows for every year, month and flow label, including nulls."""
    fields = ["year", "month", "flow"]
    customs_fields = lines.select(
        "reporter", extract_year("month_id"), "month_id", "trade_flow_name"
    )
    extract_fields = extract_rows.select(
        "reporter", "ref_year", "period_id", "flow_desc"
    )
    return (
        stack_feeds(
            customs_fields.toDF("reporter", *fields),
            extract_fields.toDF("reporter", *fields),
        )
        .groupBy("feed", "reporter", *fields)
        .count()
        .withColumns({name: F.col(name).cast("string") for name in fields})
        .unpivot(["feed", "reporter", "count"], fields, "field_name", "field_value")
        .groupBy("feed", "reporter", "field_name", "field_value")
        .agg(F.sum("count").alias("n_rows"))
    )


def count_partner_rows(lines: DataFrame, extract_rows: DataFrame) -> DataFrame:
    """Count products and prepared rows at the grain where each feed applies the product threshold."""
    extract_counts = (
        extracts.keyed_rows(extracts.keep_valid_quantities(extract_rows))
        .groupBy(*extracts.PARTNER_FLOW)
        .agg(
            F.count_distinct("product_id_hs4").alias("nb_product"),
            F.count("*").alias("n_rows"),
        )
    )
    columns = ["reporter", "month_id", "country_id", "nb_product", "n_rows"]
    return stack_feeds(
        customs.aggregate_partner_months(lines).select(columns),
        extract_counts.select(columns),
    )


def profile_stages(
    lines: DataFrame, extract_rows: DataFrame, min_products: int = MIN_PRODUCTS
) -> DataFrame:
    """Report input row counts and the effect of the product threshold per feed and reporter."""
    source_key = ["feed", "reporter"]
    input_counts = (
        stack_feeds(lines.select("reporter"), extract_rows.select("reporter"))
        .groupBy(*source_key)
        .agg(F.count("*").alias("rows_read"))
    )

    def when_above_threshold(name: str) -> Column:
        return F.when(F.col("nb_product") > min_products, F.col(name))

    prepared_stats = (
        count_partner_rows(lines, extract_rows)
        .groupBy(*source_key)
        .agg(
            F.sum("n_rows").alias("rows_before"),
            F.sum(when_above_threshold("n_rows")).alias("rows_after"),
            F.count_distinct(when_above_threshold("country_id")).alias("n_partners"),
            F.min(when_above_threshold("nb_product")).alias("min_nb_product"),
            F.max(when_above_threshold("nb_product")).alias("max_nb_product"),
        )
    )
    count_columns = ["rows_before", "rows_after", "n_partners"]
    return input_counts.join(prepared_stats, source_key, "left").fillna(
        0, count_columns
    )


def compute_enrichment_coverage(enriched: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows per group covered by each enrichment: indicators, REER, FX rates and prices.

    If `enriched` has an `n_rows` column, each row is weighted by that number of trade rows.
    """
    columns = enriched.columns
    column_groups = {
        "with_indicator": [name for name in columns if name in INDICATOR_COLUMNS],
        "with_reer": [name for name in columns if name == "reer"],
        "with_rate": [name for name in columns if name.startswith("fx_")],
        "with_price": [name for name in columns if name.startswith("px_")],
    }
    weight = F.col("n_rows") if "n_rows" in columns else F.lit(1)
    return enriched.groupBy(*by).agg(
        F.sum(weight).alias("n_rows"),
        *[
            F.sum(F.when(_any_not_null(names), weight).otherwise(0)).alias(label)
            for label, names in column_groups.items()
        ],
    )


def _any_not_null(columns: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "false"
    )


def find_unknown_codes(
    lines: DataFrame, product_names: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Find product and partner codes missing from the lookups, with line counts and trade value."""
    known_codes = product_names.selectExpr(
        "'product' AS code_kind", "product_id_hs4 AS code"
    ).union(indicators.selectExpr("'partner'", "iso3"))
    return (
        lines.select(
            "reporter",
            "trade_value",
            hs4_prefix("product_id").alias("product"),
            F.upper("country_id").alias("partner"),
        )
        .unpivot(["reporter", "trade_value"], None, "code_kind", "code")
        .groupBy("reporter", "code_kind", "code")
        .agg(F.count("*").alias("n_lines"), total("trade_value").alias("total_value"))
        # An anti join would be pushed below the aggregation, where the join keys are skewed.
        .join(
            known_codes.distinct().withColumn("is_known", F.lit(True)),
            ["code_kind", "code"],
            "left",
        )
        .filter(F.col("is_known").isNull())
        .select("reporter", "code_kind", "code", "n_lines", "total_value")
    )


def reconcile_world_totals(
    extract_rows: DataFrame, tolerance_pct: float = 1.0
) -> DataFrame:
    """Compare each published world total with the sum of its partners' latest values."""
    revisions = extracts.revisions(extract_rows).filter(
        F.col("trade_value").isNotNull()
    )
    is_world = F.col("country_id") == WORLD
    value = F.col("trade_value")
    difference = F.col("world_value") - F.col("partner_value")
    return (
        extracts.latest_revisions(revisions, "trade_value")
        .groupBy("reporter", "month_id", "trade_flow_name", "product_id_hs4")
        .agg(
            F.max(F.when(is_world, value)).alias("world_value"),
            total(F.when(~is_world, value)).alias("partner_value"),
            F.count_if(~is_world).alias("n_partners"),
        )
        .filter(F.col("world_value").isNotNull())
        .withColumns(
            {
                "difference": difference,
                "agrees": F.abs(difference) * 100
                <= F.abs("world_value") * tolerance_pct,
            }
        )
    )
