"""Lightweight profiling of the customs feed, for sizing jobs before running them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.columns import all_not_null, prepend_key_hash
from tradepanel.functions.codes import hs_chapter, hs4_prefix
from tradepanel.functions.months import extract_year

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14

# Sentinel `trade_year` for rows aggregated over all years.
ALL_YEARS = 0

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def estimate_partner_diversity(lines: DataFrame) -> DataFrame:
    """Estimate distinct product and series counts for each partner, per year and overall.

    A single scan builds yearly HyperLogLog sketches, which are then merged for the overall row.
    """
    product = hs4_prefix("product_id")
    series_hash = F.xxhash64("reporter", "trade_flow_name", product)
    yearly_sketches = (
        lines.filter(
            all_not_null(["month_id", "trade_flow_name", "country_id", "product_id"])
        )
        .select(
            F.upper("country_id").alias("country_id"),
            extract_year("month_id").alias("year"),
            F.xxhash64(product).alias("products"),
            series_hash.alias("series"),
        )
        .groupBy("country_id", "year")
        .agg(
            F.count("*").alias("n_lines"),
            *[
                F.hll_sketch_agg(name, SKETCH_BITS).alias(name)
                for name in ("products", "series")
            ],
        )
    )
    return (
        yearly_sketches.withColumn(
            "trade_year", F.explode(F.array("year", F.lit(ALL_YEARS)))
        )
        .groupBy("country_id", "trade_year")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("approx_series"),
        )
    )


def estimate_value_quantiles(lines: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate line value quantiles per reporter, flow and chapter, within `rank_error` in rank."""
    quantiles = F.percentile_approx(
        "trade_value", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        lines.filter(all_not_null(["trade_flow_name", "product_id", "trade_value"]))
        .withColumn("chapter", hs_chapter("product_id"))
        .groupBy(*prepend_key_hash(["reporter", "trade_flow_name", "chapter"]))
        .agg(
            F.count("*").alias("n_lines"),
            F.min("trade_value").alias("min_value"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("trade_value").alias("max_value"),
        )
        .drop("key_hash")
    )


def find_major_lanes(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the lanes (partner-product pairs) with at least `min_share` of a reporter's trade.

    Lane cardinality is bounded by the code lists, not by the line count, so partial aggregation
    reduces the data as a sketch would while keeping the shares exact. A large reporter's lanes
    stay distributed across tasks: only one subtotal per partner is shuffled for the total.
    """
    partner_key = ["reporter", "country_id"]
    lanes = (
        lines.filter(
            all_not_null(["country_id", "product_id"]) & (F.col("trade_value") > 0)
        )
        .groupBy(
            "reporter",
            F.upper("country_id").alias("country_id"),
            hs4_prefix("product_id").alias("product_id_hs4"),
        )
        .agg(F.sum("trade_value").alias("value"))
        .withColumn("subtotal", F.sum("value").over(Window.partitionBy(*partner_key)))
    )
    # A major lane must also have at least `min_share` of its partner's trade, so there are at
    # most 1 / min_share candidates per partner.
    candidate_lane = F.when(
        F.col("value") / F.col("subtotal") >= min_share,
        F.struct("product_id_hs4", "value"),
    )
    return (
        lanes.groupBy(*partner_key)
        .agg(
            F.max("subtotal").alias("subtotal"),
            F.collect_list(candidate_lane).alias("contenders"),
        )
        .withColumn("total", F.sum("subtotal").over(Window.partitionBy("reporter")))
        .select(*partner_key, "total", F.inline("contenders"))
        .select(
            *partner_key,
            "product_id_hs4",
            (F.col("value") / F.col("total")).alias("share"),
        )
        .filter(F.col("share") >= min_share)
    )
