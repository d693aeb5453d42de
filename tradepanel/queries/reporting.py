"""Trade rankings, totals and size estimates."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators import feeds, rankings, reports, sizing
from tradepanel.queries import campaign
from tradepanel.sources.tables import read_table, read_tables

SWEPT_THRESHOLDS = (0, 50, 100, 150, 200, 250, 300, 400)


def product_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct HS4 products per partner and month, including partners below the threshold."""
    return reports.compute_product_diversity(
        read_table(spark, data_dir, "customs_lines")
    )


def diversity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partners, rows and trade value retained at each product count threshold."""
    return reports.sweep_thresholds(
        read_table(spark, data_dir, "customs_lines"), SWEPT_THRESHOLDS
    )


def top_partners_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 partners by trade value per reporter, month and flow."""
    return rankings.top_partners_monthly(read_table(spark, data_dir, "customs_lines"))


def top_partners_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporter's top 20 partners by trade value across all prepared years.

    See `plans.preparation.rank_partners` for the job with file inputs, outputs and reports.
    """
    return rankings.top_partners_overall(read_table(spark, data_dir, "customs_lines"))


def top_partners_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test month's top 20 partners per product and flow, used to evaluate forecasts."""
    panel = read_table(spark, data_dir, "trade_panel")
    return rankings.top_partners_by_product(panel, [campaign.TEST_MONTH]).drop(
        "month_id"
    )


def submission_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a submission's required partners: the top 20 per flow with at least 200 products."""
    lines = read_table(spark, data_dir, "customs_lines")
    return rankings.compute_submission_scope(lines, *campaign.RANKING_MONTHS)


def trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reporter's yearly exports, imports and trade balance from the prepared table."""
    return reports.compute_trade_balance(read_table(spark, data_dir, "customs_lines"))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the prepared trade value per reporter and month."""
    return reports.compute_monthly_totals(read_table(spark, data_dir, "customs_lines"))


def partner_slice(
    spark: SparkSession, data_dir: str, country_id: str = campaign.FOCUS_PARTNER
) -> DataFrame:
    """Return one partner's prepared trade records for all reporters, in sorted order."""
    lines, hs4_names = read_tables(spark, data_dir, "customs_lines", "hs4_names")
    return reports.get_partner_history(lines, hs4_names, country_id)


def product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trade per product across both feeds, with YoY growth and a trailing total."""
    facts = feeds.harmonize(
        *read_tables(spark, data_dir, "customs_lines", "extract_rows")
    )
    return reports.compute_product_trends(facts)


def approx_partner_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate product and series counts per partner and year, to size a panel in advance."""
    return sizing.estimate_partner_diversity(
        read_table(spark, data_dir, "customs_lines")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of line values per reporter, flow and product chapter."""
    return sizing.estimate_value_quantiles(read_table(spark, data_dir, "customs_lines"))


def approx_major_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner-product pairs that account for at least 0.2% of a reporter's trade value."""
    lanes = sizing.find_major_lanes(read_table(spark, data_dir, "customs_lines"))
    return lanes.withColumnRenamed("share", "approx_share")
