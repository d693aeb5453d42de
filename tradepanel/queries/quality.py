"""Data quality reports for the feeds, the market and macro sources, and the panel."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.operators import feed_quality, macro, market, panel_quality, series
from tradepanel.operators.correlation_matrix import compute_correlation_matrix
from tradepanel.queries.baselines import load_training_histories
from tradepanel.sources.tables import read_table, read_tables


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and partners retained after preparation, per feed and reporter."""
    lines, extract_rows = read_tables(spark, data_dir, "customs_lines", "extract_rows")
    return feed_quality.profile_stages(lines, extract_rows)


def feed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct years, months and flow labels in both raw feeds, with row counts."""
    lines, extract_rows = read_tables(spark, data_dir, "customs_lines", "extract_rows")
    return feed_quality.build_feed_inventory(lines, extract_rows)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and partner codes missing from the reference tables, with their trade value."""
    return feed_quality.find_unknown_codes(
        *read_tables(spark, data_dir, "customs_lines", "hs4_names", "indicators_long")
    )


def reconcile_world_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published world total against its partner sum, with a 1% tolerance."""
    return feed_quality.reconcile_world_totals(
        read_table(spark, data_dir, "extract_rows")
    )


def indicator_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List available indicators, price types and adjustments, flagging those used in enrichment."""
    return macro.indicator_inventory(read_table(spark, data_dir, "indicators_long"))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-months where a macro source has conflicting values for the same column."""
    return macro.source_conflicts(
        *read_tables(spark, data_dir, "indicators_long", "reer_wide")
    )


def fx_sanity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly exchange rates that are missing, are non-positive or change sharply."""
    return market.rate_issues(
        market.monthly_rates(read_table(spark, data_dir, "fx_payloads"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (series, month) keys in the panel, with identical or conflicting values."""
    return panel_quality.duplicate_keys(read_table(spark, data_dir, "trade_panel"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every range of consecutive missing months within each series."""
    return panel_quality.series_gaps(read_table(spark, data_dir, "trade_panel"))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training values that are outliers relative to their series' median."""
    return panel_quality.value_outliers(load_training_histories(spark, data_dir))


def missing_data_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each null pattern across the panel's measures."""
    panel = read_table(spark, data_dir, "trade_panel")
    return panel_quality.missing_patterns(
        panel, ["trade_value", *series.exogenous_columns(panel)]
    )


def exogenous_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the panel's measures per reporter to detect redundancy."""
    panel = read_table(spark, data_dir, "trade_panel")
    measures = ["trade_value", *series.exogenous_columns(panel)]
    return compute_correlation_matrix(panel, ["reporter"], measures)
