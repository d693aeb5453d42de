"""Check that every query expressible in SQL exactly matches its DuckDB reference result."""

import pytest

from tests.support import assert_same_table, create_duckdb_views
from tradepanel.queries import (
    baselines,
    baselines_sql,
    modelling,
    modelling_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
)

QUERIES_AND_SQL = [
    (preparation.prepare_trade, preparation_sql.PREPARED_TRADE),
    (preparation.export_prepared_trade, preparation_sql.EXPORTED_TABLES),
    (preparation.merge_monthly_extracts, preparation_sql.MONTHLY_EXTRACT_ROWS),
    (preparation.repair_combined_extract, preparation_sql.COMBINED_EXTRACT_ROWS),
    (preparation.audit_extract_files, preparation_sql.FILE_AUDIT),
    (preparation.quarantine_extract_lines, preparation_sql.LOST_EXTRACT_LINES),
    (preparation.normalize_extracts, preparation_sql.NORMALIZED_EXTRACTS),
    (preparation.harmonize_feeds, preparation_sql.HARMONIZED_FEEDS),
    (preparation.upsert_extract_revisions, preparation_sql.CURRENT_EXTRACT_FIGURES),
    (preparation.refresh_late_months, preparation_sql.LATE_LINE_CHANGES),
    (reporting.product_diversity, reporting_sql.PRODUCT_DIVERSITY),
    (reporting.diversity_threshold_sweep, reporting_sql.THRESHOLD_SWEEP),
    (reporting.top_partners_monthly, reporting_sql.TOP_PARTNERS_MONTHLY),
    (reporting.top_partners_overall, reporting_sql.TOP_PARTNERS_OVERALL),
    (reporting.top_partners_by_product, reporting_sql.TOP_PARTNERS_BY_PRODUCT),
    (reporting.submission_scope, reporting_sql.SUBMISSION_SCOPE),
    (reporting.trade_balance, reporting_sql.TRADE_BALANCE),
    (reporting.monthly_totals, reporting_sql.MONTHLY_TOTALS),
    (reporting.partner_slice, reporting_sql.PARTNER_HISTORY),
    (reporting.product_trends, reporting_sql.PRODUCT_TRENDS),
    (reporting.approx_major_lanes, reporting_sql.MAJOR_LANES),
    (quality.stage_profile, quality_sql.STAGE_PROFILE),
    (quality.feed_inventory, quality_sql.FEED_INVENTORY),
    (quality.unknown_codes, quality_sql.UNKNOWN_CODES),
    (quality.reconcile_world_totals, quality_sql.WORLD_TOTAL_RECONCILIATION),
    (quality.indicator_inventory, quality_sql.INDICATOR_INVENTORY),
    (quality.dimension_conflicts, quality_sql.SOURCE_CONFLICTS),
    (quality.fx_sanity_check, quality_sql.RATE_ISSUES),
    (quality.duplicate_keys, quality_sql.DUPLICATE_KEYS),
    (quality.series_gaps, quality_sql.SERIES_GAPS),
    (quality.value_outliers, quality_sql.VALUE_OUTLIERS),
    (quality.missing_data_patterns, quality_sql.MISSING_PATTERNS),
    (quality.exogenous_correlations, quality_sql.CORRELATION_MATRIX),
    (baselines.future_scaffold, baselines_sql.SCAFFOLDED_PANEL),
    (baselines.split_train_test, baselines_sql.TRAIN_TEST_SPLIT),
    (baselines.last_observation, baselines_sql.LAST_OBSERVATIONS),
    (baselines.rolling_features, baselines_sql.ROLLING_FEATURES),
    (baselines.same_month_median, baselines_sql.SAME_MONTH_MEDIANS),
    (baselines.seasonal_factors, baselines_sql.SEASONAL_FACTORS),
    (baselines.drift_forecast, baselines_sql.DRIFT_FORECASTS),
    (baselines.seasonal_trend_forecast, baselines_sql.SEASONAL_TREND_FORECASTS),
    (baselines.baseline_candidates, baselines_sql.CANDIDATE_FORECASTS),
    (baselines.baseline_forecast, baselines_sql.BASELINE_FORECASTS),
    (baselines.rare_series, baselines_sql.SERIES_RARITY),
    (baselines.guarded_forecast, baselines_sql.GUARDED_FORECASTS),
    (baselines.recursive_forecast, baselines_sql.RECURSIVE_FORECASTS),
    (baselines.baseline_smape, baselines_sql.BASELINE_SMAPE),
    (baselines.rolling_backtest, baselines_sql.ROLLING_BACKTEST),
    (baselines.candidate_leaderboard, baselines_sql.CANDIDATE_LEADERBOARD),
    (baselines.error_by_segment, baselines_sql.ERROR_BY_SEGMENT),
    (modelling.detect_exogenous, modelling_sql.EXOGENOUS_CANDIDATES),
    (modelling.lagged_spearman, modelling_sql.LAGGED_SPEARMAN),
    (modelling.top_exogenous_pairs, modelling_sql.TOP_EXOGENOUS_PAIRS),
    (modelling.exogenous_lags, modelling_sql.EXOGENOUS_FEATURES),
    (modelling.target_encodings, modelling_sql.TARGET_ENCODINGS),
    (modelling.backtest_origins, modelling_sql.BACKTEST_ORIGINS),
    (modelling.feature_table, modelling_sql.FEATURE_TABLE),
    (streams.stream_prepare_trade, preparation_sql.PREPARED_TRADE),
    (streams.stream_enrich_lines, streams_sql.ENRICHED_LINES),
    (streams.stream_delivery_monitor, streams_sql.DAILY_DELIVERIES),
    (streams.stream_extract_files, streams_sql.YEARLY_TABLE_CONTENTS),
    (streams.stream_distinct_extracts, streams_sql.DISTINCT_EXTRACT_ROWS),
    (streams.stream_month_end_prices, streams_sql.MONTH_END_PRICES),
    (streams.stream_baseline_forecast, streams_sql.CURRENT_BASELINES),
    (streams.stream_submission_scores, streams_sql.SCORES_BY_REPORTER),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_AND_SQL,
    ids=[query.__name__ for query, _ in QUERIES_AND_SQL],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    expected = create_duckdb_views(data_dir).sql(sql).to_arrow_table()
    assert_same_table(query(spark, data_dir).toArrow(), expected)
