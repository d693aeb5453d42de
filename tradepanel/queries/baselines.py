"""Queries for panel time series, baseline forecasts and holdout evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tradepanel.columns import SERIES_KEY
from tradepanel.operators import baseline, evaluation, panel, series
from tradepanel.queries import campaign
from tradepanel.queries.campaign import EVALUATION_WINDOW, FORECAST_WINDOW
from tradepanel.sources.tables import read_table


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel from `data_dir`, validate it and coerce it to the standard schema."""
    return series.coerce_panel(read_table(spark, data_dir, "trade_panel"))


def load_training_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each series' history for the training months before the forecast month."""
    return series.build_histories(
        read_panel(spark, data_dir),
        FORECAST_WINDOW.first_month,
        FORECAST_WINDOW.last_month,
    )


def load_forecast_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training histories as cases for the forecast month."""
    return series.build_forecast_cases(read_panel(spark, data_dir), FORECAST_WINDOW)


def future_scaffold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel with a placeholder row for each series missing the forecast month."""
    panel_df = read_table(spark, data_dir, "trade_panel").select(*panel.PANEL_COLUMNS)
    return panel.future_scaffold(panel_df, campaign.FORECAST_MONTH)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and month, labeled train or test, for series in both splits."""
    return series.split_train_test(read_panel(spark, data_dir), EVALUATION_WINDOW)


def last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' length, last month and last non-null value, to assess staleness."""
    histories = series.with_history_length(load_training_histories(spark, data_dir))
    return series.with_last_observation(histories).drop("months", "amounts")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar flags, lags and moving averages per series and month, without lookahead."""
    panel_df = read_panel(spark, data_dir)
    return series.build_rolling_features(
        panel_df, FORECAST_WINDOW.first_month, FORECAST_WINDOW.last_month
    )


def same_month_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of the last three values for each series and calendar month."""
    return baseline.compute_same_month_medians(load_training_histories(spark, data_dir))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve multiplicative seasonal factors for each series."""
    return baseline.compute_seasonal_factors(load_training_histories(spark, data_dir))


def drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each series' last value one step ahead along its recent log trend."""
    return baseline.compute_drift_forecasts(load_training_histories(spark, data_dir))


def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each series' deseasonalized trend and apply the forecast month's seasonality."""
    candidates = baseline.with_candidate_forecasts(load_forecast_cases(spark, data_dir))
    return candidates.select(*SERIES_KEY, "seasonal_st")


def baseline_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven one-step-ahead candidate forecasts for each series."""
    candidates = baseline.with_candidate_forecasts(
        series.with_history_length(load_forecast_cases(spark, data_dir))
    )
    return candidates.select(*SERIES_KEY, "n_rows", *baseline.CANDIDATES)


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' forecast-month baseline as the median of its candidate forecasts."""
    baselines = baseline.with_baseline(
        series.with_history_length(load_forecast_cases(spark, data_dir))
    )
    return baselines.select(*SERIES_KEY, "month_id", "n_rows", "n_candidates", "base")


def rare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sparse (mostly zero) series and summarize each series' recent nonzero values."""
    sparsity_stats = baseline.with_sparsity_stats(
        series.with_history_length(load_training_histories(spark, data_dir))
    )
    return sparsity_stats.select(
        *SERIES_KEY, "n_rows", "n_positive", "is_rare", "recent_median", "recent_mean"
    )


def guarded_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply guardrails and blending to the baseline for a final forecast without a fitted model."""
    forecasts = baseline.forecast_with_guardrails(load_forecast_cases(spark, data_dir))
    return forecasts.select(*SERIES_KEY, "base", "corrected", "y_pred")


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    last_month: int = campaign.LAST_PUBLISHED_MONTH,
    horizon: int = 3,
) -> DataFrame:
    """Forecast recursively over the publication lag, appending each baseline to the history."""
    histories = series.build_histories(
        read_panel(spark, data_dir), campaign.FIRST_MONTH, last_month
    )
    return baseline.recursive_forecast(histories, last_month, horizon)


def baseline_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's test-month sMAPE for all series and for the top 20 partners."""
    panel_df = read_panel(spark, data_dir)
    baselines = baseline.with_baseline(
        series.build_holdout_cases(panel_df, [EVALUATION_WINDOW])
    )
    flagged_df = evaluation.with_top_partner_flag(
        baselines, panel_df, [EVALUATION_WINDOW.target_month]
    )
    return evaluation.compute_smape_by_scope(
        flagged_df, ["reporter"], {"smape": "base"}
    ).drop("n_actuals")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the one-step-ahead baseline against a naive last-value forecast over 12 months."""
    cases = series.build_holdout_cases(
        read_panel(spark, data_dir), campaign.build_backtest_windows(12)
    )
    return evaluation.compare_baseline_to_naive(baseline.with_baseline(cases))


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seven candidate forecasts by test-month sMAPE for each reporter."""
    cases = series.build_holdout_cases(read_panel(spark, data_dir), [EVALUATION_WINDOW])
    return evaluation.rank_candidates(baseline.with_candidate_forecasts(cases))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's test-month error and bias by flow, partner and product chapter."""
    cases = series.build_holdout_cases(read_panel(spark, data_dir), [EVALUATION_WINDOW])
    return evaluation.compute_error_by_segment(baseline.with_baseline(cases))
