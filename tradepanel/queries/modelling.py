"""Residual model queries, from feature selection to evaluation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.columns import SERIES_KEY
from tradepanel.operators import evaluation, exogenous, features, model, series
from tradepanel.operators.model import FORECAST_COLUMNS
from tradepanel.queries import campaign
from tradepanel.queries.baselines import (
    load_forecast_cases,
    read_panel,
    load_training_histories,
)
from tradepanel.queries.campaign import EVALUATION_WINDOW, FORECAST_WINDOW
from tradepanel.settings import ForecastWindow
from tradepanel.sources.model_store import load_model, save_model
from tradepanel.workspace import materialize, new_work_folder

BLEND_PERCENTAGES = (0, 20, 40, 60, 80, 100)


def detect_exogenous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the exogenous columns with numeric values as candidate features for each reporter."""
    return exogenous.detect_candidates(read_panel(spark, data_dir))


def lagged_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Spearman correlations of trade with exogenous columns lagged 1, 3 and 6 rows."""
    return exogenous.compute_lagged_spearman(
        *_load_cases_with_exogenous(spark, data_dir)
    ).drop("column_no")


def approx_lagged_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lagged Spearman correlations to within 0.02, to screen panels too large to sort."""
    cases, columns = _load_cases_with_exogenous(spark, data_dir)
    estimates = exogenous.compute_lagged_spearman(cases, columns, approximate=True)
    return estimates.drop("column_no").withColumnRenamed("rho", "approx_rho")


def top_exogenous_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight most strongly correlated (exogenous column, lag) pairs per reporter."""
    return exogenous.select_top_pairs(*_load_cases_with_exogenous(spark, data_dir))


def exogenous_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' forecast-month features from its reporter's top (column, lag) pairs."""
    cases, columns = _load_cases_with_exogenous(spark, data_dir)
    return exogenous.build_latest_features(
        cases, exogenous.select_top_pairs(cases, columns), columns
    )


def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reporter's mean training value by product, partner and flow, and overall."""
    return features.target_encodings(load_training_histories(spark, data_dir))


def backtest_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each series' last three rows and compute its log residuals.

    Only series with sufficient history are included.
    """
    origins = features.origins(load_forecast_cases(spark, data_dir)).filter("k > 0")
    return features.with_replayed_baseline(origins).select(
        *SERIES_KEY,
        "k",
        "month_id",
        F.col("n_history").cast("bigint"),
        F.col("y_target").alias("y_true"),
        "base",
        "label",
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the residual model's feature rows for training (k > 0) and inference (k = 0)."""
    return model.feature_table(read_panel(spark, data_dir), FORECAST_WINDOW)


def fit_residual_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression on baseline log residuals per reporter and return the coefficients.

    See `plans.forecasting.fit_model` for the job with file I/O and reports.
    """
    return model.train(read_panel(spark, data_dir), FORECAST_WINDOW).model.coefficients


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each reporter's features by their effect on its forecasts."""
    return model.feature_importance(
        model.train(read_panel(spark, data_dir), FORECAST_WINDOW)
    )


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series with the full model: baseline, correction, guardrails and blending.

    See `plans.forecasting.forecast` for the job with file I/O and reports.
    """
    forecasts = model.train(read_panel(spark, data_dir), FORECAST_WINDOW).forecasts()
    return forecasts.select(*SERIES_KEY, "month_id", *FORECAST_COLUMNS)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the previous month's window, save and reload it, then forecast with it.

    See `plans.forecasting.apply_model` for the job with file I/O and reports.
    """
    panel = read_panel(spark, data_dir)
    model_dir = new_work_folder(spark, "model")
    save_model(model.train(panel, EVALUATION_WINDOW).model, model_dir)
    forecasts = load_model(spark, model_dir).forecast(panel, FORECAST_WINDOW)
    return forecasts.select(*SERIES_KEY, "has_model", "base", "delta", "y_pred")


def evaluate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full model's test-month forecasts with actuals and the top-20 partner flag.

    See `plans.forecasting.evaluate` for the job with file I/O and reports.
    """
    return _build_holdout_forecasts(spark, data_dir, [EVALUATION_WINDOW]).select(
        *SERIES_KEY, "month_id", "y_true", *FORECAST_COLUMNS, "in_top20"
    )


def forecast_smape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-month sMAPE per reporter, over all series and over the top 20 partners."""
    forecasts = _build_holdout_forecasts(spark, data_dir, [EVALUATION_WINDOW])
    return evaluation.compute_smape_by_scope(
        forecasts, ["reporter"], {"smape": "y_pred"}
    ).drop("n_actuals")


def rolling_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and full-model sMAPE, refitting for each of the last 3 months."""
    forecasts = _build_holdout_forecasts(
        spark, data_dir, campaign.build_backtest_windows(3)
    )
    group_keys = ["reporter", "month_id"]
    metrics = {"smape_baseline": "base", "smape_model": "y_pred"}
    return evaluation.compute_smape_by_scope(forecasts, group_keys, metrics).select(
        *group_keys, "scope", F.col("n_actuals").alias("n_series"), *metrics
    )


def tune_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-month sMAPE per reporter for each blend weight of the corrected forecast."""
    forecasts = model.train_held_out(
        read_panel(spark, data_dir), [EVALUATION_WINDOW]
    ).forecasts()
    return evaluation.score_blend_weights(forecasts, BLEND_PERCENTAGES)


def _load_cases_with_exogenous(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    panel = read_panel(spark, data_dir)
    columns = series.exogenous_columns(panel)
    return (
        materialize(series.build_forecast_cases(panel, FORECAST_WINDOW, columns)),
        columns,
    )


def _build_holdout_forecasts(
    spark: SparkSession, data_dir: str, windows: Sequence[ForecastWindow]
) -> DataFrame:
    panel = read_panel(spark, data_dir)
    forecasts = model.train_held_out(panel, windows).forecasts()
    target_months = [window.target_month for window in windows]
    return evaluation.with_top_partner_flag(forecasts, panel, target_months)
