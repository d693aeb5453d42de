"""The fitted forecast has no reference SQL, so these tests recompute each step from its inputs."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import create_duckdb_views
from tradepanel.columns import SERIES_KEY
from tradepanel.queries import (
    baselines_sql,
    modelling,
    modelling_sql,
    reporting_sql,
)
from tradepanel.queries.campaign import EVALUATION_WINDOW, FORECAST_WINDOW


def index_by_series(df):
    df = df if isinstance(df, pd.DataFrame) else df.toPandas()
    return df.set_index(SERIES_KEY).sort_index()


def get_histories_until(conn, last_month):
    history = conn.sql(
        f"FROM ({baselines_sql.HISTORY}) WHERE month_id <= {last_month}"
    ).df()
    return history.sort_values("month_id").groupby(SERIES_KEY)["trade_value"].agg(list)


def collect_coefficients(coefficients_df):
    return coefficients_df.toPandas().set_index(["reporter", "term"])["coefficient"]


def assert_deltas_follow_from_terms(forecasts, terms, feature_rows, tolerance=1e-7):
    expected = pd.Series(0.0, forecasts.index)
    for key, row in index_by_series(feature_rows.query("k == 0")).iterrows():
        if key[0] in terms and key in expected:
            slopes = terms[key[0]].drop(["intercept", "scale"])
            expected[key] = terms[key[0], "intercept"] + row[slopes.index] @ slopes
    assert expected.abs().max() > 0.05
    assert list(forecasts["delta"]) == pytest.approx(
        list(expected), rel=1e-5, abs=tolerance
    )


def assert_forecasts_follow_from_base_and_delta(forecasts, conn, last_month):
    histories = get_histories_until(conn, last_month)
    assert forecasts["delta"].abs().max() > 0.05
    for key, row in forecasts.iterrows():
        expected = brute_force.compute_final_forecast(
            histories[key], row.base, row.delta
        )
        assert row.y_pred == pytest.approx(expected)
        assert len(histories[key]) > 6 or row.delta == 0


@pytest.fixture(scope="module")
def feature_rows(data_dir):
    return create_duckdb_views(data_dir).sql(modelling_sql.FEATURE_TABLE).df()


@pytest.fixture(scope="module")
def terms(spark, data_dir):
    return collect_coefficients(modelling.fit_residual_model(spark, data_dir))


@pytest.fixture(scope="module")
def evaluated(spark, medium_dir):
    return index_by_series(modelling.evaluate_forecast(spark, medium_dir))


def test_forecast_applies_coefficients_to_latest_features(
    spark, terms, feature_rows, data_dir
):
    conn = create_duckdb_views(data_dir)
    forecasts = index_by_series(modelling.forecast_next_month(spark, data_dir))
    expected = index_by_series(conn.sql(baselines_sql.BASELINE_FORECASTS).df())
    pd.testing.assert_series_equal(forecasts["base"], expected["base"])
    assert_deltas_follow_from_terms(forecasts, terms, feature_rows)
    assert_forecasts_follow_from_base_and_delta(
        forecasts, conn, FORECAST_WINDOW.last_month
    )


def test_feature_importance_is_mean_absolute_effect(
    spark, terms, feature_rows, data_dir
):
    importance = modelling.feature_importance(spark, data_dir).toPandas()
    assert (
        set(importance["reporter"])
        == set(terms.index.get_level_values("reporter"))
        != set()
    )
    for reporter, ranked in importance.groupby("reporter"):
        ranked = ranked.sort_values("importance_rank").set_index("term")
        rows = feature_rows[feature_rows["reporter"] == reporter]
        deviations = (
            rows.query("k == 0")[ranked.index]
            - rows.query("k > 0")[ranked.index].mean()
        )
        effects = (deviations * terms[reporter][ranked.index]).abs().mean()
        assert len(ranked) == len(terms[reporter]) - 2
        assert list(ranked["mean_effect"]) == pytest.approx(list(effects))
        assert ranked["mean_effect"].is_monotonic_decreasing
        assert ranked["share"].sum() == pytest.approx(1)
        assert ranked.loc["exog_1", "feature_name"].startswith("exog_lag_")


def test_evaluation_covers_series_with_history_and_test_row(evaluated, medium_dir):
    conn = create_duckdb_views(medium_dir)
    holdout = index_by_series(conn.sql(baselines_sql.TRAIN_TEST_SPLIT).df()).query(
        "month_id == 202509"
    )
    top_partners = index_by_series(conn.sql(reporting_sql.TOP_PARTNERS_BY_PRODUCT).df())
    pd.testing.assert_series_equal(
        evaluated["y_true"], holdout["trade_value"], check_names=False
    )
    assert list(evaluated["in_top20"]) == list(evaluated.index.isin(top_partners.index))
    assert_forecasts_follow_from_base_and_delta(
        evaluated, conn, EVALUATION_WINDOW.last_month
    )


def test_smape_matches_evaluated_rows(spark, medium_dir, evaluated):
    scores = modelling.forecast_smape(spark, medium_dir).collect()
    assert len(scores) == 2 * len(evaluated.groupby("reporter")) > 0
    for score in scores:
        rows = evaluated.loc[score.reporter]
        rows = rows if score.scope == "all" else rows[rows["in_top20"]]
        assert score.n_series == len(rows)
        assert score.smape == pytest.approx(
            brute_force.smape(rows["y_pred"], rows["y_true"])
        )


def test_blend_tuning_scores_each_weight_and_flags_best(spark, medium_dir, evaluated):
    tuning_results = modelling.tune_blend_weight(spark, medium_dir).toPandas()
    histories = get_histories_until(
        create_duckdb_views(medium_dir), EVALUATION_WINDOW.last_month
    )
    assert len(tuning_results) == 6 * len(evaluated.groupby("reporter")) > 0
    for reporter, scores in tuning_results.groupby("reporter"):
        rows, scores = evaluated.loc[[reporter]], scores.set_index("weight_pct")
        for weight in range(0, 101, 20):
            blended = [
                brute_force.compute_final_forecast(
                    histories[key], row.base, row.delta, weight / 100
                )
                for key, row in rows.iterrows()
            ]
            expected = brute_force.smape(pd.Series(blended, rows.index), rows["y_true"])
            assert scores.loc[weight, "smape"] == pytest.approx(expected)
        assert list(scores.index[scores["is_best"]]) == [scores["smape"].idxmin()]
