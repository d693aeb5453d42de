"""Simple, unoptimized reference implementations for validating the distributed model code."""

import numpy as np
import pandas as pd

THRESHOLD, RIDGE = 1.35, 0.001


def huber_objective(residuals, scale, coefficients):
    z = np.abs(residuals) / scale
    loss = np.where(z < THRESHOLD, z**2, 2 * THRESHOLD * z - THRESHOLD**2)
    return np.sum(scale + scale * loss) + RIDGE * np.sum(coefficients**2)


def compute_min_huber_objective(features, labels):
    """Return the minimum Huber objective found by iteratively reweighted least squares (IRLS).

    Each iteration uses the optimal scale for its residuals.
    """
    feature_stds = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    design = np.column_stack(
        [np.ones(len(labels)), (features - features.mean(axis=0)) / feature_stds]
    )
    penalty = np.diag([0, *(np.sqrt(RIDGE) / feature_stds)])
    weights = np.ones(len(labels))
    min_objective = np.inf
    for iteration in range(600):
        solution = np.linalg.lstsq(
            np.vstack([design * np.sqrt(weights)[:, None], penalty]),
            np.concatenate([labels * np.sqrt(weights), np.zeros(len(penalty))]),
            rcond=1e-13,
        )[0]
        residuals = labels - design @ solution
        scale = _compute_optimal_scale(residuals)
        min_objective = min(
            min_objective,
            huber_objective(residuals, scale, solution[1:] / feature_stds),
        )
        weights = 1 / np.maximum(
            max(scale, 0.01 * 0.97**iteration), np.abs(residuals) / THRESHOLD
        )
    return min_objective


def _compute_optimal_scale(residuals):
    cumulative_squares = np.cumsum(np.sort(residuals**2))
    weights = len(residuals) - THRESHOLD**2 * np.arange(len(residuals))[::-1]
    return max(
        np.sqrt(cumulative_squares[weights > 0] / weights[weights > 0]).min(), 1e-10
    )


def assert_near_optimal(params: pd.Series, train_df: pd.DataFrame):
    """Assert that the fitted objective is within 0.5%, or 0.001 per row, of the reference minimum."""
    coefficients = params.drop(["intercept", "scale"])
    features = train_df[coefficients.index].to_numpy(float)
    labels = train_df["label"].to_numpy()
    residuals = labels - params["intercept"] - features @ coefficients.to_numpy()
    min_objective = compute_min_huber_objective(features, labels)
    assert params["scale"] > 0
    optimality_gap = (
        huber_objective(residuals, params["scale"], coefficients) - min_objective
    )
    assert optimality_gap <= max(0.005 * min_objective, 0.001 * len(labels))


def compute_final_forecast(history, baseline, log_correction, blend_weight=0.6):
    """Compute a series' final forecast from its history, baseline and log-space correction."""
    if len(history) <= 6:
        return baseline
    with np.errstate(over="ignore"):
        corrected = (baseline + 2) * np.exp(log_correction) - 1
    positive_values = [value for value in history if value > 0]
    if len(positive_values) / len(history) < 0.3:
        corrected = max(corrected, 1e-8, 0.2 * np.median(positive_values[-5:] or [0]))
        if not np.isnan(history[-1]):
            corrected = min(corrected, 3 * history[-1])
    return max(0, blend_weight * corrected + (1 - blend_weight) * baseline)


def smape(forecasts, actuals):
    denominators = forecasts.abs() + actuals.abs()
    return (200 * (forecasts - actuals).abs() / (denominators + 1e-8))[
        denominators > 0
    ].mean()
