"""Vectorized versions of the `forecasts` formulas, for jobs with many forecast cases per series.

Each history is a right-aligned row of a matrix. NaN represents null, and month number 0 marks
the padding before a history starts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradepanel.functions.forecasts import (
    DRIFT_WINDOW_SIZE,
    FACTOR_RANGE,
    SAME_MONTH_LOOKBACK,
    TREND_WINDOW_SIZES,
)


def candidates(months: pa.Array, amounts: pa.Array, month_id: pa.Array) -> pa.Array:
    """Return a struct per case with the seven forecasts and the target month's `season_factor`."""
    lengths = pc.list_value_length(months).to_numpy()
    target_month = month_id.to_numpy() % 100
    month_nums = _pad_sequences(months, lengths, 0) % 100
    values = _pad_sequences(amounts, lengths, np.nan)
    lags = np.arange(values.shape[1])[::-1]
    zero_filled = np.nan_to_num(values)
    is_target_month = month_nums == target_month[:, None]

    factors = _seasonal_factors(month_nums, values)
    season_factor = _take_per_row(factors, target_month - 1)
    deseasonalized = zero_filled / np.take_along_axis(factors, month_nums - 1, axis=1)
    window_sizes = np.select(
        [lengths >= size for size in TREND_WINDOW_SIZES], TREND_WINDOW_SIZES, lengths
    )
    trend = _log_slope(
        deseasonalized, (lags < window_sizes[:, None]) & (deseasonalized != 0)
    )
    projection = deseasonalized[:, -1] * np.exp(trend) * season_factor
    same_month_median = _masked_median(zero_filled, _mask_latest(is_target_month))
    median_forecast = np.median(
        [projection, same_month_median, zero_filled[:, -1]], axis=0
    )

    recent = np.maximum(values[:, -DRIFT_WINDOW_SIZE:], 0)
    drift = values[:, -1] * np.exp(_log_slope(recent, np.full(recent.shape, True)))
    fields = {
        "last_y": values[:, -1],
        "seas12": values[:, -12],
        "ma3": _moving_average(values, lengths, 3),
        "ma6": _moving_average(values, lengths, 6),
        "drift_last": np.where(lengths >= DRIFT_WINDOW_SIZE, drift, np.nan),
        "seasonal_st": np.maximum(
            np.where(np.isnan(same_month_median), projection, median_forecast), 0
        ),
        "same_month_med3": _masked_median(
            values, _mask_latest(is_target_month & ~np.isnan(values))
        ),
        "season_factor": season_factor,
    }
    columns = [pa.array(column, from_pandas=True) for column in fields.values()]
    return pa.StructArray.from_arrays(columns, list(fields))


def _pad_sequences(
    sequences: pa.Array, lengths: np.ndarray, fill_value: float
) -> np.ndarray:
    width = lengths.max(initial=max(TREND_WINDOW_SIZES))
    padded = np.full((len(lengths), width), fill_value)
    padded[np.arange(width) >= width - lengths[:, None]] = np.asarray(
        pc.list_flatten(sequences)
    )
    return padded


def _seasonal_factors(month_nums: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_positive = values > 0
    monthly_medians = [
        _masked_median(values, is_positive & (month_nums == month))
        for month in range(1, 13)
    ]
    return (
        np.nan_to_num(monthly_medians / _masked_median(values, is_positive), nan=1)
        .clip(*FACTOR_RANGE)
        .T
    )


def _moving_average(
    values: np.ndarray, lengths: np.ndarray, window_size: int
) -> np.ndarray:
    recent = values[:, -window_size:]
    count = np.where(lengths >= window_size, (~np.isnan(recent)).sum(axis=1), 0)
    return np.nansum(recent, axis=1) / np.where(count > 0, count, np.nan)


def _log_slope(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Fit the slope of ln(value + 2) where `mask` is true; 0 given a null or under two points."""
    log_values = np.log(np.where(values > -2, values + 2, np.nan))
    count = mask.sum(axis=1)
    weights = 2 * mask.cumsum(axis=1) - 1 - count[:, None]
    deltas = np.where(
        mask, log_values - _take_per_row(log_values, mask.argmax(axis=1))[:, None], 0
    )
    return np.nan_to_num(
        (weights * deltas).sum(axis=1) / np.maximum((count**3 - count) / 6, 1)
    )


def _mask_latest(mask: np.ndarray) -> np.ndarray:
    return mask & (mask[:, ::-1].cumsum(axis=1)[:, ::-1] <= SAME_MONTH_LOOKBACK)


def _masked_median(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(np.where(mask, values, np.nan))
    count = mask.sum(axis=1)
    return (
        _take_per_row(sorted_values, (count - 1) // 2)
        + _take_per_row(sorted_values, count // 2)
    ) * 0.5


def _take_per_row(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix[np.arange(len(matrix)), indices]
