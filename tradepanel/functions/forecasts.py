"""SQL expressions for simple one-step forecasts from `months`, `amounts` and a target `month_id`.

Lags count rows, not calendar months, so a series with gaps has a longer lookback.
"""

from tradepanel.functions import arrays

FACTOR_RANGE = (0.2, 5.0)

# The seasonal trend uses the largest of these windows (in rows) that fits within the history.
TREND_WINDOW_SIZES = (24, 12, 6)
DRIFT_WINDOW_SIZE = 6

# Number of recent values used to estimate a calendar month's level and a series' non-zero level.
SAME_MONTH_LOOKBACK = 3
RECENT_POSITIVE_LOOKBACK = 5

TARGET_MONTH = "month_id % 100"
LAST_VALUE = arrays.element_from_end("amounts")


def calendar_month_values(month_num: str) -> str:
    """Select the historical values for a calendar month, including nulls."""
    return f"filter(amounts, (amount, at) -> months[at] % 100 = {month_num})"


def same_month_values(month_num: str) -> str:
    """Select the latest non-null values for a calendar month."""
    return arrays.tail(
        arrays.drop_nulls(calendar_month_values(month_num)), SAME_MONTH_LOOKBACK
    )


def recent_positive_values() -> str:
    """Select the latest positive values."""
    return arrays.tail(arrays.filter_positive("amounts"), RECENT_POSITIVE_LOOKBACK)


def moving_average(window_size: int) -> str:
    """Average the non-null values in the last `window_size` rows; null for a shorter history."""
    return f"IF(size(amounts) >= {window_size}, {arrays.mean(arrays.tail('amounts', window_size))}, NULL)"


def seasonal_factors() -> str:
    """Compute 12 clipped ratios of monthly to overall median positive value, defaulting to 1."""
    min_factor, max_factor = FACTOR_RANGE
    month_values = (
        "sort_array(filter(amounts, (amount, at) -> counts_for[at] = month_num))"
    )
    values_by_month = arrays.bind(
        "counts_for",
        "zip_with(amounts, months, (amount, month) -> IF(amount > 0, month % 100, 0))",
        f"transform(sequence(1, 12), month_num -> {month_values})",
    )
    ratio = f"coalesce({arrays.median_of_sorted('in_month')} / usual, 1D)"
    factors = f"transform({values_by_month}, in_month -> least(greatest({ratio}, {min_factor}D), {max_factor}D))"
    return arrays.bind(
        "usual", arrays.median(arrays.filter_positive("amounts")), factors
    )


def drift_slope() -> str:
    """Fit the log trend of the latest rows with negatives clipped to 0; 0 if any value is null."""
    recent = arrays.tail("amounts", DRIFT_WINDOW_SIZE)
    return arrays.slope(
        f"transform({recent}, amount -> ln(IF(amount < 0, 0D, amount) + 2))"
    )


def drift() -> str:
    """Extrapolate the last value by the log trend; null if it is null or history is too short."""
    return f"IF(size(amounts) >= {DRIFT_WINDOW_SIZE}, {LAST_VALUE} * exp({drift_slope()}), NULL)"


def seasonal_trend(factors: str) -> str:
    """Deseasonalize, extrapolate the log trend and reapply the target month's seasonal factor.

    Nulls are treated as 0, and zeros are excluded from the trend fit. If the history includes the
    target calendar month, the result is the median of the projection, the same-month median and
    the last value. `factors` must be a bound variable because it is read for every history row.
    """
    window_size = " ".join(
        f"WHEN size(amounts) >= {size} THEN {size}" for size in TREND_WINDOW_SIZES
    )
    window_size = f"CASE {window_size} ELSE size(amounts) END"
    deseasonalized = (
        f"zip_with({arrays.tail('amounts', window_size)}, {arrays.tail('months', window_size)},"
        f" (amount, month) -> coalesce(amount, 0D) / {factors}[month % 100 - 1])"
    )
    trend = arrays.slope(
        "transform(filter(adjusted, level -> level != 0), level -> ln(level + 2))"
    )
    projection = arrays.bind(
        "adjusted",
        deseasonalized,
        f"{arrays.element_from_end('adjusted')} * exp({trend}) * {factors}[{TARGET_MONTH} - 1]",
    )
    same_month = arrays.tail(calendar_month_values(TARGET_MONTH), SAME_MONTH_LOOKBACK)
    same_month_median = arrays.median(
        f"transform({same_month}, amount -> coalesce(amount, 0D))"
    )
    reference_values = arrays.bind(
        "month_level",
        same_month_median,
        f"IF(month_level IS NULL, array(), array(month_level, coalesce({LAST_VALUE}, 0D)))",
    )
    return f"greatest({arrays.median(f'concat(array({projection}), {reference_values})')}, 0D)"


def candidate_forecasts(factors: str) -> dict[str, str]:
    """Return the seven forecasts by name. All but `seasonal_st` are null on insufficient data."""
    return {
        "last_y": LAST_VALUE,
        "seas12": arrays.element_from_end("amounts", 12),
        "ma3": moving_average(3),
        "ma6": moving_average(6),
        "drift_last": drift(),
        "seasonal_st": seasonal_trend(factors),
        "same_month_med3": arrays.median(same_month_values(TARGET_MONTH)),
    }
