"""Date ranges and columns for the current forecasting campaign, which targets October 2025."""

from datetime import date

from tradepanel.functions.months import shift_month
from tradepanel.settings import ForecastWindow
from tradepanel.sources.commodities import BENCHMARK_SERIES

FIRST_MONTH = 202101
FORECAST_MONTH = 202510

# The last month with data. It is held out to evaluate forecasts.
TEST_MONTH = 202509

FORECAST_WINDOW = ForecastWindow.before(FORECAST_MONTH, FIRST_MONTH)
EVALUATION_WINDOW = ForecastWindow.before(TEST_MONTH, FIRST_MONTH)

# Submission deadline and team name.
DEADLINE, TEAM = date(2025, 10, 31), "demo"

# The latest published month as of the submission deadline.
LAST_PUBLISHED_MONTH = 202507

# Month range for the ranking that determines which partners a submission must cover.
RANKING_MONTHS = (202401, 202412)

# The partner whose history is reported in full.
FOCUS_PARTNER = "xav"

# Cutoff dates for extract deliveries, and the initial load date of the customs table.
DELIVERY_CUTOFFS = (date(2022, 10, 1), date(2025, 12, 1))
INITIAL_LOAD_DATE = date(2025, 3, 1)

# Pivot columns of the enriched table, fixed to keep its schema stable across runs.
CURRENCIES = [f"O{consonant}{vowel}" for consonant in "BCDFGH" for vowel in "AEIOU"]
COMMODITIES = [column_key for _, _, column_key, _ in BENCHMARK_SERIES]


def build_backtest_windows(n_months: int) -> list[ForecastWindow]:
    """Return a forecast window for each of the last `n_months` months with data."""
    months = [shift_month(TEST_MONTH, offset) for offset in range(1 - n_months, 1)]
    return [ForecastWindow.before(month, FIRST_MONTH) for month in months]
