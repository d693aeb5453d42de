"""Forecast errors: the log residual (training target) and sMAPE (evaluation metric)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradepanel.columns import ColumnOrName, as_column

SMAPE_EPSILON = 1e-8


def log_residual(actual: ColumnOrName, base: ColumnOrName, offset: float) -> Column:
    """Compute the log-scale residual of `actual` relative to `base`, or null if undefined."""
    return F.log1p(as_column(actual) + offset) - F.log1p(as_column(base) + offset)


def apply_residual(base: ColumnOrName, residual: ColumnOrName, offset: float) -> Column:
    """Apply a log residual to `base`. The offset is retained, so a residual of 0 adds `offset`."""
    return (as_column(base) + (1 + offset)) * F.exp(residual) - 1


def percentage_error(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Compute the symmetric percentage error (0-200); null if either is null or both are 0."""
    forecast = as_column(forecast)
    actual = as_column(actual)
    denominator = F.abs(forecast) + F.abs(actual)
    error = F.abs(forecast - actual) / (denominator + SMAPE_EPSILON) * 200
    # A forecast that overflowed to infinity gets the maximum error instead of NaN.
    return F.when(denominator > 0, F.nanvl(error, F.lit(200.0)))


def smape(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Compute a group's micro-averaged sMAPE: the unweighted mean of its non-null row errors."""
    return F.avg(percentage_error(forecast, actual))
