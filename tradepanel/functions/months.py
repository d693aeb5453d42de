"""Arithmetic on month IDs, which every table stores as YYYYMM integers."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradepanel.columns import ColumnOrName, as_column

# Month column names in wide-format files: 2021-M01 in the source, y2021_m01 once stored.
_MONTH_LABEL_PATTERN = re.compile(r"y?(\d{4})(?:-M|_m)(0[1-9]|1[0-2])")


def extract_year(month_id: ColumnOrName) -> Column:
    """Extract the year from a month ID."""
    return (as_column(month_id) / 100).cast("int")


def month_index(month_id: ColumnOrName) -> Column:
    """Convert a month ID to a sequential index that is contiguous across year boundaries."""
    return extract_year(month_id) * 12 + as_column(month_id) % 100 - 1


def next_month_id(month_id: ColumnOrName) -> Column:
    """Return the ID of the next month."""
    month_id = as_column(month_id)
    return month_id + F.when(month_id % 100 == 12, 89).otherwise(1)


def previous_month_id(month_id: ColumnOrName) -> Column:
    """Return the ID of the previous month."""
    month_id = as_column(month_id)
    return month_id - F.when(month_id % 100 == 1, 89).otherwise(1)


def month_id_of_date(day: ColumnOrName) -> Column:
    """Convert a date to its month ID."""
    return F.year(day) * 100 + F.month(day)


def month_spine(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Build an array of month-end dates for the months from `start_date` through `end_date`."""
    month_starts = F.sequence(
        F.trunc(start_date, "month"),
        F.trunc(end_date, "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return F.transform(month_starts, F.last_day)


def calendar_features(month_id: ColumnOrName) -> dict[str, Column]:
    """Return the calendar month and 0/1 flags for January and December, keyed by column name."""
    month_num = as_column(month_id) % 100
    return {
        "month_num": month_num,
        "is_jan": (month_num == 1).cast("int"),
        "is_dec": (month_num == 12).cast("int"),
    }


def shift_month(month_id: int, months: int) -> int:
    """Shift `month_id` forward by `months`, or backward if negative."""
    year, month = divmod(month_id // 100 * 12 + month_id % 100 - 1 + months, 12)
    return year * 100 + month + 1


def month_range(start_month: int, end_month: int) -> list[int]:
    """List the month IDs from `start_month` to `end_month`, inclusive."""
    return [
        month_id
        for month_id in range(start_month, end_month + 1)
        if is_month_id(month_id)
    ]


def is_month_id(value: int) -> bool:
    """Check whether an integer is a valid YYYYMM month ID."""
    return date.min.year <= value // 100 <= date.max.year and 1 <= value % 100 <= 12


def parse_month_label(label: str) -> int | None:
    """Parse a wide-format column name into a month ID, or return None for non-month columns."""
    match = _MONTH_LABEL_PATTERN.fullmatch(label)
    return int(match[1] + match[2]) if match else None
