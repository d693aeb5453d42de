"""Lenient numeric parsing. Missing values are always null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from tradepanel.columns import ColumnOrName, as_column

# Decimal notation only: a plain cast would also accept 12d, 0x1p3 and Infinity.
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or null if invalid. Overflow yields infinity."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or null if invalid or not finite."""
    return finite_or_null(parse_decimal(text))


def whole_number(number: ColumnOrName, integer_type: str = "int") -> Column:
    """Cast a double to an integer, or null if it has a fractional part or overflows."""
    number = as_column(number)
    return F.when(number % 1 == 0, number.try_cast(integer_type))


def to_double(col_name: str, data_type: DataType) -> Column:
    """Coerce a column of any type to double. Non-numeric and non-finite values become null."""
    if isinstance(data_type, StringType):
        return parse_double(col_name)
    if isinstance(data_type, NumericType | BooleanType):
        return finite_or_null(as_column(col_name).cast("double"))
    return F.lit(None).cast("double")


def to_integer(col_name: str, data_type: DataType, integer_type: str) -> Column:
    """Coerce any column to integers, accepting forms like 202101.0. Invalid values become null."""
    from_double = whole_number(to_double(col_name, data_type), integer_type)
    if isinstance(data_type, StringType | IntegralType):
        return F.coalesce(as_column(col_name).try_cast(integer_type), from_double)
    return from_double


def total(value: ColumnOrName) -> Column:
    """Sum a group's values, returning 0 if all are null."""
    return F.coalesce(F.sum(value), F.lit(0.0))
