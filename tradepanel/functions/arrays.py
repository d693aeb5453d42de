"""Spark SQL expression builders for per-row array statistics.

Each function takes and returns SQL strings, so long formulas stay readable and are passed to
Spark in a single call. Each expression evaluates its array argument only once.
"""

from collections.abc import Iterable

from tradepanel.columns import quoted


def bind(name: str, value: str, body: str) -> str:
    """Return an expression that evaluates `body` with `name` bound to `value`.

    Spark re-evaluates an expression inside a lambda for every element, whereas a bound value is
    computed once per row.
    """
    return f"transform(array_repeat({value}, 1), {name} -> {body})[0]"


def to_double_array(column_names: Iterable[str]) -> str:
    """Combine the named columns into an array of doubles."""
    return f"CAST(array({', '.join(map(quoted, column_names))}) AS ARRAY<DOUBLE>)"


def drop_nulls(items: str) -> str:
    """Remove null elements from the array."""
    return f"filter({items}, item -> item IS NOT NULL)"


def filter_positive(items: str) -> str:
    """Keep only the elements greater than zero."""
    return f"filter({items}, item -> item > 0)"


def tail(items: str, count: int | str) -> str:
    """Return the last `count` elements, or the whole array if it is shorter."""
    return f"reverse(slice(reverse({items}), 1, {count}))"


def element_from_end(items: str, offset: int | str = 1) -> str:
    """Return the element at the 1-based `offset` from the end, or null if out of bounds."""
    return f"try_element_at({items}, -({offset}))"


def array_sum(items: str) -> str:
    """Return the sum of the elements, or null if any element is null."""
    return f"aggregate({items}, 0D, (so_far, item) -> so_far + item)"


def mean(items: str) -> str:
    """Return the mean of the non-null elements, or null if there are none."""
    return bind(
        "present",
        drop_nulls(items),
        f"try_divide({array_sum('present')}, size(present))",
    )


def median_of_sorted(name: str) -> str:
    """Return the median of the named array, or null if empty. It must be sorted and null-free."""
    lower_index = f"shiftright(size({name}) - 1, 1)"
    upper_index = f"shiftright(size({name}), 1)"
    return f"((get({name}, {lower_index}) + get({name}, {upper_index})) * 0.5D)"


def median(items: str) -> str:
    """Return the exact median of a null-free array, or null if it is empty."""
    return bind("ordered", f"sort_array({items})", median_of_sorted("ordered"))


def slope(items: str) -> str:
    """Return the least-squares slope of the values against their indices.

    The result is 0 if the array contains a null or has fewer than two elements.
    """
    weighted = "transform(points, (point, at) -> (2 * at + 1 - size(points)) * (point - points[0]))"
    denominator = "(pow(size(points), 3) - size(points)) / 6"
    return bind(
        "points",
        items,
        f"coalesce(try_divide({array_sum(weighted)}, {denominator}), 0D)",
    )
