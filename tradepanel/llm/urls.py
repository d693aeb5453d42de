"""Extract the canonical host and path of a URL."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host between the first `://` and `/`, `?` or `#`, or empty."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path up to `?` or `#`, or an empty string if the URL is null or lacks `://`."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)
