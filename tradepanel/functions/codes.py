"""Product codes, partner codes and flow labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradepanel.columns import ColumnOrName, as_column

# Partner codes that are not countries: the world total and unlisted areas.
WORLD = "W00"
AGGREGATE_PARTNERS = [WORLD, "S19"]

# Product code for rows that aggregate all products.
ALL_PRODUCTS = "TOTAL"


def hs4_prefix(code: ColumnOrName) -> Column:
    """Return the HS4 heading (first four characters) of a product code, without padding."""
    return F.substring(code, 1, 4)


def hs_chapter(code: ColumnOrName) -> Column:
    """Return the HS chapter (first two characters) of a product code."""
    return F.substring(code, 1, 2)


def hs4_pad(code: ColumnOrName) -> Column:
    """Left-pad an HS4 code with zeros, leaving longer codes such as TOTAL unchanged."""
    code = as_column(code)
    return F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)


def normalize_flow(label: ColumnOrName) -> Column:
    """Normalize Exports and Imports to the singular, leaving other labels unchanged."""
    label = as_column(label)
    return (
        F.when(label == "Exports", "Export")
        .when(label == "Imports", "Import")
        .otherwise(label)
    )


def is_single_partner(code: ColumnOrName) -> Column:
    """Return false for aggregate partner codes and true otherwise, including for null."""
    code = as_column(code)
    return code.isNull() | ~code.isin(AGGREGATE_PARTNERS)


def series_id() -> Column:
    """Build a human-readable series ID from the product, partner and flow."""
    return F.concat_ws("__", "product_id_hs4", "country_id", "trade_flow_name")


def sanitize_path_segment(label: ColumnOrName) -> Column:
    """Replace characters that may be unsafe in a directory name with underscores."""
    return F.regexp_replace(label, "[^A-Za-z0-9-]", "_")
