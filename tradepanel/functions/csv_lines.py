"""Decode and split individual CSV lines with unknown encoding and field count."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a field with its trailing comma, and the quoted prefix of a field. Possessive quantifiers
# allow fields of any length to match without recursion.
_FIELD_PATTERN = r'((?:"[^"]*")*+[^,]*),'
_QUOTED_FIELD_PATTERN = r'^"([^"]*(?:""[^"]*)*+)"'


def strip_byte_order_mark(raw_line: Column) -> Column:
    """Strip a leading UTF-8 byte-order mark (BOM) from the bytes of a file's first line."""
    bom_length = len(codecs.BOM_UTF8)
    has_bom = F.substring(raw_line, 1, bom_length) == F.lit(codecs.BOM_UTF8)
    return F.when(has_bom, F.substr(raw_line, F.lit(bom_length + 1))).otherwise(
        raw_line
    )


def is_utf8(raw_line: Column) -> Column:
    """Check whether the bytes are valid UTF-8."""
    return F.is_valid_utf8(raw_line.cast("string"))


def has_balanced_quotes(raw_line: Column) -> Column:
    """Check whether a UTF-8 or Latin-1 line contains an even number of double quotes."""
    unquoted = F.replace(raw_line.cast("string"), F.lit('"'))
    return (F.octet_length(raw_line) - F.octet_length(unquoted)) % 2 == 0


def is_blank(raw_line: Column) -> Column:
    """Check whether a line is empty or contains only carriage returns."""
    return F.octet_length(F.replace(raw_line.cast("string"), F.lit("\r"))) == 0


def decode_line(raw_line: Column, as_utf8: Column) -> Column:
    """Decode a line as UTF-8 if `as_utf8`, else Latin-1, and strip trailing carriage returns."""
    text = F.when(as_utf8, raw_line.cast("string")).otherwise(
        F.decode(raw_line, "ISO-8859-1")
    )
    has_trailing_cr = F.endswith(raw_line, F.lit(b"\r"))
    return F.when(has_trailing_cr, F.regexp_replace(text, r"\r+\z", "")).otherwise(text)


def count_fields(raw_line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quotes."""
    return F.regexp_count(
        F.concat(raw_line.cast("string"), F.lit(",")), F.lit(_FIELD_PATTERN)
    )


def split_fields(text: Column) -> Column:
    """Split a line into an array of unquoted, untrimmed fields. Empty fields become null."""
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.transform(raw_fields, _parse_field)


def _parse_field(written: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(written, _QUOTED_FIELD_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    quoted_value = F.when(written != '""', unquoted)
    return F.when(written.startswith('"'), quoted_value).when(written != "", written)
