"""String helpers for missing-value markers and whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, lower, nullif, substring, when

# Strings treated as missing in raw files. These match the default NA values in pandas.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Python's 29 whitespace characters, the highest being U+3000. Spark's trim removes only U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quote_identifier(column_name: str) -> str:
    """Quote a column name for SQL. Raw headers may contain spaces, or dots that Spark would parse as nested fields."""
    return "`" + column_name.replace("`", "``") + "`"


def is_missing_marker(column_name: str) -> Column:
    """Check whether the column exactly equals a missing-value marker. Padded markers do not match."""
    return expr(f"{quote_identifier(column_name)} IN {MISSING_MARKERS}")


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII, as in nearly every name.
    last_byte = substring(text.cast("binary"), -1, 1)
    has_visible_ascii_ends = text.between("!", "~") & last_byte.between(
        lit(b"!"), lit(b"~")
    )
    return when(has_visible_ascii_ends, text).otherwise(btrim(text, lit(WHITESPACE)))


def is_padded(text: Column) -> Column:
    """Check whether the text has leading or trailing whitespace."""
    return strip(text) != text


def strip_to_null(text: Column) -> Column:
    """Strip leading and trailing whitespace; return null if the result is empty."""
    return nullif(strip(text), lit(""))


def equals_ignore_case(text: Column, expected: str) -> Column:
    """Check whether the text equals ``expected``, ignoring case. Whitespace is significant."""
    return lower(text) == expected.lower()
