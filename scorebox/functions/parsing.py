"""Parse dates and numbers from raw strings. The results do not depend on the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    left,
    length,
    lit,
    raise_error,
    regexp_replace,
    transform,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, IntegralType

_DATE_REGEX = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_NUMBER_REGEX = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date in year-month-day format or the given Spark pattern; return null if invalid."""
    if pattern:
        return try_to_date(text, pattern)
    return when(text.rlike(_DATE_REGEX), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a string such as ``12``, ``-3``, ``12.0`` or ``1e1`` as a double; return null if invalid."""
    return when(text.rlike(_NUMBER_REGEX), text.try_cast("double"))


def to_int_or_null(number: Column) -> Column:
    """Cast a number to an int; return null if it is fractional or overflows."""
    int_value = number.try_cast("int")
    return when(int_value == number, int_value)


def to_int_or_fail(number: Column, field_name: str) -> Column:
    """Cast a number to an int. A fraction or an overflow fails the job instead of being truncated."""
    return coalesce(
        to_int_or_null(number),
        _fail_unless_null(number, f"{field_name} is not a whole number: "),
    )


def parse_integer(text: Column, data_type: DataType, field_name: str) -> Column:
    """Parse a string such as ``4`` or ``4.0`` as the given integer type. Invalid non-null input fails the job."""

    def parse_fallback(value: Column) -> Column:
        int_value = regexp_replace(value, r"\.0* *\z", "").try_cast(data_type)
        return coalesce(
            int_value,
            _fail_unless_null(
                value, f"{field_name} is not of type {data_type.simpleString()}: "
            ),
        )

    # A lambda keeps the rare fallback out of the generated code, which would exceed the JIT limit for wide files.
    return coalesce(text.try_cast(data_type), transform(array(text), parse_fallback)[0])


def parse_as(text: Column, data_type: DataType, field_name: str) -> Column:
    """Parse a number, date or boolean, failing on invalid input. Long integers ending in ``.0`` keep full precision."""
    normalized = (
        _strip_zero_fraction(text) if isinstance(data_type, IntegralType) else text
    )
    return coalesce(
        normalized.try_cast(data_type),
        _fail_unless_null(
            text, f"{field_name} is not of type {data_type.simpleString()}: "
        ),
    )


def _strip_zero_fraction(text: Column) -> Column:
    """Remove a trailing ``.0``, ``.00`` and so on. Only the rare longer suffixes need a regex."""
    regex_fallback = transform(
        array(text), lambda value: regexp_replace(value, r"\.0+\z", "")
    )[0]
    fast_path = when(text.endswith(".0"), left(text, length(text) - 2))
    return fast_path.when(text.contains("."), regex_fallback).otherwise(text)


def _fail_unless_null(value: Column, message: str) -> Column:
    return when(
        value.isNotNull(), raise_error(concat(lit(message), value.cast("string")))
    )
