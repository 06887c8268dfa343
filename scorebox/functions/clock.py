"""Conversions between the feeds' UTC ``TIMESTAMP_NTZ`` values and the ``TIMESTAMP`` type that watermarks require.

A plain cast would use the session time zone and shift values around daylight saving transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_add, timestamp_seconds, unix_micros

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_ntz_to_timestamp(utc_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to a ``TIMESTAMP``."""
    return timestamp_seconds((utc_ntz - expr(_EPOCH)).cast("decimal(18,6)"))


def timestamp_to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(_EPOCH))
