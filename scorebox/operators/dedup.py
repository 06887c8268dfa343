"""Deduplicate rows by key.

These functions use aggregations instead of windows. Each task partially aggregates its own duplicates, so a key
with millions of rows shuffles only one row per task. Null keys are treated as equal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct

from scorebox.operators.frames import columns_of


def keep_first(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the full row with the smallest ``order`` for each key, preserving null values."""
    return _keep_one_per_key(rows, keys, order, min_by)


def keep_last(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the full row with the largest ``order`` for each key, preserving null values."""
    return _keep_one_per_key(rows, keys, order, max_by)


def deduplicate(rows: DataFrame, order: str) -> DataFrame:
    """Deduplicate on all columns except ``order``, keeping the row with the smallest ``order``."""
    deduped = rows.groupBy(*columns_of(rows, order)).agg(F.min(order).alias(order))
    return deduped.select(*columns_of(rows))


def _keep_one_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, agg_func: Callable[..., Column]
) -> DataFrame:
    deduped = rows.groupBy(*keys).agg(
        agg_func(struct(*columns_of(rows, *keys)), order).alias("_row")
    )
    return deduped.select(*keys, "_row.*").select(*columns_of(rows))
