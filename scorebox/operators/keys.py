"""Deterministic surrogate keys that depend only on the set of names, so the same input always gets the same IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scorebox.functions.text import strip_to_null
from scorebox.operators.ordering import number_rows


def distinct_values(
    rows: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct non-null values across ``columns`` in a single scan."""
    return (
        rows.unpivot([], list(columns), "_source", output_col)
        .select(output_col)
        .dropna()
        .distinct()
    )


def stripped_names(raw_names: DataFrame) -> DataFrame:
    """Return the distinct trimmed, non-blank names in a single-column DataFrame."""
    (name_col,) = raw_names.columns
    return (
        raw_names.select(strip_to_null(col(name_col)).alias(name_col))
        .dropna()
        .distinct()
    )


def assign_keys(members: DataFrame, key_col: str, name_col: str) -> DataFrame:
    """Prepend a surrogate key to rows with distinct names, numbered from 1 in code-point order of the name."""
    return number_rows(members, key_col, [name_col]).select(key_col, *members.columns)


def keys_by_name(dimension: DataFrame) -> DataFrame:
    """Return a ``(name, key)`` lookup for a dimension whose first two columns are its key and a unique name."""
    key_col, name_col = dimension.columns[:2]
    return dimension.select(name_col, key_col)


def deduplicate_by_name(dimension: DataFrame) -> DataFrame:
    """Return ``(key, name)`` from an existing dimension, keeping the smallest key for each name."""
    key_col, name_col = dimension.columns[:2]
    return (
        dimension.groupBy(name_col)
        .agg(F.min(key_col).alias(key_col))
        .select(key_col, name_col)
    )
