"""Ranking and top-N operators for leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``place``.

    Each task applies the limit locally before the shuffle, so this is safe for groups of any size.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(limit)
    return with_rank(df, order_by, partition_by).filter(col("place") <= limit)


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the row number within each group as ``place``. Intended for small groups, such as a league's teams."""
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
