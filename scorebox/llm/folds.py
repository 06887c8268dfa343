"""The holdout split: documents excluded from all training so that model accuracy can be evaluated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32


def is_held_out() -> Column:
    """Flag a third of the documents using a CRC32 of ``doc_id``, which other tools can reproduce. Never null."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
