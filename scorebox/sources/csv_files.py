"""Helpers for writing size-limited CSV part files and restoring their row order on read."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    xxhash64,
)

from scorebox.operators.frames import from_rows
from scorebox.operators.profiling import write_and_count
from scorebox.storage import materialize, require_replaceable

# Quotes are escaped by doubling, fields may span lines, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum number of chunk offsets to broadcast: about 100 MB, which covers 250 TB of text.
MAX_BROADCAST_CHUNKS = 2_000_000

# Multiline CSV is not splittable (Spark reads each file in one task), so cap the rows per file.
ROWS_PER_FILE = 2_000_000


def write_csv(
    df: DataFrame, path: str, null_value: str = "", gzip: bool = False
) -> int:
    """Overwrite ``path`` with CSV files that have headers, and return the number of rows written.

    Reading the files in name order preserves the DataFrame's row order.
    """
    require_replaceable(df.sparkSession, path)
    options = {
        "header": True,
        "nullValue": null_value,
        "maxRecordsPerFile": ROWS_PER_FILE,
        **CSV_OPTIONS,
    }
    if gzip:
        options |= {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    return write_and_count(
        df, lambda writer: writer.options(**options).csv(path, "overwrite")
    )


def add_row_numbers_in_file_order(scan: DataFrame, output_column: str) -> DataFrame:
    """Materialize a scan of :func:`write_csv` output and add 1-based row numbers without shuffling the rows."""
    file_path = col("_metadata.file_path")
    position_columns = {
        "_file": file_path,
        "_chunk": xxhash64(file_path),
        "_row": monotonically_increasing_id(),
    }
    materialized = materialize(
        scan.withColumns(position_columns), "records", compact=True
    )
    file_stats = (
        materialized.groupBy("_file", "_chunk").agg(F.min("_row"), count("*")).collect()
    )
    offsets, next_row_number = [], 1
    for _, chunk_id, min_row_id, row_count in sorted(
        file_stats, key=lambda row: _part_file_sort_key(row["_file"])
    ):
        offsets.append((chunk_id, next_row_number - min_row_id))
        next_row_number += row_count
    row_number = (col("_row") + col("_shift")).alias(output_column)
    return join_chunk_metadata(materialized, offsets, "_shift bigint").select(
        row_number, *scan.columns
    )


def join_chunk_metadata(df: DataFrame, metadata: list[tuple], schema: str) -> DataFrame:
    """Join metadata to each row on ``_chunk``, which identifies the file split read by one task."""
    lookup = from_rows(df.sparkSession, metadata, f"_chunk bigint, {schema}")
    return df.join(
        broadcast(lookup) if len(metadata) <= MAX_BROADCAST_CHUNKS else lookup, "_chunk"
    )


def _part_file_sort_key(file_path: str) -> str:
    """Extend Spark's zero-padding of part file numbers so that part-100000 sorts after part-99999."""
    return re.sub(
        r"(?<=/part-)\d+|(?<=-c)\d+(?=\.csv)",
        lambda match: match[0].zfill(12),
        file_path,
    )
