"""How records are kept once they are read. All records are made up for the test."""

from __future__ import annotations

import pyarrow.parquet as pq

from scorebox.sources.raw_csv import read_raw_csv, build_string_schema
from tests.rows import write_csv_files


def test_records_are_stored_in_compressed_files_with_bounded_row_counts(
    spark, tmp_path
):
    input_dir = write_csv_files(
        tmp_path, balls="n\n" + "".join(f"{n}\n" for n in range(1, 140_001))
    )
    raw_df = read_raw_csv(spark, input_dir, build_string_schema(["n"]))
    file_metadata = [pq.read_metadata(path) for path in raw_df.inputFiles()]
    assert sorted(metadata.num_rows for metadata in file_metadata) == [10_000, 130_000]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}
    assert raw_df.filter("line_no = n").count() == 140_000
