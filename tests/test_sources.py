"""Tests for file, partitioned table, catalog and relational database sources. Malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import random
import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import Phase, given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from scorebox import storage
from scorebox.operators.frames import from_rows
from scorebox.schemas import TABLES
from scorebox.session import settings
from scorebox.sources.catalog import CatalogWarehouse
from scorebox.sources.parquet_table import (
    ParquetTable,
    partition_by_id_range,
    overwrite_and_read,
)
from scorebox.sources.raw_csv import read_raw_csv
from tests.rows import get_file_mtimes, rows, make_star, write_csv_files

EDGE_CASE_TEXTS = [
    " padded ",
    " ",
    "a,b",
    '"',
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "a\r\nb",
    "#hash",
    " NA",
    "雨 🏏",
    "x" * 9_000,
]


@pytest.fixture
def required(spark):
    return StructType.fromDDL("id bigint, name string")


@pytest.fixture
def awkward_star(spark):
    names = ["", "NA", "null", *EDGE_CASE_TEXTS]
    match = {
        "match_id": 2**62 + 1,
        "season": 2024,
        "date": date(2024, 2, 29),
        "city": "",
        "venue_id": 1,
    }
    balls = [
        {"match_id": match["match_id"], "is_wicket": flag, "wicket_type": "NA"}
        for flag in (True, False, None)
    ]
    return make_star(
        spark,
        names,
        names,
        names,
        [match, {"season": 2023}, {}],
        [*balls, {"match_id": 2}, {}],
    )


def collect_tables(star) -> dict:
    return {name: rows(df) for name, df in star.tables().items()}


def as_csv(records, line_end="\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def test_raw_csv_preserves_values_and_parses_null_markers(spark, tmp_path, required):
    edge_case_records = [("n/a", text, n) for n, text in enumerate(EDGE_CASE_TEXTS)]
    records = [("extra.col", "name", "id"), *edge_case_records, ("x", "", "NA")]
    raw_df = read_raw_csv(
        spark,
        write_csv_files(tmp_path, only="\N{BYTE ORDER MARK}" + as_csv(records)),
        required,
    )
    assert raw_df.columns == ["line_no", "extra.col", "name", "id"]
    assert rows(raw_df) == [
        *((n + 1, None, text, n) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (13, "x", None, None),
    ]


def test_files_are_read_in_name_order_using_their_own_headers(
    spark, tmp_path, required
):
    files = {
        "b": "name,id\nc,3\n",
        "a!": "id,name\n2,b\n",
        "a b": "id,name\r\n1,a\r\n",
        "c": "id,name\n",
    }
    raw_df = read_raw_csv(spark, write_csv_files(tmp_path, **files), required)
    assert rows(raw_df, "line_no", "id", "name") == [
        (1, 1, "a"),
        (2, 2, "b"),
        (3, 3, "c"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_on_record_boundaries(spark, tmp_path, required, line_end):
    rng = random.Random(6)
    names = [
        rng.choice(["plain", 'a "b"', "x\n\n7,fake\ny", '"\n"', "long\n" * 150])
        for _ in range(120)
    ]
    ids_by_file = {"a": range(70), "b": range(70, 120)}
    files = {
        name: as_csv([("id", "name"), *((n, names[n]) for n in ids)], line_end)
        for name, ids in ids_by_file.items()
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        raw_df = read_raw_csv(spark, write_csv_files(tmp_path, **files), required)
    assert rows(raw_df) == [(n + 1, n, name) for n, name in enumerate(names)]


FIELDS = [
    "",
    "plain",
    'a 5" gap',
    '"a,b"',
    '""',
    '"x""y"',
    '"over\n7,fake\n\n8,more"',
    '"a\r\nb"',
    '"\n"',
    '"q"r"',
    "雨",
]
LINES = st.tuples(
    st.lists(st.sampled_from(FIELDS), max_size=3).map(",".join),
    st.sampled_from(["\n", "\r\n"]),
)


@trials(deadline=None, max_examples=8, phases=[Phase.generate])
@given(
    lines=st.lists(LINES.map("".join), min_size=12, max_size=60),
    min_partitions=st.integers(1, 40),
    batch_size=st.integers(1, 9),
)
def test_records_match_python_csv_reader_at_any_split_size(
    spark, tmp_path_factory, lines, min_partitions, batch_size
):
    text = "".join(["\n\r\na,b,c\r\n", *lines, "unended"])
    records = filter(None, list(csv.reader(io.StringIO(text, newline="")))[3:])
    expected = [
        (n, *(field or None for field in [*record, "", ""][:3]))
        for n, record in enumerate(records, start=1)
    ]
    small_split_conf = {
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(
        spark,
        {
            **small_split_conf,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
        },
    ):
        raw_df = read_raw_csv(
            spark,
            write_csv_files(tmp_path_factory.mktemp("raw"), only=text),
            StructType(),
        )
    assert rows(raw_df) == expected


def test_quote_in_unquoted_field_preserves_parallelism(spark, tmp_path, required):
    text = 'id,name\n0,a 5" gap\n' + "".join(f"{n},plain\n" for n in range(1, 400))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        raw_df = read_raw_csv(spark, write_csv_files(tmp_path, only=text), required)
    assert raw_df.count() == 400 and len(raw_df.inputFiles()) >= 13


@pytest.mark.parametrize(
    ("files", "error", "message"),
    [
        ({"a": "id,name\none,a\n"}, Exception, "id is not of type bigint: one"),
        ({"a": "id,name\n1,a,surplus\n"}, Exception, "MALFORMED"),
        ({"a": 'id,name\n1,"open\n2,b\n'}, Exception, "never closed"),
    ],
)
def test_malformed_raw_files_are_rejected(
    spark, tmp_path, required, files, error, message
):
    with pytest.raises(error, match=message):
        read_raw_csv(spark, write_csv_files(tmp_path, **files), required)


def test_upsert_and_append_modify_only_affected_partitions(spark, tmp_path, required):
    table = ParquetTable(
        spark, str(tmp_path / "table"), required, partition_by_id_range("id")
    )
    assert rows(table.read()) == []
    table.replace(
        from_rows(
            spark,
            [(1, "a"), (2, "b"), (2, "b"), (10**6, "far"), (None, "none")],
            required,
        )
    )
    initial_mtimes = get_file_mtimes(table.path)

    assert table.upsert(from_rows(spark, [(2, "B"), (3, "C")], required), ["id"]) == [0]
    for _ in range(2):
        table.append(
            table.not_yet_stored(
                from_rows(spark, [(3, "C"), (4, None), (4, None)], required), "id"
            )
        )

    assert rows(table.read()) == [
        (None, "none"),
        (1, "a"),
        (2, "B"),
        (3, "C"),
        (4, None),
        (10**6, "far"),
    ]
    assert rows(table.read([None])) == [(None, "none")]
    unaffected_mtimes = {
        name: mtime
        for name, mtime in initial_mtimes.items()
        if not name.startswith("bucket=0/")
    }
    assert (
        len(unaffected_mtimes) == 2
        and unaffected_mtimes.items() <= get_file_mtimes(table.path).items()
    )


def test_upsert_write_cost_is_independent_of_table_size(
    spark, tmp_path, required, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path), required, partition_by_id_range("id"))
    original_write = ParquetTable._write
    row_counts = []
    monkeypatch.setattr(
        ParquetTable,
        "_write",
        lambda *args, **kwargs: row_counts.append(original_write(*args, **kwargs)),
    )
    for num_buckets in (1, 10):
        table.replace(
            from_rows(
                spark,
                [
                    (bucket * 2**24 + n, "old")
                    for bucket in range(num_buckets)
                    for n in range(20)
                ],
                required,
            )
        )
        table.upsert(from_rows(spark, [(7, "new")], required), ["id"])
    assert row_counts == [20, 20, 200, 20]


def test_max_id_ignores_empty_files(spark, tmp_path, required):
    table = ParquetTable(spark, str(tmp_path / "table"), required)
    assert table.greatest("id") is None
    table.replace(from_rows(spark, [], required))
    assert table.greatest("id") is None
    table.append(from_rows(spark, [(-7, "a"), (-3, "b")], required))
    assert table.greatest("id") == -3


def test_upsert_recovers_interrupted_partition_overwrite(spark, tmp_path, required):
    table = ParquetTable(spark, str(tmp_path), required, partition_by_id_range("id"))
    # Simulate Spark being killed after deleting the old partition but before renaming the staged one.
    staged_table = replace(table, path=str(tmp_path / ".spark-staging-killed"))
    staged_table.replace(from_rows(spark, [(1, "kept"), (2, "new")], required))
    assert rows(table.read()) == []
    table.upsert(from_rows(spark, [(3, "next")], required), ["id"])
    assert rows(table.read()) == [(1, "kept"), (2, "new"), (3, "next")]


def test_overwrite_rejects_paths_with_unrelated_files(spark, tmp_path):
    write_csv_files(tmp_path, precious="keep me")
    for path in (tmp_path, tmp_path / "precious.csv"):
        with pytest.raises(ValueError, match="precious.csv is not part of one"):
            overwrite_and_read(spark.range(1), str(path))
    assert (tmp_path / "precious.csv").read_text() == "keep me"


def test_catalog_schema_can_be_recreated_after_load(spark, tmp_path, awkward_star):
    warehouse = CatalogWarehouse(spark, "league", str(tmp_path / "it's here"))
    warehouse.recreate()
    initial_schema = rows(warehouse.describe())
    for _ in range(2):
        warehouse.replace(awkward_star)
    assert collect_tables(warehouse.read()) == collect_tables(awkward_star)
    warehouse.recreate()
    assert rows(warehouse.describe()) == initial_schema
    assert (
        len(initial_schema) == 33
        and ("dim_match", "date", 3, "date", 0) in initial_schema
    )
    assert spark.sql("SELECT * FROM league.fact_deliveries").isEmpty()


def write_staged_files(staging_dir: Path, **records: dict) -> str:
    """Write a staging CSV for each of the five tables, with a header and that table's record, if given."""

    def build_table_csv(table: str) -> str:
        columns = [name for name in TABLES[table].names if name != "id"]
        return as_csv(
            [
                columns,
                *(
                    [[records[table].get(name) for name in columns]]
                    if table in records
                    else []
                ),
            ]
        )

    return write_csv_files(
        staging_dir, **{table: build_table_csv(table) for table in TABLES}
    )


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    retained_df = storage.materialize(spark.range(3), "kept")
    with storage.temporary_tables(spark):
        temp_file = storage.materialize(spark.range(3), "passing").inputFiles()[0]
        assert Path(storage.get_checkpoint_dir(spark)).name in temp_file
    assert not storage.exists(spark, temp_file) and retained_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
