"""Tests for fast paths in reading and profiling raw records. All test data, valid or malformed, is synthetic."""

from __future__ import annotations

import pyarrow as pa

from scorebox.operators.frames import from_rows
from scorebox.operators.profiling import profile_columns
from tests.rows import rows


def test_integers_are_profiled_exactly_without_string_cast(spark, capsys):
    values = [-(2**63), -65, -64, -1, 0, 0, 63, 63, 64, 2**63 - 1, None, None]
    df = from_rows(
        spark, [(value, None) for value in values], "a bigint, b int"
    ).repartition(3)
    profile_df = profile_columns({"t": df})
    assert rows(profile_df) == [("t", "a", 12, 2, 8), ("t", "b", 12, 12, 0)]
    profile_df.explain()
    assert "as string" not in capsys.readouterr().out
