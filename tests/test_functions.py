"""Tests for column functions on inputs where Spark's default behaviour would give the wrong result."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, unix_seconds

from scorebox.functions import clock, parsing, scoring, text
from scorebox.operators.frames import from_rows
from scorebox.schemas import LONG
from scorebox.session import settings


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = from_rows(spark, [(value,) for value in values], f"x {data_type}")
    return dict(df.select(col("x"), expression).collect())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_is_missing_marker_requires_exact_match(spark):
    expected = dict.fromkeys(text.MISSING_MARKERS, True) | {
        " NA": False,
        "na": False,
        " ": False,
        None: None,
    }
    assert evaluate_expression(spark, text.is_missing_marker("x"), expected) == expected


def test_strip_to_null_matches_python_strip(spark):
    names = [f"{space}A {space}B{space}" for space in text.WHITESPACE] + [
        "\N{ZERO WIDTH SPACE}A",
        text.WHITESPACE,
    ]
    assert len(text.WHITESPACE) == 29
    assert evaluate_expression(spark, text.strip_to_null(col("x")), names) == {
        name: name.strip() or None for name in names
    }


def test_equals_ignore_case_ignores_case_but_not_whitespace(spark):
    expected = {
        "runs": True,
        "RuNs": True,
        None: None,
        **dict.fromkeys([" runs", "runs\n", "reruns", "runſ"], False),
    }
    assert (
        evaluate_expression(spark, text.equals_ignore_case(col("x"), "runs"), expected)
        == expected
    )


def test_parse_date_returns_null_for_invalid_dates(spark, any_ansi_mode):
    invalid_values = [
        "2019-02-30",
        "07/04/2019",
        "TBC",
        "2019",
        "2019-04-07 ",
        "2019-04-07T10:00",
        "0000-1-1",
        None,
    ]
    expected = {
        "2019-4-7": date(2019, 4, 7),
        "2020-02-29": date(2020, 2, 29),
    } | dict.fromkeys(invalid_values)
    assert (
        evaluate_expression(spark, parsing.parse_date(col("x")), expected) == expected
    )


def test_parse_date_accepts_custom_format(spark):
    expected = {"07/04/2019": date(2019, 4, 7), "TBC": None}
    assert (
        evaluate_expression(spark, parsing.parse_date(col("x"), "dd/MM/yyyy"), expected)
        == expected
    )


def test_to_int_or_null_accepts_only_in_range_integers(spark, any_ansi_mode):
    invalid_values = [
        "12.5",
        "3e10",
        "1e999",
        "8 (rain)",
        "?",
        "NaN",
        "Infinity",
        "12d",
        "0x1p3",
        None,
    ]
    expected = {"12": 12, " -3 ": -3, "12.0": 12, "1e1": 10} | dict.fromkeys(
        invalid_values
    )
    assert (
        evaluate_expression(
            spark, parsing.to_int_or_null(parsing.parse_number(col("x"))), expected
        )
        == expected
    )


def test_parse_integer_preserves_64_bit_precision_and_rejects_non_integers(
    spark, any_ansi_mode
):
    parsed = parsing.parse_integer(col("x"), LONG, "id")
    expected = {"4": 4, "4.0": 4, "9007199254740993.0": 9007199254740993, None: None}
    assert evaluate_expression(spark, parsed, expected) == expected
    with pytest.raises(SparkRuntimeException, match="id is not of type bigint: 4.5"):
        evaluate_expression(spark, parsed, ["4.5"])


def test_null_wicket_flag_defaults_to_true_unless_overridden(spark):
    flags = [0, 1, 2, None]
    assert evaluate_expression(
        spark, scoring.parse_wicket_flag(col("x")), flags, "int"
    ) == {0: False, 1: True, 2: True, None: True}
    assert evaluate_expression(
        spark, scoring.parse_wicket_flag(col("x"), when_missing=False), [None], "int"
    ) == {None: False}


def test_utc_timestamps_round_trip_in_dst_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 11, 3, 6, 30),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        epoch_seconds = evaluate_expression(
            spark,
            unix_seconds(clock.utc_ntz_to_timestamp(col("x"))),
            timestamps,
            "timestamp_ntz",
        )
        round_tripped = evaluate_expression(
            spark,
            clock.timestamp_to_utc_ntz(clock.utc_ntz_to_timestamp(col("x"))),
            timestamps,
            "timestamp_ntz",
        )
    assert epoch_seconds == {
        ts: int(ts.replace(tzinfo=UTC).timestamp()) for ts in timestamps
    }
    assert round_tripped == {ts: ts for ts in timestamps}
