"""Compare each query that has a SQL equivalent with the result of that SQL in DuckDB."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.compare import (
    query_duckdb,
    assert_same_rows,
    data_dir,
    pair_queries_with_sql,
)


def collect_query_sql_pairs(package: str, *modules: str) -> list:
    sql_module = import_module(f"scorebox.{package}.sql")
    return [
        pair
        for name in modules
        for pair in pair_queries_with_sql(
            import_module(f"scorebox.{package}.{name}"), sql_module
        )
    ]


REPORTS = [
    pair
    for package in ("analytics", "model", "quality", "plans")
    for pair in collect_query_sql_pairs(package, "queries")
]
DRILL_DOWNS = collect_query_sql_pairs("drilldown", "transform", "dashboard", "checks")


@pytest.mark.parametrize(("query", "sql"), REPORTS + DRILL_DOWNS)
def test_query_matches_sql_on_edge_case_data(spark, query, sql):
    folder = data_dir("odd", or_else="sf0.001")
    assert_same_rows(query(spark, folder), query_duckdb(folder, sql))


@pytest.mark.parametrize(("query", "sql"), REPORTS)
def test_query_matches_sql_with_large_data_plans(spark, as_if_large, query, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(query(spark, folder), query_duckdb(folder, sql))
