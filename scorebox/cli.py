"""Command-line interface. Exits with 0 on success, 1 if data quality checks fail, and 2 on a job error."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from scorebox import schemas
from scorebox.analytics.adhoc import run_sql
from scorebox.analytics.scope import ALL
from scorebox.catalogue import get_named_queries
from scorebox.model.star import Rules
from scorebox.plans import extracts, merge, refresh, update
from scorebox.quality.gate import ChecksFailed
from scorebox.quality.suites import Expectations
from scorebox.session import build_session
from scorebox.sources.catalog import CatalogWarehouse
from scorebox.sources.jdbc import JdbcWarehouse
from scorebox.sources.landing import read_alias_file
from scorebox.sources.raw_csv import read_raw_csv
from scorebox.sources.warehouse import ParquetWarehouse, Warehouse
from scorebox.storage import temporary_tables
from scorebox.streaming import event_time, ingest, inputs, live, results
from scorebox.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Streaming jobs whose only source is the ball feed.
_FEED_JOBS = {
    "archive": ingest.archive_feed,
    "scoreboard": live.live_scoreboard,
    "top-run-scorers": live.live_top_run_scorers,
    "windows": event_time.scoring_windows,
    "sessions": event_time.play_sessions,
    "quality": event_time.feed_quality,
}

_OPTIONS = {
    "--raw": dict(
        required=True, help="landing folder that holds matches and deliveries"
    ),
    "--staging": dict(required=True, help="folder for the five staged CSV tables"),
    "--warehouse": dict(required=True, help="a folder, catalog:DATABASE or a JDBC URL"),
    "--jdbc-options": dict(
        type=Path, help="JSON file of Spark JDBC options, such as user and password"
    ),
    "--aliases": dict(help="CSV file of old_name,new_name"),
    "--strip-lookups": dict(
        action="store_true", help="resolve padded player and team names"
    ),
    "--missing-is-not-out": dict(
        action="store_true", help="read a missing wicket flag as no wicket"
    ),
    "--date-pattern": dict(
        help="Spark pattern of the match dates, if not year-month-day"
    ),
    "--no-constraints": dict(action="store_true", help="load even if keys are broken"),
    "--teams": dict(
        type=int, default=Expectations.teams, help="expected number of teams"
    ),
    "--seasons": dict(
        type=int, default=Expectations.seasons, help="expected number of seasons"
    ),
    "--run-range": dict(
        type=int,
        nargs=2,
        default=Expectations.run_range,
        help="fewest and most runs off the bat",
    ),
    "--season": dict(default=ALL, help="All or a year"),
    "--data": dict(
        required=True, help="folder of Parquet tables, or a warehouse folder"
    ),
    "--target": dict(help="where a query that stores a table or a model puts it"),
    "--output": dict(
        help="write the result to this new Parquet folder instead of printing it"
    ),
    "--rows": dict(type=int, default=100, help="how many rows to print"),
    "--bind": dict(
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="value for a :NAME marker",
    ),
    "--updates": dict(required=True, help="Parquet folder of match updates"),
    "--events": dict(required=True, help="Parquet folder of scoring events"),
    "--serving": dict(required=True, help="folder of the dashboard's serving table"),
    "--matches": dict(required=True, help="raw match CSV"),
    "--deliveries": dict(required=True, help="folder where raw ball CSV files land"),
    "--header": dict(
        default=",".join(schemas.RAW_DELIVERIES.names),
        help="the header line of those files",
    ),
    "--fact": dict(required=True, help="folder where Parquet files of fact rows land"),
    "--folder": dict(required=True, help="folder for the stream's tables and progress"),
    "--every": dict(
        help="keep running with this interval, such as '1 minute', instead of catching up once"
    ),
    "--tasks": dict(
        type=int, help="shuffle partitions of the stream, if not those of the session"
    ),
    "job": dict(choices=_FEED_JOBS),
    "name": dict(help="a name from the list command"),
    "statement": dict(help="Spark SQL over the five warehouse tables"),
}
_TRANSFORM_OPTIONS = (
    "--raw",
    "--staging",
    "--aliases",
    "--strip-lookups",
    "--missing-is-not-out",
    "--date-pattern",
)
_WAREHOUSE_OPTIONS = ("--warehouse", "--jdbc-options")
_EXPECTATION_OPTIONS = ("--teams", "--seasons", "--run-range")
_OUTPUT_OPTIONS = ("--output", "--rows")
_STREAM_OPTIONS = ("--folder", "--every", "--tasks")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        spark = spark or build_session()
        with temporary_tables(spark):
            args.handler(spark, args)
    except ChecksFailed as exc:
        log.error("%s", exc)
        return 1
    except (OSError, RuntimeError, ValueError, PySparkException, Py4JJavaError) as exc:
        log.error("%s", exc)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        "run": (_run, *_TRANSFORM_OPTIONS, *_WAREHOUSE_OPTIONS, *_EXPECTATION_OPTIONS),
        "transform": (_transform, *_TRANSFORM_OPTIONS),
        "load": (_load, "--staging", *_WAREHOUSE_OPTIONS, "--no-constraints"),
        "validate": (_validate, *_WAREHOUSE_OPTIONS, *_EXPECTATION_OPTIONS),
        "create-schema": (_create_schema, *_WAREHOUSE_OPTIONS),
        "merge": (_merge, "--warehouse", "--updates", "--events", "--aliases"),
        "update": (
            _update,
            "--warehouse",
            "--serving",
            "--updates",
            "--events",
            "--aliases",
            *_EXPECTATION_OPTIONS,
        ),
        "dashboard": (_dashboard, *_WAREHOUSE_OPTIONS, "--season", *_OUTPUT_OPTIONS),
        "sql": (_sql, "statement", *_WAREHOUSE_OPTIONS, "--bind", *_OUTPUT_OPTIONS),
        "query": (_query, "name", "--data", "--target", *_OUTPUT_OPTIONS),
        "list": (_list,),
        "stream-feed": (_stream_feed, "job", "--events", *_STREAM_OPTIONS),
        "stream-matches": (_stream_matches, "--updates", "--aliases", *_STREAM_OPTIONS),
        "stream-results": (_stream_results, "--updates", "--events", *_STREAM_OPTIONS),
        "stream-ingest": (
            _stream_ingest,
            "--deliveries",
            "--header",
            "--matches",
            "--aliases",
            *_STREAM_OPTIONS,
        ),
        "stream-kpis": (_stream_kpis, "--fact", *_WAREHOUSE_OPTIONS, *_STREAM_OPTIONS),
    }
    parser = argparse.ArgumentParser(prog="scorebox", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform, load and validate."""
    aliases = read_alias_file(spark, args.aliases)
    warehouse = _open_warehouse(spark, args)
    refresh.run_daily(
        spark,
        args.raw,
        args.staging,
        warehouse,
        aliases,
        _build_rules(args),
        _build_expectations(args),
    )


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform the raw files into five staging tables."""
    refresh.transform(
        spark,
        args.raw,
        args.staging,
        read_alias_file(spark, args.aliases),
        _build_rules(args),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the warehouse with the staging tables."""
    refresh.load(
        spark, args.staging, _open_warehouse(spark, args), check=not args.no_constraints
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the health checks on the warehouse."""
    refresh.validate(_open_warehouse(spark, args).read(), _build_expectations(args))


def _create_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create five empty, typed warehouse tables, replacing any existing ones."""
    _open_warehouse(spark, args).recreate()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the match and ball feeds into a Parquet warehouse."""
    merge.merge_feeds(
        ParquetWarehouse(spark, args.warehouse), *_read_feeds(spark, args)
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the match and ball feeds, validate, and refresh the dashboard's serving table."""
    update.run_update(
        ParquetWarehouse(spark, args.warehouse),
        args.serving,
        *_read_feeds(spark, args),
        _build_expectations(args),
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the dashboard page for one season or all seasons."""
    _write_or_show(
        extracts.dashboard_page(_open_warehouse(spark, args), args.season).orderBy(
            "panel", "place"
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse."""
    parameters = dict(binding.split("=", 1) for binding in args.bind)
    _write_or_show(
        run_sql(_open_warehouse(spark, args).read(), args.statement, **parameters), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    query = get_named_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"There is no query called {args.name!r}; see the list command."
        )
    if args.target and "target" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.name} stores nothing of its own; use --output for its result."
        )
    _write_or_show(
        query(spark, args.data, **({"target": args.target} if args.target else {})),
        args,
    )


def _list(_spark: SparkSession, _args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:32}{query.__doc__}")


def _stream_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the streaming jobs on the ball feed."""
    _run_streaming_job(
        _FEED_JOBS[args.job](
            inputs.parquet_stream(spark, args.events, schemas.BALL_FEED), args.folder
        ),
        args,
    )


def _stream_matches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert streaming match updates, keeping the latest record per match."""
    updates = inputs.parquet_stream(spark, args.updates, schemas.MATCH_UPDATES)
    _run_streaming_job(
        ingest.upsert_matches(
            updates, read_alias_file(spark, args.aliases), args.folder
        ),
        args,
    )


def _stream_results(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join ball events to announced match results and aggregate them per result."""
    updates = inputs.parquet_stream(spark, args.updates, schemas.MATCH_UPDATES)
    events = inputs.parquet_stream(spark, args.events, schemas.BALL_FEED)
    _run_streaming_job(
        results.join_balls_to_results(updates, events, args.folder), args
    )


def _stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and clean raw delivery files as they arrive."""
    raw_deliveries = inputs.raw_delivery_stream(
        spark, args.deliveries, args.header.split(",")
    )
    raw_matches = read_raw_csv(spark, args.matches, schemas.RAW_MATCHES)
    _run_streaming_job(
        ingest.ingest_deliveries(
            raw_deliveries,
            raw_matches,
            read_alias_file(spark, args.aliases),
            args.folder,
        ),
        args,
    )


def _stream_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update per-season KPIs as fact rows arrive."""
    fact_stream = inputs.parquet_stream(
        spark, args.fact, schemas.TABLES["fact_deliveries"]
    )
    _run_streaming_job(
        live.live_season_kpis(
            fact_stream, _open_warehouse(spark, args).read().match, args.folder
        ),
        args,
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        return JdbcWarehouse(spark, args.warehouse, options)
    if args.warehouse.startswith("catalog:"):
        return CatalogWarehouse(spark, args.warehouse.removeprefix("catalog:"))
    return ParquetWarehouse(spark, args.warehouse)


def _read_feeds(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    updates = spark.read.schema(schemas.MATCH_UPDATES).parquet(args.updates)
    return (
        updates,
        spark.read.schema(schemas.BALL_FEED).parquet(args.events),
        read_alias_file(spark, args.aliases),
    )


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(args.strip_lookups, not args.missing_is_not_out, args.date_pattern)


def _build_expectations(args: argparse.Namespace) -> Expectations:
    return Expectations(args.teams, args.seasons, tuple(args.run_range))


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _run_streaming_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.tasks:
        job = job.with_tasks(args.tasks)
    if args.every:
        job.run(processingTime=args.every)
    else:
        job.catch_up()
