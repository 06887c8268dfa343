"""Helpers for building small test tables. All teams, players and matches in the tests are fictional."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebox.operators.frames import from_rows
from scorebox.schemas import TABLES, StarSchema

MATCHES_CSV = """\
id,season,city,date,team1,team2,toss_winner,winner,result,result_margin,venue
1,2020/21,NA,2020-09-19,Old Ants,Bees,Bees,Old Ants,Runs,12,North Park
1,2020/21,Zed,2020-09-20,Bees,Cats,Cats,Cats,runs,99,Ghost Park
2,2021,Alpha,2021-04-09,Ants,Cats,Ants,Cats,wickets,4,North Park
3,2021,Beta,junk,Bees,Cats,Dogs,NA,no result,NA,"East Oval, Beta"
"""

DELIVERIES_CSV = """\
match_id,inning,over,ball,batter,bowler,batting_team,bowling_team,\
batsman_runs,extra_runs,total_runs,is_wicket,dismissal_kind,note
1,1,0,1,Ann,Bo,Old Ants,Bees,6,0,6,0,NA,a
1,1,0,1,Ann,Bo,Old Ants,Bees,6,0,6,0,NA,a
1,1,0,1,Ann,Bo,Old Ants,Bees,6,0,6,0,NA,b
1,1,0,2,Ann,Bo,Old Ants,Bees,0,1,1,1,run out,a
2,1,0,1," Ann",de Cy,Ants,Cats,3,0,3,0,NA,a
2,2,0,1,de Cy,Ann,Cats,Ants,1,0,1,,NA,a
2,2,0,2,NA,Ann,Cats,Ants,2,0,2,0,NA,a
9,1,0,1,Zia,Bo,Eels,Bees,4,0,4,0,NA,a
"""

ALIASES_CSV = "old_name,new_name\nOld Ants,Ants\n"


def write_csv_files(folder: Path, **files: str) -> str:
    """Write each string to ``<name>.csv`` without newline translation and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / f"{name}.csv").write_bytes(content.encode())
    return str(folder)


def table(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from dicts. The first column defaults to the 1-based row number, the others to null."""
    numbered_records = (
        {schema.names[0]: row_number, **record}
        for row_number, record in enumerate(records, start=1)
    )
    return from_rows(
        spark,
        ([record.get(name) for name in schema.names] for record in numbered_records),
        schema,
    )


def make_star(
    spark: SparkSession, teams=(), venues=(), players=(), matches=(), balls=()
) -> StarSchema:
    """Build a star schema from lists of team, venue and player names, and lists of match and ball dicts."""
    names_by_column = {"team_name": teams, "venue_name": venues, "player_name": players}
    table_records = [
        *(
            [{column: name} for name in names]
            for column, names in names_by_column.items()
        ),
        matches,
        balls,
    ]
    return StarSchema(
        *(
            table(spark, schema, records)
            for schema, records in zip(TABLES.values(), table_records)
        )
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each data file under a folder to its modification time in nanoseconds."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*")
    }
