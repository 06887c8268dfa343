"""A warehouse stored as a directory of Parquet tables that are replaced together atomically."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorebox.operators.frames import from_rows
from scorebox.schemas import TABLES, StarSchema
from scorebox.sources.parquet_table import ParquetTable, partition_by_id_range
from scorebox.storage import join_path, create_marker, list_names


class WarehouseNotLoadedError(FileNotFoundError):
    """Raised when the warehouse has no completed refresh."""


class Warehouse(Protocol):
    """Storage backend for the five tables: a Parquet directory, a catalog database or a relational database."""

    def read(self, season: int | None = None) -> StarSchema:
        """Read the tables. If ``season`` is set, filter matches to it and prune the fact table where possible."""

    def seasons(self) -> DataFrame:
        """Return the distinct ``season`` values of the stored matches."""

    def replace(self, star: StarSchema) -> dict[str, int]:
        """Replace all five tables, parent tables first, and return the row count of each."""

    def recreate(self) -> None:
        """Recreate all five tables as empty, typed tables. Idempotent."""


def get_star_table(spark: SparkSession, folder: str, table: str) -> ParquetTable:
    """Return a star schema table. Matches and balls are partitioned so merges only rewrite affected partitions."""
    partition_spec = (
        partition_by_id_range("match_id") if "match_id" in TABLES[table].names else None
    )
    return ParquetTable(spark, join_path(folder, table), TABLES[table], partition_spec)


@dataclass(frozen=True)
class ParquetWarehouse:
    """A blue-green warehouse: two copies of the tables, ``blue`` and ``green``, of which one is live.

    A new name shifts all subsequent surrogate keys, so readers must never see new dimensions with an old fact
    table. A refresh therefore writes the inactive copy and then publishes it by creating a versioned marker
    file. An interrupted refresh leaves no marker, and the next one overwrites its partial output.
    """

    spark: SparkSession
    root: str

    def version(self) -> int:
        """Return the number of completed refreshes."""
        markers = list_names(self.spark, join_path(self.root, "published"))
        return max((int(name) for name in markers if name.isdigit()), default=0)

    def table(self, table: str) -> ParquetTable:
        """Return a live table for use as a merge target."""
        return get_star_table(self.spark, self._live(), table)

    def read(self, season: int | None = None) -> StarSchema:
        """Read the live tables. If ``season`` is set, read only its matches and their fact table partitions."""
        live_dir = self._live()
        team, venue, player, match, fact = (
            get_star_table(self.spark, live_dir, table) for table in TABLES
        )
        matches_df = (
            match.read()
            if season is None
            else match.read().filter(col("season") == season)
        )
        fact_df = fact.read(None if season is None else fact.partitions_of(matches_df))
        return StarSchema(team.read(), venue.read(), player.read(), matches_df, fact_df)

    def seasons(self) -> DataFrame:
        """Return the distinct ``season`` values in the live match table."""
        return self.table("dim_match").read().select("season").distinct()

    def replace(self, star: StarSchema) -> dict[str, int]:
        """Write all five tables, parent tables first, and then publish the new version."""
        version = self.version() + 1
        row_counts = {
            table: self.write_table(self._copy(version), table, df)
            for table, df in star.tables().items()
        }
        create_marker(self.spark, join_path(self.root, "published", f"{version:010d}"))
        return row_counts

    def recreate(self) -> None:
        """Publish a new version with five empty tables."""
        self.replace(
            StarSchema.of(lambda table: from_rows(self.spark, [], TABLES[table]))
        )

    def write_table(self, folder: str, table: str, rows: DataFrame) -> int:
        """Write one table to the inactive copy and return its row count."""
        target_table = get_star_table(self.spark, folder, table)
        return (
            target_table.reload(rows)
            if table == "fact_deliveries"
            else target_table.replace(rows)
        )

    def _live(self) -> str:
        if version := self.version():
            return self._copy(version)
        raise WarehouseNotLoadedError(f"No warehouse has been loaded into {self.root}.")

    def _copy(self, version: int) -> str:
        return join_path(self.root, "blue" if version % 2 else "green")
