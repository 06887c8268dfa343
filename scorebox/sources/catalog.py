"""Warehouse backend that stores the five tables in the Spark catalog, so they can be queried by name in SQL."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from scorebox.operators.frames import from_rows
from scorebox.operators.profiling import row_counts
from scorebox.schemas import TABLES, StarSchema


@dataclass(frozen=True)
class CatalogWarehouse:
    """Managed Parquet tables in one database, which is created at ``location`` if it does not exist."""

    spark: SparkSession
    database: str
    location: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.database):
            raise ValueError(f"Not a database name: {self.database!r}")

    def recreate(self) -> None:
        """Drop the five tables, children first, and recreate them empty. Idempotent."""
        self._create_database()
        for table in reversed(TABLES):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(table)}")
        self._create_tables()

    def replace(self, star: StarSchema) -> dict[str, int]:
        """Overwrite the tables sequentially, parents first, creating any that are missing. Return the row counts."""
        self._create_database()
        self._create_tables()
        for table, df in star.tables().items():
            df.select(*TABLES[table].names).write.insertInto(
                self._name(table), overwrite=True
            )
        return dict(row_counts(self.read().tables()).collect())

    def read(self, season: int | None = None) -> StarSchema:
        """Read the warehouse tables, optionally filtering the match table to one season."""
        star = StarSchema.of(lambda table: self.spark.table(self._name(table)))
        return (
            star
            if season is None
            else replace(star, match=star.match.filter(star.match["season"] == season))
        )

    def seasons(self) -> DataFrame:
        """Return the distinct ``season`` values in the match table."""
        return self.read().match.select("season").distinct()

    def describe(self) -> DataFrame:
        """Return ``(table_name, column_name, ordinal, data_type, n_rows)`` for each column of the catalog tables."""
        tables = self.read().tables()
        columns = [
            (table, name, ordinal, data_type)
            for table, df in tables.items()
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        schema = "table_name string, column_name string, ordinal int, data_type string"
        return from_rows(self.spark, columns, schema).join(
            row_counts(tables), "table_name"
        )

    def _name(self, table: str) -> str:
        return f"`{self.database}`.{table}"

    def _create_database(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS `{self.database}`"
        if self.location:
            self.spark.sql(statement + " LOCATION {location}", location=self.location)
        else:
            self.spark.sql(statement)

    def _create_tables(self) -> None:
        for table, schema in TABLES.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({schema.toDDL()}) USING parquet"
            )
