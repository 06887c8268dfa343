"""Ad hoc SQL queries against the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorebox.schemas import StarSchema


def run_sql(star: StarSchema, statement: str, **parameters: object) -> DataFrame:
    """Register the five tables as temporary views under their warehouse names and run a Spark SQL statement.

    Parameters are bound to ``:name`` markers, never interpolated into the SQL. The views remain
    registered in the session.
    """
    for table_name, df in star.tables().items():
        df.createOrReplaceTempView(table_name)
    return star.fact.sparkSession.sql(statement, args=parameters)
