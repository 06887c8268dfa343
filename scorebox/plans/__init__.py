"""ETL jobs that read source data, transform it with Spark and write the result."""
