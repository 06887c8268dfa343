"""Drill-down queries that run individual pipeline steps against a data directory to help debug a metric."""
