"""Scorebox: a ball-by-ball cricket warehouse, from raw files to dashboards, built on PySpark."""

__version__ = "0.1.0"
