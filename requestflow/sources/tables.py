"""Named input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables this project reads: raw API records, landed JSON pages, the keyed typed
# table loaded so far, the old all-text table awaiting migration and the run log.
PROJECT_TABLES = ("request_feed", "landed_pages", "stored_requests", "legacy_requests", "load_runs")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))
