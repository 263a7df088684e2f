"""The incremental time dimension: extended after each load by rows strictly newer than its maximum.

Rows at or below the table's maximum ``created_date`` are never added, even later, so
late and tied rows stay out for good. An absent or empty table gets a full build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.functions.parsing import wall_clock
from requestflow.operators.loading import stage
from requestflow.plans.models import dim_time
from requestflow.session import new_run_dir


# Table property holding the newest created_date in the table (its high-water mark).
HIGH_WATER_MARK = "max_created_date"


def high_water_mark(spark: SparkSession, table: str):
    """The table's newest ``created_date``: read from its property, else by one scan (None if empty)."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if props.get(HIGH_WATER_MARK):
        return dt.datetime.fromisoformat(props[HIGH_WATER_MARK])
    return spark.table(table).agg(F.max("created_date")).first()[0]


def _set_high_water_mark(spark: SparkSession, table: str, value) -> None:
    if value is not None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{HIGH_WATER_MARK}' = '{value.isoformat(sep=' ')}')")


def _forget_high_water_mark(spark: SparkSession, table: str) -> None:
    """Without the property the next refresh scans for the maximum, so one that stops
    between appending rows and recording their maximum does no harm."""
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{HIGH_WATER_MARK}')")


def refresh_dim_time(spark: SparkSession, stg: DataFrame, table: str, full_refresh: bool = False,
                     stage_path: str | None = None) -> int:
    """Extend ``table`` from the staging rows; returns the number of rows appended.

    The table's maximum is kept as a table property after every refresh, so a daily
    refresh reads one property instead of scanning the dimension; the new rows are a
    plain predicate on the staging scan, staged once, counted and appended. Rows must
    reach the table only through this function, or the property falls behind; removing
    the property makes the next refresh find the maximum by a scan.
    """
    rows = dim_time(stg)
    exists = spark.catalog.tableExists(table)
    if exists and full_refresh:
        _forget_high_water_mark(spark, table)
    if full_refresh or not exists:
        writer = rows.write.mode("overwrite" if exists else "errorifexists").format("parquet")
        writer.saveAsTable(table)
        stats = spark.table(table).agg(F.count(F.lit(1)).alias("n"), F.max("created_date").alias("m")).first()
        _set_high_water_mark(spark, table, stats["m"])
        return stats["n"]
    current_max = high_water_mark(spark, table)
    if current_max is not None:
        rows = rows.where(F.col("created_date") > wall_clock(current_max))
    new_rows = stage(rows, stage_path or f"{new_run_dir(spark, 'dim-time')}/rows")
    stats = new_rows.agg(F.count(F.lit(1)).alias("n"), F.max("created_date").alias("m")).first()
    if stats["n"]:
        _forget_high_water_mark(spark, table)
        new_rows.write.insertInto(table)
        _set_high_water_mark(spark, table, stats["m"])
    return stats["n"]


def replay_thresholds(initial_max, inserted: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Per batch: the table maximum just before that batch's refresh.

    Every row a refresh adds is newer than the previous maximum, so the maximum after
    a batch is ``max(previous maximum, newest row the batch inserted)``; the maximum
    before a batch is therefore a running maximum over the earlier batches. The input
    to the window is one row per batch day, a size bounded by the calendar.
    """
    per_batch = inserted.groupBy(batch_col).agg(F.max("created_date").alias("_batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    running = F.max("_batch_max").over(earlier)
    base = wall_clock(initial_max) if initial_max is not None else F.lit(None).cast("timestamp_ntz")
    return per_batch.select(
        batch_col,
        F.greatest(base, running).alias("max_before"),
    )


def replay_additions(initial_max, inserted: DataFrame, batch_col: str = "batch_date") -> DataFrame:
    """Inserted rows flagged ``added`` when a daily refresh would append them to the dimension."""
    thresholds = replay_thresholds(initial_max, inserted, batch_col)
    return inserted.join(thresholds, batch_col).withColumn(
        "added", F.col("max_before").isNull() | (F.col("created_date") > F.col("max_before"))
    )
