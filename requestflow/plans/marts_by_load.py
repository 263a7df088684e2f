"""Marts that are kept current by adding each load's requests instead of rereading the whole table.

Every load leaves a part: per complaint type and per location, what its own requests count, and
when the first and last were filed. The marts merge these parts, so loads may come in any
order, together or apart, and what a mart showed after an earlier load can still be told.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.dedupe import first_wins
from requestflow.operators.loading import append_keyed, create_keyed_table, new_keys_of_small_batch, split_rejects, stage, store_rejects
from requestflow.plans.jobs import Warehouse, materialize_table
from requestflow.plans.load_jobs import LOAD_PARTITIONED_SQL
from requestflow.plans.models import staging
from requestflow.schema import REQUEST_COLUMNS
from requestflow.session import new_database, new_run_dir
from requestflow.sources.tables import read_table

# Per mart: the table of its parts and its grouping columns.
PARTS = {"dim_complaint_type": ("type_parts", ["complaint_type"]), "dim_location": ("location_parts", ["latitude", "longitude"])}


def merged(mart: str) -> list[Column]:
    """How a mart's columns follow from those of its parts."""
    if mart == "dim_location":
        return [F.sum("complaint_count").alias("complaint_count")]
    return [F.sum("total_complaints").alias("total_complaints"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]


def add_parts(spark: SparkSession, requests: DataFrame, wh: Warehouse, load: int) -> None:
    """Store what ``requests`` (with ``batch_date``) add to each mart, unless the parts of this ``load`` are stored already."""
    stg = staging(requests, keep=["batch_date"])
    counts = {"dim_complaint_type": [F.count(F.lit(1)).alias("total_complaints"), F.min("created_date").alias("first_seen"), F.max("created_date").alias("last_seen")],
              "dim_location": [F.count(F.lit(1)).alias("complaint_count")]}
    for mart, (table, keys) in PARTS.items():
        parts = stg.groupBy("batch_date", *keys).agg(*counts[mart]).withColumn("load", F.lit(load).cast("bigint"))
        if not spark.catalog.tableExists(wh.table(table)):
            materialize_table(parts, wh.table(table))
        elif spark.table(wh.table(table)).where(F.col("load") == load).isEmpty():
            parts.select(*spark.table(wh.table(table)).columns).write.insertInto(wh.table(table))


def load_and_merge(spark: SparkSession, feed: DataFrame, wh: Warehouse) -> DataFrame:
    """Insert the feed's new requests into the keyed table and merge them into the marts; returns them.

    A load is known by the number of rows that the keyed table held before it. A restarted load
    finds the same number until its rows are in, so its parts are stored once. Only the first load reads the
    requests that the table held before.
    """
    run_dir = new_run_dir(spark, "merge")
    create_keyed_table(spark, wh.requests)
    held = spark.table(wh.requests).count()  # from the files' footers
    if not spark.catalog.tableExists(wh.location_parts):
        add_parts(spark, spark.table(wh.requests).withColumn("batch_date", F.lit(None).cast("date")), wh, -1)
    accepted, rejected = split_rejects(stage(clean(feed), f"{run_dir}/clean"))
    store_rejects(rejected, wh.rejected_rows, "batch_date")
    first = stage(first_wins(accepted, order_by=("batch_date", "ingest_seq")), f"{run_dir}/first")
    inserted = stage(new_keys_of_small_batch(first, spark.table(wh.requests)), f"{run_dir}/inserted")
    if not inserted.isEmpty():
        add_parts(spark, inserted, wh, held)
        append_keyed(inserted.select(*REQUEST_COLUMNS), wh.requests)
    for mart, (table, keys) in PARTS.items():
        materialize_table(spark.table(wh.table(table)).groupBy(*keys).agg(*merged(mart)), wh.table(mart))
    return inserted


def type_mart_by_batch(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per batch and complaint type that it added to: the requests added, and the type's row in the mart right after."""
    batches = spark.table(wh.type_parts).groupBy("batch_date", "complaint_type").agg(*merged("dim_complaint_type"))
    # One row per batch day and type; the requests loaded before all batches have no date and come first.
    so_far = Window.partitionBy("complaint_type").orderBy(F.asc_nulls_first("batch_date")).rowsBetween(Window.unboundedPreceding, 0)
    return batches.select(
        "batch_date", "complaint_type", F.col("total_complaints").alias("added"),
        F.sum("total_complaints").over(so_far).alias("total_complaints"), F.min("first_seen").over(so_far).alias("first_seen"),
        F.max("last_seen").over(so_far).alias("last_seen"),
    ).where(F.col("batch_date").isNotNull())


def marts_after_each_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed on top of the loaded rows, merge it into the marts, and tell what each batch changed in the type mart."""
    wh = Warehouse(new_database(spark, "merged_marts"))
    create_keyed_table(spark, wh.requests, read_table(spark, tables_dir, "stored_requests"))
    load_and_merge(spark, read_table(spark, tables_dir, "request_feed"), wh)
    return type_mart_by_batch(spark, wh)


# The rows above, for DuckDB over the input tables.
MARTS_AFTER_EACH_BATCH_SQL = f"""
WITH inserted AS ({LOAD_PARTITIONED_SQL}),
loaded AS (
  SELECT DATE '0001-01-01' AS batch_date, lower(complaint_type) AS complaint_type, created_date FROM stored_requests WHERE created_date IS NOT NULL
  UNION ALL SELECT load_date, lower(complaint_type), created_date FROM inserted
),
added AS (SELECT batch_date, complaint_type, count(*) AS added FROM loaded WHERE batch_date > DATE '0001-01-01' GROUP BY ALL)
SELECT a.batch_date, a.complaint_type, a.added, count(*) AS total_complaints, min(l.created_date) AS first_seen, max(l.created_date) AS last_seen
FROM added a JOIN loaded l ON l.complaint_type = a.complaint_type AND l.batch_date <= a.batch_date
GROUP BY ALL"""
