"""Taking faulty daily batches back out of the loaded tables.

The keyed table notes which record every loaded request came from. Withdrawing batches removes
the requests that they brought, lets the next accepted record of each take its place, and leaves
all tables as if the batches had never arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.periods import period_start
from requestflow.operators.cleaning import clean
from requestflow.operators.dedupe import first_wins
from requestflow.operators.loading import (
    append_keyed,
    create_keyed_table,
    create_partitioned_table,
    insert_ignore,
    load_partitioned,
    split_rejects,
    stage,
    with_period_start,
)
from requestflow.plans.ingest_jobs import FEED_PARSED_SQL
from requestflow.plans.jobs import Warehouse, materialize_table
from requestflow.plans.models import dim_complaint_type, dim_location, dim_time, staging
from requestflow.schema import PARTITIONED_COLUMNS
from requestflow.session import new_database, new_run_dir
from requestflow.sources.tables import read_table

ORIGIN = {"load_date": "DATE", "ingest_seq": "BIGINT"}  # further columns of the keyed table; loaded rows of old have no ingest_seq


def load_with_origin(spark: SparkSession, stored: DataFrame, accepted: DataFrame, wh: Warehouse, mode: str = "week") -> None:
    """Load accepted feed rows on top of ``stored`` into both tables, noting where each row came from."""
    run_dir = new_run_dir(spark, "origin")
    create_keyed_table(spark, wh.requests, stored.withColumn("ingest_seq", F.lit(None).cast("bigint")), more=ORIGIN)
    create_partitioned_table(spark, wh.requests_partitioned, mode, stored)
    inserted = insert_ignore(accepted.withColumn("load_date", F.col("batch_date")), wh.requests, f"{run_dir}/keyed")
    load_partitioned(inserted, wh.requests_partitioned, f"{run_dir}/partitioned", mode, first_rows=True)


def refresh_request_marts(spark: SparkSession, wh: Warehouse) -> None:
    """Rebuild the type, location and time marts from the keyed table."""
    requests = staging(spark.table(wh.requests))
    for build, table in ((dim_complaint_type, wh.dim_complaint_type), (dim_location, wh.dim_location), (dim_time, wh.dim_time)):
        materialize_table(build(requests), table)


def withdraw(spark: SparkSession, accepted: DataFrame, wh: Warehouse, start: str, end: str, mode: str = "week") -> DataFrame:
    """Take the batches from ``start`` to ``end`` out of both tables and the marts.

    ``accepted`` holds the accepted rows of all batches. Returns one row per request that a
    withdrawn batch had brought: unique_key, withdrawn_seq and replaced_by_seq, null if the
    request is gone. Only partitions that lose or gain rows are rewritten. The keyed table comes
    last, so a run that stopped before can be repeated; its new content stays staged in the run folder.
    """
    run_dir = new_run_dir(spark, "withdraw")
    withdrawn = spark.table(wh.requests).where(F.col("ingest_seq").isNotNull() & F.col("load_date").between(start, end)).select(
        "unique_key", F.col("ingest_seq").alias("withdrawn_seq"), F.col("load_date").alias("withdrawn_date"))
    withdrawn = stage(withdrawn, f"{run_dir}/withdrawn")
    others = accepted.where(~F.col("batch_date").between(start, end)).join(withdrawn.select("unique_key"), "unique_key", "left_semi")
    replacing = stage(first_wins(others).withColumn("load_date", F.col("batch_date")), f"{run_dir}/replacing")

    dates = withdrawn.select(F.col("withdrawn_date").alias("load_date")).union(replacing.select("load_date"))
    periods = [row.p for row in dates.select(period_start("load_date", mode).alias("p")).distinct().orderBy("p").collect()]  # one per period at most
    if periods:
        partitioned = spark.table(wh.requests_partitioned)
        kept = partitioned.where(F.col("period_start").isin(periods)).join(withdrawn, "unique_key", "left_anti")
        new = with_period_start(replacing, mode).select(*PARTITIONED_COLUMNS)
        rows = stage(kept.select(*PARTITIONED_COLUMNS).union(new), f"{run_dir}/partitions")
        columns = [c for c in PARTITIONED_COLUMNS if c != "period_start"]
        for period in periods:
            spark.sql(f"INSERT OVERWRITE {wh.requests_partitioned} PARTITION (period_start = DATE'{period}') SELECT {', '.join(columns)} FROM {{rows}} "
                      f"WHERE period_start = DATE'{period}'", rows=rows)
        requests = spark.table(wh.requests)
        corrected = requests.join(withdrawn, "unique_key", "left_anti").select(*requests.columns).union(replacing.select(*requests.columns))
        append_keyed(stage(corrected, f"{run_dir}/keyed"), wh.requests, overwrite=True)
    refresh_request_marts(spark, wh)
    return withdrawn.join(replacing.select("unique_key", F.col("ingest_seq").alias("replaced_by_seq")), "unique_key", "left").drop("withdrawn_date")


def withdraw_batches(spark: SparkSession, tables_dir: str, start: str = "2025-10-01", end: str = "2025-10-31") -> DataFrame:
    """Load the whole feed, then withdraw a month of batches; returns the requests that changed."""
    wh = Warehouse(new_database(spark, "withdraw"))
    accepted, _ = split_rejects(stage(clean(read_table(spark, tables_dir, "request_feed")), f"{new_run_dir(spark, 'withdraw')}/clean"))
    load_with_origin(spark, read_table(spark, tables_dir, "stored_requests"), accepted, wh)
    return withdraw(spark, accepted, wh, start, end)


# The changed requests, for DuckDB over the input tables.
WITHDRAW_BATCHES_SQL = f"""WITH {FEED_PARSED_SQL},
arrived AS (
  SELECT unique_key, ingest_seq, batch_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31' AS faulty
  FROM clean WHERE NOT refused AND unique_key NOT IN (SELECT unique_key FROM stored_requests)
),
firsts AS (SELECT unique_key, min(ingest_seq) AS seq, min(ingest_seq) FILTER (WHERE NOT faulty) AS other_seq FROM arrived GROUP BY unique_key)
SELECT f.unique_key, f.seq AS withdrawn_seq, f.other_seq AS replaced_by_seq
FROM firsts f JOIN arrived a ON a.ingest_seq = f.seq WHERE a.faulty"""
