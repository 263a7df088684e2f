"""One keyed table for every way in which requests arrive: loaded before, in daily batches, or streamed.

All sources claim keys in the same table, in that order, so a request enters once whichever
source brings it again, and ``loaded_by`` tells which one did. The marts read this table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import create_keyed_table, insert_ignore, split_rejects, stage, store_rejects
from requestflow.plans.jobs import Warehouse, refresh_marts
from requestflow.plans.load_jobs import LOAD_PARTITIONED_SQL, STREAM_INGEST_SQL
from requestflow.session import new_database, new_run_dir
from requestflow.sources.tables import read_table, table_path
from requestflow.streaming import ingest

ORIGIN = {"load_date": "DATE", "loaded_by": "STRING"}


def start_from(spark: SparkSession, stored: DataFrame, wh: Warehouse) -> None:
    """Create the keyed table, with the origin of each row, from the rows loaded before; an existing table stays."""
    create_keyed_table(spark, wh.requests, stored.withColumn("loaded_by", F.lit("stored")), more=ORIGIN)


def load_batches(spark: SparkSession, feed: DataFrame, wh: Warehouse) -> DataFrame:
    """Insert the feed's requests that the table lacks, each from its first batch; returns them.

    Refused rows are kept with their reason, per batch.
    """
    run_dir = new_run_dir(spark, "batches")
    accepted, rejected = split_rejects(stage(clean(feed), f"{run_dir}/clean"))
    store_rejects(rejected, wh.rejected_rows, "batch_date")
    named = accepted.withColumn("load_date", F.col("batch_date")).withColumn("loaded_by", F.lit("feed"))
    return insert_ignore(named, wh.requests, f"{run_dir}/inserted")


def load_pages(spark: SparkSession, pages: DataFrame, wh: Warehouse, checkpoint: str) -> DataFrame:
    """Stream all pages not yet read into the table; returns the rows it inserts.

    The checkpoint knows the pages that are done. Rows that a stopped run has read but not
    yet inserted are inserted by the next one.
    """
    query = ingest.ingest_stream(spark, pages, spark.table(wh.requests), wh, checkpoint)
    query.awaitTermination()
    return ingest.load_streamed(spark, wh)


def load_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table after the stored requests, all batches and all landed pages, with the marts rebuilt from it."""
    wh = Warehouse(new_database(spark, "all_sources"))
    start_from(spark, read_table(spark, tables_dir, "stored_requests"), wh)
    load_batches(spark, read_table(spark, tables_dir, "request_feed"), wh)
    pages = ingest.landed_table_stream(spark, table_path(tables_dir, "landed_pages"))
    load_pages(spark, pages, wh, f"{new_run_dir(spark, 'pages')}/checkpoint")
    refresh_marts(spark, wh)
    return spark.table(wh.requests)


# The table above, for DuckDB over the input tables.
LOAD_ALL_SOURCES_SQL = f"""
WITH feed AS ({LOAD_PARTITIONED_SQL}), stream AS ({STREAM_INGEST_SQL})
SELECT *, 'stored' AS loaded_by FROM stored_requests
UNION ALL SELECT * EXCLUDE (period_start), 'feed' FROM feed
UNION ALL SELECT *, 'stream' FROM stream s ANTI JOIN feed f ON f.unique_key = s.unique_key"""
