"""Every version of each request: what was loaded first, and each later record that changed it.

The history grows with the batches. Of a record only a change against the one before is kept,
so a request that is sent again unchanged, or a batch that is added again, leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import append_keyed, create_keyed_table, split_rejects, stage, store_rejects
from requestflow.plans.ingest_jobs import FEED_PARSED_SQL
from requestflow.plans.jobs import Warehouse
from requestflow.plans.models import materialize_view
from requestflow.schema import REQUEST_COLUMNS
from requestflow.session import new_database, new_run_dir
from requestflow.sources.tables import read_table

CONTENT = [c for c in REQUEST_COLUMNS if c != "unique_key"]

CURRENT_SQL = """
SELECT unique_key, latest.* EXCEPT (begun_seq) FROM (
  SELECT unique_key, max_by(struct(begun_seq, since, {content}), coalesce(begun_seq, -9223372036854775808)) AS latest
  FROM {versions} GROUP BY unique_key)"""


def changes(records: DataFrame, within: list[str]) -> DataFrame:
    """The records that differ in content from the one before them (by ``begun_seq``, null first) in their group."""
    before = F.lag(F.struct(*CONTENT)).over(Window.partitionBy(*within).orderBy("begun_seq"))
    return records.withColumn("same", before.eqNullSafe(F.struct(*CONTENT))).where("NOT same").drop("same")


def add_versions(spark: SparkSession, feed: DataFrame, wh: Warehouse) -> DataFrame:
    """Add the accepted records of ``feed`` to the history; returns the versions they began.

    Batches must come in the order of their arrival. Records are compared within their day
    first, so that a key sent very often is spread over tasks.
    """
    run_dir = new_run_dir(spark, "history")
    accepted, rejected = split_rejects(stage(clean(feed), f"{run_dir}/clean"))
    store_rejects(rejected, wh.rejected_rows, "batch_date")
    records = accepted.select("unique_key", *CONTENT, F.col("batch_date").alias("since"), F.col("ingest_seq").alias("begun_seq"))
    changed = stage(changes(records, ["unique_key", "since"]), f"{run_dir}/changed")
    known = spark.table(wh.request_versions).join(changed.select("unique_key"), "unique_key", "left_semi")
    latest = known.groupBy("unique_key").agg(F.max("begun_seq").alias("last_seq"), F.max_by(
        F.struct(*CONTENT, "since", "begun_seq"), F.coalesce("begun_seq", F.lit(-(1 << 63)))).alias("row"))
    later = changed.join(latest.select("unique_key", "last_seq"), "unique_key", "left").where("last_seq IS NULL OR begun_seq > last_seq")
    both = later.drop("last_seq").withColumn("known", F.lit(False)).unionByName(latest.select("unique_key", "row.*", F.lit(True).alias("known")))
    begun = stage(changes(both, ["unique_key"]).where("NOT known").drop("known"), f"{run_dir}/begun")
    append_keyed(begun.select(*spark.table(wh.request_versions).columns), wh.request_versions)
    return begun


def start_history(spark: SparkSession, stored: DataFrame, wh: Warehouse) -> None:
    """Create the history with the loaded requests as first versions, and the view of current versions."""
    first = stored.select(*REQUEST_COLUMNS, F.col("load_date").alias("since"), F.lit(None).cast("bigint").alias("begun_seq"))
    create_keyed_table(spark, wh.request_versions, first, more={"since": "DATE", "begun_seq": "BIGINT"})
    materialize_view(spark, wh.current_requests, CURRENT_SQL.format(content=", ".join(CONTENT), versions=wh.request_versions))


def numbered_versions(versions: DataFrame) -> DataFrame:
    """The history with versions counted from 1 within each request and the last one marked."""
    order = Window.partitionBy("unique_key").orderBy("begun_seq")
    # A version always has a day, so none after it means that it is the last.
    return versions.select("unique_key", F.row_number().over(order).alias("version"), "since",
                           F.lead("since").over(order).isNull().alias("is_current"), *CONTENT)


def request_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all requests, from the loaded rows and the feed."""
    wh = Warehouse(new_database(spark, "history"))
    start_history(spark, read_table(spark, tables_dir, "stored_requests"), wh)
    add_versions(spark, read_table(spark, tables_dir, "request_feed"), wh)
    return numbered_versions(spark.table(wh.request_versions))


# The versions above, for DuckDB over the input tables.
REQUEST_HISTORY_SQL = f"""WITH {FEED_PARSED_SQL},
records AS (
  SELECT NULL AS seq, load_date AS since, unique_key, created_date, complaint_type, descriptor, latitude, longitude FROM stored_requests
  UNION ALL
  SELECT ingest_seq, batch_date, unique_key, created_date, complaint_type, descriptor, latitude, longitude FROM clean WHERE NOT refused
),
begun AS (
  SELECT * FROM records
  WINDOW w AS (PARTITION BY unique_key ORDER BY seq NULLS FIRST)
  QUALIFY row_number() OVER w = 1
    OR created_date IS DISTINCT FROM lag(created_date) OVER w OR complaint_type IS DISTINCT FROM lag(complaint_type) OVER w
    OR descriptor IS DISTINCT FROM lag(descriptor) OVER w OR latitude IS DISTINCT FROM lag(latitude) OVER w
    OR longitude IS DISTINCT FROM lag(longitude) OVER w
)
SELECT unique_key, CAST(row_number() OVER (PARTITION BY unique_key ORDER BY seq NULLS FIRST) AS INTEGER) AS version, since,
       row_number() OVER (PARTITION BY unique_key ORDER BY seq DESC NULLS LAST) = 1 AS is_current,
       created_date, complaint_type, descriptor, latitude, longitude
FROM begun"""
