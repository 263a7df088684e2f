"""Reports that the catalog holds as views, so that any session reads them and they follow every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.operators.loading import create_keyed_table, stage
from requestflow.plans.all_sources import load_batches
from requestflow.plans.jobs import Warehouse
from requestflow.plans.load_jobs import LOAD_INSERT_IGNORE_SQL
from requestflow.plans.models import materialize_view, register_staging_view
from requestflow.session import new_database, new_run_dir
from requestflow.sources.tables import read_table

# Each report's count column and its definition over the staging view.
REPORTS = {
    "vw_complaint_summary": ("complaint_count", """
SELECT complaint_type, CAST(created_date AS DATE) AS complaint_day, count(*) AS complaint_count
FROM {staging} GROUP BY ALL"""),
    "vw_complaint_trend": ("total", """
SELECT CAST(CAST(created_date AS DATE) AS TIMESTAMP_NTZ) AS day, complaint_type, count(*) AS total
FROM {staging} GROUP BY ALL ORDER BY day"""),
    "vw_top_complaints": ("total", """
SELECT complaint_type, count(*) AS total
FROM {staging} GROUP BY complaint_type ORDER BY total DESC, complaint_type ASC NULLS LAST LIMIT 50"""),
}


def publish_reports(spark: SparkSession, wh: Warehouse) -> None:
    """Create or replace the report views over the keyed table."""
    register_staging_view(spark, wh.requests, wh.stg_requests)
    for name, (_, sql) in REPORTS.items():
        materialize_view(spark, wh.table(name), sql.format(staging=wh.stg_requests))


def report_sizes(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per report: the rows that its view returns now, and the requests they count."""
    sizes = [
        spark.table(wh.table(name)).agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(count), F.lit(0)).alias("requests"))
        .select(F.lit(name).alias("view_name"), "n_rows", "requests")
        for name, (count, _) in REPORTS.items()
    ]
    return sizes[0].union(sizes[1]).union(sizes[2])


def reports_follow_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the reports over the loaded rows, load the feed, and compare what the views return before and after."""
    wh = Warehouse(new_database(spark, "reports"))
    create_keyed_table(spark, wh.requests, read_table(spark, tables_dir, "stored_requests"))
    publish_reports(spark, wh)
    before = stage(report_sizes(spark, wh), f"{new_run_dir(spark, 'reports')}/before")
    load_batches(spark, read_table(spark, tables_dir, "request_feed"), wh)
    return before.select("view_name", F.col("n_rows").alias("rows_before"), F.col("requests").alias("requests_before")).join(
        report_sizes(spark, wh).withColumnsRenamed({"n_rows": "rows_after", "requests": "requests_after"}), "view_name")


# What the comparison above returns, for DuckDB over the input tables.
REPORTS_FOLLOW_LOADS_SQL = f"""
WITH inserted AS ({LOAD_INSERT_IGNORE_SQL}),
loaded AS (
  SELECT 0 AS late, lower(complaint_type) AS complaint_type, CAST(created_date AS DATE) AS day FROM stored_requests WHERE created_date IS NOT NULL
  UNION ALL SELECT 1, lower(complaint_type), CAST(created_date AS DATE) FROM inserted
),
daily AS (SELECT count(*) FILTER (WHERE late = 0) AS before, count(*) AS after FROM loaded GROUP BY complaint_type, day),
types AS (SELECT count(*) FILTER (WHERE late = 0) AS before, count(*) AS after FROM loaded GROUP BY complaint_type),
top_before AS (SELECT before FROM types WHERE before > 0 ORDER BY before DESC LIMIT 50),
top_after AS (SELECT after FROM types ORDER BY after DESC LIMIT 50),
sizes AS (
  SELECT count(*) FILTER (WHERE before > 0) AS rows_before, CAST(coalesce(sum(before), 0) AS BIGINT) AS requests_before,
         count(*) AS rows_after, CAST(coalesce(sum(after), 0) AS BIGINT) AS requests_after
  FROM daily
)
SELECT 'vw_complaint_summary' AS view_name, * FROM sizes
UNION ALL SELECT 'vw_complaint_trend', * FROM sizes
UNION ALL SELECT 'vw_top_complaints', (SELECT count(*) FROM top_before), (SELECT CAST(coalesce(sum(before), 0) AS BIGINT) FROM top_before),
                 (SELECT count(*) FROM top_after), (SELECT CAST(coalesce(sum(after), 0) AS BIGINT) FROM top_after)"""
