"""Data checks per load week, rechecking after a load only the weeks that it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import create_partitioned_table, load_partitioned, split_rejects, stage, store_rejects
from requestflow.operators.quality import CHECKS, judged, row_checks, unique
from requestflow.plans.jobs import Warehouse, materialize_table
from requestflow.plans.load_jobs import LOAD_PARTITIONED_SQL
from requestflow.plans.models import staging
from requestflow.schema import ACCEPTED_COMPLAINT_TYPES
from requestflow.session import new_database, new_run_dir
from requestflow.sources.tables import read_table


def week_failures(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The nine checks per week, with severity and status, for the partitioned table's ``rows`` of some weeks.

    ``repeated`` tells per week how many of its keys the whole table holds more than once.
    """
    stg = staging(rows, keep=["period_start"])
    accepted, names = F.col("complaint_type").isin(*ACCEPTED_COMPLAINT_TYPES), list(row_checks())
    per_type = stg.groupBy("period_start", "complaint_type").agg(*[F.count_if(flag).alias(name) for name, flag in row_checks().items()])
    per_week = per_type.groupBy("period_start").agg(
        *[F.sum(name).alias(name) for name in names], F.count_if(~accepted).alias("accepted_values_complaint_type"))
    all_checks = per_week.join(repeated, "period_start", "left").select(
        "period_start", F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.coalesce(name, F.lit(0)).alias("failures")) for name, _ in CHECKS])))
    return judged(all_checks)


def check_all_weeks(spark: SparkSession, wh: Warehouse) -> None:
    """Check the whole week-partitioned table and store the results per week."""
    rows = spark.table(wh.requests_partitioned).where(F.col("created_date").isNotNull())
    repeated = rows.join(unique(rows).select(F.col("unique_field").alias("unique_key")), "unique_key", "left_semi")
    per_week = repeated.select("period_start", "unique_key").distinct().groupBy("period_start").agg(F.count(F.lit(1)).alias("unique_unique_key"))
    materialize_table(week_failures(rows, per_week), wh.checks_by_week)


def recheck_weeks(spark: SparkSession, wh: Warehouse, loaded: DataFrame) -> list:
    """Check the weeks again that ``loaded`` rows went to; returns these weeks.

    Loads insert only keys that the table lacks, so the count of repeated keys stays.
    """
    # One row a week at most.
    weeks = sorted(r[0] for r in loaded.select("period_start").distinct().collect())
    changed = F.col("period_start").isin(weeks)
    stored = spark.table(wh.checks_by_week)
    repeated = stored.where(F.col("check_name") == "unique_unique_key").select("period_start", F.col("failures").alias("unique_unique_key"))
    fresh = week_failures(spark.table(wh.requests_partitioned).where(changed), repeated)
    results = stage(stored.where(~changed).unionByName(fresh), f"{new_run_dir(spark, 'checks')}/weeks")
    materialize_table(results, wh.checks_by_week)
    return weeks


def checks_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the loaded rows per week, load the feed, and recheck the weeks it changed."""
    wh, run_dir = Warehouse(new_database(spark, "week_checks")), new_run_dir(spark, "week_checks")
    create_partitioned_table(spark, wh.requests_partitioned, "week", read_table(spark, tables_dir, "stored_requests"))
    check_all_weeks(spark, wh)
    accepted, rejected = split_rejects(stage(clean(read_table(spark, tables_dir, "request_feed")), f"{run_dir}/clean"))
    store_rejects(rejected, wh.rejected_rows, "batch_date")
    loaded = load_partitioned(accepted.withColumn("load_date", F.col("batch_date")), wh.requests_partitioned, f"{run_dir}/loaded")
    recheck_weeks(spark, wh, loaded)
    return spark.table(wh.checks_by_week)


# The results above, for DuckDB over the input tables.
CHECKS_AFTER_LOAD_SQL = f"""
WITH inserted AS ({LOAD_PARTITIONED_SQL}),
stg AS (
  SELECT CAST(date_trunc('week', load_date) AS DATE) AS period_start, unique_key, lower(complaint_type) AS complaint_type, latitude, longitude
  FROM (SELECT * FROM stored_requests UNION ALL SELECT * EXCLUDE (period_start) FROM inserted) WHERE created_date IS NOT NULL
),
repeated AS (SELECT unique_key FROM stg GROUP BY unique_key HAVING count(*) > 1),
weeks AS (
  SELECT period_start, 0 AS not_null_unique_key, 0 AS not_null_created_date,
         count(*) FILTER (WHERE complaint_type IS NULL) AS not_null_complaint_type,
         count(*) FILTER (WHERE latitude IS NULL) AS not_null_latitude, count(*) FILTER (WHERE longitude IS NULL) AS not_null_longitude,
         count(DISTINCT unique_key) FILTER (WHERE unique_key IN (FROM repeated)) AS unique_unique_key,
         count(DISTINCT complaint_type) FILTER (WHERE complaint_type NOT IN ('Noise', 'Illegal Parking', 'Blocked Driveway')) AS accepted_values_complaint_type,
         count(*) FILTER (WHERE latitude IS NULL OR latitude NOT BETWEEN -90 AND 90) AS check_latitude,
         count(*) FILTER (WHERE longitude IS NULL OR longitude NOT BETWEEN -180 AND 180) AS check_longitude
  FROM stg GROUP BY period_start
),
results AS (UNPIVOT weeks ON COLUMNS(* EXCLUDE (period_start)) INTO NAME check_name VALUE failures)
SELECT period_start, check_name, CASE WHEN check_name LIKE 'accepted%' THEN 'warn' ELSE 'error' END AS severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN check_name LIKE 'accepted%' THEN 'warn' ELSE 'fail' END AS status
FROM results"""
