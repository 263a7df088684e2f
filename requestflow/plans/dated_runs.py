"""Runs of many dates in one job, with the results that running them day by day would give.

The run of a date cleans the records that belong to it, sets refused rows aside and inserts the keys
that the tables lack. Loading all dates at once, a key belongs to the earliest date that
brings an accepted row for it, and the checks after each run follow from running sums, so nothing
is repeated day by day.

The keyed table is written last, before the marts that are rebuilt from it. Until it holds the new
rows, a restart finds the same ones again, and everything written before takes them only once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.parsing import parse_timestamp
from requestflow.operators.cleaning import clean
from requestflow.operators.dedupe import first_wins
from requestflow.operators.loading import (
    append_keyed,
    create_keyed_table,
    create_partitioned_table,
    load_partitioned,
    new_keys_of_small_batch,
    split_rejects,
    stage,
    store_rejects,
)
from requestflow.operators.quality import checks_by_date, summarize
from requestflow.plans.incremental import high_water_mark, refresh_dim_time, replay_additions
from requestflow.plans.ingest_jobs import PAGES_CTE_SQL, parsed_cte_sql
from requestflow.plans.jobs import Warehouse, owed_runs, refresh_marts
from requestflow.plans.models import staging
from requestflow.schema import REQUEST_COLUMNS, REQUIRED_COLUMNS
from requestflow.session import new_database, new_run_dir
from requestflow.sources.landed import explode_records
from requestflow.sources.tables import read_table

RESULT_COLUMNS = ("run_date", "state", "fetched_rows", "clean_rows", "rejected_rows", "inserted_rows", "warnings", "failures")


def run_states(dates: DataFrame, records: DataFrame, carried: Sequence[Column]) -> DataFrame:
    """Per date: ``skipped`` without records, ``failed`` if some required field is in none of them, else ``success``.

    ``carried`` tells, per required field, whether a record has it.
    """
    per_date = records.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("fetched_rows"), F.array(*[F.bool_or(c) for c in carried]).alias("carried"))
    state = F.when(F.col("fetched_rows").isNull(), "skipped").when(F.array_contains("carried", False), "failed").otherwise("success")
    return dates.select("run_date").join(per_date, "run_date", "left").select(
        "run_date", state.alias("state"), F.coalesce("fetched_rows", F.lit(0)).alias("fetched_rows"))


def run_dates(spark: SparkSession, records: DataFrame, states: DataFrame, wh: Warehouse, mode: str,
              order_by: Sequence[str], run_dir: str) -> DataFrame:
    """Run all dates of ``states`` and return ``RESULT_COLUMNS``, one row per date.

    ``records`` are raw rows with their ``run_date``; within a date the first by ``order_by``
    wins. Inserted rows get ``load_date = run_date``. Dates without a successful run count
    nothing but what they fetched. ``wh.run_results`` keeps the first result of each date.
    Running the same dates again inserts nothing.
    """
    create_keyed_table(spark, wh.requests)
    create_partitioned_table(spark, wh.requests_partitioned, mode)
    before = staging(spark.table(wh.requests))
    if not spark.catalog.tableExists(wh.dim_time_incremental):
        refresh_dim_time(spark, before, wh.dim_time_incremental)

    # A date whose records all lack a required field has no complete row, so nothing of it is loaded.
    cleaned = stage(clean(records, keep=("run_date", *order_by)), f"{run_dir}/clean")
    accepted, rejected = split_rejects(cleaned)
    first = stage(first_wins(accepted, order_by=("run_date", *order_by)), f"{run_dir}/first")
    new = new_keys_of_small_batch(first, spark.table(wh.requests))
    inserted = stage(new.select(*REQUEST_COLUMNS, F.col("run_date").alias("load_date")), f"{run_dir}/inserted")

    added = staging(inserted, keep=[F.col("load_date").alias("run_date")])
    counts = [
        cleaned.groupBy("run_date").agg(F.count(F.lit(1)).alias("clean_rows")),
        rejected.groupBy("run_date").agg(F.count(F.lit(1)).alias("rejected_rows")),
        added.groupBy("run_date").agg(F.count(F.lit(1)).alias("inserted_rows")),
        summarize(checks_by_date(before, added, states, "run_date").groupBy("run_date")),
    ]
    results = states
    for count in counts:
        results = results.join(count, "run_date", "left")
    counted = [F.when(F.col("state") == "success", F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in RESULT_COLUMNS[3:]]
    results = stage(results.select(*RESULT_COLUMNS[:3], *counted), f"{run_dir}/results")

    store_rejects(rejected, wh.rejected_rows)
    load_partitioned(inserted, wh.requests_partitioned, f"{run_dir}/partitioned", mode, order_by=("load_date",))
    history = replay_additions(high_water_mark(spark, wh.dim_time_incremental), inserted, "load_date")
    refresh_dim_time(spark, history.where("added"), wh.dim_time_incremental)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.run_results} ({', '.join(f'{c} {t}' for c, t in results.dtypes)}) USING parquet")
    first_results = results.join(spark.table(wh.run_results), "run_date", "left_anti").select(*RESULT_COLUMNS)
    stage(first_results, f"{run_dir}/first-results").write.insertInto(wh.run_results)
    append_keyed(inserted.select(*REQUEST_COLUMNS), wh.requests)
    refresh_marts(spark, wh)
    return results


def backfill_runs(spark: SparkSession, pages: DataFrame, wh: Warehouse, start, end, mode: str = "week") -> DataFrame:
    """Run every day of ``[start, end]`` with the records that the source's ``pages`` hold for it."""
    start, end = (dt.date.fromisoformat(str(d)) for d in (start, end))
    run_dir = new_run_dir(spark, f"backfill-{start:%Y%m%d}-{end:%Y%m%d}")
    fields = explode_records(pages, REQUIRED_COLUMNS, names="field_names")
    created = fields.withColumn("run_date", F.to_date(parse_timestamp("created_date")))
    records = stage(created.where(F.col("run_date").between(F.lit(start), F.lit(end))), f"{run_dir}/fetched")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_date"))
    states = run_states(days, records, [F.array_contains("field_names", c) for c in REQUIRED_COLUMNS])
    return run_dates(spark, records, states, wh, mode, ("page_id", "position"), run_dir)


def catch_up(spark: SparkSession, feed: DataFrame, runs: DataFrame, wh: Warehouse, start, as_of, mode: str = "week") -> DataFrame:
    """Run every date that the scheduler still owes, as daily loads in ascending order would."""
    owed = owed_runs(spark, runs, start, as_of)
    records = feed.withColumnRenamed("batch_date", "run_date").join(owed.select("run_date"), "run_date", "left_semi")
    states = run_states(owed, records, [F.col(c).isNotNull() for c in REQUIRED_COLUMNS])
    return run_dates(spark, records, states, wh, mode, ("ingest_seq",), new_run_dir(spark, "catch-up"))


def _loaded_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A fresh warehouse whose keyed and week-partitioned tables hold the rows loaded so far."""
    wh = Warehouse(new_database(spark, label))
    stored = read_table(spark, tables_dir, "stored_requests")
    create_keyed_table(spark, wh.requests, stored)
    create_partitioned_table(spark, wh.requests_partitioned, "week", stored)
    return wh


def backfill_landed_runs(spark: SparkSession, tables_dir: str, start: str = "2025-06-01", end: str = "2026-12-31") -> DataFrame:
    """Backfill from the landed pages on top of the loaded rows; one result per run date."""
    wh = _loaded_warehouse(spark, tables_dir, "backfill_runs")
    return backfill_runs(spark, read_table(spark, tables_dir, "landed_pages"), wh, start, end)


def catchup_runs(spark: SparkSession, tables_dir: str, start: str = "2025-06-01", as_of: str = "2026-12-31") -> DataFrame:
    """Load the batches of all run dates without a finished run; returns these dates with their attempts."""
    runs = read_table(spark, tables_dir, "load_runs")
    catch_up(spark, read_table(spark, tables_dir, "request_feed"), runs, _loaded_warehouse(spark, tables_dir, "catchup"), start, as_of)
    return owed_runs(spark, runs, start, as_of)


# The dates above, for DuckDB over the input tables.
CATCHUP_RUNS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date
  FROM generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS t(d)
),
per_date AS (
  SELECT run_date, count(*) AS attempts, arg_max(state, (started_at, run_id)) AS last_state,
         count(*) FILTER (WHERE state IN ('success', 'skipped')) AS done
  FROM load_runs GROUP BY run_date
)
SELECT days.run_date, coalesce(attempts, 0) AS attempts, last_state
FROM days LEFT JOIN per_date USING (run_date)
WHERE coalesce(done, 0) = 0"""

# What the backfill above returns, for DuckDB over the input tables. Each error check fails from
# the first run after which the table holds a failing row.
BACKFILL_LANDED_RUNS_SQL = f"""WITH {PAGES_CTE_SQL},
{parsed_cte_sql("records", "page_id, position")},
days AS (SELECT CAST(d AS DATE) AS run_date FROM generate_series(TIMESTAMP '2025-06-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS t(d)),
fetched AS (SELECT page_id, position, CAST(ts_v AS DATE) AS run_date FROM parsed WHERE ts_v IS NOT NULL),
fields AS (
  SELECT run_date, count(DISTINCT field) AS n_fields
  FROM (SELECT run_date, unnest(json_keys(obj)) AS field FROM fetched JOIN objs USING (page_id, position)) JOIN required USING (field)
  GROUP BY run_date
),
in_range AS (SELECT *, CAST(created_date AS DATE) AS run_date FROM clean WHERE CAST(created_date AS DATE) IN (SELECT run_date FROM days)),
firsts AS (
  SELECT * FROM in_range WHERE NOT refused
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_date, page_id, position) = 1
),
inserted AS (SELECT f.* FROM firsts f ANTI JOIN stored_requests s ON s.unique_key = f.unique_key),
loaded AS (
  SELECT DATE '0001-01-01' AS run_date, lower(complaint_type) AS complaint_type, latitude, longitude
  FROM stored_requests WHERE created_date IS NOT NULL
  UNION ALL SELECT run_date, lower(complaint_type), latitude, longitude FROM inserted
),
failing AS (
  SELECT 'fail' AS status, min(run_date) AS since FROM loaded WHERE complaint_type IS NULL
  UNION ALL SELECT 'fail', min(run_date) FROM loaded WHERE latitude IS NULL
  UNION ALL SELECT 'fail', min(run_date) FROM loaded WHERE longitude IS NULL
  UNION ALL SELECT 'fail', min(run_date) FROM loaded WHERE latitude IS NULL OR latitude NOT BETWEEN -90 AND 90
  UNION ALL SELECT 'fail', min(run_date) FROM loaded WHERE longitude IS NULL OR longitude NOT BETWEEN -180 AND 180
  UNION ALL SELECT 'warn', min(run_date) FROM loaded WHERE complaint_type NOT IN ('Noise', 'Illegal Parking', 'Blocked Driveway')
),
results AS (
  SELECT run_date, CASE WHEN n IS NULL THEN 'skipped' WHEN n_fields < 6 THEN 'failed' ELSE 'success' END AS state, n, c, r, i
  FROM days
  LEFT JOIN (SELECT run_date, count(*) AS n FROM fetched GROUP BY 1) USING (run_date)
  LEFT JOIN fields USING (run_date)
  LEFT JOIN (SELECT run_date, count(*) AS c, count(*) FILTER (WHERE refused) AS r FROM in_range GROUP BY 1) USING (run_date)
  LEFT JOIN (SELECT run_date, count(*) AS i FROM inserted GROUP BY 1) USING (run_date)
)
SELECT run_date, state, coalesce(n, 0) AS fetched_rows, coalesce(c, 0) AS clean_rows, coalesce(r, 0) AS rejected_rows,
       coalesce(i, 0) AS inserted_rows,
       CASE WHEN state = 'success' THEN (SELECT count(*) FROM failing WHERE status = 'warn' AND since <= run_date) ELSE 0 END AS warnings,
       CASE WHEN state = 'success' THEN (SELECT count(*) FROM failing WHERE status = 'fail' AND since <= run_date) ELSE 0 END AS failures
FROM results"""
