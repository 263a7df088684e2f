"""Jobs that load, lay out, migrate or stream into tables, plus the scheduler views.

Loads that start from the already loaded table create their target tables in a fresh
catalog database under the shared checkpoint root, seeded from ``stored_requests``;
read-only jobs register ``stored_requests`` in place as an external table. Every
function takes a session and the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.periods import check_mode
from requestflow.operators import cleaning
from requestflow.operators.layout import CLUSTER_ORDERS, EITHER_ORDERS, cluster, cluster_by_either
from requestflow.operators.loading import (
    create_keyed_table,
    create_partitioned_table,
    ensure_partitions,
    insert_ignore,
    load_partitioned as _load_partitioned,
    reject_counts,
    split_rejects,
    stage,
    store_rejects,
)
from requestflow.operators.migration import migrate, repair
from requestflow.operators.partitioning import periods_needed
from requestflow.operators.quality import run_checks, store_results
from requestflow.plans import jobs
from requestflow.plans.ingest_jobs import PAGES_CTE_SQL, FEED_PARSED_SQL, parsed_cte_sql
from requestflow.plans.report_jobs import CHECK_RESULTS_CTE_SQL, MIGRATION_BLOCKERS_SQL, STG_SQL
from requestflow.plans.incremental import refresh_dim_time
from requestflow.plans.jobs import Warehouse
from requestflow.plans.models import dim_complaint_type, dim_location, dim_time, register_staging_view, staging
from requestflow.session import new_database, new_run_dir
from requestflow.sources import landed
from requestflow.sources.tables import read_table, table_path
from requestflow.streaming import ingest


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_feed")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_requests")


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_database(spark, label))


def _register_stored(spark: SparkSession, tables_dir: str, wh: Warehouse) -> None:
    """Publish the loaded table in place (read-only) as ``requests``.

    A view over its path finds all files and partitions each time it is read; a table
    would show only partitions that its catalog entry knows.
    """
    spark.sql(f"CREATE VIEW {wh.requests} AS SELECT * FROM parquet.`{table_path(tables_dir, 'stored_requests')}`")


def stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded table scanned by its catalog name (registered in place, nothing copied)."""
    wh = _warehouse(spark, "scan")
    _register_stored(spark, tables_dir, wh)
    return spark.table(wh.requests)


def materialized_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model's full result written as a table (the complaint-type mart) and read back by name."""
    wh = _warehouse(spark, "mart")
    _register_stored(spark, tables_dir, wh)
    jobs.materialize_table(dim_complaint_type(staging(spark.table(wh.requests))), wh.dim_complaint_type)
    return spark.table(wh.dim_complaint_type)


def published_staging_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view published in the catalog over the loaded table, read by its name."""
    wh = _warehouse(spark, "view")
    _register_stored(spark, tables_dir, wh)
    return register_staging_view(spark, wh.requests, wh.stg_requests)


def load_insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every feed batch into the keyed table seeded from the loaded rows; return the inserted rows."""
    wh = _warehouse(spark, "keyed")
    create_keyed_table(spark, wh.requests, _stored(spark, tables_dir))
    run_dir = new_run_dir(spark, "insert")
    # Read twice below (refused rows, the load): parse once.
    accepted, rejected = split_rejects(stage(cleaning.clean(_feed(spark, tables_dir)), f"{run_dir}/clean"))
    store_rejects(rejected, wh.rejected_rows, "batch_date")
    return insert_ignore(accepted, wh.requests, f"{run_dir}/inserted")


def load_partitioned(spark: SparkSession, tables_dir: str, mode: str = "week") -> DataFrame:
    """Load every feed batch into the partitioned table (``load_date`` = batch date); return the inserted rows."""
    check_mode(mode)
    wh = _warehouse(spark, "partitioned")
    run_dir = new_run_dir(spark, "partitioned")
    create_partitioned_table(spark, wh.requests_partitioned, mode, _stored(spark, tables_dir))
    # Read three times below (partition dates, refused rows, the load): parse once.
    cleaned = stage(cleaning.clean(_feed(spark, tables_dir)), f"{run_dir}/clean")
    accepted, rejected = split_rejects(cleaned)
    store_rejects(rejected.withColumn("run_date", F.col("batch_date")), wh.rejected_rows)
    jobs.materialize_table(reject_counts(cleaned), wh.reject_counts)
    dated = accepted.withColumn("load_date", F.col("batch_date"))
    return _load_partitioned(dated, wh.requests_partitioned, f"{run_dir}/inserted", mode)


def partition_ensure(spark: SparkSession, tables_dir: str, mode: str = "week", prefix: str = "requests") -> DataFrame:
    """Create the partitioned table and every period partition the loaded and arriving dates need."""
    check_mode(mode)
    dates = _stored(spark, tables_dir).select("load_date").unionByName(
        _feed(spark, tables_dir).select(F.col("batch_date").alias("load_date"))
    )
    wh = _warehouse(spark, "ensure")
    ensure_partitions(spark, wh.requests_partitioned, dates, mode)
    return periods_needed(dates, mode, prefix)


def cluster_layout(spark: SparkSession, tables_dir: str, by: str = "created_date") -> DataFrame:
    """Rewrite the loaded table range-clustered by ``by`` and return the rewritten rows.

    ``complaint_type|created_date`` serves lookups by either column.
    """
    if by not in CLUSTER_ORDERS | EITHER_ORDERS:
        raise ValueError(f"unsupported cluster order {by!r}; expected one of {', '.join(CLUSTER_ORDERS | EITHER_ORDERS)}")
    path = f"{new_run_dir(spark, 'cluster')}/requests"
    if by in EITHER_ORDERS:
        return cluster_by_either(_stored(spark, tables_dir), path, EITHER_ORDERS[by])
    return cluster(_stored(spark, tables_dir), path, CLUSTER_ORDERS[by])


# Views that depend on the table being migrated, by name, with their defining SQL.
DEPENDENT_VIEWS = {
    "type_totals": "SELECT complaint_type, count(*) AS total FROM {table} GROUP BY complaint_type",
    "monthly_trend": "SELECT date_trunc('month', created_date) AS month, count(*) AS total FROM {table} GROUP BY 1",
    "top_type_descriptor": (
        "SELECT complaint_type, descriptor, count(*) AS total FROM {table} "
        "GROUP BY complaint_type, descriptor ORDER BY total DESC LIMIT 50"
    ),
}


def _copy_legacy(spark: SparkSession, tables_dir: str, wh: Warehouse) -> dict[str, str]:
    """Write the old all-text table as ``requests`` with its views; returns the views' SQL."""
    read_table(spark, tables_dir, "legacy_requests").write.format("parquet").saveAsTable(wh.requests)
    views = {f"{wh.db}.{name}": sql.format(table=wh.requests) for name, sql in DEPENDENT_VIEWS.items()}
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return views


def repair_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the old rows that fit strict types and keep the others, with reasons, in a table of their own."""
    wh = _warehouse(spark, "repair")
    views = _copy_legacy(spark, tables_dir, wh)
    repair(spark, wh.requests, f"{wh.db}.requests_set_aside", views, drop_old=True)
    return spark.table(wh.requests)


def migrate_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrate the old all-text table to strict types, or abort leaving it and its views untouched."""
    wh = _warehouse(spark, "migrate")
    views = _copy_legacy(spark, tables_dir, wh)
    # The old table is this run's own copy, so it is dropped once the new one is in place.
    migrated, rows = migrate(spark, wh.requests, views, drop_old=True)
    return spark.createDataFrame([(migrated, rows)], "migrated boolean, table_rows bigint")


def dim_time_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental time dimension, written as a table, after every feed batch in date order."""
    wh = _warehouse(spark, "dim_time")
    refresh_dim_time(spark, staging(_stored(spark, tables_dir)), wh.dim_time_incremental)
    added = jobs.dim_time_additions(spark, _feed(spark, tables_dir), _stored(spark, tables_dir))
    refresh_dim_time(spark, added, wh.dim_time_incremental)
    return spark.table(wh.dim_time_incremental)


def complaint_type_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complaint-type mart, rebuilt as a table and read back."""
    wh = _warehouse(spark, "mart")
    jobs.materialize_table(dim_complaint_type(staging(_stored(spark, tables_dir))), wh.dim_complaint_type)
    return spark.table(wh.dim_complaint_type)


def location_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location mart, rebuilt as a table and read back."""
    wh = _warehouse(spark, "mart")
    jobs.materialize_table(dim_location(staging(_stored(spark, tables_dir))), wh.dim_location)
    return spark.table(wh.dim_location)


def time_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time mart, rebuilt as a table and read back."""
    wh = _warehouse(spark, "mart")
    jobs.materialize_table(dim_time(staging(_stored(spark, tables_dir))), wh.dim_time)
    return spark.table(wh.dim_time)


def quarantined_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages set aside whole, written with their unchanged bodies to the quarantine table."""
    wh = _warehouse(spark, "quarantine")
    jobs.materialize_table(landed.quarantined_pages(read_table(spark, tables_dir, "landed_pages"), keep_body=True), wh.stream_quarantine)
    return spark.table(wh.stream_quarantine).select("page_id", "batch_date", "reason")


def dim_time_missed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows inserted, added to the incremental time dimension, and missed as late or tied."""
    return jobs.dim_time_missed(spark, _feed(spark, tables_dir), _stored(spark, tables_dir))


def load_funnel_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.load_funnel(_feed(spark, tables_dir), _stored(spark, tables_dir))


def daily_load(spark: SparkSession, tables_dir: str, run_date: str = "2025-10-01", mode: str = "week") -> DataFrame:
    """One scheduled day end to end against tables seeded from the loaded rows."""
    wh = _warehouse(spark, "daily")
    stored = _stored(spark, tables_dir)
    create_keyed_table(spark, wh.requests, stored)
    create_partitioned_table(spark, wh.requests_partitioned, mode, stored)
    refresh_dim_time(spark, staging(stored), wh.dim_time_incremental)
    return jobs.run_day(spark, _feed(spark, tables_dir), wh, run_date, mode)


def first_run_load(spark: SparkSession, tables_dir: str, run_date: str = "2026-06-01", mode: str = "week") -> DataFrame:
    """First load into empty tables: a year of records created up to the run day."""
    wh = _warehouse(spark, "first")
    return jobs.first_run(spark, _feed(spark, tables_dir), wh, run_date, mode)


def backfill_range(spark: SparkSession, tables_dir: str, start: str = "2025-06-01", end: str = "2025-08-31",
                   mode: str = "day") -> DataFrame:
    """Load every day of ``[start, end]`` in one job into the load-date-partitioned table."""
    wh = _warehouse(spark, "backfill")
    create_partitioned_table(spark, wh.requests_partitioned, mode, _stored(spark, tables_dir))
    return jobs.backfill(spark, _feed(spark, tables_dir), wh, start, end, mode)


def _run_stream(spark: SparkSession, tables_dir: str) -> Warehouse:
    wh = _warehouse(spark, "stream")
    pages = ingest.landed_table_stream(spark, table_path(tables_dir, "landed_pages"))
    checkpoint = f"{new_run_dir(spark, 'stream')}/checkpoint"
    query = ingest.ingest_stream(spark, pages, _stored(spark, tables_dir), wh, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return wh


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every landed page not yet processed into the keyed table; return the appended rows."""
    return ingest.appended_rows(spark, _run_stream(spark, tables_dir))


def stream_type_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-type daily counts kept up to date by the stream, after it consumed every landed page."""
    return ingest.type_day_counts(spark, _run_stream(spark, tables_dir))


def unloaded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.unloaded_batches(_feed(spark, tables_dir), read_table(spark, tables_dir, "load_runs"))


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the marts from the staging view over the loaded table; row count per mart."""
    wh = _warehouse(spark, "marts")
    _register_stored(spark, tables_dir, wh)
    return jobs.refresh_marts(spark, wh)


def run_quality_checks(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Run the nine checks on the staging view, store them with the run time, and return them."""
    wh = _warehouse(spark, "checks")
    _register_stored(spark, tables_dir, wh)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stored = store_results(run_checks(staging(spark.table(wh.requests))), wh.check_results, run_ts)
    return stored.drop("run_ts")


# DuckDB statements (over tables registered under their own names) stating what the
# queries above return; tests compare each query with its statement.

_ACCEPTED_FIRST_SQL = f"""WITH {FEED_PARSED_SQL},
accepted AS (SELECT * FROM clean WHERE NOT refused),
firsts AS (SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY ingest_seq) = 1),
inserted AS (SELECT f.* FROM firsts f ANTI JOIN stored_requests s ON s.unique_key = f.unique_key)"""

LOAD_INSERT_IGNORE_SQL = f"""{_ACCEPTED_FIRST_SQL}
SELECT unique_key, created_date, complaint_type, descriptor, latitude, longitude FROM inserted"""

LOAD_PARTITIONED_SQL = f"""{_ACCEPTED_FIRST_SQL}
SELECT unique_key, created_date, complaint_type, descriptor, latitude, longitude, batch_date AS load_date,
       CAST(date_trunc('week', batch_date) AS DATE) AS period_start
FROM inserted"""

FIRST_RUN_LOAD_SQL = f"""WITH {FEED_PARSED_SQL},
accepted AS (
  SELECT * FROM clean
  WHERE NOT refused AND batch_date <= DATE '2026-06-01'
    AND created_date >= TIMESTAMP '2025-06-01 00:00:00' AND created_date < TIMESTAMP '2026-06-02 00:00:00'
)
SELECT unique_key, created_date, complaint_type, descriptor, latitude, longitude, DATE '2026-06-01' AS load_date
FROM accepted QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY ingest_seq) = 1"""

BACKFILL_RANGE_SQL = f"""WITH {FEED_PARSED_SQL},
accepted AS (
  SELECT * FROM clean
  WHERE NOT refused AND created_date >= TIMESTAMP '2025-06-01 00:00:00'
    AND created_date < TIMESTAMP '2025-09-01 00:00:00'
),
firsts AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY CAST(created_date AS DATE), ingest_seq) = 1
)
SELECT f.unique_key, f.created_date, f.complaint_type, f.descriptor, f.latitude, f.longitude,
       CAST(f.created_date AS DATE) AS load_date
FROM firsts f ANTI JOIN stored_requests s ON s.unique_key = f.unique_key"""

LOAD_FUNNEL_BY_BATCH_SQL = f"""{_ACCEPTED_FIRST_SQL},
raw AS (SELECT batch_date, count(*) AS raw_rows, count(*) FILTER (WHERE complete) AS complete_rows
        FROM parsed GROUP BY batch_date),
cl AS (SELECT batch_date, count(*) AS clean_rows, count(*) FILTER (WHERE refused) AS rejected_rows
       FROM clean GROUP BY batch_date),
dk AS (SELECT batch_date, count(DISTINCT unique_key) AS distinct_keys FROM accepted GROUP BY batch_date),
ins AS (SELECT batch_date, count(*) AS inserted_rows FROM inserted GROUP BY batch_date)
SELECT raw.batch_date, raw_rows, complete_rows, coalesce(clean_rows, 0) AS clean_rows,
       coalesce(rejected_rows, 0) AS rejected_rows, coalesce(distinct_keys, 0) AS distinct_keys,
       coalesce(inserted_rows, 0) AS inserted_rows
FROM raw LEFT JOIN cl USING (batch_date) LEFT JOIN dk USING (batch_date) LEFT JOIN ins USING (batch_date)"""

_REPLAY_SQL = f"""{_ACCEPTED_FIRST_SQL},
initial AS (SELECT max(created_date) AS m FROM stored_requests),
per_batch AS (SELECT batch_date, max(created_date) AS bmax FROM inserted GROUP BY batch_date),
thresholds AS (
  SELECT batch_date,
         greatest((SELECT m FROM initial),
                  max(bmax) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS max_before
  FROM per_batch
),
flagged AS (
  SELECT i.*, t.max_before IS NULL OR i.created_date > t.max_before AS added
  FROM inserted i JOIN thresholds t USING (batch_date)
)"""

DIM_TIME_MISSED_ROWS_SQL = f"""{_REPLAY_SQL}
SELECT batch_date, count(*) AS inserted_rows, count(*) FILTER (WHERE added) AS added_rows,
       count(*) FILTER (WHERE NOT added) AS missed_rows
FROM flagged GROUP BY batch_date"""

DIM_TIME_INCREMENTAL_SQL = f"""{_REPLAY_SQL},
rows AS (
  SELECT created_date FROM stored_requests WHERE created_date IS NOT NULL
  UNION ALL SELECT created_date FROM flagged WHERE added
)
SELECT created_date, CAST(created_date AS DATE) AS complaint_date, CAST(hour(created_date) AS BIGINT) AS hour,
       CAST(dayofweek(created_date) AS BIGINT) AS weekday
FROM rows"""

UNLOADED_BATCHES_SQL = """
WITH per_batch AS (SELECT batch_date, count(*) AS raw_rows FROM request_feed GROUP BY batch_date),
per_run AS (
  SELECT run_date AS batch_date, count(*) AS attempts,
         count(*) FILTER (WHERE state IN ('success', 'skipped')) AS done
  FROM load_runs GROUP BY run_date
)
SELECT batch_date, raw_rows, coalesce(attempts, 0) AS attempts
FROM per_batch LEFT JOIN per_run USING (batch_date)
WHERE coalesce(done, 0) = 0"""

PARTITION_ENSURE_SQL = """
WITH dates AS (SELECT load_date AS d FROM stored_requests UNION SELECT batch_date FROM request_feed)
SELECT DISTINCT 'requests_week_' || strftime(date_trunc('week', d), '%Y%m%d') AS partition_name,
       CAST(date_trunc('week', d) AS DATE) AS period_start,
       CAST(date_trunc('week', d) + INTERVAL 7 DAY AS DATE) AS period_end
FROM dates WHERE d IS NOT NULL"""

CLUSTER_LAYOUT_SQL = "SELECT * FROM stored_requests"

REFRESH_MARTS_SQL = f"""WITH {STG_SQL}
SELECT 'dim_complaint_type' AS table_name, count(DISTINCT coalesce(complaint_type, chr(0) || 'null')) AS n_rows FROM stg
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM (SELECT latitude, longitude FROM stg GROUP BY ALL))
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM stg)
UNION ALL SELECT 'dim_time_incremental', (SELECT count(*) FROM stg)"""

MIGRATE_SCHEMA_SQL = f"""WITH blockers AS ({MIGRATION_BLOCKERS_SQL})
SELECT (SELECT count(*) FROM blockers) = 0 AS migrated, (SELECT count(*) FROM legacy_requests) AS table_rows"""


_STREAM_APPENDED_SQL = f"""WITH {PAGES_CTE_SQL},
{parsed_cte_sql("(SELECT * FROM records WHERE page_id NOT IN (SELECT page_id FROM missing))",
             "page_id, batch_date, landed_at, position")},
firsts AS (
  SELECT * FROM clean WHERE NOT refused
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY landed_at, page_id, position) = 1
),
appended AS (
  SELECT f.unique_key, f.created_date, f.complaint_type, f.descriptor, f.latitude, f.longitude,
         f.batch_date AS load_date
  FROM firsts f ANTI JOIN stored_requests s ON s.unique_key = f.unique_key
)"""

STREAM_INGEST_SQL = f"{_STREAM_APPENDED_SQL} SELECT * FROM appended"

STREAM_TYPE_DAY_COUNTS_SQL = f"""{_STREAM_APPENDED_SQL},
loaded AS (
  SELECT complaint_type, created_date FROM stored_requests
  UNION ALL SELECT complaint_type, created_date FROM appended
)
SELECT lower(complaint_type) AS complaint_type, CAST(created_date AS DATE) AS complaint_day, count(*) AS complaint_count
FROM loaded WHERE created_date IS NOT NULL GROUP BY 1, 2"""

RUN_QUALITY_CHECKS_SQL = f"{CHECK_RESULTS_CTE_SQL} SELECT * FROM results"
