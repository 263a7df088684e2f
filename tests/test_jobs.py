import datetime as dt

import pytest
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean, time_window
from requestflow.operators.loading import create_partitioned_table, load_partitioned, split_rejects
from requestflow.plans import dated_runs, jobs
from requestflow.plans.jobs import Warehouse
from requestflow.session import new_database, new_run_dir
from tests import compare
from tests.rows import D1, D2, edge_feed


def counts(df):
    r = df.first()
    return (r["raw_rows"], r["clean_rows"], r["rejected_rows"], r["inserted_rows"], r["warnings"], r["failures"])


def test_run_day_sequence(spark):
    feed = edge_feed(spark)
    wh = Warehouse(new_database(spark, "daily"))
    assert counts(jobs.run_day(spark, feed, wh, D1)) == (7, 3, 0, 2, 1, 0)
    assert counts(jobs.run_day(spark, feed, wh, D2)) == (6, 5, 1, 4, 1, 2)
    assert counts(jobs.run_day(spark, feed, wh, D2)) == (6, 5, 1, 0, 1, 2)
    assert spark.table(wh.requests).count() == 6
    assert spark.table(wh.requests_partitioned).count() == 6
    assert spark.table(wh.rejected_rows).count() == 1  # the rerun replaced its day's refused rows
    assert spark.table(wh.check_results).count() == 27
    assert {r["table_name"] for r in jobs.refresh_marts(spark, wh).collect()} == set(jobs.MART_TABLES)
    assert spark.table(wh.dim_time_incremental).count() == 6


def test_run_day_empty_batch_writes_nothing(spark):
    wh = Warehouse(new_database(spark, "empty"))
    assert counts(jobs.run_day(spark, edge_feed(spark), wh, "2025-01-01")) == (0, 0, 0, 0, 0, 0)
    assert spark.sql(f"SHOW TABLES IN {wh.db}").count() == 0


def test_run_day_missing_column_fails(spark):
    wh = Warehouse(new_database(spark, "missing"))
    with pytest.raises(ValueError, match="latitude"):
        jobs.run_day(spark, edge_feed(spark).withColumn("latitude", F.lit(None).cast("string")), wh, D1)


def test_daily_load_counts_match_sql(spark, sf0001):
    from requestflow.plans import load_jobs
    from requestflow.plans.ingest_jobs import FEED_PARSED_SQL

    got = load_jobs.daily_load(spark, sf0001, "2025-10-01").first()
    sql = f"""WITH {FEED_PARSED_SQL},
    firsts AS (SELECT * FROM clean WHERE batch_date = DATE '2025-10-01' AND NOT refused
               QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY ingest_seq) = 1)
    SELECT (SELECT count(*) FROM request_feed WHERE batch_date = DATE '2025-10-01'),
           (SELECT count(*) FROM clean WHERE batch_date = DATE '2025-10-01'),
           (SELECT count(*) FROM clean WHERE batch_date = DATE '2025-10-01' AND refused),
           (SELECT count(*) FROM firsts f ANTI JOIN stored_requests s ON s.unique_key = f.unique_key)"""
    _, expected = compare.duckdb_rows(sf0001, sql)
    assert (got["raw_rows"], got["clean_rows"], got["rejected_rows"], got["inserted_rows"]) == expected[0]
    from requestflow.plans.report_jobs import CHECK_SUMMARY_SQL

    loaded = f"""(SELECT unique_key, created_date, complaint_type, descriptor, latitude, longitude FROM stored_requests
      UNION ALL
      SELECT f.unique_key, f.created_date, f.complaint_type, f.descriptor, f.latitude, f.longitude
      FROM firsts f ANTI JOIN stored_requests s ON s.unique_key = f.unique_key)"""
    checks_sql = CHECK_SUMMARY_SQL.replace("FROM stored_requests WHERE created_date IS NOT NULL",
                                           f"FROM {loaded} WHERE created_date IS NOT NULL")
    firsts = sql[sql.index("firsts AS"):sql.index("SELECT (SELECT")].rstrip()
    checks_sql = checks_sql.replace("WITH stg AS", f"WITH {FEED_PARSED_SQL},\n{firsts},\nstg AS", 1)
    _, summary = compare.duckdb_rows(sf0001, checks_sql)
    assert (got["warnings"], got["failures"]) == summary[0]


def test_backfill_equals_day_by_day(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/request_feed.parquet")
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    start, end = dt.date(2025, 6, 1), dt.date(2025, 6, 12)
    one_job = Warehouse(new_database(spark, "bf"))
    create_partitioned_table(spark, one_job.requests_partitioned, "day", stored)
    jobs.backfill(spark, feed, one_job, start, end)
    jobs.backfill(spark, feed, one_job, start, end)
    by_day = Warehouse(new_database(spark, "days"))
    create_partitioned_table(spark, by_day.requests_partitioned, "day", stored)
    d = start
    while d <= end:
        accepted, _ = split_rejects(clean(time_window(feed, d, d + dt.timedelta(days=1))))
        load_partitioned(accepted.withColumn("load_date", F.lit(d)), by_day.requests_partitioned,
                         new_run_dir(spark, "day"), "day")
        d += dt.timedelta(days=1)
    a = sorted((tuple(r) for r in spark.table(one_job.requests_partitioned).collect()), key=repr)
    b = sorted((tuple(r) for r in spark.table(by_day.requests_partitioned).collect()), key=repr)
    assert a == b


RUNS_SCHEMA = "run_id bigint, run_date date, run_kind string, partition_mode string, started_at timestamp_ntz, " \
              "ended_at timestamp_ntz, state string"


def test_owed_runs_and_unloaded_batches(spark):
    # made-up run log: success, a failure followed by a running retry, a skip, two failures, a gap
    t = dt.datetime
    runs = spark.createDataFrame(
        [
            (1, dt.date(2025, 6, 1), "scheduled", "week", t(2025, 6, 2, 1), t(2025, 6, 2, 2), "success"),
            (2, dt.date(2025, 6, 2), "scheduled", "week", t(2025, 6, 3, 1), t(2025, 6, 3, 2), "failed"),
            (3, dt.date(2025, 6, 2), "manual", None, t(2025, 6, 3, 5), None, "running"),
            (4, dt.date(2025, 6, 3), "scheduled", "year", t(2025, 6, 4, 1), t(2025, 6, 4, 1), "skipped"),
            (5, dt.date(2025, 6, 4), "scheduled", "week", t(2025, 6, 5, 1), t(2025, 6, 5, 2), "failed"),
            (6, dt.date(2025, 6, 4), "manual", "week", t(2025, 6, 5, 1), t(2025, 6, 5, 3), "failed"),
        ],
        RUNS_SCHEMA,
    )
    owed = sorted(tuple(r) for r in jobs.owed_runs(spark, runs, "2025-06-01", "2025-06-05").collect())
    assert owed == [
        (dt.date(2025, 6, 2), 2, "running"),
        (dt.date(2025, 6, 4), 2, "failed"),
        (dt.date(2025, 6, 5), 0, None),
    ]
    feed = spark.createDataFrame(
        [(1, dt.date(2025, 6, 1)), (2, dt.date(2025, 6, 2)), (3, dt.date(2025, 6, 2)), (4, dt.date(2025, 6, 9))],
        "ingest_seq bigint, batch_date date",
    )
    got = sorted(tuple(r) for r in jobs.unloaded_batches(feed, runs).collect())
    assert got == [(dt.date(2025, 6, 2), 2, 2), (dt.date(2025, 6, 9), 1, 0)]


def test_catch_up_runs_owed_days_in_order(spark):
    t = dt.datetime
    runs = spark.createDataFrame(
        [(1, D1, "scheduled", "week", t(2025, 5, 6, 1), t(2025, 5, 6, 2), "failed")], RUNS_SCHEMA
    )
    wh = Warehouse(new_database(spark, "catchup"))
    rows = sorted(tuple(r) for r in dated_runs.catch_up(spark, edge_feed(spark), runs, wh, D1, D2).collect())
    assert rows == [(D1, "success", 7, 3, 0, 2, 1, 0), (D2, "success", 6, 5, 1, 4, 1, 2)]


def test_scheduled_load_starts_with_a_first_load(spark):
    wh = Warehouse(new_database(spark, "scheduled"))
    first = jobs.scheduled_load(spark, edge_feed(spark), wh, D1)
    assert "load_date" in first.columns
    assert sorted(r["unique_key"] for r in first.collect()) == [1, 2]
    daily = jobs.scheduled_load(spark, edge_feed(spark), wh, D2)
    assert counts(daily)[3] == 4
