import datetime as dt

import pytest
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import create_keyed_table, insert_ignore, split_rejects
from requestflow.plans import incremental, jobs
from requestflow.plans.incremental import refresh_dim_time
from requestflow.plans.models import dim_time, staging
from requestflow.session import new_database, new_run_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def replayed(spark, feed, stored):
    return dim_time(staging(stored)).unionByName(dim_time(jobs.dim_time_additions(spark, feed, stored)))


def test_refresh_stopped_before_recording_its_maximum(spark, monkeypatch):
    """A refresh that appends rows and then stops doesn't append them again when rerun."""
    table = f"{new_database(spark, 'dim')}.dim_time_incremental"
    schema = "created_date timestamp_ntz"
    first = spark.createDataFrame([(dt.datetime(2025, 5, 1),)], schema)
    both = first.union(spark.createDataFrame([(dt.datetime(2025, 5, 2),)], schema))
    refresh_dim_time(spark, first, table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_set_high_water_mark", stop)
        with pytest.raises(RuntimeError):
            refresh_dim_time(spark, both, table)
    assert refresh_dim_time(spark, both, table) == 0
    assert spark.table(table).count() == 2


def test_refresh_dim_time_appends_only_newer(spark):
    db = new_database(spark, "dim")
    table = f"{db}.dim_time_incremental"
    t = dt.datetime
    schema = "unique_key string, created_date timestamp_ntz, complaint_type string, descriptor string, " \
             "latitude double, longitude double"
    # made-up staging rows: one first load, then a tied, a late and two newer rows
    first = spark.createDataFrame([("1", t(2025, 5, 1, 10), "a", "d", 1.0, 1.0)], schema)
    assert refresh_dim_time(spark, first, table) == 1
    later = spark.createDataFrame(
        [("2", t(2025, 5, 1, 10), "a", "d", 1.0, 1.0),   # tied: never added
         ("3", t(2025, 4, 30), "a", "d", 1.0, 1.0),      # late: never added
         ("4", t(2025, 5, 2), "a", "d", 1.0, 1.0),
         ("5", t(2025, 5, 2), "a", "d", 1.0, 1.0)], schema)
    assert refresh_dim_time(spark, later, table) == 2
    assert spark.table(table).count() == 3


def test_refresh_dim_time_fills_empty_table(spark):
    db = new_database(spark, "dim")
    table = f"{db}.dim_time_incremental"
    spark.sql(f"CREATE TABLE {table} (created_date TIMESTAMP_NTZ, complaint_date DATE, hour BIGINT, weekday BIGINT) "
              "USING parquet")
    schema = "unique_key string, created_date timestamp_ntz, complaint_type string, descriptor string, " \
             "latitude double, longitude double"
    rows_in = spark.createDataFrame([("1", dt.datetime(2025, 5, 1), "a", "d", 1.0, 1.0)], schema)
    assert refresh_dim_time(spark, rows_in, table) == 1


def test_replay_equals_daily_sequence(spark, sf0001):
    """The one-job replay equals loading and refreshing batch by batch."""
    feed = spark.read.parquet(f"{sf0001}/request_feed.parquet")
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    db = new_database(spark, "seq")
    keyed, dim = f"{db}.requests", f"{db}.dim_time_incremental"
    create_keyed_table(spark, keyed, stored)
    refresh_dim_time(spark, staging(spark.table(keyed)), dim)
    accepted, _ = split_rejects(clean(feed))
    dates = sorted(r[0] for r in feed.select("batch_date").distinct().collect())
    per_batch = {}
    for d in dates[:40]:
        batch = accepted.where(F.col("batch_date") == F.lit(d))
        inserted = insert_ignore(batch, keyed, new_run_dir(spark, "seq")).count()
        added = refresh_dim_time(spark, staging(spark.table(keyed)), dim)
        if inserted:
            per_batch[d] = (inserted, added, inserted - added)
    limited = feed.where(F.col("batch_date") <= F.lit(dates[39]))
    assert rows(spark.table(dim)) == rows(replayed(spark, limited, stored))
    missed = {r["batch_date"]: (r["inserted_rows"], r["added_rows"], r["missed_rows"])
              for r in jobs.dim_time_missed(spark, limited, stored).collect()}
    assert missed == per_batch


def test_replay_equals_full_build_without_late_rows(spark):
    t = dt.datetime
    stored = spark.createDataFrame(
        [(1, t(2025, 5, 1), "a", "d", 1.0, 1.0, dt.date(2025, 5, 1))],
        "unique_key bigint, created_date timestamp_ntz, complaint_type string, descriptor string, "
        "latitude double, longitude double, load_date date",
    )
    feed = spark.createDataFrame(
        [(1, dt.date(2025, 5, 2), "2", "2025-05-02T01:00:00", "a", "d", "1", "1"),
         (2, dt.date(2025, 5, 3), "3", "2025-05-03T01:00:00", "a", "d", "1", "1")],
        "ingest_seq bigint, batch_date date, unique_key string, created_date string, complaint_type string, "
        "descriptor string, latitude string, longitude string",
    )
    full = dim_time(staging(stored.drop("load_date").unionByName(
        clean(feed).drop("ingest_seq", "batch_date"))))
    assert rows(replayed(spark, feed, stored)) == rows(full)


def test_high_water_mark_is_kept_as_property(spark):
    from requestflow.plans.incremental import HIGH_WATER_MARK, high_water_mark

    db = new_database(spark, "hwm")
    table = f"{db}.dim_time_incremental"
    schema = "unique_key string, created_date timestamp_ntz, complaint_type string, descriptor string, " \
             "latitude double, longitude double"
    # made-up staging rows
    refresh_dim_time(spark, spark.createDataFrame([("1", dt.datetime(2025, 5, 1, 10), "a", "d", 1.0, 1.0)], schema), table)
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    assert props[HIGH_WATER_MARK] == "2025-05-01 10:00:00"
    refresh_dim_time(spark, spark.createDataFrame([("2", dt.datetime(2025, 5, 3, 8, 30, 0, 5), "a", "d", 1.0, 1.0)],
                                                  schema), table)
    assert high_water_mark(spark, table) == dt.datetime(2025, 5, 3, 8, 30, 0, 5)
