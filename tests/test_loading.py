import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean, stamp_load_date
from requestflow.operators.loading import (
    create_keyed_table,
    create_partitioned_table,
    ensure_partitions,
    insert_ignore,
    load_partitioned,
    reject_counts,
    split_rejects,
    stage,
)
from requestflow.session import new_database, new_run_dir
from tests.rows import edge_feed


def test_split_rejects(spark):
    accepted, rejected = split_rejects(clean(edge_feed(spark)))
    assert [r["ingest_seq"] for r in rejected.collect()] == [13]
    assert rejected.first()["reject_reason"] == "descriptor_too_long"
    assert accepted.count() == 7
    counts = {r["batch_date"]: (r["total"], r["failed"]) for r in reject_counts(clean(edge_feed(spark))).collect()}
    assert counts == {dt.date(2025, 5, 5): (3, 0), dt.date(2025, 5, 6): (5, 1)}


def test_insert_ignore_is_idempotent(spark):
    db = new_database(spark, "t")
    table = f"{db}.requests"
    seed = spark.createDataFrame(
        [(6, dt.datetime(2020, 1, 1), "Old", "kept", 1.0, 2.0)],
        "unique_key bigint, created_date timestamp_ntz, complaint_type string, descriptor string, "
        "latitude double, longitude double",
    )
    create_keyed_table(spark, table, seed)
    accepted, _ = split_rejects(clean(edge_feed(spark)))
    first = insert_ignore(accepted, table, new_run_dir(spark, "a"))
    assert sorted(r["unique_key"] for r in first.collect()) == [1, 2, 7, 8, 9]
    again = insert_ignore(accepted, table, new_run_dir(spark, "b"))
    assert again.count() == 0
    rows = {r["unique_key"]: r for r in spark.table(table).collect()}
    assert rows[6]["complaint_type"] == "Old"
    assert rows[1]["descriptor"] == "Loud Music"
    assert spark.table(table).count() == 6


def test_load_partitioned_keys_unique_across_partitions(spark):
    db = new_database(spark, "t")
    table = f"{db}.requests_partitioned"
    accepted, _ = split_rejects(clean(edge_feed(spark)))
    day1 = stamp_load_date(accepted.where(F.col("batch_date") == dt.date(2025, 5, 5)), "2025-05-05")
    day2 = stamp_load_date(accepted, "2025-05-20")
    load_partitioned(day1, table, new_run_dir(spark, "a"), "week")
    later = load_partitioned(day2, table, new_run_dir(spark, "b"), "week")
    assert sorted(r["unique_key"] for r in later.collect()) == [6, 7, 8, 9]
    assert {r["period_start"] for r in later.collect()} == {dt.date(2025, 5, 19)}
    assert spark.table(table).groupBy("unique_key").count().where("count > 1").count() == 0
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    assert parts == ["period_start=2025-05-05", "period_start=2025-05-19"]


def test_partition_modes_and_errors(spark):
    db = new_database(spark, "t")
    table = f"{db}.p"
    dates = spark.createDataFrame([(dt.date(2025, 12, 30),), (dt.date(2026, 1, 2),)], "load_date date")
    assert ensure_partitions(spark, table, dates, "week") == [dt.date(2025, 12, 29)]
    assert ensure_partitions(spark, table, dates, "week") == []
    with pytest.raises(ValueError):
        ensure_partitions(spark, table, dates, "month")
    with pytest.raises(ValueError):
        create_partitioned_table(spark, f"{db}.q", "year")
    assert not spark.catalog.tableExists(f"{db}.q")
    accepted, _ = split_rejects(clean(edge_feed(spark)))
    with pytest.raises(ValueError):
        load_partitioned(stamp_load_date(accepted, "2025-05-05"), f"{db}.r", new_run_dir(spark, "c"), "year")
    assert not spark.catalog.tableExists(f"{db}.r")


def test_modes_load_same_rows(spark):
    accepted, _ = split_rejects(clean(edge_feed(spark)))
    batch = accepted.withColumn("load_date", F.col("batch_date"))
    loaded = {}
    for mode in ("day", "week", "month"):
        db = new_database(spark, mode)
        load_partitioned(batch, f"{db}.p", new_run_dir(spark, mode), mode)
        loaded[mode] = sorted(tuple(r) for r in spark.table(f"{db}.p").drop("period_start").collect())
    assert loaded["day"] == loaded["week"] == loaded["month"]


def test_large_tables_have_more_buckets(spark):
    db = new_database(spark, "sizes")
    found = []
    for rows in (10, 5_000_000):
        columns = ["id AS unique_key", "NULL AS created_date", "'x' AS complaint_type", "NULL AS descriptor", "1.0D AS latitude", "NULL AS longitude"]
        create_keyed_table(spark, f"{db}.r{rows}", spark.range(rows).selectExpr(*columns))
        found.append(int(spark.sql(f"SHOW TBLPROPERTIES {db}.r{rows} ('key_buckets')").first()["value"]))
    assert found == [16, 20]


def test_stored_first_rows_are_not_copied_again(spark):
    db, path = new_database(spark, "copies"), new_run_dir(spark, "copies")
    accepted, _ = split_rejects(clean(edge_feed(spark)))
    inserted = insert_ignore(stamp_load_date(accepted, "2025-05-05"), f"{db}.keyed", f"{path}/keyed")
    dated = stage(stamp_load_date(inserted, "2025-05-05"), f"{path}/dated")
    loaded = load_partitioned(dated, f"{db}.parts", f"{path}/first", first_rows=True)
    assert sorted(os.listdir(f"{path}/first")) == ["held"] and sorted(os.listdir(f"{path}/keyed")) == ["batch", "held"]
    assert loaded.count() == dated.count() == spark.table(f"{db}.parts").count() > 0
    assert load_partitioned(dated, f"{db}.parts", f"{path}/again", first_rows=True).count() == 0
    assert spark.table(f"{db}.parts").count() == dated.count()
