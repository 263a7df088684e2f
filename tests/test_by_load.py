"""Marts and checks that take in one load after another against computing them from the whole table."""

import pytest
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import create_keyed_table, create_partitioned_table, load_partitioned, split_rejects
from requestflow.plans import checks_by_week, marts_by_load, models
from requestflow.plans.jobs import Warehouse
from requestflow.session import new_database, new_run_dir


def rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("stored_requests", "request_feed")]


def test_merged_marts_equal_rebuilt_ones_in_any_order(spark, tables, monkeypatch):
    stored, feed = tables
    wh = Warehouse(new_database(spark, "merged"))
    create_keyed_table(spark, wh.requests, stored)
    late, early = F.col("batch_date") >= "2026-01-01", F.col("batch_date") < "2026-01-01"
    assert marts_by_load.load_and_merge(spark, feed.where(late), wh).count() > 0

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(marts_by_load, "append_keyed", stop)  # the parts are stored, the requests are not
        marts_by_load.load_and_merge(spark, feed.where(early), wh)
    assert marts_by_load.load_and_merge(spark, feed, wh).count() > 0
    assert marts_by_load.load_and_merge(spark, feed, wh).count() == 0
    stg = models.staging(spark.table(wh.requests))
    assert rows(spark.table(wh.dim_complaint_type)) == rows(models.dim_complaint_type(stg))
    assert rows(spark.table(wh.dim_location)) == rows(models.dim_location(stg))


def test_weeks_rechecked_load_by_load_equal_a_full_check(spark, tables):
    stored, feed = tables
    wh = Warehouse(new_database(spark, "weeks"))
    create_partitioned_table(spark, wh.requests_partitioned, "week", stored.union(stored.limit(3)))  # some keys twice
    checks_by_week.check_all_weeks(spark, wh)
    accepted = split_rejects(clean(feed))[0].withColumn("load_date", F.col("batch_date"))
    for first, last in (("2025-06-01", "2025-06-20"), ("2025-06-21", "2025-07-10")):
        part = accepted.where(F.col("batch_date").between(first, last))
        loaded = load_partitioned(part, wh.requests_partitioned, new_run_dir(spark, "weeks"))
        weeks = checks_by_week.recheck_weeks(spark, wh, loaded)
        assert 0 < len(weeks) < 6
    by_load = rows(spark.table(wh.checks_by_week))
    checks_by_week.check_all_weeks(spark, wh)
    assert by_load == rows(spark.table(wh.checks_by_week))
    assert sum(r["failures"] for r in spark.table(wh.checks_by_week).where("check_name = 'unique_unique_key'").collect()) > 0
