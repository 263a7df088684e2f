"""Backfills of many run dates in one job against running them one by one, and after being stopped."""

import datetime as dt

import pytest

from requestflow.operators.loading import create_keyed_table, create_partitioned_table
from requestflow.operators.quality import run_checks, summarize
from requestflow.plans import dated_runs, jobs
from requestflow.plans.jobs import Warehouse
from requestflow.plans.models import staging
from requestflow.session import new_database

START, END = dt.date(2025, 6, 28), dt.date(2025, 7, 1)
TABLES = ("requests", "requests_partitioned", "rejected_rows", "run_results", "dim_complaint_type", "dim_location", "dim_time", "dim_time_incremental")


def rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def contents(spark, wh):
    return {name: rows(spark.table(wh.table(name))) for name in TABLES}


@pytest.fixture(scope="module")
def pages(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/landed_pages.parquet")


def warehouse(spark, sf0001, label):
    wh, stored = Warehouse(new_database(spark, label)), spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    create_keyed_table(spark, wh.requests, stored)
    create_partitioned_table(spark, wh.requests_partitioned, "week", stored)
    return wh


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001, pages):
    wh = warehouse(spark, sf0001, "whole")
    return wh, rows(dated_runs.backfill_runs(spark, pages, wh, START, END))


def test_one_job_equals_one_run_a_day(spark, sf0001, pages, uninterrupted):
    whole, results = uninterrupted
    wh, daily = warehouse(spark, sf0001, "daily"), []
    for i in range((END - START).days + 1):
        day = START + dt.timedelta(days=i)
        result = dated_runs.backfill_runs(spark, pages, wh, day, day)
        checks = summarize(run_checks(staging(spark.table(wh.requests)))).first()
        row = result.first()
        assert row["state"] != "success" or (row["warnings"], row["failures"]) == tuple(checks)
        daily += rows(result)
    assert sorted(daily, key=repr) == results
    assert contents(spark, wh) == contents(spark, whole)


@pytest.mark.parametrize("step", ["load_partitioned", "append_keyed", "refresh_marts"])
def test_restart_ends_like_an_uninterrupted_backfill(spark, sf0001, pages, uninterrupted, monkeypatch, step):
    wh = warehouse(spark, sf0001, "stopped")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(dated_runs, step, stop)
        dated_runs.backfill_runs(spark, pages, wh, START, END)
    dated_runs.backfill_runs(spark, pages, wh, START, END)
    assert contents(spark, wh) == contents(spark, uninterrupted[0])


def test_restarted_feed_backfill_fills_both_tables(spark, sf0001, monkeypatch):
    feed = spark.read.parquet(f"{sf0001}/request_feed.parquet")
    wh = warehouse(spark, sf0001, "feed")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(jobs, "insert_ignore", stop)
        jobs.backfill(spark, feed, wh, START, END, "week")
    jobs.backfill(spark, feed, wh, START, END, "week")
    keyed = spark.table(wh.requests)
    assert rows(keyed) == rows(spark.table(wh.requests_partitioned).select(*keyed.columns))
