"""Repeated complaints, forecasts, changed requests and repaired rows against plain statements."""

import datetime as dt
from collections import defaultdict

import duckdb

from requestflow.operators.migration import split_repairable
from requestflow.operators.planning import demand_forecast
from requestflow.plans import ingest_jobs, load_jobs, report_jobs


def test_repeat_complaints_against_a_walk_over_all_requests(spark, sf001):
    groups = defaultdict(list)
    for r in report_jobs._stg(spark, sf001).selectExpr("complaint_type t", "round(latitude, 3) a", "round(longitude, 3) o", "created_date c").collect():
        if None not in (r.t, r.a, r.o):
            groups[r.t, r.a, r.o].append(r.c)
    expected = []
    for place, times in groups.items():
        episodes = []
        for time in sorted(times):
            if episodes and time - episodes[-1][-1] <= dt.timedelta(days=7):
                episodes[-1].append(time)
            else:
                episodes.append([time])
        expected += [(*place, e[0], e[-1], len(e)) for e in episodes if len(e) > 1]
    assert sorted(map(tuple, report_jobs.repeat_complaints(spark, sf001).collect())) == sorted(expected) != []


def test_forecast_learns_the_week(spark):
    """Made-up counts: weekday + 1 a day for one type, Mondays only for requests without a type."""
    start = dt.datetime(2025, 1, 1, 12)
    days = [start + dt.timedelta(days=i) for i in range(70)]
    rows = [("noise", d) for d in days for _ in range(d.weekday() + 1)] + [(None, d) for d in days if d.weekday() == 0]
    later = [("noise", days[-1] + dt.timedelta(days=1))] * 50
    stg = spark.createDataFrame(rows + later, "complaint_type string, created_date timestamp_ntz")
    got = {(r.complaint_type, r.day): r.forecast for r in demand_forecast(stg, days[-1].date().isoformat()).collect()}
    ahead = [(days[-1] + dt.timedelta(days=i)).date() for i in range(1, 8)]
    assert got == {("noise", d): d.weekday() + 1 for d in ahead} | {(None, d): float(d.weekday() == 0) for d in ahead}
    assert demand_forecast(stg.limit(0), "2025-03-01").count() == 0


def test_stale_requests_against_duckdb(spark, sf0001):
    clean, names = ingest_jobs.clean_batch(spark, sf0001).toPandas(), ["created_date", "complaint_type", "descriptor", "latitude", "longitude"]
    changed = ", ".join(f"l.{n} IS DISTINCT FROM b.{n}" for n in names)
    expected = duckdb.sql(f"""
        WITH ok AS (SELECT * FROM clean WHERE length(complaint_type) <= 100 AND length(descriptor) <= 100),
        stored AS (SELECT unique_key, {", ".join(names)} FROM '{sf0001}/stored_requests.parquet'),
        base AS (SELECT * FROM stored UNION ALL
                 SELECT unique_key, {", ".join(names)} FROM ok WHERE unique_key NOT IN (SELECT unique_key FROM stored)
                 QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY ingest_seq) = 1),
        latest AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY ingest_seq DESC) = 1)
        SELECT unique_key, l.ingest_seq, {changed} FROM latest l JOIN base b USING (unique_key)
        WHERE {changed.replace(", ", " OR ")}""").fetchall()
    assert sorted(map(tuple, ingest_jobs.stale_loaded_requests(spark, sf0001).collect())) == sorted(expected) != []


def test_repair_keeps_every_row_once(spark, odd):
    # Made-up old rows: copies in two spellings, a conflict, a bad key and a bad date.
    rows = [("1", "2023-01-01T10:00:00", "a", None, "1.0", None), (" 1", "2023-01-01 10:00:00.000", "a", None, "1", None),
            ("2", None, "a", None, None, None), ("+2", None, "b", None, None, None),
            ("X3", None, "a", None, None, None), ("4", "2023-02-30T10:00:00", "a", None, None, None), ("5", None, None, None, None, None)]
    legacy = spark.createDataFrame(rows, "unique_key string, created_date string, complaint_type string, descriptor string, latitude string, longitude string")
    migrated, aside = split_repairable(legacy)
    assert sorted(map(tuple, migrated.collect())) == [(1, dt.datetime(2023, 1, 1, 10), "a", None, 1.0, None), (5, None, None, None, None, None)]
    assert {r.unique_key: r.reasons for r in aside.collect()} == {
        "2": ["conflicting_key"], "+2": ["conflicting_key"], "X3": ["bad_key"], "4": ["bad_created_date"]}
    table = load_jobs.repair_legacy(spark, odd)
    assert table.count() == table.select("unique_key").distinct().count() > 0
