import datetime as dt
import math
import random

import pytest

from requestflow.operators.anomalies import daily_count_anomalies
from requestflow.operators.approx import approx_distinct_keys
from requestflow.operators.hotspots import cluster_cells, location_hotspots
from requestflow.sources.profile import profile
from requestflow.sources.records import decode_records, write_records
from requestflow.session import new_run_dir

STORED_SCHEMA = (
    "unique_key bigint, created_date timestamp_ntz, complaint_type string, descriptor string, "
    "latitude double, longitude double, load_date date"
)


def test_hotspots_find_two_clusters(spark):
    rng = random.Random(7)
    rows = []
    key = 0
    # made-up points: two dense spots, one spanning two touching cells, plus scattered noise and junk
    for lat, lon, n, kind in [(40.7005, -73.9005, 60, "Noise"), (40.7015, -73.9005, 40, "Noise"),
                              (40.8505, -73.8005, 80, "Illegal Parking")]:
        for _ in range(n):
            key += 1
            rows.append((key, None, kind, "d", lat + rng.uniform(-0.0004, 0.0004), lon + rng.uniform(-0.0004, 0.0004), None))
    for _ in range(50):
        key += 1
        rows.append((key, None, "Other", "d", rng.uniform(40, 41), rng.uniform(-74, -73), None))
    rows += [(key + 1, None, "x", "d", 0.0, 0.0, None), (key + 2, None, "x", "d", 95.0, 10.0, None),
             (key + 3, None, "x", "d", None, None, None)]
    df = spark.createDataFrame(rows, STORED_SCHEMA)
    got = location_hotspots(df, cell_deg=0.001, min_count=20).collect()
    assert len(got) == 2
    biggest = got[0]
    assert biggest["n_requests"] >= 100 and biggest["n_cells"] == 2
    assert biggest["top_complaint_type"] == "Noise"
    assert got[1]["top_complaint_type"] == "Illegal Parking"
    assert got[1]["center_latitude"] == pytest.approx(40.8505, abs=0.001)


def test_touching_cells_are_one_cluster():
    chain = {(k, k % 2) for k in range(3000)}
    apart = {(5000, 1), (5001, 2), (5003, 2)}
    clusters = cluster_cells(chain | apart)
    assert {clusters[cell] for cell in chain} == {(0, 0)}
    assert [clusters[cell] for cell in sorted(apart)] == [(5000, 1), (5000, 1), (5003, 2)]


def test_density_follows_the_number_of_requests(spark):
    # made-up points: a spot with a third of all requests, and the same data ten times over
    rows = [(k, None, "Noise", "d", 40.705 if k % 3 == 0 else 40 + k / 1000, -73.905, None) for k in range(300)]
    once = spark.createDataFrame(rows, STORED_SCHEMA)
    tenfold = once.crossJoin(spark.range(10)).drop("id")
    few, many = (location_hotspots(df, cell_deg=0.01, min_share=0.1).collect() for df in (once, tenfold))
    assert len(few) == len(many) == 1 and many[0].n_requests == 10 * few[0].n_requests
    assert few[0].n_cells == many[0].n_cells == 1
    assert location_hotspots(once.where("false")).count() == 0


def test_anomalies_flag_spike(spark):
    # made-up daily counts: a steady 10-12 a day with one spike of 60
    start = dt.date(2025, 1, 1)
    rows = []
    key = 0
    for i in range(60):
        n = 10 + (i % 3) if i != 45 else 60
        for _ in range(n):
            key += 1
            rows.append((str(key), dt.datetime.combine(start + dt.timedelta(days=i), dt.time(12)), "noise", "d", 1.0, 1.0))
    stg = spark.createDataFrame(rows, "unique_key string, created_date timestamp_ntz, complaint_type string, "
                                      "descriptor string, latitude double, longitude double")
    got = [(r["complaint_day"], r["direction"]) for r in daily_count_anomalies(stg).collect()]
    assert got == [(start + dt.timedelta(days=45), "high")]


def test_approx_distinct_exact_for_small_batches(spark):
    rows = [(dt.date(2025, 1, 1), str(i % 37)) for i in range(100)] + [(dt.date(2025, 1, 2), None)]
    df = spark.createDataFrame(rows, "batch_date date, unique_key string")
    got = {r["batch_date"]: (r["raw_rows"], r["est_distinct_keys"]) for r in approx_distinct_keys(df).collect()}
    assert got == {dt.date(2025, 1, 1): (100, 37), dt.date(2025, 1, 2): (1, 0)}


def test_approx_distinct_large_batch_within_bound(spark):
    df = spark.range(200_000).selectExpr("date'2025-01-01' AS batch_date", "CAST(id % 50000 AS STRING) AS unique_key")
    est = approx_distinct_keys(df).first()["est_distinct_keys"]
    assert abs(est - 50_000) <= 0.05 * 50_000


def test_profile(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "x")], "a bigint, b string")
    got = [tuple(r) for r in profile(df, "t").collect()]
    assert got == [("t", "a", "bigint", 3, 2), ("t", "b", "string", 3, 2)]


def test_json_hand_off_precision(spark):
    rows = [(1, dt.datetime(2025, 6, 1, 10, 11, 12, 345678), "Café ☕", "", 40.123456789012345, -73.5)]
    df = spark.createDataFrame(rows, "unique_key bigint, created_date timestamp_ntz, complaint_type string, "
                                     "descriptor string, latitude double, longitude double")
    path = f"{new_run_dir(spark, 'records')}/records"
    write_records(df, path)
    back = decode_records(spark, path, "unique_key bigint, created_date bigint, complaint_type string, "
                                       "descriptor string, latitude double, longitude double").first()
    assert back["created_date"] == dt.datetime(2025, 6, 1, 10, 11, 12, 345000)
    assert back["complaint_type"] == "Café ☕" and back["descriptor"] == ""
    assert math.isclose(back["latitude"], 40.1234567890, abs_tol=1e-12)


def test_resolution_times_latest_version(spark, tmp_path):
    from requestflow.plans.ingest_jobs import resolution_times

    # made-up feed: key 1 re-sent with a closing time, key 2 closed before it was filed, key 3 a placeholder
    rows = [
        (1, dt.date(2025, 6, 1), "1", "2025-06-01T00:00:00.000", None, "Noise", "d", "40.7", "-73.9"),
        (2, dt.date(2025, 6, 2), "1", "2025-06-01T00:00:00.000", "2025-06-01T10:00:00.000", "NOISE", "d", "40.7", "-73.9"),
        (3, dt.date(2025, 6, 2), "2", "2025-06-01T00:00:00.000", "2025-05-31T00:00:00.000", "Noise", "d", "40.7", "-73.9"),
        (4, dt.date(2025, 6, 2), "3", "2025-06-01T00:00:00.000", "1900-01-01T00:00:00.000", "Noise", "d", "40.7", "-73.9"),
        (5, dt.date(2025, 6, 2), "4", "2025-06-01T00:00:00.000", "2025-06-01T30:00:00.000", "Noise", "d", "40.7", "-73.9"),
    ]
    schema = ("ingest_seq bigint, batch_date date, unique_key string, created_date string, closed_date string, "
              "complaint_type string, descriptor string, latitude string, longitude string")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "request_feed.parquet"))
    got = resolution_times(spark, str(tmp_path)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["complaint_type"], r["n_requests"], r["n_closed"], r["mean_hours"], r["median_hours"]) == (
        "noise", 4, 1, 10.0, 10.0)


def test_profile_columns_against_parquet_metadata(spark, sf0001):
    import pyarrow.parquet as pq

    from requestflow.plans.ingest_jobs import profile_columns

    got = {(r["table_name"], r["column_name"]): r for r in profile_columns(spark, sf0001).collect()}
    for name in ("request_feed", "landed_pages", "stored_requests", "legacy_requests", "load_runs"):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        for col in table.column_names:
            row = got[(name, col)]
            assert row["n_rows"] == table.num_rows
            assert row["n_non_null"] == table.num_rows - table.column(col).null_count
    assert got[("landed_pages", "landed_at")]["dtype"] == "timestamp_ntz"
    assert got[("request_feed", "batch_date")]["dtype"] == "date"


def test_anomalies_ignore_noise_of_rare_types(spark):
    # made-up rare type: zero to two requests a day, one day with three
    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(60):
        for j in range([0, 1, 2, 1][i % 4] + (1 if i == 40 else 0)):
            rows.append((f"{i}-{j}", dt.datetime.combine(start + dt.timedelta(days=i), dt.time(9)), "rare", "d", 1.0, 1.0))
    stg = spark.createDataFrame(rows, "unique_key string, created_date timestamp_ntz, complaint_type string, "
                                      "descriptor string, latitude double, longitude double")
    assert daily_count_anomalies(stg).count() == 0
