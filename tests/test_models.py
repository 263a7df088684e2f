import datetime as dt

from pyspark.sql import functions as F

from requestflow.operators.partitioning import partition_bounds, periods_needed, scan_range
from requestflow.plans import models

STORED_SCHEMA = (
    "unique_key bigint, created_date timestamp_ntz, complaint_type string, descriptor string, "
    "latitude double, longitude double, load_date date"
)


def stored(spark):
    # made-up loaded rows with a Sunday, mixed case, a year end, an undated row and a null type
    t = dt.datetime
    rows = [
        (1, t(2025, 5, 4, 23, 59, 59), "Noise", "Loud", 40.7, -73.9, dt.date(2025, 5, 5)),
        (2, t(2025, 5, 5, 0, 0), "NOISE", "Banging", 40.7, -73.9, dt.date(2025, 5, 5)),
        (3, t(2025, 12, 31, 12, 0), "Illegal Parking", "Hydrant", 90.0, -180.0, dt.date(2025, 12, 31)),
        (4, None, "Graffiti", "Wall", None, None, dt.date(2026, 1, 1)),
        (5, t(2025, 5, 6, 8, 0), None, "", 40.8, -73.8, dt.date(2025, 5, 6)),
        (6, t(2025, 5, 6, 9, 0), "noise ", "Banging", 40.8, -73.8, dt.date(2025, 5, 6)),
    ]
    return spark.createDataFrame(rows, STORED_SCHEMA)


def test_staging(spark):
    stg = models.staging(stored(spark))
    rows = {r["unique_key"]: r for r in stg.collect()}
    assert sorted(rows) == ["1", "2", "3", "5", "6"]
    assert rows["2"]["complaint_type"] == "noise"
    assert rows["6"]["complaint_type"] == "noise "
    assert rows["5"]["complaint_type"] is None
    assert stg.columns == ["unique_key", "created_date", "complaint_type", "descriptor", "latitude", "longitude"]


def test_dim_time_weekday_and_hour(spark):
    rows = {r["created_date"]: r for r in models.dim_time(models.staging(stored(spark))).collect()}
    sunday = rows[dt.datetime(2025, 5, 4, 23, 59, 59)]
    assert (sunday["hour"], sunday["weekday"], sunday["complaint_date"]) == (23, 0, dt.date(2025, 5, 4))
    assert rows[dt.datetime(2025, 5, 5)]["weekday"] == 1


def test_dim_complaint_type_groups_case(spark):
    rows = {r["complaint_type"]: r for r in models.dim_complaint_type(models.staging(stored(spark))).collect()}
    assert rows["noise"]["total_complaints"] == 2
    assert rows["noise "]["total_complaints"] == 1
    assert rows[None]["total_complaints"] == 1


def test_monthly_trend_null_month(spark):
    rows = {r["month"]: r["total"] for r in models.monthly_trend(stored(spark)).collect()}
    assert rows == {dt.datetime(2025, 5, 1): 4, dt.datetime(2025, 12, 1): 1, None: 1}


def test_top_complaints_ties_and_nulls(spark):
    top = [tuple(r) for r in models.top_complaints(models.staging(stored(spark)), n=3).collect()]
    assert top == [("noise", 2), ("illegal parking", 1), ("noise ", 1)]
    all_rows = [tuple(r) for r in models.top_complaints(models.staging(stored(spark)), n=50).collect()]
    assert all_rows[-1] == (None, 1)


def test_complaint_trend_is_ordered(spark):
    days = [r["day"] for r in models.complaint_trend(models.staging(stored(spark))).collect()]
    assert days == sorted(days)


def test_recent_views(spark):
    recent = models.complaint_recent(stored(spark), "2025-05-06")
    assert {r["unique_key"] for r in recent.collect()} == {1, 2, 5, 6}
    counts = {r["complaint_type"]: (r["today_count"], r["last7_count"])
              for r in models.recent_activity_counts(models.staging(stored(spark)), "2025-05-06").collect()}
    assert counts == {"noise": (0, 2), None: (1, 1), "noise ": (1, 1)}


def test_type_case_variants(spark):
    rows = [tuple(r) for r in models.type_case_variants(stored(spark)).collect()]
    assert rows == [("noise", 2, 2)]


def test_partition_bounds_cross_year(spark):
    df = stored(spark)
    week = {r["load_date"]: r for r in partition_bounds(df, "week").collect()}
    dec31 = week[dt.date(2025, 12, 31)]
    assert (dec31["period_start"], dec31["period_end"], dec31["partition_name"]) == (
        dt.date(2025, 12, 29), dt.date(2026, 1, 5), "requests_week_20251229")
    month = {r["load_date"]: r for r in partition_bounds(df, "month", prefix="p").collect()}
    assert (month[dt.date(2025, 12, 31)]["period_end"], month[dt.date(2025, 12, 31)]["partition_name"]) == (
        dt.date(2026, 1, 1), "p_month_202512")
    day = {r["load_date"]: r for r in partition_bounds(df, "day").collect()}
    assert day[dt.date(2025, 5, 5)]["partition_name"] == "requests_day_20250505"


def test_modes_hold_same_rows(spark):
    df = stored(spark)
    for mode in ("day", "week", "month"):
        assert partition_bounds(df, mode).count() == df.select("load_date").distinct().count()
    assert periods_needed(df, "week").count() == 2  # 2025-05-05 and 2025-12-29


def test_invalid_mode(spark):
    import pytest

    with pytest.raises(ValueError):
        partition_bounds(stored(spark), "year")


def test_scan_range_inclusive(spark):
    rows = scan_range(stored(spark), "2025-05-05", "2025-05-06").select("unique_key").collect()
    assert sorted(r[0] for r in rows) == [1, 2, 5, 6]
    with_period = stored(spark).withColumn("period_start", F.trunc("load_date", "week"))
    rows = scan_range(with_period, "2025-05-05", "2025-05-06", mode="week").select("unique_key").collect()
    assert sorted(r[0] for r in rows) == [1, 2, 5, 6]
