import datetime as dt

import pytest
from pyspark.sql import functions as F

from requestflow.functions.parsing import parse_coordinate, parse_key, parse_timestamp, reject_reason
from requestflow.operators import cleaning
from requestflow.operators.dedupe import first_wins
from tests.rows import CLEAN_SEQS, edge_feed


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_key(spark):
    values = ["12", " 12 ", "+12", "12.00", "12.5", "SR-1", "", "1e3", "9223372036854775807",
              "9223372036854775808", "-7", "12.", None]
    expected = [12, 12, 12, 12, None, None, None, None, 9223372036854775807, None, -7, None, None]
    assert one_column(spark, values, parse_key) == expected


def test_parse_coordinate(spark):
    values = ["40.5", " 40.5 ", "-73.25", "40,5", "1e3", "NaN", "inf", "", "n/a", ".5", "12.", "7", "+7", "1d", None]
    expected = [40.5, 40.5, -73.25, None, None, None, None, None, None, None, None, 7.0, 7.0, None, None]
    assert one_column(spark, values, parse_coordinate) == expected


def test_parse_timestamp(spark):
    values = [
        "2025-06-01T10:11:12.000",
        "2025-06-01 10:11:12",
        "2025-06-01T10:11:12.123456Z",
        " 2025-06-01T10:11:12 ",
        "05/01/2025 10:11:12 AM",
        "2025-13-01T00:00:00",
        "2025-02-29T00:00:00",
        "2024-02-29T00:00:00",
        "2025-06-01T10:11:12.1234567",
        "2025-06-01",
        "2025-06-01T24:00:00",
        "",
    ]
    got = one_column(spark, values, parse_timestamp)
    assert got == [
        dt.datetime(2025, 6, 1, 10, 11, 12),
        dt.datetime(2025, 6, 1, 10, 11, 12),
        dt.datetime(2025, 6, 1, 10, 11, 12, 123456),
        dt.datetime(2025, 6, 1, 10, 11, 12),
        None,
        None,
        None,
        dt.datetime(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_parse_timestamp_extra_format(spark):
    got = one_column(spark, ["05/01/2025 10:11:12 AM"], lambda c: parse_timestamp(c, ["MM/dd/yyyy hh:mm:ss a"]))
    assert got == [dt.datetime(2025, 5, 1, 10, 11, 12)]


def test_reject_reason_counts_code_points(spark):
    decomposed = "é" * 50  # 100 code points, 50 visible characters
    values = [("x" * 100 + "   ", "ok"), ("x" * 101, "ok"), ("ok", decomposed), ("ok", decomposed + "y"), (None, None)]
    df = spark.createDataFrame(values, "complaint_type string, descriptor string")
    got = [r[0] for r in df.select(reject_reason()).collect()]
    assert got == [None, "complaint_type_too_long", None, "descriptor_too_long", None]


def test_clean_keeps_expected_rows(spark):
    cleaned = cleaning.clean(edge_feed(spark))
    rows = {r["ingest_seq"]: r for r in cleaned.collect()}
    assert sorted(rows) == CLEAN_SEQS
    assert rows[11]["unique_key"] == 9
    assert rows[10]["descriptor"] == ""
    assert rows[4]["complaint_type"] == "NOISE"
    assert cleaned.columns == [
        "ingest_seq", "batch_date", "unique_key", "created_date", "complaint_type", "descriptor", "latitude", "longitude"
    ]


def test_select_complete_keeps_text(spark):
    complete = cleaning.select_complete(edge_feed(spark))
    assert 6 not in {r["ingest_seq"] for r in complete.collect()}
    assert complete.count() == 12


def test_clean_equals_per_batch_clean(spark):
    feed = edge_feed(spark)
    whole = sorted(tuple(r) for r in cleaning.clean(feed).collect())
    per_batch = []
    for d in [r[0] for r in feed.select("batch_date").distinct().collect()]:
        per_batch += [tuple(r) for r in cleaning.clean(feed.where(F.col("batch_date") == d)).collect()]
    assert whole == sorted(per_batch)


def test_empty_batch(spark):
    empty = edge_feed(spark).limit(0)
    assert cleaning.is_empty(empty)
    assert cleaning.clean(empty).count() == 0


def test_require_columns(spark):
    feed = edge_feed(spark)
    cleaning.require_columns(feed)
    with pytest.raises(ValueError, match="latitude"):
        cleaning.require_columns(feed.drop("latitude"))
    with pytest.raises(ValueError, match="longitude"):
        cleaning.require_columns(feed.withColumn("longitude", F.lit(None).cast("string")))


def test_first_wins_after_cleaning(spark):
    winners = first_wins(cleaning.clean(edge_feed(spark)), keys=["unique_key"])
    by_key = {r["unique_key"]: r["ingest_seq"] for r in winners.collect()}
    assert by_key == {1: 1, 2: 4, 6: 8, 7: 9, 8: 10, 9: 11, 10: 13}


def test_first_wins_ignores_input_partitioning(spark):
    cleaned = cleaning.clean(edge_feed(spark))
    a = sorted(tuple(r) for r in first_wins(cleaned).collect())
    b = sorted(tuple(r) for r in first_wins(cleaned.repartition(7, "ingest_seq")).collect())
    assert a == b


def test_windows(spark):
    feed = edge_feed(spark)
    daily = {r["ingest_seq"] for r in cleaning.daily_window(feed, "2025-05-05").collect()}
    assert daily == {2, 4, 5, 6, 7}
    first = {r["ingest_seq"] for r in cleaning.initial_window(feed, "2025-05-05").collect()}
    assert first == {1, 2, 4, 5, 6, 7}
    assert cleaning.daily_window(feed, "2025-05-05").columns == feed.columns


def test_stamp_load_date(spark):
    stamped = cleaning.stamp_load_date(cleaning.clean(edge_feed(spark)), "2025-05-07")
    assert {r["load_date"] for r in stamped.collect()} == {dt.date(2025, 5, 7)}
