"""A key holding a third of all rows: results stay exact and every grouping combines before its shuffle."""

import datetime as dt

from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.dedupe import first_wins
from requestflow.operators.migration import migration_blockers
from requestflow.plans import jobs
from tests.test_plans import plan

N = 30_000


def hot_feed(spark):
    # made-up feed: every third row re-sends key 1, spread over ten batch days
    return spark.range(N).select(
        F.col("id").alias("ingest_seq"),
        F.date_add(F.lit(dt.date(2025, 6, 1)), (F.col("id") % 10).cast("int")).alias("batch_date"),
        F.when(F.col("id") % 3 == 0, F.lit("1")).otherwise((F.col("id") + 100).cast("string")).alias("unique_key"),
        F.lit("2025-06-01T10:00:00.000").alias("created_date"),
        F.lit("Noise").alias("complaint_type"),
        (F.col("id") % 7).cast("string").alias("descriptor"),
        F.lit("40.7").alias("latitude"),
        F.lit("-73.9").alias("longitude"),
    ).repartition(6)


def test_first_wins_hot_key(spark):
    cleaned = clean(hot_feed(spark))
    winners = first_wins(cleaned, keys=["unique_key"])
    text = plan(winners)
    assert "partial_min" in text
    assert text.index("partial_min") > text.index("Exchange hashpartitioning")  # partial side is below the exchange
    got = {r["unique_key"]: r["ingest_seq"] for r in winners.collect()}
    assert got[1] == 0
    assert len(got) == N - N // 3 + 1
    per_batch = first_wins(cleaned, keys=["batch_date", "unique_key"]).where("unique_key = 1").collect()
    assert sorted(r["ingest_seq"] for r in per_batch) == [0, 3, 6, 9, 12, 15, 18, 21, 24, 27]


def test_reports_with_hot_key(spark):
    feed = hot_feed(spark)
    stored = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), "x", "y", 1.0, 1.0, dt.date(2025, 1, 1))],
        "unique_key bigint, created_date timestamp_ntz, complaint_type string, descriptor string, "
        "latitude double, longitude double, load_date date",
    )
    funnel = {r["batch_date"]: r for r in jobs.load_funnel(feed, stored).collect()}
    assert sum(r["inserted_rows"] for r in funnel.values()) == N - N // 3
    assert sum(r["distinct_keys"] for r in funnel.values()) == N - N // 3 + 10
    legacy = feed.select("unique_key", "created_date", "complaint_type", "descriptor", "latitude", "longitude")
    dup = {r["unique_key"]: r["n_rows"] for r in migration_blockers(legacy).where("reason = 'duplicate_key'").collect()}
    assert dup == {"1": N // 3}
