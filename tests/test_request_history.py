"""The history of requests, grown batch by batch and all at once."""

from pyspark.sql import functions as F

from requestflow.plans.jobs import Warehouse
from requestflow.plans.request_history import add_versions, numbered_versions, start_history
from requestflow.session import new_database


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batches_may_come_apart_or_again(spark, odd):
    stored, feed = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("stored_requests", "request_feed"))
    histories = []
    for cuts in ([], ["2025-09-01", "2026-03-01"]):
        wh = Warehouse(new_database(spark, "history"))
        start_history(spark, stored, wh)
        for first, last in zip(["2000-01-01", *cuts], [*cuts, "2100-01-01"]):
            add_versions(spark, feed.where((F.col("batch_date") >= first) & (F.col("batch_date") < last)), wh)
        assert add_versions(spark, feed, wh).count() == 0
        histories.append(numbered_versions(spark.table(wh.request_versions)))
    once, apart = map(rows, histories)
    assert once == apart and max(row[1] for row in once) > 1
    current = histories[1].where("is_current").drop("version", "is_current")
    assert rows(current) == rows(spark.table(wh.current_requests).select(*current.columns))
