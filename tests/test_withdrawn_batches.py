"""Tables after a withdrawal against tables that never saw the withdrawn batches."""

from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import split_rejects
from requestflow.plans.jobs import Warehouse
from requestflow.plans.withdrawn_batches import load_with_origin, refresh_request_marts, withdraw
from requestflow.session import new_database

TABLES = ("requests", "requests_partitioned", "dim_complaint_type", "dim_location", "dim_time")


def contents(spark, wh):
    return {name: sorted((tuple(r) for r in spark.table(wh.table(name)).collect()), key=repr) for name in TABLES}


def test_tables_are_as_if_the_batches_never_arrived(spark, odd):
    stored, feed = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("stored_requests", "request_feed"))
    accepted = split_rejects(clean(feed))[0].checkpoint()
    start, end = "2025-09-10", "2025-12-20"
    corrected, never = Warehouse(new_database(spark, "corrected")), Warehouse(new_database(spark, "never"))
    load_with_origin(spark, stored, accepted, corrected)
    changed = withdraw(spark, accepted, corrected, start, end).collect()
    assert any(r.replaced_by_seq is None for r in changed) and any(r.replaced_by_seq is not None for r in changed)
    load_with_origin(spark, stored, accepted.where(~F.col("batch_date").between(start, end)), never)
    refresh_request_marts(spark, never)
    want = contents(spark, never)
    assert contents(spark, corrected) == want
    assert withdraw(spark, accepted, corrected, start, end).count() == 0
    assert contents(spark, corrected) == want
