"""The jobs run one after another against one warehouse, as an operator would run them."""

from pyspark.sql import functions as F

from requestflow.operators.migration import migrate
from requestflow.plans import dated_runs, jobs
from requestflow.plans.jobs import Warehouse
from requestflow.session import new_database, new_run_dir
from requestflow.streaming import ingest


def test_operator_sequence(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/request_feed.parquet")
    runs = spark.read.parquet(f"{sf0001}/load_runs.parquet")
    wh = Warehouse(new_database(spark, "ops"))

    first = jobs.scheduled_load(spark, feed, wh, "2025-07-01")
    assert first.count() == spark.table(wh.requests).count() > 0
    jobs.backfill(spark, feed, wh, "2025-06-01", "2025-06-30", mode="week")
    owed = dated_runs.catch_up(spark, feed, runs, wh, "2025-07-02", "2025-07-31").collect()
    assert {r["run_date"] for r in owed} == {r["run_date"] for r in jobs.owed_runs(spark, runs, "2025-07-02", "2025-07-31").collect()}

    keyed = spark.table(wh.requests)
    assert keyed.groupBy("unique_key").count().where("count > 1").count() == 0
    partitioned = spark.table(wh.requests_partitioned)
    assert partitioned.groupBy("unique_key").count().where("count > 1").count() == 0
    # every key loaded into the keyed table by the daily runs is in the partitioned table too
    assert keyed.join(partitioned, "unique_key", "left_anti").count() == 0

    pages = ingest.landed_page_stream(spark, sf0001, glob="landed_pages.parquet")
    query = ingest.ingest_stream(spark, pages, keyed, wh, f"{new_run_dir(spark, 'ops-stream')}/checkpoint")
    query.awaitTermination()
    appended = ingest.appended_rows(spark, wh)
    assert appended.join(keyed, "unique_key", "left_semi").count() == 0
    held, streamed = keyed.count(), appended.count()
    ingest.load_streamed(spark, wh)
    keyed = spark.table(wh.requests)
    assert keyed.count() == held + streamed == keyed.select("unique_key").distinct().count()

    marts = {r["table_name"]: r["n_rows"] for r in jobs.refresh_marts(spark, wh).collect()}
    assert marts["dim_time"] == keyed.where(F.col("created_date").isNotNull()).count()

    legacy = f"{wh.db}.legacy_requests"
    spark.read.parquet(f"{sf0001}/legacy_requests.parquet").write.format("parquet").saveAsTable(legacy)
    assert migrate(spark, legacy)[0] is False
