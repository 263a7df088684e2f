"""Physical plans: pruning reaches the scan, top-k avoids a global sort, no Python UDFs."""

import pytest

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import with_period_start
from requestflow.plans import ingest_jobs, models, report_jobs
from requestflow.session import new_database


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_benchmark_prunes_partitions(spark, sf0001):
    db = new_database(spark, "plan")
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    with_period_start(stored, "week").write.partitionBy("period_start").format("parquet").saveAsTable(f"{db}.p")
    df = models.top_types(spark.table(f"{db}.p"), "2025-05-01", "2025-05-31", mode="week")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(period_start" in text
    assert "TakeOrderedAndProject" in text
    flat = plan(report_jobs.top_types_in_load_range(spark, sf0001))
    assert "PushedFilters: [IsNotNull(load_date), GreaterThanOrEqual(load_date,2025-05-01)" in flat
    assert "ReadSchema: struct<complaint_type:string,load_date:date>" in flat


@pytest.mark.parametrize("name", ["top_complaints", "top_type_descriptor", "top_types_in_load_range"])
def test_top_k_uses_take_ordered(spark, sf0001, name):
    assert "TakeOrderedAndProject" in plan(getattr(report_jobs, name)(spark, sf0001))


def test_cleaning_is_one_narrow_stage(spark, sf0001):
    text = plan(clean(spark.read.parquet(f"{sf0001}/request_feed.parquet")))
    assert "Exchange" not in text


REPORTS = [n for n in dir(report_jobs) if not n.startswith("_") and n.islower() and callable(getattr(report_jobs, n))
           and getattr(getattr(report_jobs, n), "__module__", "") == report_jobs.__name__]
INGEST = [n for n in dir(ingest_jobs) if not n.startswith("_") and n.islower() and callable(getattr(ingest_jobs, n))
          and getattr(getattr(ingest_jobs, n), "__module__", "") == ingest_jobs.__name__ and n != "json_round_trip"
          and not n.endswith("_sql")]


@pytest.mark.parametrize("name", sorted(REPORTS + INGEST))
def test_no_python_udf(spark, sf0001, name):
    module = report_jobs if name in REPORTS else ingest_jobs
    text = plan(getattr(module, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in text


def test_bucketed_keyed_table_is_not_shuffled(spark, sf0001):
    from pyspark.sql import functions as F

    from requestflow.operators.loading import create_keyed_table, new_keys_of_small_batch

    db = new_database(spark, "bucketed")
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    create_keyed_table(spark, f"{db}.requests", stored, buckets=4)
    batch = spark.range(0, 100_000).select(F.col("id").alias("unique_key"), F.lit("x").alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(new_keys_of_small_batch(batch, spark.table(f"{db}.requests")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    table_scan = [line for line in text.splitlines() if f"{db}.requests" in line]
    assert table_scan and all("Bucketed: true" in line for line in table_scan)
    for i, line in enumerate(text.splitlines()):
        if f"{db}.requests" in line:
            above = text.splitlines()[max(0, i - 3):i]
            assert not any("Exchange" in a for a in above)
