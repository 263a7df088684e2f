"""Queries give the same rows whether tables are single files or partitioned folders."""

import os
import shutil
import tempfile

import pytest

from requestflow.plans import ingest_jobs, load_jobs, report_jobs

QUERIES = {
    "stored_table": load_jobs.stored_table,
    "materialized_mart": load_jobs.materialized_mart,
    "staging_view": report_jobs.staging_view,
    "refresh_marts": load_jobs.refresh_marts,
    "run_quality_checks": load_jobs.run_quality_checks,
    "stream_ingest": load_jobs.stream_ingest,
    "stream_type_day_counts": load_jobs.stream_type_day_counts,
    "top_types_in_load_range": report_jobs.top_types_in_load_range,
    "parse_json_records": ingest_jobs.parse_json_records,
}


@pytest.fixture(scope="module")
def folders(spark, sf0001):
    """The tables of sf0.001, with the loaded table partitioned and the pages in four files."""
    root = tempfile.mkdtemp(prefix="layout-")
    for name in os.listdir(sf0001):
        if name not in ("stored_requests.parquet", "landed_pages.parquet"):
            source = os.path.join(sf0001, name)
            (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, os.path.join(root, name))
    spark.read.parquet(f"{sf0001}/stored_requests.parquet").write.partitionBy("load_date").parquet(f"{root}/stored_requests.parquet")
    spark.read.parquet(f"{sf0001}/landed_pages.parquet").repartition(4).write.parquet(f"{root}/landed_pages.parquet")
    return root


def rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_for_files_and_folders(spark, sf0001, folders, name):
    whole = rows(QUERIES[name](spark, sf0001))
    assert whole
    assert rows(QUERIES[name](spark, folders)) == whole


def test_staging_view_shows_later_loads(spark, folders):
    before = report_jobs.staging_view(spark, folders).count()
    spark.read.parquet(f"{folders}/stored_requests.parquet").where("created_date IS NOT NULL").limit(5).write.mode("append").partitionBy(
        "load_date").parquet(f"{folders}/stored_requests.parquet")
    assert spark.table("stg_requests").count() == before + 5
