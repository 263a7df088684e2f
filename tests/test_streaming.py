import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from requestflow.operators.cleaning import clean
from requestflow.operators.loading import split_rejects
from requestflow.plans.jobs import Warehouse
from requestflow.plans.models import complaint_summary, staging
from requestflow.session import new_database
from requestflow.sources import landed
from requestflow.streaming import ingest


def landing_parts(sf_dir, n_files):
    """The landed pages in landing order, split into ``n_files`` Arrow tables."""
    table = pq.read_table(f"{sf_dir}/landed_pages.parquet").sort_by([("landed_at", "ascending"), ("page_id", "ascending")])
    size = -(-table.num_rows // n_files)
    return [table.slice(i * size, size) for i in range(n_files)]


def land(folder, part, i):
    """Write one landing file, with modification times that follow landing order."""
    path = os.path.join(folder, f"pages-{i:03d}.parquet")
    pq.write_table(part, path)
    os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def expected_rows(spark, sf_dir):
    """Batch formulation: first accepted record per key in landing order, absent from the stored table."""
    pages = spark.read.parquet(f"{sf_dir}/landed_pages.parquet")
    status = landed.with_page_status(pages).withColumn("reason", landed.quarantine_reason(pages))
    usable = status.where(F.col("is_valid") & ~F.col("is_empty") & F.col("reason").isNull())
    records = landed.explode_records(usable, keep=("page_id", "batch_date", "landed_at"))
    accepted, _ = split_rejects(clean(records, keep=("page_id", "batch_date", "landed_at", "position")))
    order = Window.partitionBy("unique_key").orderBy("landed_at", "page_id", "position")
    first = accepted.withColumn("_rn", F.row_number().over(order)).where("_rn = 1")
    stored = spark.read.parquet(f"{sf_dir}/stored_requests.parquet")
    new = first.join(stored.select("unique_key"), "unique_key", "left_anti")
    return sorted(
        (tuple(r)
         for r in new.select(
            "unique_key", "created_date", "complaint_type", "descriptor", "latitude", "longitude",
            F.col("batch_date").alias("load_date"),
        ).collect()),
        key=repr,
    )


def run(spark, folder, stored, wh, checkpoint):
    pages = ingest.landed_page_stream(spark, folder, max_files_per_trigger=1)
    query = ingest.ingest_stream(spark, pages, stored, wh, checkpoint)
    query.awaitTermination()
    assert query.exception() is None


def test_stream_restart_matches_batch(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    parts = landing_parts(sf0001, 3)
    folder = tempfile.mkdtemp(prefix="landing-")
    land(folder, parts[0], 0)
    land(folder, parts[1], 1)
    wh = Warehouse(new_database(spark, "stream"))
    checkpoint = tempfile.mkdtemp(prefix="checkpoint-")
    run(spark, folder, stored, wh, checkpoint)
    first_part = ingest.appended_rows(spark, wh).count()
    land(folder, parts[2], 2)
    run(spark, folder, stored, wh, checkpoint)
    got = sorted((tuple(r) for r in ingest.appended_rows(spark, wh).collect()), key=repr)
    assert 0 < first_part < len(got)
    assert got == expected_rows(spark, sf0001)
    # a rerun with nothing new appends nothing
    run(spark, folder, stored, wh, checkpoint)
    assert sorted((tuple(r) for r in ingest.appended_rows(spark, wh).collect()), key=repr) == got
    # counts kept per micro-batch equal the summary over stored plus appended rows
    appended = ingest.appended_rows(spark, wh).drop("load_date")
    full = stored.drop("load_date").unionByName(appended)
    expected_counts = sorted((tuple(r) for r in complaint_summary(staging(full)).collect()), key=repr)
    assert sorted((tuple(r) for r in ingest.type_day_counts(spark, wh).collect()), key=repr) == expected_counts
    quarantined = {r["page_id"] for r in spark.table(wh.stream_quarantine).collect()}
    pages = spark.read.parquet(f"{sf0001}/landed_pages.parquet")
    assert quarantined == {r["page_id"] for r in landed.quarantined_pages(pages).collect()}


def test_replayed_micro_batch_changes_nothing(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    wh = Warehouse(new_database(spark, "replay"))
    pages = spark.read.parquet(f"{sf0001}/landed_pages.parquet")
    ingest._create_tables(spark, wh, stored)
    work = tempfile.mkdtemp(prefix="stream-work-")
    ingest.process_pages(pages, 0, stored, wh, work)
    once = sorted((tuple(r) for r in spark.table(wh.stream_candidates).collect()), key=repr)
    ingest.process_pages(pages, 0, stored, wh, work)
    assert sorted((tuple(r) for r in spark.table(wh.stream_candidates).collect()), key=repr) == once
    # the same pages again as a later micro-batch add nothing
    ingest.process_pages(pages, 1, stored, wh, work)
    assert sorted((tuple(r) for r in ingest.appended_rows(spark, wh).collect()), key=repr) == expected_rows(spark, sf0001)


def test_winners_do_not_depend_on_micro_batches(spark, sf0001):
    """Pages that arrive out of order, one file at a time, load the same rows."""
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    folder = tempfile.mkdtemp(prefix="landing-")
    for i, part in enumerate(reversed(landing_parts(sf0001, 4))):
        land(folder, part, i)
    wh = Warehouse(new_database(spark, "shuffled"))
    run(spark, folder, stored, wh, tempfile.mkdtemp(prefix="checkpoint-"))
    assert sorted((tuple(r) for r in ingest.appended_rows(spark, wh).collect()), key=repr) == expected_rows(spark, sf0001)


def test_stream_from_json_files_matches_batch(spark, sf0001):
    """Pages landed as one JSON file each, in landing order, load the same rows."""
    table = pq.read_table(f"{sf0001}/landed_pages.parquet").sort_by(
        [("landed_at", "ascending"), ("page_id", "ascending")]
    )
    folder = tempfile.mkdtemp(prefix="landing-json-")
    for i, page in enumerate(table.to_pylist()):
        day_dir = os.path.join(folder, f"batch_date={page['batch_date'].isoformat()}")
        os.makedirs(day_dir, exist_ok=True)
        path = os.path.join(day_dir, f"page-{page['page_id']}.json")
        with open(path, "w", encoding="utf-8") as f:
            f.write(page["body"])
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    wh = Warehouse(new_database(spark, "files"))
    pages = ingest.landed_file_stream(spark, folder, max_files_per_trigger=40)
    query = ingest.ingest_stream(spark, pages, stored, wh, tempfile.mkdtemp(prefix="checkpoint-"))
    query.awaitTermination()
    assert query.exception() is None
    got = sorted((tuple(r) for r in ingest.appended_rows(spark, wh).collect()), key=repr)
    assert got == expected_rows(spark, sf0001)
    assert spark.table(wh.stream_quarantine).count() == landed.quarantined_pages(
        spark.read.parquet(f"{sf0001}/landed_pages.parquet")).count()
