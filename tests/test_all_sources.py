"""All sources in one keyed table: the same rows however the pages arrive, and no row twice."""

import tempfile

from requestflow.plans import all_sources
from requestflow.plans.jobs import Warehouse
from requestflow.session import new_database
from requestflow.streaming import ingest
from tests.test_streaming import land, landing_parts


def test_pages_at_once_or_one_by_one(spark, sf0001):
    stored, feed = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("stored_requests", "request_feed"))
    loaded = []
    for steps in (1, 3):
        wh, folder, checkpoint = Warehouse(new_database(spark, "sources")), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="checkpoint-")
        all_sources.start_from(spark, stored, wh)
        all_sources.load_batches(spark, feed, wh)
        for i, part in enumerate(landing_parts(sf0001, steps)):
            land(folder, part, i)
            all_sources.load_pages(spark, ingest.landed_page_stream(spark, folder), wh, checkpoint)
        loaded.append(sorted((tuple(r) for r in spark.table(wh.requests).collect()), key=repr))
        if steps == 1:
            # Every source again adds nothing, the pages also as files that the stream hasn't seen.
            land(folder, landing_parts(sf0001, 1)[0], 9)
            assert all_sources.load_batches(spark, feed, wh).count() == 0
            assert all_sources.load_pages(spark, ingest.landed_page_stream(spark, folder), wh, checkpoint).count() == 0
            assert spark.table(wh.requests).count() == len(loaded[0])
            assert spark.table(wh.rejected_rows).count() > 0 and spark.table(wh.stream_quarantine).count() > 0
    assert loaded[0] == loaded[1]


def test_a_stopped_stream_loses_nothing(spark, sf0001):
    """The stream has read the pages, but stopped before its rows went to the keyed table."""
    stored = spark.read.parquet(f"{sf0001}/stored_requests.parquet")
    wh, folder, checkpoint = Warehouse(new_database(spark, "sources")), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="checkpoint-")
    all_sources.start_from(spark, stored, wh)
    land(folder, landing_parts(sf0001, 1)[0], 0)
    ingest.ingest_stream(spark, ingest.landed_page_stream(spark, folder), spark.table(wh.requests), wh, checkpoint).awaitTermination()
    assert spark.table(wh.requests).count() == stored.count()
    added = all_sources.load_pages(spark, ingest.landed_page_stream(spark, folder), wh, checkpoint)
    assert added.count() == ingest.appended_rows(spark, wh).count() > 0
    assert {r["loaded_by"] for r in added.collect()} == {"stream"}
