"""Streaming ingest of landed JSON pages on top of an already loaded request table.

The loaded table (the base) is only read; the stream keeps the rows it adds in its own
table, ``stream_candidates``, until ``load_streamed`` moves them to the keyed table. Each
landed page is one batch. Pages whose body is not a JSON array, or that are
non-empty but lack a required field in every object, are quarantined whole with
their reason; empty pages are skipped. The other pages are exploded into records,
cleaned, refused rows are set aside, and a key enters once: the first accepted record
by (landed_at, page_id, position), and only if the table does not hold it yet.

Pages may reach the stream in any order and in any split over micro-batches. Each
micro-batch therefore keeps its first row per key with its landing order, and the first
of these over all micro-batches is the row that counts, so the result does not depend on
how files were read. Per-type daily counts follow from the same rows.

Exactly-once without a transactional table format: everything a micro-batch writes
goes into partition ``batch_id = N`` of its tables, written with dynamic partition
overwrite. A micro-batch replayed after a failure replaces exactly the same rows, and the
checkpoint records which pages are done, so a restart resumes where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from requestflow.operators.cleaning import clean
from requestflow.operators.dedupe import first_wins
from requestflow.operators.loading import insert_ignore, new_keys_of_small_batch, split_rejects, stage
from requestflow.plans.jobs import Warehouse
from requestflow.plans.models import complaint_summary, staging
from requestflow.schema import LANDED_PAGE_SCHEMA, REQUEST_COLUMNS
from requestflow.session import new_run_dir
from requestflow.sources.landed import explode_records, quarantine_reason, with_page_status

APPENDED_COLUMNS = REQUEST_COLUMNS + ("load_date",)
PAGE_ORDER = ("landed_at", "page_id", "position")


def landed_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream a stored table of pages, whether a folder of files or a single file."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return landed_page_stream(spark, path)
    return landed_page_stream(spark, place.getParent().toString(), glob=place.getName())


def landed_page_stream(spark: SparkSession, folder: str, glob: str | None = None,
                       max_files_per_trigger: int = 100) -> DataFrame:
    """Stream the Parquet files of a landing folder (oldest files first), one row per page."""
    reader = (
        spark.readStream.schema(LANDED_PAGE_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .option("latestFirst", "false")
    )
    if glob:
        # Other folders beside the file are no partitions of it.
        reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return reader.parquet(folder)


# Inserts that overwrite replace only the partitions they write to.
_DYNAMIC = "OPTIONS ('partitionOverwriteMode' = 'dynamic')"


# Tables the stream writes, one partition per micro-batch: name -> columns before batch_id.
STREAM_TABLES = {
    "stream_candidates": "unique_key BIGINT, created_date TIMESTAMP_NTZ, complaint_type STRING, descriptor STRING, "
                         "latitude DOUBLE, longitude DOUBLE, load_date DATE, landed_at TIMESTAMP_NTZ, page_id BIGINT, position INT",
    "stream_quarantine": "page_id BIGINT, batch_date DATE, landed_at TIMESTAMP_NTZ, reason STRING, body STRING",
    "stream_rejected": "page_id BIGINT, position INT, unique_key BIGINT, created_date TIMESTAMP_NTZ, "
                       "complaint_type STRING, descriptor STRING, latitude DOUBLE, longitude DOUBLE, reject_reason STRING",
}


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream a landing folder holding one JSON file per page, oldest files first.

    Each file is read whole as one page: ``page_id`` is a hash of its path, ``landed_at``
    its modification time (as UTC wall-clock time) and ``batch_date`` comes from a
    ``batch_date=YYYY-MM-DD`` folder in its path, or the landing day when there is none.
    """
    pages = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .load(folder)
    )
    path = F.col("_metadata.file_path")
    landed_at = F.expr(
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    )
    folder_date = F.regexp_extract(path, r"batch_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return pages.select(
        F.xxhash64(path).alias("page_id"),
        F.coalesce(F.when(folder_date != "", folder_date).cast("date"), F.to_date(landed_at)).alias("batch_date"),
        landed_at.alias("landed_at"),
        F.col("value").alias("body"),
    )


def _create_tables(spark: SparkSession, wh: Warehouse, base: DataFrame) -> None:
    for name, cols in STREAM_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.table(name)} ({cols}, batch_id BIGINT) "
            f"USING parquet {_DYNAMIC} PARTITIONED BY (batch_id)"
        )
    if not spark.catalog.tableExists(wh.type_day_base):
        complaint_summary(staging(base)).write.format("parquet").saveAsTable(wh.type_day_base)


def _overwrite_partition(df: DataFrame, table: str, batch_id: int) -> None:
    spark = df.sparkSession
    cols = spark.table(table).columns
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).select(*cols).write.mode("overwrite").insertInto(table)


def process_pages(pages: DataFrame, batch_id: int, base: DataFrame, wh: Warehouse, work_dir: str) -> None:
    """Load one micro-batch of landed pages; safe to run again for the same ``batch_id``.

    The micro-batch's first rows are staged under ``work_dir`` (a fresh folder per
    attempt), as the key lookup reads them twice.
    """
    spark = pages.sparkSession
    status = with_page_status(pages).withColumn("reason", quarantine_reason(pages)).persist()
    try:
        _overwrite_partition(
            status.where(F.col("reason").isNotNull()).select("page_id", "batch_date", "landed_at", "reason", "body"),
            wh.stream_quarantine,
            batch_id,
        )
        usable = status.where(F.col("is_valid") & ~F.col("is_empty") & F.col("reason").isNull())
        records = explode_records(usable, keep=("page_id", "batch_date", "landed_at"), objects="objects")
        cleaned = clean(records, keep=("page_id", "batch_date", "landed_at", "position"))
        accepted, rejected = split_rejects(cleaned)
        _overwrite_partition(rejected, wh.stream_rejected, batch_id)
        first = first_wins(accepted, keys=["unique_key"], order_by=PAGE_ORDER)
        staged = stage(first, f"{work_dir}/batch_id={batch_id}/{uuid.uuid4().hex}")
        new_rows = new_keys_of_small_batch(staged, base).withColumn("load_date", F.col("batch_date"))
        _overwrite_partition(new_rows, wh.stream_candidates, batch_id)
    finally:
        status.unpersist()


def ingest_stream(spark: SparkSession, pages: DataFrame, base: DataFrame, wh: Warehouse,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a stream of landed pages; ``base`` is the already loaded table.

    New requests go to ``wh.stream_candidates``, refused rows to ``wh.stream_rejected``
    and set-aside pages to ``wh.stream_quarantine``. With ``available_now`` it processes every page not yet
    processed, then stops. Micro-batch staging lives next to the checkpoint.
    """
    _create_tables(spark, wh, base)
    work_dir = f"{checkpoint.rstrip('/')}_staging"

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_pages(batch, batch_id, base, wh, work_dir)

    writer = pages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows the stream has added so far: the first per key in landing order."""
    return first_wins(spark.table(wh.stream_candidates), keys=["unique_key"], order_by=PAGE_ORDER).select(*APPENDED_COLUMNS)


def type_day_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Current per-type daily counts: base counts plus those of the streamed rows."""
    return (
        spark.table(wh.type_day_base)
        .unionByName(complaint_summary(staging(appended_rows(spark, wh))))
        .groupBy("complaint_type", "complaint_day")
        .agg(F.sum("complaint_count").cast("bigint").alias("complaint_count"))
    )


def load_streamed(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Append streamed rows to the keyed table, where marts and later loads see them.

    Keys the table holds stay as they are, so running it again appends nothing. A table
    that tells where its rows come from gets ``stream`` in ``loaded_by``.
    """
    rows = appended_rows(spark, wh).withColumn("loaded_by", F.lit("stream"))
    return insert_ignore(rows, wh.requests, f"{new_run_dir(spark, 'streamed')}/inserted", order_by=("load_date",))
