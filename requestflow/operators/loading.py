"""Loading clean batches into the keyed tables with insert-ignore semantics.

Stored rows never change: a batch contributes only keys the table does not hold yet,
and within the batch the first row per key wins. Rows the typed table would refuse
(text over 100 characters) are set aside first, so they never block a load.

The deduplicated batch is staged to the job's folder first. The key lookup is then
done in two joins so the big table is never shuffled for a small batch: stored keys
are semi-joined against the staged batch's keys (AQE turns this into a broadcast of
the batch keys when they are small at run time, and keeps a sort-merge join when
they are not), and the batch is anti-joined against that short hit list, which is
staged too. The new rows are what the caller gets back. They are staged again before they
are appended, unless the table held none of the batch: then the staged batch is that copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.parsing import reject_reason
from requestflow.functions.periods import check_mode, period_start
from requestflow.operators.dedupe import first_wins
from requestflow.schema import PARTITIONED_COLUMNS, REQUEST_COLUMNS


# A new keyed table has a bucket per so many rows of its source, so that one task can sort a
# bucket in memory, also when later loads make it several times as large.
BUCKET_ROWS = 250_000
LEAST_BUCKETS, MOST_BUCKETS = 16, 100_000


def split_rejects(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; rejected rows carry a ``reject_reason``."""
    marked = batch.withColumn("reject_reason", reject_reason())
    accepted = marked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = marked.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


# Refused rows are kept as they were typed, with where they came from as far as the source tells.
REJECT_COLUMNS = {
    "ingest_seq": "bigint", "batch_date": "date", "page_id": "bigint", "position": "int", "unique_key": "bigint",
    "created_date": "timestamp_ntz", "complaint_type": "string", "descriptor": "string", "latitude": "double",
    "longitude": "double", "reject_reason": "string", "run_date": "date",
}


def store_rejects(rejected: DataFrame, table: str, run_date: str | Column = "run_date") -> None:
    """Keep refused rows with their reason in ``table``, partitioned by ``run_date``.

    The table is created with dynamic partition overwrite, so each run replaces only
    its own partitions and rerunning a day does not store its refused rows twice.
    """
    spark = rejected.sparkSession
    rejected = rejected.withColumn("run_date", F.col(run_date) if isinstance(run_date, str) else run_date)
    known = [(F.col(c) if c in rejected.columns else F.lit(None)).cast(t).alias(c) for c, t in REJECT_COLUMNS.items()]
    # One file for a day of few refused rows, several for a day of many.
    rows = rejected.select(*known).hint("rebalance", "run_date")
    if spark.catalog.tableExists(table):
        rows.write.mode("overwrite").insertInto(table)
    else:
        rows.write.partitionBy("run_date").option("partitionOverwriteMode", "dynamic").format("parquet").saveAsTable(table)


def reject_counts(clean: DataFrame, by: str = "batch_date") -> DataFrame:
    """Per batch: ``total`` clean rows and ``failed`` rows the typed table refuses."""
    return clean.groupBy(by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(reject_reason().isNotNull()).alias("failed"),
    )


def new_keys_only(batch: DataFrame, existing_keys: DataFrame, key: str = "unique_key") -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing_keys`` (one anti-join).

    Use this when the batch is about as large as the table (whole-feed jobs); AQE
    broadcasts the key side if it turns out small and sort-merges otherwise.
    """
    return batch.join(existing_keys.select(key), key, "left_anti")


def new_keys_of_small_batch(batch: DataFrame, existing_keys: DataFrame, key: str = "unique_key",
                            stage_path: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing_keys``, without shuffling the table.

    The table's keys are semi-joined against the batch's keys (broadcast by AQE when
    they are small at run time), and the batch is anti-joined against that short hit
    list. Only keys between the batch's smallest and largest are looked up: keys grow with time
    and files are sorted by key, so the scan skips what was loaded long before.
    ``batch`` is read several times, so pass a materialized (staged) batch. With a
    ``stage_path`` the hit list is stored there: its size is then known, so a short one is
    broadcast and the batch isn't shuffled, and with no hits ``batch`` itself is returned.
    """
    least, most = batch.agg(F.min(key), F.max(key)).first()
    if least is not None:
        existing_keys = existing_keys.where(F.col(key).between(least, most))
    hits = existing_keys.select(key).join(batch.select(key), key, "left_semi")
    if stage_path:
        hits = stage(hits, stage_path)
        if hits.isEmpty():
            return batch
    return batch.join(hits, key, "left_anti")


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back: a durable cut in the lineage."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_keyed_table(spark: SparkSession, table: str, source: DataFrame | None = None,
                       buckets: int | None = None, key: str = "unique_key", more: dict[str, str] | None = None) -> None:
    """Create the keyed request table if absent, empty or from ``source``.

    ``more`` names further columns and their types. The number of ``buckets`` follows from the rows of ``source``.

    The table is bucketed by ``key`` and records its bucket count: joins on the key then read the
    table bucket by bucket and shuffle only the other side, so a large batch's key
    lookup never moves the stored keys across the network.
    """
    if spark.catalog.tableExists(table):
        return
    if buckets is None:
        held = 0 if source is None else source.count()
        buckets = min(max(-(-held // BUCKET_ROWS), LEAST_BUCKETS), MOST_BUCKETS)
    types = ("BIGINT", "TIMESTAMP_NTZ", "STRING", "STRING", "DOUBLE", "DOUBLE")
    columns = dict(zip(REQUEST_COLUMNS, types)) | (more or {})
    cols = ", ".join(f"{c} {t}" for c, t in columns.items())
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet OPTIONS ('compression' = 'zstd') CLUSTERED BY ({key}) INTO {buckets} BUCKETS "
              f"TBLPROPERTIES ('key_buckets' = '{buckets}')")
    if source is not None:
        append_keyed(source.select(*columns), table, key)


def append_keyed(rows: DataFrame, table: str, key: str = "unique_key", overwrite: bool = False) -> None:
    """Append to a keyed table, or replace its rows, with one task, and so one file sorted by key, per bucket."""
    properties = {r["key"]: r["value"] for r in rows.sparkSession.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if "key_buckets" in properties:
        rows = rows.repartition(int(properties["key_buckets"]), key).sortWithinPartitions(key)
    rows.write.insertInto(table, overwrite=overwrite)


def insert_ignore(batch: DataFrame, table: str, stage_path: str, key: str = "unique_key",
                  order_by: Iterable[str | Column] = ("ingest_seq",)) -> DataFrame:
    """Append the first accepted row of each key the table lacks; return the appended rows.

    ``batch`` holds clean rows (any number of batch days); refused rows must already
    be split off. The deduplicated batch is staged once, so its keys and rows are read
    from that copy rather than recomputed. Loading the same rows again appends nothing.
    """
    spark = batch.sparkSession
    create_keyed_table(spark, table)
    target_cols = spark.table(table).columns
    winners = stage(first_wins(batch, keys=[key], order_by=order_by), f"{stage_path}/batch")
    new_rows = new_keys_of_small_batch(winners, spark.table(table), key, f"{stage_path}/held")
    staged = new_rows.select(*target_cols)
    if new_rows is not winners:
        staged = stage(staged, f"{stage_path}/new")
    append_keyed(staged, table, key)
    return staged


def create_partitioned_table(spark: SparkSession, table: str, mode: str = "week",
                             source: DataFrame | None = None) -> None:
    """Create the partitioned table (partition column ``period_start``) and record its mode.

    An existing table created with a different mode raises.
    """
    check_mode(mode)
    if spark.catalog.tableExists(table):
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        recorded = props.get("partition_mode")
        if recorded is not None and recorded != mode:
            raise ValueError(f"{table} is partitioned by {recorded}, not {mode}")
        return
    cols = "unique_key BIGINT, created_date TIMESTAMP_NTZ, complaint_type STRING, descriptor STRING, " \
           "latitude DOUBLE, longitude DOUBLE, load_date DATE, period_start DATE"
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING parquet OPTIONS ('compression' = 'zstd') PARTITIONED BY (period_start) "
        f"TBLPROPERTIES ('partition_mode' = '{mode}')"
    )
    if source is not None:
        # Ranges of (period, key) keep each task to a few adjacent partitions, and the
        # sampled bounds split a period that holds a large share of the rows.
        seeded = with_period_start(source, mode).select(*PARTITIONED_COLUMNS)
        seeded.repartitionByRange("period_start", "unique_key").write.insertInto(table)


def with_period_start(df: DataFrame, mode: str) -> DataFrame:
    return df.withColumn("period_start", period_start("load_date", mode))


def ensure_partitions(spark: SparkSession, table: str, load_dates: DataFrame, mode: str = "week",
                      col: str = "load_date") -> list:
    """Create the table if absent and add every period partition the given dates need.

    Returns the period starts that were added; running it again adds nothing. The
    distinct periods are collected to the driver: there is at most one per calendar
    day of the input, a bound set by the calendar rather than by the data volume.
    """
    create_partitioned_table(spark, table, mode)
    wanted = sorted(
        r[0] for r in load_dates.select(period_start(col, mode).alias("p")).distinct().collect() if r[0] is not None
    )
    existing = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    missing = [d for d in wanted if d.isoformat() not in existing]
    if missing:
        specs = " ".join(f"PARTITION (period_start = DATE'{d.isoformat()}')" for d in missing)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    return missing


def load_partitioned(batch: DataFrame, table: str, stage_path: str, mode: str = "week",
                     key: str = "unique_key", order_by: Iterable[str | Column] = ("ingest_seq",),
                     first_rows: bool = False) -> DataFrame:
    """Insert-ignore into the partitioned table; keys stay unique across all partitions.

    ``batch`` holds accepted clean rows with a ``load_date``. The needed partitions are
    created first; new rows are written into their ``period_start`` partitions.
    ``first_rows`` tells that ``batch`` is stored and has one row per key already, as
    ``insert_ignore`` returns it, so it is neither deduplicated nor staged again.
    """
    check_mode(mode)
    spark = batch.sparkSession
    ensure_partitions(spark, table, batch, mode)
    winners = batch if first_rows else stage(first_wins(batch, keys=[key], order_by=order_by), f"{stage_path}/batch")
    new_rows = new_keys_of_small_batch(winners, spark.table(table), key, f"{stage_path}/held")
    staged = with_period_start(new_rows, mode).select(*PARTITIONED_COLUMNS)
    if new_rows is not winners:
        staged = stage(staged, f"{stage_path}/new")
    # One file for a small partition, several for a large one.
    staged.hint("rebalance", "period_start").write.insertInto(table)
    return staged
