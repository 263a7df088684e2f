"""End-to-end jobs: the daily load, the first load, backfills, mart refreshes.

Tables live in one catalog database (``Warehouse``): the keyed table ``requests``,
the partitioned table ``requests_partitioned``, the staging view, the marts, the
stored check results and the refused rows. Each job writes its intermediate results
under its own run folder in the shared checkpoint root, so a lost executor costs a
task retry, never the batch, and the driver only ever collects scalars.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.parsing import reject_reason
from requestflow.functions.periods import check_mode
from requestflow.operators.cleaning import clean, initial_window, stamp_load_date, time_window, typed
from requestflow.operators.dedupe import first_wins
from requestflow.operators.loading import (
    create_keyed_table,
    create_partitioned_table,
    insert_ignore,
    load_partitioned,
    new_keys_only,
    split_rejects,
    stage,
    store_rejects,
)
from requestflow.operators.quality import run_checks, store_results, summarize
from requestflow.plans.incremental import refresh_dim_time, replay_additions
from requestflow.plans.models import dim_complaint_type, dim_location, dim_time, register_staging_view, staging
from requestflow.schema import REQUIRED_COLUMNS
from requestflow.session import new_run_dir


# Tables (and views) kept in one warehouse database, by role.
WAREHOUSE_TABLES = (
    "requests",  # keyed table: one row per request, stored rows never change
    "requests_partitioned",  # the same rows with load_date, partitioned by period_start
    "stg_requests",  # staging view over requests
    "vw_complaint_summary",  # report views over the staging view
    "vw_complaint_trend",
    "vw_top_complaints",
    "dim_complaint_type",
    "dim_location",
    "dim_time",
    "dim_time_incremental",
    "type_parts",  # what each load added to dim_complaint_type
    "location_parts",  # and to dim_location
    "request_versions",  # every version of each request
    "current_requests",  # the view of the last ones
    "checks_by_week",  # the nine checks per load week
    "check_results",  # the nine checks per run, with the run time
    "run_results",  # one row per run date of a backfill: state, counts and check summary
    "rejected_rows",  # rows the typed tables refuse, with the reason, per run date
    "reject_counts",  # clean and refused rows per batch
    "stream_candidates",  # first rows per key the stream found, per micro-batch
    "stream_quarantine",  # pages the stream set aside whole, with the reason
    "stream_rejected",  # refused stream rows
    "type_day_base",  # per-type daily counts when the stream started
)


@dataclass(frozen=True)
class Warehouse:
    """Qualified names of the tables one set of jobs maintains inside catalog database ``db``."""

    db: str

    def table(self, name: str) -> str:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(f"unknown warehouse table {name!r}")
        return f"{self.db}.{name}"


for _name in WAREHOUSE_TABLES:
    setattr(Warehouse, _name, property(lambda self, _n=_name: self.table(_n)))
del _name


MART_TABLES = ("dim_complaint_type", "dim_location", "dim_time", "dim_time_incremental")


def materialize_table(df: DataFrame, table: str) -> None:
    """Replace ``table`` with the model's full result."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def refresh_marts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rebuild the three marts from the staging view and extend the incremental time dimension.

    Returns ``table_name, n_rows`` per mart, read back from the written tables.
    """
    stg = register_staging_view(spark, wh.requests, wh.stg_requests)
    materialize_table(dim_complaint_type(stg), wh.dim_complaint_type)
    materialize_table(dim_location(stg), wh.dim_location)
    materialize_table(dim_time(stg), wh.dim_time)
    refresh_dim_time(spark, stg, wh.dim_time_incremental)
    counts = [
        spark.table(wh.table(name)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in MART_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def check_batch_columns(batch: DataFrame) -> int:
    """Row count of the batch; raises when a required field is absent from every row."""
    present = [c for c in REQUIRED_COLUMNS if c in batch.columns]
    row = batch.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(c) for c in present]).first()
    n = row["_n"]
    if n:
        missing = [c for c in REQUIRED_COLUMNS if c not in present or row[c] == 0]
        if missing:
            raise ValueError(f"batch is missing required columns: {', '.join(missing)}")
    return n


DAILY_COUNTS_SCHEMA = (
    "run_date date, raw_rows bigint, clean_rows bigint, rejected_rows bigint, "
    "inserted_rows bigint, warnings bigint, failures bigint"
)


def run_day(spark: SparkSession, feed: DataFrame, wh: Warehouse, run_date, mode: str = "week",
            run_ts: dt.datetime | None = None) -> DataFrame:
    """Load one day end to end and return one row of counts.

    Clean the day's batch, set refused rows aside, append new keys to the keyed table,
    append to the partitioned table with ``load_date = run_date``, rebuild the marts,
    extend the incremental time dimension, run and store the nine checks. An empty
    batch writes nothing; rerunning a day appends no request rows.
    """
    check_mode(mode)
    day = dt.date.fromisoformat(str(run_date))
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    batch = feed.where(F.col("batch_date") == F.lit(day))
    raw_rows = check_batch_columns(batch)
    if raw_rows == 0:
        return spark.createDataFrame([(day, 0, 0, 0, 0, 0, 0)], DAILY_COUNTS_SCHEMA)
    run_dir = new_run_dir(spark, f"day-{day:%Y%m%d}")
    # Clean and refused row counts are gathered while the clean batch is written.
    observed = Observation(f"clean-{day:%Y%m%d}")
    cleaned = stage(
        clean(batch).observe(
            observed, F.count(F.lit(1)).alias("clean_rows"), F.count_if(reject_reason().isNotNull()).alias("refused")
        ),
        f"{run_dir}/clean",
    )
    accepted, rejected = split_rejects(cleaned)
    store_rejects(rejected.withColumn("run_date", F.lit(day)), wh.rejected_rows)
    create_keyed_table(spark, wh.requests)
    inserted = insert_ignore(accepted, wh.requests, f"{run_dir}/inserted")
    load_partitioned(stamp_load_date(accepted, day), wh.requests_partitioned, f"{run_dir}/partitioned", mode)
    refresh_marts(spark, wh)
    results = store_results(run_checks(staging(spark.table(wh.requests))), wh.check_results, run_ts)
    summary = summarize(results).first()
    counts = observed.get
    row = (day, raw_rows, counts["clean_rows"], counts["refused"], inserted.count(), summary["warnings"], summary["failures"])
    return spark.createDataFrame([row], DAILY_COUNTS_SCHEMA)


def first_run(spark: SparkSession, feed: DataFrame, wh: Warehouse, run_date, mode: str = "week",
              lookback_days: int = 365) -> DataFrame:
    """First load into empty tables: a year of records created up to the run day.

    The source holds what had arrived by the run day (``batch_date <= run_date``).
    Returns the loaded rows with ``load_date = run_date``.
    """
    check_mode(mode)
    day = dt.date.fromisoformat(str(run_date))
    run_dir = new_run_dir(spark, f"first-{day:%Y%m%d}")
    source = feed.where(F.col("batch_date") <= F.lit(day))
    cleaned = stage(clean(initial_window(source, day, lookback_days)), f"{run_dir}/clean")
    accepted, rejected = split_rejects(cleaned)
    store_rejects(rejected.withColumn("run_date", F.lit(day)), wh.rejected_rows)
    create_keyed_table(spark, wh.requests)
    create_partitioned_table(spark, wh.requests_partitioned, mode)
    insert_ignore(accepted, wh.requests, f"{run_dir}/inserted")
    loaded = load_partitioned(stamp_load_date(accepted, day), wh.requests_partitioned, f"{run_dir}/partitioned", mode)
    refresh_marts(spark, wh)
    return loaded.drop("period_start")


def scheduled_load(spark: SparkSession, feed: DataFrame, wh: Warehouse, run_date, mode: str = "week") -> DataFrame:
    """What a scheduled run does for ``run_date``: the first load when the keyed table is
    absent or empty, otherwise the daily load. Returns the job's rows (loaded rows for a
    first load, one row of counts for a daily load)."""
    has_rows = spark.catalog.tableExists(wh.requests) and not spark.table(wh.requests).isEmpty()
    if has_rows:
        return run_day(spark, feed, wh, run_date, mode)
    return first_run(spark, feed, wh, run_date, mode)


def backfill(spark: SparkSession, feed: DataFrame, wh: Warehouse, start, end, mode: str = "day") -> DataFrame:
    """Load every day of ``[start, end]`` as if each day's run had happened in order.

    Day ``d`` loads the records created on ``d`` with ``load_date = d``; so a key's row
    is the one with the earliest (created day, arrival order) among the range's clean
    rows, provided the table does not already hold the key. The whole range is one job:
    its output is committed at once, and a rerun (or a restart after a failure) adds
    nothing already loaded, so it ends equal to an uninterrupted run. Where the
    warehouse keeps the keyed table, the rows go there too and the marts are rebuilt once.
    """
    check_mode(mode)
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    run_dir = new_run_dir(spark, f"backfill-{start_d:%Y%m%d}-{end_d:%Y%m%d}")
    window = time_window(feed, start_d, end_d + dt.timedelta(days=1))
    # Read three times below (partition dates, refused rows, the load): parse once.
    accepted, rejected = split_rejects(stage(clean(window), f"{run_dir}/clean"))
    store_rejects(rejected.withColumn("run_date", F.to_date("created_date")), wh.rejected_rows)
    dated = accepted.withColumn("load_date", F.to_date("created_date"))
    loaded = load_partitioned(dated, wh.requests_partitioned, f"{run_dir}/partitioned", mode,
                              order_by=("load_date", "ingest_seq"))
    if spark.catalog.tableExists(wh.requests):
        # From the batch, not from the rows just partitioned: an earlier attempt may have stopped between the tables.
        insert_ignore(dated, wh.requests, f"{run_dir}/keyed", order_by=("load_date", "ingest_seq"))
        refresh_marts(spark, wh)
    return loaded.drop("period_start")


def owed_runs(spark: SparkSession, runs: DataFrame, start, as_of) -> DataFrame:
    """Run dates in ``[start, as_of]`` with no attempt that ended ``success`` or ``skipped``.

    ``attempts`` counts every attempt; ``last_state`` is the state of the latest attempt
    (by start time, then run id). The calendar spine has one row per day of the range.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(as_of)).cast("date"))).alias("run_date")
    )
    per_date = runs.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("state", F.struct("started_at", "run_id")).alias("last_state"),
        F.count_if(F.col("state").isin("success", "skipped")).alias("_done"),
    )
    return (
        days.join(per_date, "run_date", "left")
        .where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
        .select("run_date", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"), "last_state")
    )


def unloaded_batches(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Batch dates holding feed rows but no run attempt that ended ``success`` or ``skipped``."""
    per_batch = feed.groupBy("batch_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    per_run = runs.groupBy(F.col("run_date").alias("batch_date")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("state").isin("success", "skipped")).alias("_done"),
    )
    return (
        per_batch.join(per_run, "batch_date", "left")
        .where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
        .select("batch_date", "raw_rows", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))
    )


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Clean feed rows the typed table accepts (refused rows removed)."""
    return split_rejects(clean(feed))[0]


def first_inserts(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows that loading every batch in date order would insert: per key absent from
    ``stored``, the accepted row with the lowest arrival order (with its ``batch_date``)."""
    winners = first_wins(accepted_rows(feed), keys=["unique_key"], order_by=("ingest_seq",))
    return new_keys_only(winners, stored)


def load_funnel(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch: rows arriving, complete, clean, refused, distinct accepted keys, newly inserted.

    One scan parses each row once and flags it; one aggregate per (batch, parsed key)
    carries every count, so a key repeated on many rows is combined before its
    shuffle. Per-batch totals, distinct keys and the batch that first inserts each key
    are small aggregates on top of it.
    """
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    parsed = typed(feed.withColumn("_complete", complete), keep=("ingest_seq", "batch_date", "_complete"))
    is_clean = (
        F.col("_complete")
        & F.col("unique_key").isNotNull()
        & F.col("created_date").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    flagged = parsed.select(
        "batch_date",
        F.when(is_clean, F.col("unique_key")).alias("unique_key"),
        "ingest_seq",
        "_complete",
        is_clean.alias("_clean"),
        (is_clean & reject_reason().isNotNull()).alias("_refused"),
    )
    accepted = F.col("_clean") & ~F.col("_refused")
    per_key = flagged.groupBy("batch_date", "unique_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("_complete").alias("_complete_rows"),
        F.count_if("_clean").alias("_clean_rows"),
        F.count_if("_refused").alias("_refused_rows"),
        F.min(F.when(accepted, F.col("ingest_seq"))).alias("first_seq"),
    )
    per_batch = per_key.groupBy("batch_date").agg(
        F.sum("_rows").alias("raw_rows"),
        F.sum("_complete_rows").alias("complete_rows"),
        F.sum("_clean_rows").alias("clean_rows"),
        F.sum("_refused_rows").alias("rejected_rows"),
        F.count("first_seq").alias("distinct_keys"),
    )
    first_batch = (
        per_key.where(F.col("first_seq").isNotNull())
        .groupBy("unique_key")
        .agg(F.min(F.struct("first_seq", "batch_date")).getField("batch_date").alias("batch_date"))
    )
    per_inserted = (
        new_keys_only(first_batch, stored).groupBy("batch_date").agg(F.count(F.lit(1)).alias("inserted_rows"))
    )
    zero = F.lit(0).cast("bigint")
    return per_batch.join(per_inserted, "batch_date", "left").select(
        "batch_date",
        *[F.col(c).cast("bigint").alias(c) for c in ("raw_rows", "complete_rows", "clean_rows", "rejected_rows",
                                                     "distinct_keys")],
        F.coalesce(F.col("inserted_rows"), zero).cast("bigint").alias("inserted_rows"),
    )


def incremental_history(spark: SparkSession, feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Replay of the daily incremental refreshes after loading each batch in order.

    Returns the inserted rows flagged ``added``. The starting maximum is
    one scalar; the per-batch thresholds come from a running maximum over batch days.
    """
    initial_max = staging(stored).agg(F.max("created_date")).first()[0]
    # Read twice below (per-batch thresholds and the rows themselves): materialize once.
    inserted = first_inserts(feed, stored).select("batch_date", "created_date").checkpoint()
    return replay_additions(initial_max, inserted)


def dim_time_additions(spark: SparkSession, feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Created times that refreshing the dimension after each batch would add to it."""
    return incremental_history(spark, feed, stored).where("added").select("created_date")


def dim_time_missed(spark: SparkSession, feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch with inserts: rows inserted, rows added to the time dimension, rows missed."""
    flagged = incremental_history(spark, feed, stored)
    return flagged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("inserted_rows"),
        F.count_if("added").alias("added_rows"),
    ).withColumn("missed_rows", F.col("inserted_rows") - F.col("added_rows"))
