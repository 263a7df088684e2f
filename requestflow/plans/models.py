"""The staging view, the marts and the report views over the loaded request table.

All are plain grouped aggregates (partial aggregate per task, one shuffle of the
combined rows, final aggregate) or projections. Models that read staging see
lower-cased types and only dated rows; ``type_totals``, ``monthly_trend`` and
``top_type_descriptor`` read the stored table as is, in the original spelling.
Top-k reports sort by count and break ties on the group columns in code-point order
with nulls last, and plan as ``TakeOrderedAndProject`` (no global sort).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.parsing import wall_clock
from requestflow.operators.partitioning import scan_range


def lower_case(text: str) -> Column:
    """Lower-case text character by character; ``lower`` alone turns a final capital sigma
    into a final sigma."""
    return F.lower(F.translate(text, "\u03a3", "\u03c3"))


def staging(requests: DataFrame, keep: Iterable[str | Column] = ()) -> DataFrame:
    """Key as text, complaint_type lower-cased, undated rows dropped; load_date not exposed unless in ``keep``."""
    return requests.where(F.col("created_date").isNotNull()).select(
        F.col("unique_key").cast("string").alias("unique_key"),
        F.col("created_date"),
        lower_case("complaint_type").alias("complaint_type"),
        F.col("descriptor"),
        F.col("latitude"),
        F.col("longitude"),
        *keep,
    )


STAGING_SQL = """
SELECT CAST(unique_key AS STRING) AS unique_key,
       created_date,
       lower(translate(complaint_type, '\u03a3', '\u03c3')) AS complaint_type,
       descriptor,
       latitude,
       longitude
FROM {table}
WHERE created_date IS NOT NULL
"""


def register_staging_view(spark: SparkSession, table: str, view: str) -> DataFrame:
    """Publish staging as a named view over ``table``; being a view, it reflects later loads."""
    return materialize_view(spark, view, STAGING_SQL.format(table=table))


def dim_complaint_type(stg: DataFrame) -> DataFrame:
    return stg.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("total_complaints"),
        F.min("created_date").alias("first_seen"),
        F.max("created_date").alias("last_seen"),
    )


def dim_location(stg: DataFrame) -> DataFrame:
    """Requests per exact coordinate pair (no binning); null groups with null."""
    return stg.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("complaint_count"))


def dim_time(stg: DataFrame) -> DataFrame:
    """One row per request: date, hour, and weekday 0 (Sunday) to 6 (Saturday)."""
    return stg.select(
        F.col("created_date"),
        F.to_date("created_date").alias("complaint_date"),
        F.hour("created_date").cast("bigint").alias("hour"),
        (F.dayofweek("created_date") - 1).cast("bigint").alias("weekday"),
    )


def complaint_summary(stg: DataFrame) -> DataFrame:
    return stg.groupBy("complaint_type", F.to_date("created_date").alias("complaint_day")).agg(
        F.count(F.lit(1)).alias("complaint_count")
    )


def complaint_trend(stg: DataFrame) -> DataFrame:
    """Daily counts per type as a time series in ascending day (day as a timestamp)."""
    day = F.to_date("created_date").cast("timestamp_ntz").alias("day")
    return stg.groupBy(day, "complaint_type").agg(F.count(F.lit(1)).alias("total")).orderBy("day")


def type_totals(requests: DataFrame) -> DataFrame:
    return requests.groupBy("complaint_type").agg(F.count(F.lit(1)).alias("total"))


def monthly_trend(requests: DataFrame) -> DataFrame:
    """Counts per calendar month (first day at 00:00); undated rows form one null month."""
    month = F.trunc(F.to_date("created_date"), "month").cast("timestamp_ntz").alias("month")
    return requests.groupBy(month).agg(F.count(F.lit(1)).alias("total"))


def top_complaints(stg: DataFrame, n: int = 50) -> DataFrame:
    return (
        stg.groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("complaint_type"))
        .limit(n)
    )


def top_type_descriptor(requests: DataFrame, n: int = 50) -> DataFrame:
    return (
        requests.groupBy("complaint_type", "descriptor")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("complaint_type"), F.asc_nulls_last("descriptor"))
        .limit(n)
    )


def top_types(requests: DataFrame, lo, hi, n: int = 10, mode: str | None = None) -> DataFrame:
    """Top ``n`` types (original spelling) among rows loaded in ``[lo, hi]``, inclusive."""
    return (
        scan_range(requests, lo, hi, mode)
        .groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("complaint_type"))
        .limit(n)
    )


def complaint_location(requests: DataFrame) -> DataFrame:
    return requests.select("complaint_type", "latitude", "longitude")


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _day_bounds(as_of, days: int):
    end = _day(as_of) + dt.timedelta(days=1)
    start = end - dt.timedelta(days=days)
    return (
        wall_clock(start),
        wall_clock(end),
    )


def complaint_recent(requests: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Rows created in the ``days`` calendar days ending with ``as_of`` (half-open bounds)."""
    lo, hi = _day_bounds(as_of, days)
    return requests.where((F.col("created_date") >= lo) & (F.col("created_date") < hi))


def weekday_hour_counts(time_dim: DataFrame) -> DataFrame:
    return time_dim.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("n_requests"))


def recent_activity_counts(stg: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per type: rows filed on ``as_of`` and in the ``days`` days ending that day."""
    lo, hi = _day_bounds(as_of, days)
    today_lo, _ = _day_bounds(as_of, 1)
    recent = stg.where((F.col("created_date") >= lo) & (F.col("created_date") < hi))
    return recent.groupBy("complaint_type").agg(
        F.count_if(F.col("created_date") >= today_lo).alias("today_count"),
        F.count(F.lit(1)).alias("last7_count"),
    )


def type_case_variants(requests: DataFrame) -> DataFrame:
    """Lower-cased types stored under more than one spelling.

    Counted per (lower-cased, original) spelling first, so the distinct-spelling count
    is a second small aggregate instead of a distinct aggregate over every row.
    """
    spellings = (
        requests.where(F.col("complaint_type").isNotNull())
        .groupBy(F.lower("complaint_type").alias("lowered"), F.col("complaint_type").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        spellings.groupBy(F.col("lowered").alias("complaint_type"))
        .agg(F.count(F.lit(1)).alias("n_spellings"), F.sum("n").cast("bigint").alias("n_rows"))
        .where(F.col("n_spellings") > 1)
    )


def materialize_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish ``sql`` as a catalog view; it is re-evaluated on every read, so it sees later loads."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a session view and return it by name."""
    df.createOrReplaceTempView(name)
    return spark.table(name)
