"""Data-quality checks. Each check returns its violations; no rows means it passes.

``run_checks`` evaluates all nine checks of the staging view without failing the run,
from two grouped counts that combine partially before their shuffle: one per
complaint type (row checks and accepted values) and one per key (uniqueness).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from requestflow.functions.parsing import wall_clock
from requestflow.schema import ACCEPTED_COMPLAINT_TYPES

NOT_NULL_COLUMNS = ("unique_key", "created_date", "complaint_type", "latitude", "longitude")
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)

# The nine checks, in report order, with their severity.
CHECKS = (
    ("not_null_unique_key", "error"),
    ("not_null_created_date", "error"),
    ("not_null_complaint_type", "error"),
    ("not_null_latitude", "error"),
    ("not_null_longitude", "error"),
    ("unique_unique_key", "error"),
    ("accepted_values_complaint_type", "warn"),
    ("check_latitude", "error"),
    ("check_longitude", "error"),
)


def not_null(df: DataFrame, cols: Iterable[str] = NOT_NULL_COLUMNS, key: str = "unique_key") -> DataFrame:
    """One row per (column, row) where a tested column is null: ``column_name, unique_key``."""
    cols = list(cols)
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.select(F.explode(names).alias("column_name"), F.col(key).alias("unique_key"))


def unique(df: DataFrame, col: str = "unique_key") -> DataFrame:
    """One row per non-null value on two or more rows: ``unique_field, n_records``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def accepted_values(df: DataFrame, col: str = "complaint_type",
                    values: Sequence[str] = ACCEPTED_COMPLAINT_TYPES) -> DataFrame:
    """One row per distinct non-null value outside ``values`` (exact match): ``value_field, n_records``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def out_of_range(col: str, lo: float, hi: float):
    c = F.col(col)
    return c.isNull() | (c < lo) | (c > hi)


def in_range(df: DataFrame, col: str, lo: float, hi: float, key: str = "unique_key") -> DataFrame:
    """Rows whose ``col`` is null or outside ``[lo, hi]``; the bounds themselves pass."""
    return df.where(out_of_range(col, lo, hi)).select(F.col(key).alias("unique_key"), F.col(col))


def row_checks() -> dict[str, Column]:
    """The checks that look at one row at a time, each true for a row that fails it."""
    return {f"not_null_{c}": F.col(c).isNull() for c in NOT_NULL_COLUMNS} | {
        "check_latitude": out_of_range("latitude", *LATITUDE_RANGE),
        "check_longitude": out_of_range("longitude", *LONGITUDE_RANGE),
    }


def judged(results: DataFrame) -> DataFrame:
    """Add ``severity`` and ``status`` to rows of ``check_name`` and ``failures``; other columns come first."""
    warns = [name for name, severity in CHECKS if severity == "warn"]
    severity = F.when(F.col("check_name").isin(warns), F.lit("warn")).otherwise(F.lit("error"))
    others = [c for c in results.columns if c not in ("check_name", "failures")]
    return results.select(
        *others,
        "check_name",
        severity.alias("severity"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn(
        "status",
        F.when(F.col("failures") == 0, F.lit("pass")).when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("fail")),
    )


def run_checks(stg: DataFrame, key: str = "unique_key", type_col: str = "complaint_type",
               accepted: Sequence[str] = ACCEPTED_COMPLAINT_TYPES) -> DataFrame:
    """``check_name, severity, failures, status`` for the nine checks; never raises on failures.

    Two aggregates answer all nine: one per complaint type carries the row-level counts
    (summed for the not-null and range checks, and counted over the non-accepted types
    for the accepted-values check), one per key finds repeated keys.
    """
    row_names = list(row_checks())
    per_type = stg.groupBy(F.col(type_col).alias("_type")).agg(
        *[F.count_if(flag).alias(name) for name, flag in row_checks().items()]
    )
    totals = per_type.agg(
        *[F.sum(n).alias(n) for n in row_names],
        F.count_if(F.col("_type").isNotNull() & ~F.col("_type").isin(*accepted)).alias("accepted_values_complaint_type"),
    )
    names = row_names + ["accepted_values_complaint_type"]
    type_results = totals.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("failures")) for n in names]))
    )
    unique_result = unique(stg, key).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_unique_key").alias("check_name"), "failures"
    )
    return judged(type_results.unionByName(unique_result))


def summarize(results: DataFrame | GroupedData) -> DataFrame:
    """One row (or one per group): how many checks ended in ``warn`` and how many in ``fail``."""
    return results.agg(
        F.count_if(F.col("status") == "warn").alias("warnings"),
        F.count_if(F.col("status") == "fail").alias("failures"),
    )


def checks_by_date(before: DataFrame, added: DataFrame, dates: DataFrame, date: str = "load_date",
                   accepted: Sequence[str] = ACCEPTED_COMPLAINT_TYPES) -> DataFrame:
    """The nine checks as they stand after each date: ``date, check_name, severity, failures, status``.

    ``before`` are the staging rows that the table held at first, ``added`` those that came
    later with their ``date``; their keys are new and distinct, so they never break
    uniqueness. ``dates`` holds one row per date to report. Nothing is checked once per
    date: rows that fail are counted on the day they came, an unaccepted type on its first
    day, and running sums over the dates, one row a day, give the rest.
    """
    first_failures = {r["check_name"]: r["failures"] for r in run_checks(before).collect()}
    rows = added.groupBy(date).agg(*[F.count_if(flag).alias(name) for name, flag in row_checks().items()])
    types = added.where(F.col("complaint_type").isNotNull() & ~F.col("complaint_type").isin(*accepted))
    new_types = (
        types.groupBy("complaint_type").agg(F.min(date).alias(date))
        .join(before.select("complaint_type").distinct(), "complaint_type", "left_anti")
        .groupBy(date).agg(F.count(F.lit(1)).alias("accepted_values_complaint_type"))
    )
    so_far = Window.orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    counted = set(row_checks()) | {"accepted_values_complaint_type"}
    failures = [
        F.struct(F.lit(name).alias("check_name"),
                 ((F.coalesce(F.sum(name).over(so_far), F.lit(0)) if name in counted else F.lit(0)) + first_failures[name]).alias("failures"))
        for name, _ in CHECKS
    ]
    daily = dates.select(date).join(rows, date, "left").join(new_types, date, "left")
    return judged(daily.select(date, F.array(*failures).alias("_checks")).select(date, F.inline("_checks")))


def store_results(results: DataFrame, table: str, run_ts) -> DataFrame:
    """Append the results with the run timestamp to ``table`` (created on first use)."""
    stamped = results.withColumn("run_ts", wall_clock(run_ts))
    spark = results.sparkSession
    if spark.catalog.tableExists(table):
        stamped.select(*spark.table(table).columns).write.insertInto(table)
    else:
        stamped.write.format("parquet").saveAsTable(table)
    return spark.table(table).where(F.col("run_ts") == wall_clock(run_ts))
