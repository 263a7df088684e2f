"""Partition bounds per load date and partition-pruned range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.functions.periods import check_mode, period_start, with_period


def partition_bounds(df: DataFrame, mode: str = "week", prefix: str = "requests", col: str = "load_date") -> DataFrame:
    """One row per distinct date: ``load_date, period_start, period_end, partition_name``."""
    check_mode(mode)
    dates = df.select(col).where(F.col(col).isNotNull()).distinct()
    return with_period(dates, col, mode, prefix).select(
        F.col(col).alias("load_date"), "period_start", "period_end", "partition_name"
    )


def periods_needed(dates: DataFrame, mode: str = "week", prefix: str = "requests", col: str = "load_date") -> DataFrame:
    """One row per period holding at least one of the dates: ``partition_name, period_start, period_end``."""
    check_mode(mode)
    starts = dates.select(period_start(col, mode).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    return with_period(starts, "_d", mode, prefix).select("partition_name", "period_start", "period_end")


def scan_range(df: DataFrame, lo, hi, mode: str | None = None, col: str = "load_date") -> DataFrame:
    """Rows with ``lo <= load_date <= hi``.

    On a table partitioned by ``period_start`` the same bound is also stated on the
    partition column, because the optimizer cannot derive it from ``load_date``; that
    lets the scan skip every partition outside the range. On a flat table the
    ``load_date`` bounds reach the Parquet reader as pushed filters.
    """
    lo_d = F.lit(str(lo)).cast("date")
    hi_d = F.lit(str(hi)).cast("date")
    out = df.where(F.col(col).between(lo_d, hi_d))
    if "period_start" in df.columns and mode is not None:
        out = out.where(F.col("period_start").between(period_start(lo_d, mode), hi_d))
    return out
