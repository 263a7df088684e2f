"""Cleaning a raw batch: required columns, lenient typing, and the fetch windows.

Everything here is a narrow transformation (projection and filter), so a whole batch
is cleaned in the same stage that scans it, with no shuffle. Cleaning the whole feed
equals cleaning each batch separately.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.functions.parsing import parse_coordinate, parse_key, parse_timestamp, wall_clock
from requestflow.schema import REQUIRED_COLUMNS

PASS_THROUGH = ("ingest_seq", "batch_date")


def is_empty(df: DataFrame) -> bool:
    """An empty batch is skipped by every later step; it is not an error."""
    return df.isEmpty()


def require_columns(df: DataFrame, cols: Iterable[str] = REQUIRED_COLUMNS) -> None:
    """Raise ``ValueError`` naming the required columns the batch does not carry.

    A column counts as missing when the schema lacks it or when no row has a value
    for it, which is how a JSON source that omits null fields presents an absent
    field. The second test is one aggregate over the batch.
    """
    cols = list(cols)
    absent = [c for c in cols if c not in df.columns]
    present = [c for c in cols if c in df.columns]
    if present:
        counts = df.agg(*[F.count(F.col(c)).alias(c) for c in present]).first()
        absent += [c for c in present if counts[c] == 0]
    if absent:
        raise ValueError(f"batch is missing required columns: {', '.join(sorted(absent))}")


def select_complete(df: DataFrame, cols: Iterable[str] = REQUIRED_COLUMNS,
                    keep: Iterable[str] = PASS_THROUGH) -> DataFrame:
    """Keep ``keep`` plus the required columns; drop rows with a null in any required column."""
    cols = list(cols)
    keep = [c for c in keep if c in df.columns]
    return df.select(*keep, *cols).dropna(how="any", subset=cols)


def coerce_numeric(df: DataFrame, keep: Iterable[str] = ("ingest_seq",)) -> DataFrame:
    """Key as bigint and coordinates as double; text that does not parse becomes null."""
    return df.select(
        *keep,
        parse_key("unique_key").alias("unique_key"),
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
    )


def coerce_timestamp(df: DataFrame, keep: Iterable[str] = ("ingest_seq",), formats: Iterable[str] = ()) -> DataFrame:
    """``created_date`` as a wall-clock TIMESTAMP_NTZ; text that does not parse becomes null."""
    return df.select(*keep, parse_timestamp("created_date", formats).alias("created_date"))


def typed(df: DataFrame, keep: Iterable[str] = PASS_THROUGH, formats: Iterable[str] = ()) -> DataFrame:
    """The six required columns typed leniently; complaint_type and descriptor stay text."""
    keep = [c for c in keep if c in df.columns]
    return df.select(
        *keep,
        parse_key("unique_key").alias("unique_key"),
        parse_timestamp("created_date", formats).alias("created_date"),
        F.col("complaint_type"),
        F.col("descriptor"),
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
    )


def clean(raw: DataFrame, keep: Iterable[str] = PASS_THROUGH, formats: Iterable[str] = ()) -> DataFrame:
    """Complete rows whose key, time and coordinates parse, with those values typed.

    No range checks, trimming of text or deduplication; columns in ``keep`` pass
    through unchecked.

    Filtering on parsed columns after a projection would make the optimizer push the
    filter below the projection and parse every value twice. Instead each row's
    parsed values are built once as a struct, kept only when complete, and expanded
    back into columns.
    """
    keep = [c for c in keep if c in raw.columns]
    parsed = typed(select_complete(raw, keep=keep), keep=keep, formats=formats)
    row = F.struct(*[F.col(f"`{c}`") for c in parsed.columns])
    complete = F.filter(
        F.array(row),
        lambda r: r["unique_key"].isNotNull()
        & r["created_date"].isNotNull()
        & r["latitude"].isNotNull()
        & r["longitude"].isNotNull(),
    )
    return parsed.select(F.inline(complete))


def stamp_load_date(df: DataFrame, load_date) -> DataFrame:
    """Add one ``load_date`` to every row of the batch."""
    return df.withColumn("load_date", F.lit(load_date).cast("date"))


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def time_window(df: DataFrame, start: dt.date, end: dt.date, col: str = "created_date") -> DataFrame:
    """Rows whose time in ``col`` lies in ``[start 00:00, end 00:00)``; text columns are parsed first."""
    t = parse_timestamp(col) if dict(df.dtypes)[col] == "string" else F.col(col)
    lo = wall_clock(start)
    hi = wall_clock(end)
    return df.where((t >= lo) & (t < hi))


def daily_window(df: DataFrame, run_date=None, col: str = "created_date") -> DataFrame:
    """The run day ``[run_date, run_date + 1 day)``; with no run date, the current UTC day."""
    day = _as_date(run_date) if run_date is not None else dt.datetime.now(dt.timezone.utc).date()
    return time_window(df, day, day + dt.timedelta(days=1), col)


def initial_window(df: DataFrame, run_date, lookback_days: int = 365, col: str = "created_date") -> DataFrame:
    """First load: ``[run_date - lookback_days, run_date + 1 day)``, 366 calendar days by default."""
    day = _as_date(run_date)
    return time_window(df, day - dt.timedelta(days=lookback_days), day + dt.timedelta(days=1), col)
