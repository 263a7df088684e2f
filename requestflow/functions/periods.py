"""Partition periods of a load date: bounds are half-open ``[period_start, period_end)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestflow.schema import PARTITION_MODES


def check_mode(mode: str) -> str:
    if mode not in PARTITION_MODES:
        raise ValueError(f"invalid partition mode {mode!r}; expected one of {', '.join(PARTITION_MODES)}")
    return mode


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(d: str | Column, mode: str = "week") -> Column:
    """The day itself, the Monday on or before it, or the first of its month."""
    check_mode(mode)
    d = _col(d)
    if mode == "day":
        return d
    if mode == "week":
        return F.trunc(d, "week")
    return F.trunc(d, "month")


def period_end(d: str | Column, mode: str = "week") -> Column:
    """Exclusive end of the period holding ``d``."""
    start = period_start(d, mode)
    if mode == "day":
        return F.date_add(start, 1)
    if mode == "week":
        return F.date_add(start, 7)
    return F.add_months(start, 1)


def period_name(d: str | Column, mode: str = "week", prefix: str = "requests") -> Column:
    """``<prefix>_day_YYYYMMDD``, ``<prefix>_week_YYYYMMDD`` or ``<prefix>_month_YYYYMM``."""
    start = period_start(d, mode)
    pattern = "yyyyMM" if mode == "month" else "yyyyMMdd"
    return F.concat(F.lit(f"{prefix}_{mode}_"), F.date_format(start, pattern))


def with_period(df, col: str = "load_date", mode: str = "week", prefix: str = "requests"):
    """Add ``period_start``, ``period_end`` and ``partition_name`` for the date column ``col``."""
    return df.withColumns(
        {
            "period_start": period_start(col, mode),
            "period_end": period_end(col, mode),
            "partition_name": period_name(col, mode, prefix),
        }
    )
