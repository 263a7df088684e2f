"""First-write-wins deduplication.

The first row for a key (lowest arrival order) is found with a grouped ``min`` over a
struct whose leading fields are the ordering columns. Unlike a ``row_number`` window,
this aggregates partially before the shuffle, so a key repeated millions of times is
reduced to one row per input task before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_wins(df: DataFrame, keys: Sequence[str] = ("unique_key",),
               order_by: Iterable[str | Column] = ("ingest_seq",)) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by`` tuple. Columns keep their order."""
    keys = list(keys)
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    payload = [c for c in df.columns if c not in keys]
    winner = F.min(
        F.struct(
            *[o.alias(f"_order{i}") for i, o in enumerate(order)],
            *[F.col(f"`{c}`") for c in payload],
        )
    ).alias("_first")
    return df.groupBy(*keys).agg(winner).select(
        *[F.col(f"`{c}`") if c in keys else F.col(f"_first.`{c}`").alias(c) for c in df.columns]
    )
