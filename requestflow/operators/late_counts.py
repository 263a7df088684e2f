"""Daily counts completed by the share of requests that usually arrives late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.operators.dedupe import first_wins

LATEST_DAYS = 45  # by then all requests of a day are in
LEARN_DAYS = 182


def complete_counts(records: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Per day of the last ``days``: requests that arrived by ``as_of``, and how many to expect in the end.

    ``records`` holds clean rows; a request counts by its first one. Of the days of the last
    half year that are complete, the share that had arrived after k days is taken over all
    requests together; a day that is k days old is divided by it. Without such days, or if
    none of their requests came that early, the count stays as it is.
    """
    last = dt.date.fromisoformat(as_of)
    first = first_wins(records.where(F.col("batch_date") <= F.lit(last)).select("unique_key", "ingest_seq", "batch_date", "created_date"))
    day = F.to_date("created_date")
    # One row per day and lateness from here on.
    cells = first.groupBy(day.alias("day"), F.greatest(F.datediff("batch_date", day), F.lit(0)).alias("late")).agg(F.count(F.lit(1)).alias("n"))
    complete = F.col("day").between(F.lit(last - dt.timedelta(LEARN_DAYS)), F.lit(last - dt.timedelta(LATEST_DAYS)))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    sums = [total(complete).alias("learned")]
    for age in range(days):
        sums += [total(F.col("day") == F.lit(last - dt.timedelta(age))).alias(f"arrived_{age}"), total(complete & (F.col("late") <= age)).alias(f"within_{age}")]
    counts = []
    for age in range(days):
        arrived = F.col(f"arrived_{age}")
        scale = F.coalesce(F.try_divide(F.col("learned"), F.col(f"within_{age}")), F.lit(1.0))
        counts.append(F.struct(F.lit(last - dt.timedelta(age)).alias("day"), arrived.alias("n_arrived"), (arrived * scale).alias("expected_total")))
    return cells.agg(*sums).select(F.inline(F.array(*counts)))
