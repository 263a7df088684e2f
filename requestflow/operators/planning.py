"""Planning from past requests: complaints that keep coming back, and demand to expect.

Both jobs first count requests per day, so a place or type that holds a large share of all
rows contributes no more than one row per day to what follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_complaints(stg: DataFrame, gap_days: int = 7) -> DataFrame:
    """Episodes of two or more requests of one type at one place (3 decimals, about a block).

    A request continues the episode before it if filed at most ``gap_days`` times 24 hours
    later. Requests of one day always belong together, as the gap is a day or more.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be 1 or more")
    place = ["complaint_type", "latitude", "longitude"]
    located = stg.dropna(subset=place).withColumns({c: F.round(c, 3) + F.lit(0.0) for c in place[1:]})
    days = located.groupBy(*place, F.to_date("created_date").alias("day")).agg(
        F.min("created_date").alias("first"), F.max("created_date").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*place).orderBy("day")
    starts = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    episodes = days.withColumn("starts", F.coalesce(starts, F.lit(True)).cast("int")).withColumn(
        "episode", F.sum("starts").over(in_order))
    return episodes.groupBy(*place, "episode").agg(
        F.min("first").alias("first_created"), F.max("last").alias("last_created"), F.sum("n").alias("n_requests"),
    ).where("n_requests >= 2").drop("episode")


def demand_forecast(stg: DataFrame, as_of: str, weeks: int = 8) -> DataFrame:
    """Requests to expect per complaint type on each of the seven days after ``as_of``.

    The forecast is the type's mean count on that weekday over the last ``weeks`` weeks of
    the requests filed up to ``as_of``, or over all of them if they span less. Days without
    requests count as 0.
    """
    today = dt.date.fromisoformat(as_of)
    filed = F.to_date("created_date")
    past = stg.where(F.col("created_date") < F.lit(today + dt.timedelta(days=1)).cast("timestamp_ntz"))
    counts = past.groupBy("complaint_type", filed.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    span = past.agg(F.min(filed).alias("lo"), F.max(filed).alias("hi")).first()
    last = span.hi or today
    first = max(span.lo or today, last - dt.timedelta(days=7 * weeks - 1))
    learned = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    forecasts = []
    for day in (today + dt.timedelta(days=i) for i in range(1, 8)):
        same = max(1, sum(d.weekday() == day.weekday() for d in learned))
        counted = (F.col("day") >= F.lit(first)) & (F.weekday("day") == day.weekday())
        total = F.sum(F.when(counted, F.col("n")).otherwise(0))
        forecasts.append(F.struct(F.lit(day).alias("day"), (total / same).alias("forecast")))
    return counts.groupBy("complaint_type").agg(F.array(*forecasts).alias("days")).select("complaint_type", F.inline("days"))
