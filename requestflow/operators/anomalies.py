"""Abnormal daily counts per complaint type.

Each type's daily counts (zero-filled between its first and last day) are compared
with the preceding ``baseline_days`` days of the same type. Counts of events behave
roughly like Poisson counts, whose spread is at least the square root of the mean, so
the deviation is scaled by ``max(sample std, sqrt(mean), 1)``: a rare type's quiet
baseline does not make every busier day look abnormal. A day is flagged when it lies
at least ``threshold`` such units from the baseline mean and differs from it by at
least ``min_excess`` requests. The window runs over the per-(type, day) aggregate, so
even a type holding a large share of all rows contributes only one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestflow.plans.models import complaint_summary


def daily_count_anomalies(stg: DataFrame, baseline_days: int = 28, min_history: int = 14,
                          threshold: float = 3.0, min_excess: int = 5) -> DataFrame:
    counts = complaint_summary(stg)
    spans = counts.groupBy("complaint_type").agg(F.min("complaint_day").alias("_lo"), F.max("complaint_day").alias("_hi"))
    spine = spans.select("complaint_type", F.explode(F.sequence("_lo", "_hi")).alias("complaint_day"))
    held = counts.select(F.col("complaint_type").alias("_type"), F.col("complaint_day").alias("_day"), "complaint_count")
    # Requests without a type are a series of their own.
    same = F.col("complaint_type").eqNullSafe(F.col("_type")) & (F.col("complaint_day") == F.col("_day"))
    filled = spine.join(held, same, "left").select(
        "complaint_type",
        "complaint_day",
        F.coalesce(F.col("complaint_count"), F.lit(0)).cast("bigint").alias("complaint_count"),
        F.unix_date("complaint_day").alias("_d"),
    )
    before = Window.partitionBy("complaint_type").orderBy("_d").rangeBetween(-baseline_days, -1)
    scored = filled.select(
        "complaint_type",
        "complaint_day",
        "complaint_count",
        F.count(F.lit(1)).over(before).alias("history_days"),
        F.avg("complaint_count").over(before).alias("baseline_mean"),
        F.stddev_samp("complaint_count").over(before).alias("baseline_std"),
    )
    excess = F.col("complaint_count") - F.col("baseline_mean")
    spread = F.greatest(F.coalesce(F.col("baseline_std"), F.lit(0.0)), F.sqrt("baseline_mean"), F.lit(1.0))
    return (
        scored.withColumn("z_score", excess / spread)
        .where(
            (F.col("history_days") >= min_history)
            & (F.abs(F.col("z_score")) >= threshold)
            & (F.abs(excess) >= min_excess)
        )
        .withColumn("direction", F.when(F.col("z_score") > 0, F.lit("high")).otherwise(F.lit("low")))
        .select("complaint_type", "complaint_day", "complaint_count", "baseline_mean", "baseline_std", "z_score", "direction")
    )
