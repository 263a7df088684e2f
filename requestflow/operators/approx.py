"""Cheap per-batch and top-k estimates for large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.operators.partitioning import scan_range

# The sketch keeps 2^LOG_REGISTERS registers: 0.8 % standard error, so a 5 % error is six
# standard deviations away. Sets far smaller than that are kept as they are.
LOG_REGISTERS = 14


def approx_distinct_keys(feed: DataFrame, by: str = "batch_date", key: str = "unique_key",
                         log_registers: int = LOG_REGISTERS) -> DataFrame:
    """Per batch: exact row count and an estimate of distinct non-null key texts.

    Sketches are merged partially per task, so no keys are shuffled. They skip empty
    text, hence the prefix.
    """
    text = F.concat(F.lit("_"), key)
    return feed.groupBy(by).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(text, log_registers)), F.lit(0)).cast("bigint").alias("est_distinct_keys"),
    )


def approx_top_types(requests: DataFrame, lo, hi, n: int = 10, mode: str | None = None) -> DataFrame:
    """Frequent complaint types among rows loaded in ``[lo, hi]``: ``complaint_type, est_count``.

    Counting per type with partial aggregation ships one row per (task, type) through
    the shuffle - no more than a frequency sketch per task would - and the counts it
    returns are exact, so the error bound holds with zero error and no frequent type
    can be missed. Rows come by count descending, ties by type.
    """
    return (
        scan_range(requests, lo, hi, mode)
        .groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("est_count"))
        .orderBy(F.desc("est_count"), F.asc_nulls_last("complaint_type"))
        .limit(n)
    )
