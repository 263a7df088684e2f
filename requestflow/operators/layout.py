"""Clustered rewrite of a table so lookups by time or type skip most files and row groups.

Parquet keeps min/max statistics per file and row group; sorting by the lookup columns
makes those ranges narrow and non-overlapping, which plays the part of an index.
``repartitionByRange`` samples the data to cut it into similarly sized, ordered
ranges. Every order ends in the request key, so that a value held by a large share of
the rows is cut as well and does not end up in one oversized task.

A sort serves its first column only. Where lookups come by either of two columns, rows are
ordered along a curve that halves the ranges of both in turn, so that each file covers a
narrow range of either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup orders the rewrite supports.
CLUSTER_ORDERS = {
    "created_date": ("created_date", "unique_key"),
    "complaint_type": ("complaint_type", "unique_key"),
    "complaint_type,created_date": ("complaint_type", "created_date", "unique_key"),
    "load_date": ("load_date", "unique_key"),
}


def clustered(df: DataFrame, by: Sequence[str] = ("created_date",), partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted by ``by``; rows are unchanged."""
    by = list(by)
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    return ranged.sortWithinPartitions(*by)


def cluster(df: DataFrame, path: str, by: Sequence[str] = ("created_date",), partitions: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` clustered by ``by`` and return the rewritten table."""
    clustered(df, by, partitions).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


RANK_BITS = 5  # each column is cut into 2**RANK_BITS ranges of about equally many rows
SAMPLED_ROWS = 10_000  # rows from which the cuts are estimated


def curve_place(df: DataFrame, by: Sequence[str]) -> Column:
    """Place of a row on the curve through the ranks of its ``by`` columns; nulls rank lowest."""
    sample = df.select(*by).orderBy(F.rand(0)).limit(SAMPLED_ROWS).collect()
    place = F.lit(0)
    for i, column in enumerate(by):
        values = sorted(row[column] for row in sample if row[column] is not None)
        cuts = sorted({values[len(values) * j >> RANK_BITS] for j in range(1, 1 << RANK_BITS)}) if values else []
        rank = sum((F.coalesce(F.col(column) >= F.lit(cut), F.lit(False)).cast("int") for cut in cuts), F.lit(0))
        for bit in range(RANK_BITS):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(by) + len(by) - 1 - i)
    return place


def cluster_by_either(df: DataFrame, path: str, by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Write ``df`` to ``path`` so that lookups by any one of the ``by`` columns skip most files; returns the rewritten table."""
    placed = df.withColumn("_place", curve_place(df, by))
    return cluster(placed, path, ("_place", *by), partitions).drop("_place")


# Lookups that the rewrite serves alike.
EITHER_ORDERS = {"complaint_type|created_date": ("complaint_type", "created_date")}
