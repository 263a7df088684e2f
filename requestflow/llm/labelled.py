"""Bounded samples of labelled documents that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 30_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that no classifier learns from; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts with their 0/1 label and a uniform number ``u`` in [0, 1) for splitting them.

    At most ``max_rows`` labels are used, those with the smallest hash of their id, so
    the sample is the same in every run and small enough to broadcast: the texts are
    picked during the scan. Ids with several labels take the highest, ids with several
    texts the first of these in order, so no more than ``max_rows`` texts are returned.
    """
    sample = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    u = (F.pmod(F.xxhash64("doc_id", F.lit("split")), F.lit(1 << 20)) / float(1 << 20)).alias("u")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label", u)
