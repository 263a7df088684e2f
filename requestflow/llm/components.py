"""Connected components of large graphs, and joins against key sets of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_KEYS = 200_000  # key sets up to this size are sent to all tasks, larger ones shuffled


def content_key(text: str) -> Column:
    """A 128-bit key of a text column; null texts are empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def keep_keys(rows: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Semi or anti join against a stored key set, broadcast if it is small."""
    small = keys.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if small else keys, key, how)


def relabel(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with each ``component`` that is a node of ``classes`` replaced by the node's own."""
    small = classes.count() <= BROADCAST_KEYS // 4
    moves = classes.select(F.col("node").alias("component"), F.col("component").alias("to"))
    moved = rows.join(F.broadcast(moves) if small else moves, "component", "left")
    return moved.withColumn("component", F.coalesce("to", "component")).drop("to")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with ``edges`` (a, b): rows (node, component).

    In each round every node moves to the neighbour with most edges, or stays if it has
    the most; ties go by a hash that changes each round. Edges between nodes that moved
    together vanish. Stars fold in one round and chains shrink by a constant share, so
    the number of rounds grows with the logarithm of the graph. ``edges`` should be
    stored, as it is read several times; the state of each round is checkpointed.
    """
    edges = edges.where("a != b")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        ranked = both.groupBy("a").agg(F.count("*").alias("degree")).select(
            "a", F.struct("degree", F.xxhash64("a", F.lit(turn)).alias("tie"), F.col("a").alias("to")).alias("rank"))
        offers = both.join(ranked.select(F.col("a").alias("b"), F.col("rank").alias("offer")), "b").groupBy("a").agg(F.max("offer").alias("offer"))
        moves = offers.join(ranked, "a").select(F.col("a").alias("node"), F.greatest("offer", "rank")["to"].alias("component")).checkpoint()
        labels = relabel(labels, moves)
        edges = relabel(edges.withColumnRenamed("a", "component"), moves).withColumnRenamed("component", "a")
        edges = relabel(edges.withColumnRenamed("b", "component"), moves).withColumnRenamed("component", "b")
        edges = edges.where("a != b").distinct().checkpoint()
        turn += 1
    return labels.checkpoint()
