"""Exact search for the highest inner products, over an index of distances to pivots.

Every vector is filed under its nearest pivot and sorted by its distance to it, so that
runs of neighbouring rows are thin annuli around a pivot. For a query q and an annulus
between the distances lo and hi, the triangle inequality gives the least distance gap of q
to any vector v in it, and with it a bound: q.v = (|q|^2 + |v|^2 - |q-v|^2) / 2. A query
first searches the annulus it lies in, which sets the score to beat. It then visits annuli
by falling bound and stops at the first that can't reach that score.

Queries go to the tasks in slices of bounded size; a task returns k rows per query at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.operators.loading import stage
from requestflow.session import new_run_dir
from requestflow.sources.tables import read_table

PIVOTS = 64  # rows taken from the table, by the hash of their id
ANNULUS = 1024  # most vectors in an annulus
QUERY_NUMBERS = 1 << 21  # most vector components of the queries that all tasks hold at a time
BLOCK = 512  # queries multiplied with an annulus at a time
LARGEST = 1 << 27  # whole-number components are held to this size, so that scores fit a long
NO_SCORE = np.iinfo(np.int64).min


def whole_numbers(vectors: pa.Array, scale: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vectors hold finite numbers only, and floor(scale * x) of these, a row each.

    Shorter vectors count as ending in zeros.
    """
    n, lengths = len(vectors), pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = pc.cast(vectors.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(n), lengths)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~np.isfinite(values)]] = False
    matrix = np.zeros((n, lengths.max(initial=0)))
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    with np.errstate(over="ignore", invalid="ignore"):
        matrix[row, place] = np.clip(np.floor(scale * values), -LARGEST, LARGEST)
    kept = np.flatnonzero(usable)
    return kept, matrix[kept]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``left`` with all rows of ``right``."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    largest = np.sqrt((left**2).sum(1).max(initial=0) * (right**2).sum(1).max(initial=0))
    if largest < 2**52:  # floating-point numbers are exact up to here
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of all vectors to all pivots."""
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2.0 * products(vectors, pivots)
    return np.sqrt(np.maximum(squares, 0))


def unpack(column: pa.Array) -> np.ndarray:
    """Vectors stored as 32-bit numbers, a row each."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // 4
    values = np.frombuffer(b"".join(column.to_pylist()), "<i4")
    matrix = np.zeros((len(column), sizes.max(initial=0)))
    row = np.repeat(np.arange(len(column)), sizes)
    matrix[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return matrix


def packed(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and the vector as packed whole numbers, without vectors that are not whole."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ANNULUS):
                part = batch.slice(at, ANNULUS)
                kept, matrix = whole_numbers(part.column("vector"))
                rows = [row.tobytes() for row in matrix.astype("<i4")]
                yield pa.RecordBatch.from_arrays([part.column("vec_id").take(pa.array(kept)), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector")).mapInArrow(pack, "vec_id long, vector binary")


def index_vectors(rows: DataFrame, path: str, pivots: int = PIVOTS) -> tuple[DataFrame, np.ndarray]:
    """File packed vectors by nearest pivot and distance; returns the stored index and the pivots."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(pivots).select("vector").toArrow()
    centres = unpack(chosen.column("vector").combine_chunks())

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(unpack(batch.column("vector")), centres)
            yield pa.RecordBatch.from_arrays(
                [pa.array(far.argmin(1), pa.int32()), pa.array(far.min(1)), *batch.columns], ["pivot", "distance", *batch.schema.names])

    filed = rows.mapInArrow(file, "pivot int, distance double, vec_id long, vector binary")
    # The id parts equal vectors, however many there are.
    order = ("pivot", "distance", "vec_id")
    return stage(filed.repartitionByRange(*order).sortWithinPartitions(*order), path), centres


def best_rows(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each query, ties to smaller ids, in order of query and rank."""
    order = np.lexsort((vec_id, -score, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


class Search:
    """The k best rows found so far for each of a slice of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, centres: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.vectors, self.k, self.least = ids, vectors, k, least.copy()
        self.squares, self.far = (vectors**2).sum(1), distances(vectors, centres)
        self.query = self.score = self.vec_id = np.zeros(0, np.int64)

    def annuli(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Pivot, distances, ids and vectors of each annulus in a batch of the index."""
        pivot, distance = (batch.column(c).to_numpy() for c in ("pivot", "distance"))
        vec_id, vectors = batch.column("vec_id").to_numpy(), unpack(batch.column("vector"))
        ends = np.append(np.flatnonzero(np.diff(pivot)) + 1, len(pivot))
        start = 0
        for end in ends:
            for lo in range(start, end, ANNULUS):
                part = slice(lo, min(lo + ANNULUS, end))
                yield int(pivot[lo]), distance[part], vec_id[part], vectors[part]
            start = end

    def visit(self, queries: np.ndarray, vec_id: np.ndarray, vectors: np.ndarray) -> None:
        """Compare some queries with all vectors of an annulus."""
        for at in range(0, len(queries), BLOCK):
            block = queries[at : at + BLOCK]
            scores = products(self.vectors[block], vectors)
            # One more than k, as the query's own row may be among them.
            last = max(scores.shape[1] - self.k - 1, 0)
            least = np.maximum(np.partition(scores, last, axis=1)[:, last], self.least[block])
            row, place = np.nonzero(scores >= least[:, None])
            other = vec_id[place] != self.ids[block[row]]
            row, place = row[other], place[other]
            self.keep(block, block[row], scores[row, place], vec_id[place])

    def keep(self, block: np.ndarray, query: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        """Add rows found for the queries of a block and raise their scores to beat."""
        if not len(query):
            return
        in_block = np.zeros(len(self.ids), dtype=bool)
        in_block[block] = True
        old = in_block[self.query]
        query, score, vec_id = (np.concatenate(x) for x in ((self.query[old], query), (self.score[old], score), (self.vec_id[old], vec_id)))
        best = best_rows(query, score, vec_id, self.k)
        query, score, vec_id = query[best], score[best], vec_id[best]
        full = np.arange(self.k - 1, len(query))
        full = full[query[full] == query[full - self.k + 1]]  # the last of k rows
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])
        self.query, self.score, self.vec_id = (np.concatenate(x) for x in ((self.query[~old], query), (self.score[~old], score), (self.vec_id[~old], vec_id)))

    def expand(self, batch: pa.RecordBatch) -> None:
        """Visit the annuli of a batch by falling bound, each query until no bound reaches its score to beat."""
        annuli = list(self.annuli(batch))
        bounds = np.empty((len(self.ids), len(annuli)))
        for i, (pivot, distance, _, vectors) in enumerate(annuli):
            far = self.far[:, pivot]
            gap = np.maximum(0, np.maximum(distance.min() - far, far - distance.max()))
            bounds[:, i] = (self.squares + (vectors**2).sum(1).max(initial=0) - gap**2) / 2
        bounds += 1 + 1e-12 * np.abs(bounds)  # against rounding
        order = np.argsort(-bounds, axis=1, kind="stable")
        going = np.arange(len(self.ids))
        for step in range(len(annuli)):
            going = going[bounds[going, order[going, step]] >= self.least[going]]
            if not len(going):
                break
            for i in np.unique(order[going, step]):
                self.visit(going[order[going, step] == i], *annuli[i][2:])

    def settle(self, batch: pa.RecordBatch) -> None:
        """Visit only annuli that a query lies in, one per query and task."""
        for pivot, distance, vec_id, vectors in self.annuli(batch):
            far = self.far[:, pivot]
            home = (self.far.argmin(1) == pivot) & (far >= distance.min()) & (far <= distance.max()) & (self.least == NO_SCORE)
            self.visit(np.flatnonzero(home), vec_id, vectors)

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.query, self.score, self.vec_id)], ["query", "score", "vec_id"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
                 query_numbers: int = QUERY_NUMBERS) -> DataFrame:
    """The k vectors with the highest inner products for each query, exactly.

    Both tables hold ``vec_id`` and ``vector``, an array of numbers. A component x counts as
    floor(1024 * x), within ``LARGEST``. Returns query_id, rank (from 1), vec_id and score, ties
    to smaller ids; fewer than k rows where the table has fewer. Rows with the query's own id are no candidates.
    Vectors that are null or hold null or non-finite components take no part; shorter
    vectors count as ending in zeros, so an empty one scores 0. Repeated rows of ``vectors``
    are candidates of their own, those of ``queries`` count once. Other columns are ignored.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "vector-search")
    index, centres = index_vectors(packed(vectors, vec_id, vector), f"{run_dir}/index")
    asked = packed(queries, vec_id, vector).distinct()
    size = asked.agg(F.count(F.lit(1)).alias("rows"), F.max(F.octet_length("vector") / 4).alias("width")).first()
    slices = 1 + int(size["rows"] * (size["width"] or 0)) // query_numbers
    asked.withColumn("slice", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(slices))).write.partitionBy("slice").parquet(f"{run_dir}/queries")
    asked = spark.read.schema("vec_id long, vector binary, slice long").parquet(f"{run_dir}/queries")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")

    def search(part: pa.Table, least: np.ndarray, home: bool) -> DataFrame:
        ids = part.column("vec_id").to_numpy()
        asked_vectors = unpack(part.column("vector").combine_chunks())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = Search(ids, asked_vectors, centres, least, k)
            for batch in batches:
                for at in range(0, len(batch), 4 * ANNULUS):
                    (state.settle if home else state.expand)(batch.slice(at, 4 * ANNULUS))
            yield state.found()

        found = index.mapInArrow(run, "query long, score long, vec_id long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    for i in range(slices):
        part = asked.where(F.col("slice") == i).select("vec_id", "vector").orderBy("vec_id", "vector").toArrow()
        least = np.full(len(part), NO_SCORE)
        near = search(part, least, home=True).where(F.col("rank") == k).select("query", "score").toArrow()
        least[near.column("query").to_numpy()] = near.column("score").to_numpy()
        names = spark.createDataFrame(pa.table({"query": np.arange(len(part)), "query_id": part.column("vec_id")}))
        search(part, least, home=False).join(names, "query").select("query_id", "rank", "vec_id", "score").write.parquet(f"{run_dir}/found/slice={i}")
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(*[f"{run_dir}/found/slice={i}" for i in range(slices)])


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar rows of the table ``embeddings`` for every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
