"""Packing documents into training sequences by bounded-space best fit."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.token_ids import END_ID, text_encoder
from requestflow.llm.words import map_texts
from requestflow.session import checkpoint_root, new_run_dir
from requestflow.sources.tables import read_table

SEQUENCE_TOKENS = 1024
OPEN_BINS = 4096
PIECES_PER_TASK = 200_000  # enough for nearly full sequences, little enough for one task
BROADCAST_PIECES = 500_000  # places of so many pieces are sent to all tasks, others joined


class OpenBins:
    """A fixed number of open bins, found by their free space.

    Bit f of ``free`` is set if a bin has f places left, so the best fit for a piece is
    the lowest set bit from its length on. When all bins are in use and none fits, the
    fullest closes.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most, self.open, self.made, self.free = size, most, 0, 0, 0
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.free &= ~(1 << free)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the best bin; returns the bin's number and the piece's offset."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            number, free = self.made, self.size
            self.made += 1
        left = free - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.size - free


def document_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``size`` into pieces.

    All pieces but the first are full. Returns doc_id, piece, start, length and ids, the
    token ids as little-endian 32-bit integers.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, end = text_encoder(tokenizer_dir), np.array([END_ID], "<u4").tobytes()
        source, rows, pieces = [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            ids = memoryview(encode(text or "") + end)
            total = len(ids) // 4
            start, length, piece = 0, (total - 1) % size + 1, 0
            while start < total:
                source.append(i)
                rows.append((piece, start, length))
                pieces.append(ids[4 * start : 4 * (start + length)].tobytes())
                start, length, piece = start + length, size, piece + 1
        table = np.array(rows, np.int64).reshape(-1, 3)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(source, pa.int64())), pa.array(table[:, 0].astype(np.int32)), *(pa.array(table[:, k]) for k in (1, 2)), pa.array(pieces, pa.binary())],
            ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, "text", cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Place the pieces of all documents (doc_id, text) in sequences of ``size`` tokens.

    Returns one row per piece: the columns of ``document_pieces``, sequence_id and offset.
    A sequence is the ids of its pieces in the order of offset. Full pieces are sequences
    of their own; the lengths of the others are dealt out in large random groups and packed
    by best fit. The pieces are stored under the checkpoint folder. Null texts are empty and have only an
    end token; repeated rows are packed again; other columns are ignored.
    """
    path = new_run_dir(docs.sparkSession, "pieces")
    numbered = document_pieces(docs, tokenizer_dir, size).withColumn("number", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    full = pieces.where(F.col("length") == size)
    rest = pieces.where(F.col("length") < size)
    n_rest = rest.count()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = OpenBins(size, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(length) for length in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column("number"), pa.array(placed[:, 0] + base), pa.array(placed[:, 1])],
                                             ["number", "sequence_id", "offset"])

    dealt = rest.select("number", "length").repartition(n_rest // PIECES_PER_TASK + 1, "number").sortWithinPartitions(F.xxhash64("number"), "number")
    places = dealt.mapInArrow(pack, "number long, sequence_id long, offset long")
    places = F.broadcast(places) if n_rest <= BROADCAST_PIECES else places
    columns = ["doc_id", "piece", "start", "length", "ids"]
    packed = rest.join(places, "number").select(*columns, "sequence_id", "offset")
    return packed.union(full.select(*columns, (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and digests of all rows of ``documents``, packed; the vocabulary is in the folder TOKENIZER_DIR."""
    checkpoint_root(spark)
    packed = pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
