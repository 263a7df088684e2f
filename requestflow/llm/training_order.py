"""Training-order materialisation: token sequences in shuffled order, in fixed-stride files.

A keyed permutation gives every sequence its slot in the training order. Shard k holds the
slots from k * SHARD_SLOTS on, each in SEQUENCE_TOKENS little-endian 16-bit ids, so slot s
starts at byte (s % SHARD_SLOTS) * stride of shard s // SHARD_SLOTS. A reader that stopped
goes on from any slot by one seek.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.token_ids import END_ID, text_encoder
from requestflow.llm.words import map_texts, mix
from requestflow.session import checkpoint_root, new_run_dir
from requestflow.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SHARD_SLOTS = 8192
ROUNDS = 4
ZSTD_LEVEL = 5  # of token ids while they are stored and shuffled


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, computed for each index alone.

    A Feistel network permutes the next even power of two; results outside the range walk
    on along their cycle until they fall inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    value = index.astype(np.uint64)
    outside = np.arange(len(value))
    while len(outside):
        left, right = value[outside] >> half, value[outside] & mask
        for turn in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + turn + 1) % (1 << 63))) & mask)
        value[outside] = (left << half) | right
        outside = outside[value[outside] >= size]
    return value.astype(np.int64)


def cut_sequences(docs: DataFrame, tokenizer_dir: str, size: int) -> DataFrame:
    """The texts of each scan task as one stream of ids, cut every ``size`` tokens.

    Returns task, number (of the sequence in its task, from 0), tokens and doc_ids.
    """

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, end = text_encoder(tokenizer_dir), np.array([END_ID], "<u4").tobytes()
        encoded = [ids(text or "") + end for text in batch.column("text").to_pylist()]
        stream = np.frombuffer(b"".join(encoded), "<u4").astype("<u2").tobytes()
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) // 4 for x in encoded], pa.int64()), pa.array([stream] + [None] * (len(encoded) - 1), pa.binary())],
            ["doc_id", "length", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, rest, owners = TaskContext.get().partitionId(), 0, b"", []

        def sequences(last: bool) -> pa.RecordBatch:
            nonlocal number, rest, owners
            n = -(-len(rest) // (2 * size)) if last else len(rest) // (2 * size)
            whole = rest + np.full(max(size * n - len(rest) // 2, 0), END_ID, "<u2").tobytes()
            ends = np.cumsum([length for _, length in owners])
            begins = ends - [length for _, length in owners]
            doc_ids = []
            for k in range(n):
                a, b = np.searchsorted(ends, k * size, side="right"), np.searchsorted(begins, (k + 1) * size)
                doc_ids.append([doc for doc, _ in owners[a:b]])
            tokens = [whole[2 * size * k : 2 * size * (k + 1)] for k in range(n)]
            kept = int(np.searchsorted(ends, n * size, side="right"))
            if kept < len(owners):
                owners = [(owners[kept][0], int(ends[kept]) - max(n * size, int(begins[kept]))), *owners[kept + 1 :]]
            else:
                owners = []
            numbers = pa.array(range(number, number + n), pa.int64())
            number, rest = number + n, rest[2 * size * n :]
            return pa.RecordBatch.from_arrays(
                [pa.array([task] * n, pa.int64()), numbers, pa.array(tokens, pa.binary()), pa.array(doc_ids, pa.list_(pa.int64()))],
                ["task", "number", "tokens", "doc_ids"])

        for batch in batches:
            rest += batch.column("ids")[0].as_py()
            owners += zip(batch.column("doc_id").to_pylist(), batch.column("length").to_pylist())
            yield sequences(last=False)
        yield sequences(last=True)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(rows, "text", encode, "task long, number long, tokens binary, doc_ids array<long>", then=cut)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def write_training_order(docs: DataFrame, tokenizer_dir: str, folder: str, key: int = 1, size: int = SEQUENCE_TOKENS,
                         shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """Write the texts of ``docs`` (doc_id, text) as shuffled token sequences.

    The texts of each scan task follow each other, an end id after each, and are cut every
    ``size`` tokens; only a task's last sequence is filled up with end ids. ``folder`` must
    be one that all tasks reach. A shard appears under its name once it is complete, so a
    repeated task replaces it by the same bytes. Returns one row per sequence: slot, shard,
    byte_offset, tokens_crc32 and doc_ids, the documents in it. Null texts are empty and
    have only their end id; null ids and repeated rows are written like others. The cut
    sequences are stored under the checkpoint folder first: slots depend on their number.
    """
    path = new_run_dir(docs.sparkSession, "sequences")
    cut_sequences(docs, tokenizer_dir, size).write.option("parquet.compression.codec.zstd.level", ZSTD_LEVEL).parquet(path, compression="zstd")
    stored = docs.sparkSession.read.parquet(path)
    starts, total = {}, 0
    for row in stored.groupBy("task").count().orderBy("task").collect():
        starts[row.task], total = total, total + row["count"]
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    shards = -(-total // shard_slots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=ZSTD_LEVEL).compress
        for batch in batches:
            first = np.array([starts[task] for task in batch.column("task").to_pylist()], np.int64)
            slots = permute(first + batch.column("number").to_numpy(), total, key)
            tokens = pa.array([compress(sequence) for sequence in batch.column("tokens").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots), tokens, batch.column("doc_ids")], ["slot", "tokens", "doc_ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        decompress = zstandard.ZstdDecompressor().decompress
        current, out, part = None, None, f"{root}/.part-{TaskContext.get().taskAttemptId()}"

        def close():
            if out:
                out.close()
                store.move(part, shard_path(root, current))

        for batch in batches:
            slots, crcs = batch.column("slot").to_numpy(), []
            for shard, tokens in zip((slots // shard_slots).tolist(), map(decompress, batch.column("tokens").to_pylist())):
                if shard != current:
                    close()
                    current, out = shard, store.open_output_stream(part)
                out.write(tokens)
                crcs.append(zlib.crc32(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), pa.array(slots // shard_slots), pa.array(slots % shard_slots * 2 * size), pa.array(crcs, pa.int64()), batch.column("doc_ids")],
                ["slot", "shard", "byte_offset", "tokens_crc32", "doc_ids"])
        close()

    placed = stored.mapInArrow(place, "slot long, tokens binary, doc_ids array<long>")
    ranged = placed.repartitionById(max(1, shards), F.floor(F.col("slot") / shard_slots).cast("int")).sortWithinPartitions("slot")
    return ranged.mapInArrow(write, "slot long, shard long, byte_offset long, tokens_crc32 long, doc_ids array<long>")


def read_sequences(folder: str, slot: int = 0, size: int = SEQUENCE_TOKENS, shard_slots: int = SHARD_SLOTS) -> Iterator[np.ndarray]:
    """The sequences in training order from ``slot`` on, read one after another."""
    store, root = fs.FileSystem.from_uri(folder)
    while store.get_file_info(path := shard_path(root, slot // shard_slots)).type == fs.FileType.File:
        with store.open_input_file(path) as shard:
            shard.seek(slot % shard_slots * 2 * size)
            while data := shard.read(2 * size):
                yield np.frombuffer(data, "<u2")
                slot += 1
        if slot % shard_slots:
            return


def ordered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of ``documents`` in training order, under a new folder of the checkpoint root."""
    checkpoint_root(spark)
    return write_training_order(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"], new_run_dir(spark, "training-order"))
