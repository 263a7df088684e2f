"""Quality rules: repetition counts, and compression ratios held to bands by length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.words import Texts, byte_set, map_texts
from requestflow.sources.tables import read_table

# Accepted ratios of plain to zstandard size: (bytes from, lowest, highest). The lowest lie
# between those of random base64 and of ordinary prose, notes and code; below 192 bytes these
# overlap. Random hex digits and letters compress like text and can't be told by their ratio.
RATIO_BANDS = (
    (0, 0.0, 3.0), (192, 1.08, 3.0), (224, 1.11, 3.0), (256, 1.13, 4.0), (320, 1.18, 4.0), (384, 1.23, 4.0),
    (512, 1.3, 4.0), (768, 1.4, 4.0), (1024, 1.48, 5.0), (1536, 1.55, 5.0), (4096, 1.6, 6.0), (16384, 1.6, 7.0), (65536, 1.6, 8.0))
CHUNK_BYTES = 512  # small enough to find noise in half of a text of 800 bytes
CHUNK_SHARE = 0.2  # a text fails if more than this share of its chunks is out of band

RULE_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, chunks_out long"
)


def repeated_words(texts: Texts, size: int = 5) -> np.ndarray:
    """Words of each text inside windows of ``size`` words that it holds twice or more."""
    first, key = texts.windows(texts.word_hashes(), size)
    key = key + texts.doc[first].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(first), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(texts.start), dtype=bool)
    for j in range(size):
        covered[first[twice] + j] = True
    return texts.count_words(covered)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(texts.raw == 10)
    start = np.unique(np.concatenate((texts.offsets[:-1], breaks + 1)))
    start = start[start < len(texts.raw)]
    end = np.minimum(np.append(start[1:], len(texts.raw)), len(texts.raw))
    end = end - ((end > start) & (texts.raw[end - 1] == 10))
    worded = np.searchsorted(texts.start, end) > np.searchsorted(texts.start, start)
    start, end = start[worded], end[worded]
    doc = np.searchsorted(texts.offsets, start, side="right") - 1
    key = texts.span_hashes(start, end) + doc.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    order = np.argsort(key)
    return np.bincount(doc[order[1:]][key[order][1:] == key[order][:-1]], minlength=texts.n)


def out_of_band(size: int, packed: int, bands=RATIO_BANDS) -> bool:
    """Whether a text of ``size`` bytes that packs into ``packed`` bytes misses its band."""
    low, high = next((low, high) for least, low, high in reversed(bands) if size >= least)
    return not low <= size / packed <= high


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bands=RATIO_BANDS) -> DataFrame:
    """Judge every text by repetition and by how well it compresses.

    Returns one row per input row with ``doc_id`` and ``RULE_COLUMNS``. A text fails the
    base rules with under 10 words, or when over a fifth of its words lie in repeated
    five-word windows. The others are compressed whole and in chunks of ``CHUNK_BYTES``;
    a ratio above its band means repetition, one below it noise. Null texts count as
    empty and are not kept; repeated rows and null ids are judged like any other; other
    columns are ignored.
    """

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        packer, view = zstandard.ZstdCompressor(level=3), memoryview(texts.raw)
        words, repeated = texts.count_words(), repeated_words(texts)
        failed = (words < 10) | (100 * repeated > 20 * words)
        ratio, chunks_out, kept = np.zeros(texts.n), np.zeros(texts.n, np.int64), ~failed
        for i in range(texts.n):
            lo, hi = int(texts.offsets[i]), int(texts.offsets[i + 1])
            if hi == lo:
                continue
            packed = len(packer.compress(view[lo:hi]))
            ratio[i] = (hi - lo) / packed
            # The last chunk ends with the text and may overlap the one before.
            starts = [*range(lo, hi - CHUNK_BYTES, CHUNK_BYTES), hi - CHUNK_BYTES] if hi - lo >= CHUNK_BYTES else []
            chunks_out[i] = sum(out_of_band(CHUNK_BYTES, len(packer.compress(view[a : a + CHUNK_BYTES])), bands) for a in starts)
            kept[i] &= not out_of_band(hi - lo, packed, bands) and chunks_out[i] <= CHUNK_SHARE * len(starts)
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_words": words,
            "word_chars": texts.count(texts.inside & ((texts.raw & 0xC0) != 0x80)),
            "n_symbols": texts.count(byte_set(b"#*$%&|<>")[texts.raw]),
            "n_dup_lines": repeated_lines(texts),
            "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": kept,
            "ratio": ratio,
            "chunks_out": chunks_out,
        }
        return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, "text", judge, f"doc_id long, {RULE_COLUMNS}")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules over the table ``documents``."""
    return quality_rules(read_table(spark, tables_dir, "documents"))
