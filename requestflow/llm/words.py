"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

Tasks that look at every word of a corpus work on blocks of about a megabyte of text:
one pass finds all words of a block, and hashes of words, lines or windows come from
prefix sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 1_000_000  # text per block; a longer single text is a block of its own
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
NOT_WORD = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_set(members: bytes) -> np.ndarray:
    """A boolean table over the 256 byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    forward, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    forward[0] = inverse[0] = 1
    return np.cumprod(forward), np.cumprod(inverse)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Texts:
    """The texts of one Arrow array: bytes, word spans and hashes. Null texts are empty."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        self.n = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + self.n + 1] if self.n else np.zeros(1, np.int64)
        raw = texts.buffers()[2] if self.n else None
        self.raw = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = _LOWER[self.raw] if lower else self.raw
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~byte_set(separators)[self.data]
        self.inside = inside[1:-1]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A word ends where its text ends, even if the next text starts with a word.
        seams = self.offsets[1:-1]
        seams = seams[inside[seams] & inside[seams + 1]]
        begins[seams] = ends[seams] = True
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends)
        self.doc = np.searchsorted(self.offsets, self.start, side="right") - 1
        self._sums = None

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes have equal hashes anywhere."""
        size = 1 << max(21, len(self.data).bit_length())
        forward, inverse = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * forward[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def count_words(self, flags: np.ndarray | None = None) -> np.ndarray:
        """How many words of each text are flagged, or all."""
        return np.bincount(self.doc if flags is None else self.doc[flags], minlength=self.n)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``size`` words inside one text, and their hashes."""
        if len(hashes) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        n = len(hashes) - size + 1
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total = total * np.uint64(_BASE) + hashes[j : j + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return first, mix(total[first])


def map_texts(df: DataFrame, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] | None = None) -> DataFrame:
    """Apply ``function`` to record batches that hold about ``BLOCK_BYTES`` of text each.

    ``then`` may gather the results of a whole task before they leave it.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
            block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
            for lo, hi in zip(cuts, cuts[1:]):
                if hi > lo:
                    yield function(batch.slice(lo, hi - lo))

    return df.mapInArrow(blocks if then is None else lambda batches: then(blocks(batches)), schema)
