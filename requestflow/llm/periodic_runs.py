"""Periodic runs: stretches of a text in which the same words come round again and again.

Words are compared by rank: sorting all suffixes of a block of texts by doubling gives, for
every power of two, equal ranks to equal stretches of that many words. A run with period q
holds one of the aligned stretches of L = 2, 4, 8... words, L being about a quarter to a half
of q, and holds it again q words later. So each aligned stretch is looked up in the windows
behind it: its occurrences are an interval of the suffix array, and a wavelet tree over that
array gives the next one from any place on. Several occurrences in a window of L starts form
an arithmetic progression. Its distances are the candidate periods, unless all lies in one
run with the progression's step as its period. Each candidate is extended both ways by
comparing ranks, which decides exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.words import Texts, map_texts
from requestflow.sources.tables import read_table

LEAST_WORDS = 12  # a run has at least so many words, and two periods
RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Stretches:
    """Equal stretches of words in a block of texts: ranks, suffix array and wavelet tree."""

    def __init__(self, words: np.ndarray, doc: np.ndarray):
        """``words``: a number for each word, equal for equal words; ``doc``: its text, ascending."""
        self.n = n = len(words)
        self.end = np.searchsorted(doc, doc, side="right")
        order = np.lexsort((words, doc))
        self.ranks = [self._ranked(np.zeros(n, np.int64), order, words[order], doc[order])]
        size = 1
        while len(open_ := np.flatnonzero(self.copies(len(self.ranks) - 1) > 1)):
            rank, after = self.ranks[-1], open_ + size
            inside = after < self.end[open_]
            next_rank = np.where(inside, rank[np.where(inside, after, 0)], -1)
            order = np.lexsort((next_rank, rank[open_]))
            self.ranks.append(self._ranked(rank, open_[order], rank[open_][order], next_rank[order]))
            size *= 2
        self.bits = max(1, n.bit_length())
        self._build_tree(np.argsort(self.ranks[-1]))

    def _ranked(self, rank: np.ndarray, order: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """New ranks: how many suffixes come before all those that are equal so far."""
        rank, place = rank.copy(), np.arange(len(order))
        new_class = np.ones(len(order), dtype=bool)
        new_class[1:] = first[1:] != first[:-1]
        new_group = new_class.copy()
        new_group[1:] |= second[1:] != second[:-1]
        group = np.maximum.accumulate(np.where(new_group, place, 0))
        # The first ranks count from the start, later ones from the rank that a class had.
        offset = 0 if not hasattr(self, "ranks") else np.maximum.accumulate(np.where(new_class, place, 0))
        rank[order] += group - offset
        return rank

    def copies(self, level: int) -> np.ndarray:
        """How often the stretch of 2**level words at each place occurs in its text."""
        rank = self.ranks[level]
        return np.bincount(rank, minlength=self.n)[rank]

    def _build_tree(self, suffixes: np.ndarray) -> None:
        self.zeros = []
        for bit in reversed(range(self.bits)):
            low = (suffixes >> bit) & 1 == 0
            self.zeros.append(np.concatenate(([0], np.cumsum(low))))
            suffixes = np.concatenate((suffixes[low], suffixes[~low]))

    def next_place(self, lo: np.ndarray, hi: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest place from ``least`` on among suffixes lo to hi of the array; n if there is none."""
        below, a, b = np.zeros(len(lo), np.int64), lo, hi
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one, za, zb = (least >> bit) & 1 == 1, zeros[a], zeros[b]
            below += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = (below < hi - lo) & (least < self.n)
        a, b, left, place = lo[found], hi[found], below[found], np.zeros(found.sum(), np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            za, zb = zeros[a], zeros[b]
            one = left >= zb - za
            left = np.where(one, left - (zb - za), left)
            place += one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        out = np.full(len(lo), self.n)
        out[found] = place
        return out

    def periodic(self, place: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the longest stretch around each place whose words recur after ``period`` words."""
        start, end = place.copy(), place.copy()
        for level in reversed(range(len(self.ranks))):
            rank, size = self.ranks[level], 1 << level
            other = end + period
            inside = other < self.n
            end += np.where(inside & (rank[np.where(inside, end, 0)] == rank[np.where(inside, other, 0)]), size, 0)
            before = start - size
            inside = (before >= 0) & (before + period < self.n)
            start -= np.where(inside & (rank[np.where(inside, before, 0)] == rank[np.where(inside, before + period, 0)]), size, 0)
        return start, end + period

    def candidates(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and periods that stretches of L = 2**level words suggest, for periods from 2L-1 to 4L-2 (1 to 6 for L = 2)."""
        size, rank = 1 << level, self.ranks[level]
        place = np.arange(0, self.n, size)
        copies = self.copies(level)[place]
        place, copies = place[copies > 1], copies[copies > 1]
        lo, hi = rank[place], rank[place] + copies
        places, periods = [place[:0]], [place[:0]]

        def suggest(at: np.ndarray, found: np.ndarray) -> None:
            places.append(at)
            periods.append(found - at)

        windows = [(i, i + 1) for i in range(1, 7, 2)] if level == 1 else [(2 * size - 1, 3 * size - 2), (3 * size - 1, 4 * size - 2)]
        for near, far in windows:
            at, a, b, last = place, lo, hi, place + far
            found = []
            for _ in range(3):
                least = at + near if not found else found[-1] + 1
                following = self.next_place(a, b, least)
                good = following <= np.minimum(last, self.n - 1)
                if found:  # what was found earlier and has no successor stands alone
                    for earlier in found:
                        suggest(at[~good], earlier[~good])
                at, a, b, last = at[good], a[good], b[good], last[good]
                found = [f[good] for f in found] + [following[good]]
                if not len(at):
                    break
            if len(at):
                step = found[1] - found[0]
                apart = np.logical_or(*(x != y for x, y in zip(self.periodic(at, step), self.periodic(found[0], step))))
                at, first, step, last = at[apart], found[0][apart], step[apart], last[apart]
                count = (last - first) // step + 1
                each = np.repeat(np.arange(len(at)), count)
                nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                suggest(at[each], first[each] + nth * step[each])
        return np.concatenate(places), np.concatenate(periods)

    def runs(self, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and smallest period of all runs, by start and period."""
        found = [np.zeros((3, 0), np.int64)]
        for level in range(1, len(self.ranks)):
            place, period = self.candidates(level)
            start, end = self.periodic(place, period)
            good = end - start >= np.maximum(least_words, 2 * period)
            found.append(np.unique(np.stack((start, end, period))[:, good], axis=1))
        start, end, period = np.concatenate(found, axis=1)
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        # A stretch also has the multiples of its period; the smallest comes first.
        first = np.ones(len(start), dtype=bool)
        first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        start, end, period = start[first], end[first], period[first]
        order = np.lexsort((period, start))
        return start[order], end[order], period[order]


def joined_words(texts: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, one blank between them."""
    kept = np.flatnonzero(kept)
    more = np.zeros(len(kept), dtype=bool)
    more[:-1] = texts.doc[kept[1:]] == texts.doc[kept[:-1]]
    size = texts.end[kept] - texts.start[kept] + more
    source = np.arange(size.sum()) + np.repeat(texts.start[kept] - np.cumsum(size) + size, size)
    data = texts.raw[np.minimum(source, len(texts.raw) - 1)] if len(source) else texts.raw[:0]
    data[np.cumsum(size)[more] - 1] = 32
    offsets = np.concatenate(([0], np.cumsum(size)))[np.searchsorted(texts.doc[kept], np.arange(texts.n + 1))]
    return pa.LargeStringArray.from_buffers(texts.n, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Find all periodic runs of every text, and the text without their repetitions.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of words
    with smallest period q, of ``least_words`` and 2q words at least, that no neighbouring
    word extends. Returns one row per input row: doc_id, n_words, runs (start, length, period;
    by start, then period) and collapsed, the words joined by blanks, without those that a run
    holds after its first q. Null texts have no words; repeated rows and null ids are treated like any other;
    other columns are ignored. ``least_words`` below 5 raises, as shorter runs need not hold an aligned stretch twice.
    """
    if least_words < 5:
        raise ValueError("runs of fewer than 5 words can't be searched for")

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        start, end, period = Stretches(texts.word_hashes(), texts.doc).runs(least_words)
        repeated = np.zeros(len(texts.start) + 1, np.int64)
        np.add.at(repeated, start + period, 1)
        np.add.at(repeated, end, -1)
        count = texts.count_words()
        first_word = np.cumsum(count) - count
        doc = texts.doc[start]
        offsets = np.searchsorted(doc, np.arange(texts.n + 1)).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first_word[doc], end - start, period)], fields=list(RUNS))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(count), pa.ListArray.from_arrays(pa.array(offsets), runs),
             joined_words(texts, np.cumsum(repeated)[:-1] == 0)], ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return map_texts(rows, "text", find, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period. Without a run,
    start, length, period and exponent_milli (length / period in thousandths) are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
