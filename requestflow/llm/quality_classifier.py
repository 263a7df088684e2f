"""Quality classifier: an additive model of binned text features with pairwise terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.labelled import MAX_TRAINING_ROWS, held_out, training_texts
from requestflow.llm.quality_rules import repeated_words
from requestflow.llm.words import Texts, byte_set, map_texts
from requestflow.sources.tables import read_table

FEATURES = (
    "log_words", "word_length", "capitals", "digits", "punctuation", "symbols", "exclamations", "bars",
    "repeated_neighbours", "repeated_windows", "log_words_per_line", "sentence_ends", "short_words", "non_ascii",
)
THRESHOLD = 0.5


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    texts = Texts(column)
    words, size = texts.count_words(), np.diff(texts.offsets)
    per_word, per_byte = np.maximum(words, 1), np.maximum(texts.count(texts.inside), 1)
    share = lambda members: texts.count(byte_set(members)[texts.raw]) / per_byte
    hashes, length = texts.word_hashes(), texts.end - texts.start
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (texts.doc[1:] == texts.doc[:-1])
    last = texts.raw[texts.end - 1] if len(hashes) else np.zeros(0, np.uint8)
    columns = [
        np.log1p(words),
        per_byte / per_word * (words > 0),
        share(bytes(range(65, 91))),
        share(b"0123456789"),
        share(b".,;:'\"()-?"),
        share(b"#*$%&<>@^~=+_\\"),
        share(b"!"),
        share(b"|"),
        texts.count_words(again) / per_word,
        repeated_words(texts) / per_word,
        np.log1p(words / (1 + texts.count(texts.raw == 10))),
        texts.count_words(byte_set(b".!?")[last]) / per_word,
        texts.count_words(length <= 3) / per_word,
        texts.count(texts.raw >= 128) / np.maximum(size, 1),
    ]
    return np.column_stack(columns).astype(np.float64)


def _step(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The leaf value for every bin of a small regression tree over ordered bins."""
    total_g, total_w = gradient.sum(), weight.sum()
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    fits = (left_w > 1) & (total_w - left_w > 1)
    if depth == 0 or not fits.any():
        return np.full(len(gradient), total_g / (total_w + 1.0))
    gain = np.where(fits, left_g**2 / (left_w + 1) + (total_g - left_g) ** 2 / (total_w - left_w + 1), -1.0)
    cut = int(np.argmax(gain)) + 1
    return np.concatenate((_step(gradient[:cut], weight[:cut], depth - 1), _step(gradient[cut:], weight[cut:], depth - 1)))


def _pair_step(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cross-shaped tree over a grid: one cut on either axis, a value per quadrant."""
    sums = [np.cumsum(np.cumsum(x, 0), 1) for x in (gradient, weight)]
    quadrants = []
    for s in sums:
        a, row, column, total = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1], s[-1, -1]
        quadrants.append((a, row - a, column - a, total - row - column + a))
    gain = sum(g**2 / (w + 1) for g, w in zip(*quadrants))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [g[i, j] / (w[i, j] + 1) for g, w in zip(*quadrants)]
    step = np.empty_like(gradient)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = values
    return step, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Lookup tables: a score is the intercept plus one entry per feature and pair."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, features[:, k], side="right") for k, cuts in enumerate(self.cuts)]

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, b in zip(self.tables, bins):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, n_bins: int = 24, rounds: int = 150,
                       rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Boost one feature after another in cycles, then the strongest pairs on what is left.

    Without rows of both classes the model gives the share of label 1 (0.5 if no rows).
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), cuts, [np.zeros(len(c) + 1) for c in cuts], {})
    if len(np.unique(labels)) < 2:
        return model
    bins, total = model.bins(features), np.full(len(labels), model.intercept)

    def residual():
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            if len(table) > 1:
                g, w = residual()
                step = rate * _step(np.bincount(bins[k], g, len(table)), np.bincount(bins[k], w, len(table)), depth=2)
                table += step
                total += step[bins[k]]

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.tables[i]), len(model.tables[j])
        return np.bincount(bins[i] * shape[1] + bins[j], values, shape[0] * shape[1]).reshape(shape)

    usable = [k for k, table in enumerate(model.tables) if len(table) > 1]
    g, w = residual()
    gains = {(i, j): _pair_step(grid(i, j, g), grid(i, j, w))[1] for i in usable for j in usable if i < j}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((len(model.tables[pair[0]]), len(model.tables[pair[1]]))) for pair in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            g, w = residual()
            step = rate * _pair_step(grid(i, j, g), grid(i, j, w))[0]
            table += step
            total += step[bins[i], bins[j]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled texts; only their features reach the driver."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = text_features(batch.column("text"))
        return pa.RecordBatch.from_pydict({"features": pa.array(list(rows)), "label": batch.column("label")})

    rows = map_texts(training_texts(docs, labels, "quality", max_rows), "text", measure, "features array<double>, label int")
    table = rows.toArrow()
    flat = table["features"].combine_chunks().flatten().to_numpy() if len(table) else np.zeros(0)
    return fit_additive_model(flat.reshape(-1, len(FEATURES)), table["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for quality.

    Returns one row per input row: doc_id, held_out (its label was never looked at),
    score in [0, 1] and predicted, 1 from ``THRESHOLD`` on. Null and empty texts get the
    score that the model gives to no words; repeated rows get equal scores; null ids are
    scored but never learned from; columns other than doc_id and text are ignored.
    """
    model = train_quality_model(docs, labels, max_rows)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": model.probability(text_features(batch.column("text")))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = map_texts(rows, "text", score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text the model predicts to be good."""
    model = train_quality_model(docs, labels, max_rows)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.probability(text_features(batch.column("text"))) >= THRESHOLD))

    return map_texts(docs, "text", keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels.quality``."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
