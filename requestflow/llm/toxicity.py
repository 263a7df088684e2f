"""Toxicity: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.labelled import MAX_TRAINING_ROWS, held_out, training_texts
from requestflow.llm.words import NOT_WORD, Texts, byte_set, map_texts
from requestflow.session import checkpoint_root
from requestflow.sources.tables import read_table

THRESHOLD = 0.7
LEXICON_SHARE, TREE_SHARE = 0.5, 0.85  # of the training rows: lexicon, then trees, then calibration
MAX_LEXICON = 2000
SECOND_PERSON = ("you", "your", "u", "ur", "du", "dich", "dir", "ihr", "tu", "te", "ti", "toi", "vous", "usted", "vos")
STEM = 5
NEAR = 5  # words between a second-person word and a lexicon word


def learn_lexicon(texts: DataFrame, stems: bool, max_words: int = MAX_LEXICON) -> list[str]:
    """Words, or word beginnings of ``STEM`` letters, that mark toxic texts, strongest first.

    ``texts`` has text and label; a word counts once per text. Beginnings catch the many
    forms of one insult, which are too rare each; they need a lower ratio. The ratio is
    taken at two standard deviations below the count, so that chance finds in few texts
    don't enter. ``max_words`` bounds the list. Texts of one class alone give no lexicon.
    """
    lift = 3.0 if stems else 8.0
    totals = texts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return []
    lower = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    units = F.array_distinct(F.transform(words, lambda word: F.substring(word, 1, STEM)) if stems else words)
    counts = texts.select("label", F.explode(units).alias("word")).where(F.length("word") >= (STEM if stems else 1))
    counts = counts.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    surely = F.col("toxic") - 2 * F.sqrt("toxic")
    ratio = (surely / totals.toxic) / ((F.col("clean") + 0.5) / totals.clean)
    chosen = counts.where(ratio >= lift).orderBy(ratio.desc(), "word").limit(max_words)
    return [row.word for row in chosen.collect()]


def stem_hashes(texts: Texts) -> np.ndarray:
    """Hashes of the first ``STEM`` characters of every word."""
    lead = np.flatnonzero((texts.data & 0xC0) != 0x80)
    after = np.searchsorted(lead, texts.start) + STEM
    end = np.append(lead, len(texts.data))[np.minimum(after, len(lead))]
    return texts.span_hashes(texts.start, np.minimum(end, texts.end))


def text_features(column: pa.Array, lexicon: np.ndarray, stems: np.ndarray, second_person: np.ndarray) -> np.ndarray:
    """Dense features per text; the three word lists are given as hashes."""
    texts = Texts(column, separators=NOT_WORD, lower=True)
    words = texts.count_words()
    per_word, per_byte = np.maximum(words, 1), np.maximum(np.diff(texts.offsets), 1)
    hashes = texts.word_hashes()
    rude, addressed = np.isin(hashes, lexicon), np.isin(hashes, second_person)
    close = np.zeros(len(hashes), dtype=bool)
    for j in range(1, NEAR + 1):
        together = texts.doc[j:] == texts.doc[:-j]
        close[j:] |= addressed[:-j] & together
        close[:-j] |= addressed[j:] & together
    rude_count = texts.count_words(rude)
    stem_count = texts.count_words(np.isin(stem_hashes(texts), stems))
    share = lambda members: texts.count(byte_set(members)[texts.raw]) / per_byte
    # A sign or digit with letters on both sides, as in masked spellings.
    kind = np.zeros(len(texts.raw) + 2, np.uint8)
    kind[1:-1] = byte_set(bytes(range(97, 123)))[texts.data] + 2 * byte_set(b"0123456789*@$#%!_")[texts.raw]
    masked = (kind[1:-1] == 2) & (kind[:-2] == 1) & (kind[2:] == 1)
    return np.column_stack([
        rude_count,
        rude_count / per_word,
        stem_count,
        stem_count / per_word,
        np.log1p(words),
        texts.count_words(rude & close) / per_word,
        texts.count_words(addressed) / per_word,
        share(bytes(range(65, 91))),
        share(b"!?"),
        share(b".,;:'\"-"),
        texts.count(masked) / per_word,
    ]).astype(np.float64)


def word_hashes(words: list[str] | tuple[str, ...]) -> np.ndarray:
    return np.unique(Texts(pa.array(words, pa.string()), separators=b"").word_hashes())


def score_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) for toxicity.

    At most ``max_rows`` labelled texts train the model, in three parts: one gives the
    lexicon, one the trees, one the calibration, so none judges its own texts. Returns
    one row per input row: doc_id, held_out (its label was never looked at), score in
    [0, 1] and predicted, 1 from ``THRESHOLD`` on. Null and empty texts get the score of
    a text without words; without labels of both kinds every score is 0; null ids are
    scored but never learned from; columns other than doc_id and text are ignored.
    """
    sample = training_texts(docs, labels, "toxic", max_rows)
    first = sample.where(F.col("u") < LEXICON_SHARE)
    lexicon, stems = (word_hashes(learn_lexicon(first, stems=kind)) for kind in (False, True))
    second_person = word_hashes(SECOND_PERSON)

    def measured(rows: DataFrame, schema: str) -> DataFrame:
        def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
            kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            return pa.RecordBatch.from_pydict(kept | {"dense": pa.array(list(text_features(batch.column("text"), lexicon, stems, second_person)))})

        return map_texts(rows, "text", measure, f"{schema}, dense array<double>").withColumn("features", array_to_vector("dense")).drop("dense")

    known = measured(sample.where(F.col("u") >= LEXICON_SHARE), "label int, u double").checkpoint()
    trees, held = known.where(F.col("u") < TREE_SHARE), known.where(F.col("u") >= TREE_SHARE)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if trees.select("label").distinct().count() < 2 or held.isEmpty():
        return rows.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    model = GBTClassifier(labelCol="label", maxDepth=3, maxIter=20, stepSize=0.3, seed=7).fit(trees)

    def raw(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    calibration = IsotonicRegression(labelCol="label", featuresCol="raw", predictionCol="score").fit(raw(held).select("raw", F.col("label").cast("double").alias("label")))
    scored = calibration.transform(raw(measured(rows, "doc_id long")).select("doc_id", "raw"))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels.toxic``."""
    checkpoint_root(spark)
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
