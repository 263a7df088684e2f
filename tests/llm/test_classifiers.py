"""Both classifiers on held-out rows of texts made up to be told apart."""

import zlib

import pytest

from requestflow.llm.quality_classifier import keep_good_texts, score_quality
from requestflow.llm.toxicity import score_toxicity
from tests.llm.rows import documents, empty, odd_texts, prose

# Harmless stand-ins for insults.
RUDE = ("grumbler", "noodlehead")


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = [], []
    for i in range(600):
        good, rude = i % 3 != 0, i % 4 == 0
        words = prose(60, i).split()
        if rude:
            words[5:5] = words[30:30] = RUDE
        texts.append(" ".join(words) if good else " ".join(w.upper() + "!!" for w in words))
        labels.append((i, int(good), int(rude)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs, spark.createDataFrame(labels + [(None, 1, 1), (0, None, None)], "doc_id long, quality int, toxic int"), labels


@pytest.mark.parametrize("score, column", [(score_quality, 1), (score_toxicity, 2)])
def test_held_out_accuracy(spark, corpus, score, column):
    docs, labels, truth = corpus
    rows = score(docs, labels).collect()
    assert len(rows) == 600 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    held = [r for r in rows if r.held_out]
    assert sum(r.predicted == truth[r.doc_id][column] for r in held) >= 0.95 * len(held)
    odd = documents(spark, odd_texts())
    assert score(odd, labels).count() == odd.count()
    assert all(r.score is not None for r in score(odd, labels.where("false")).collect())
    assert score(empty(spark), labels).count() == 0


def test_filter_keeps_columns(spark, corpus):
    docs, labels, truth = corpus
    extra = docs.selectExpr("doc_id AS label", "*")
    kept = keep_good_texts(extra, labels)
    assert kept.columns == extra.columns and abs(kept.count() - 400) < 20
