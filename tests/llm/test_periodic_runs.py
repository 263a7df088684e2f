"""Periodic runs against a comparison of all periods at all places; the texts are made up."""

import random
import re

import pytest

from requestflow.llm.periodic_runs import periodic_runs, run_digests
from tests.llm import rows


def plain_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(least, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapsed(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_texts(n, seed=3):
    """Few words, copied stretches, alternations that change their phase, and Fibonacci words."""
    choose = random.Random(seed)
    for _ in range(n):
        words = [choose.choice("abc"[: choose.randrange(1, 4)]) for _ in range(choose.randrange(120))]
        for _ in range(choose.randrange(3)):
            if words:
                a, p = choose.randrange(len(words)), choose.randrange(1, 20)
                words[a:] = [words[a + (i - a) % p] if a + p <= len(words) else words[i] for i in range(a, len(words))]
        yield " ".join(words)
    yield " ".join("ab" * 15 + "ba" * 15)
    short, long = "a", "ab"
    for _ in range(7):
        short, long = long, long + short
    yield " ".join(long)


def test_runs_equal_a_plain_search(spark):
    texts = [*rows.odd_texts(), *repetitive_texts(400), rows.prose(50, 4) + (" " + rows.prose(90, 5)) * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    n_runs = 0
    for i, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        want = plain_runs(words)
        n_runs += len(want)
        assert ([tuple(r) for r in found[i].runs], found[i].n_words) == (want, len(words)), text
        assert found[i].collapsed == collapsed(words, want)
    assert n_runs > 300


def test_shorter_runs_on_request(spark):
    texts = list(repetitive_texts(100, seed=8))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs(docs, least_words=5).collect()}
    assert found == {i: plain_runs(text.split(), 5) for i, text in enumerate(texts)}
    with pytest.raises(ValueError):
        periodic_runs(docs, least_words=4)


def test_digests_name_the_longest_run(spark):
    text = " ".join(["a"] * 12 + ["x"] + ["b", "c"] * 6 + ["y"])
    none, row = run_digests(spark.createDataFrame([(1, None), (2, text)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(none)[1:6] == (0, None, None, None, None)
    assert tuple(row)[1:6] == (2, 0, 12, 1, 12000)


def test_odd_tables(spark):
    docs = rows.documents(spark, rows.odd_texts())
    assert periodic_runs(docs).count() == docs.count()
    assert periodic_runs(rows.empty(spark)).count() == 0
