"""Signatures and classes of near-duplicates against exact similarities."""

import random

import numpy as np
import pyarrow as pa

from requestflow.llm.components import connected_components
from requestflow.llm.near_duplicates import dart_signatures, drop_near_duplicates, near_duplicate_classes, shingles, similarities
from requestflow.llm.words import Texts
from tests.llm.rows import documents, empty, odd_texts, prose


def changed(text, n, seed):
    words, choose = text.split(" "), random.Random(seed)
    for _ in range(n):
        words[choose.randrange(len(words))] = f"new{choose.randrange(1000)}"
    return " ".join(words)


def test_signatures_estimate_weighted_similarity():
    left = [prose(300, i) for i in range(40)]
    right = [changed(text, 1 + i // 4, i) for i, text in enumerate(left)]
    signatures = []
    for side in (left, right):
        texts = Texts(pa.array(side))
        signatures.append(dart_signatures(*shingles(texts), texts.n, 512))
    estimate = (signatures[0] == signatures[1]).mean(axis=1)
    assert np.abs(estimate - similarities(pa.array(left), pa.array(right))).max() < 0.12


def test_copies_of_an_original_that_differ_from_each_other(spark):
    """Each copy is close to the original but not to the other copies."""
    original = prose(400, 7)
    copies = [changed(original, 7, i) for i in range(30)]
    others = [prose(400, 100 + i) for i in range(20)]
    texts = copies + [original, original.replace("the", "THE")] + others
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(docs).collect()}
    assert {classes[i] for i in range(32)} == {(0, 32)}
    assert all(classes[i] == (i, 1) for i in range(32, 52))
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, *range(32, 52)]


def test_group_around_the_threshold_equals_brute_force(spark):
    """Many copies at similarities just above and below the limit, most unlike each other."""
    original = prose(150, 3)
    texts = sorted({changed(original, 1 + i % 8, i) for i in range(120)})
    left, right = np.triu_indices(len(texts), 1)
    alike = similarities(pa.array([texts[i] for i in left]), pa.array([texts[i] for i in right])) >= 0.8
    expected = list(range(len(texts)))
    for i, j in zip(left[alike], right[alike]):
        low, high = sorted((expected[i], expected[j]))
        expected = [low if label == high else label for label in expected]
    assert 1 < len(set(expected)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_odd_rows(spark):
    docs = documents(spark, odd_texts())
    got = near_duplicate_classes(docs)
    assert got.count() == docs.count()
    blank = {r.doc_id: r.class_id for r in got.collect()}
    assert blank[1] == blank[2] == 1  # null and empty
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 12  # two pairs of copies among 14 texts
    assert near_duplicate_classes(empty(spark)).count() == 0 == drop_near_duplicates(empty(spark)).count()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(50)] + [(7, 7), (100, 101)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 151))]
