"""Word spans, quality rules and language-model counts against plain Python."""

import base64
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from requestflow.llm.quality_rules import out_of_band, quality_rules
from requestflow.llm.words import Texts
from tests.llm.rows import documents, empty, odd_texts, prose

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_and_hashes():
    texts = odd_texts()
    found = Texts(pa.array(texts, pa.string()))
    words = [w.encode() for text in texts for w in SPACED.findall(text or "")]
    spans = [found.raw[a:b].tobytes() for a, b in zip(found.start, found.end)]
    assert spans == words
    assert found.count_words().tolist() == [len(SPACED.findall(text or "")) for text in texts]
    hashes = found.word_hashes()
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(np.unique(hashes))


def test_quality_rules_match_plain_counts(spark):
    texts = odd_texts()
    got = quality_rules(documents(spark, texts)).drop("ratio", "chunks_out", "kept").collect()
    want = []
    for row in documents(spark, texts).collect():
        text = row.text or ""
        words, lines, seen, repeats = SPACED.findall(text), text.split("\n"), set(), 0
        for line in lines:
            if SPACED.search(line):
                repeats += line in seen
                seen.add(line)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        want.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered),
                     len(words) < 10 or 100 * len(covered) > 20 * len(words)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert quality_rules(empty(spark)).count() == 0


def test_compression_bands(spark):
    noise = "".join(chr(0x4E00 + zlib.crc32(str(i).encode()) % 20000) + (" " if i % 5 == 0 else "") for i in range(3000))
    kept = {r.doc_id: r.kept for r in quality_rules(documents(spark, [prose(400, 5), noise])).collect()}
    assert kept == {1: True, 2: False}
    assert out_of_band(5000, 100) and not out_of_band(5000, 2000)


def noise(size, seed=0):
    """Random base64 in words of 12 characters, made up as text that says nothing."""
    letters = base64.b64encode(random.Random(seed).randbytes(size)).decode()
    return " ".join(letters[i : i + 12] for i in range(0, size, 12))[:size]


def test_noise_of_any_length_is_dropped(spark):
    sizes = [200, 250, 300, 380, 500, 760, 800, 1000, 1500, 2000, 4000, 8000, 15000]
    texts = {i: text for i, text in enumerate([noise(n) for n in sizes] + [prose(3000, 9)[:n] for n in sizes[:7]])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {r.doc_id for r in quality_rules(docs).where("kept").collect()}
    assert kept == set(range(len(sizes), len(texts)))


def test_noise_in_part_of_a_text_is_dropped(spark):
    sentences = "The committee met again on Tuesday to discuss how repairs of the old bridge, closed since March, could be paid for; nobody agreed. "
    plain = sentences + prose(3000, 11)
    texts = [plain[: n // 2] + " " + noise(n // 2, n) for n in (800, 2000, 8000, 15000)]
    texts += [plain[:6000] + " " + noise(2500), plain[:800], plain[:2000]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in quality_rules(docs).where("kept").collect()} == {5, 6}


def two_languages(seed):
    """A text in one of two made-up languages, each with a frequent word of its own."""
    choose, language = random.Random(seed), "ab"[seed % 2]
    return " ".join(f"{language}{language}" if choose.random() < 0.3 else f"{language}{choose.randrange(300)}" for _ in range(80))
