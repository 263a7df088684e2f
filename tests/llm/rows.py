"""Small tables for the corpus tests; all texts are made up."""

import random

WORDS = ["river", "stone", "Garden", "window", "paper", "the", "of", "and", "Zürich", "naïve", "日本", "x1", "cloud,", "end."]


def prose(n, seed):
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + choose.choice(["", "s", "er", "ing", str(choose.randrange(50))]) for _ in range(n))


def odd_texts():
    """Nulls, empty and long texts, repeats, odd white space and scripts."""
    return [None, "", " \n\t ", "one", "a b c", prose(40, 1), prose(40, 1), prose(3000, 2), "é" * 500, "go go go " * 60,
            "line one\nline two\nline one\n", "word\x0bword\x0cword\rword", " wide space ", "ABC abc Abc"]


def documents(spark, texts, first=1):
    """Documents with null and repeated ids, and columns that operators use inside."""
    ids = [None if i == 3 else first + (i if i != 5 else 4) for i in range(len(texts))]
    rows = [(i, text, "en", f"src{k % 4}", len(text or ""), k, "x", k) for k, (i, text) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long, word string, score int")


def empty(spark):
    return documents(spark, ["x"]).where("false")
