"""Vector search against all inner products; the vectors are made up."""

import math
import random

import pytest

from requestflow.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<double>, distance string, query int"


def vectors(n, seed=1):
    """Clusters, a third of equal vectors, and odd ones: null, empty, short, huge, not finite."""
    choose = random.Random(seed)
    centres = [[choose.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, centres[0] if i % 3 == 0 else [x + choose.gauss(0, 0.1) for x in choose.choice(centres)]) for i in range(n)]
    odd = [None, [], [1.0, None] * 4, [math.nan] * 8, [math.inf] + [0.0] * 7, [0.5], [1e300, -1e300] * 4, [5e4, -3.3] * 4, [0.0] * 8]
    return rows + [(n + i, v) for i, v in enumerate(odd)]


def plain_search(rows, queries, k):
    whole = {i: [min(max(math.floor(1024 * x), -2**27), 2**27) if abs(x) < 1e200 else int(math.copysign(2**27, x)) for x in v]
             for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in whole:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("n, k, query_numbers", [(900, 10, 1 << 21), (900, 3, 60), (4, 10, 1 << 21)])
def test_search_equals_all_products(spark, n, k, query_numbers):
    rows = vectors(n)
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    queries = [i for i, _ in rows if i % 50 == 0 or i >= n]
    found = top_products(table, table.where(table.vec_id.isin(queries)), k, query_numbers=query_numbers)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_search(rows, queries, k)


def test_queries_from_elsewhere_and_empty_tables(spark):
    rows = vectors(300)
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    asked = spark.createDataFrame([(-1, [3.0] * 8, "x", 1), (-1, [3.0] * 8, "x", 1)], SCHEMA)
    best = top_products(table, asked, 5).collect()
    assert sorted(r.rank for r in best) == [1, 2, 3, 4, 5]
    assert top_products(table.where("false"), asked).count() == 0
    assert top_products(table, asked.where("false")).count() == 0
