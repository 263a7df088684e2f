"""The trie of conversations against one built node by node; the turns are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from requestflow.llm.prefix_trie import Parentheses, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, key string, depth string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((conv_id, len(turns)))
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[c] for c in children[node])
    return sorted(
        (min(m)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c, n in sorted(m) if n == len(node)).encode()).hexdigest())
        for node, m in members.items())


def conversations(n, seed=2):
    """Few different turns, so that many beginnings are shared; a third are copies of one conversation."""
    choose = random.Random(seed)
    common = [("user", "héllo"), ("assistant", "hi")] * 4
    odd = [(7, None), (8, []), (9, [(None, None)]), (10, [("", "")]), (11, [("user", "a" * 5000)] * 300), (-5, [("user", "a")] * 299)]
    made = [(100 + i, common if i % 3 == 0 else [(choose.choice(["user", "assistant"]), choose.choice(["a", "b", "日本"])) for _ in range(choose.randrange(9))])
            for i in range(n)]
    return odd + made


def found(spark, rows, **how):
    table = spark.createDataFrame([(c, t, "x", "y") for c, t in rows], SCHEMA).repartition(5)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted(tuple(r) for r in prefix_trie(table, **how).fillna(-1).select(columns).collect())


@pytest.mark.parametrize("shard_turns", [1, 200, 1_000_000])
def test_trie_equals_a_plain_one(spark, shard_turns):
    rows = conversations(400)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    try:
        assert found(spark, rows, shard_turns=shard_turns) == plain_trie(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeated_null_and_no_conversations(spark):
    rows = [(1, [("user", "a")]), (1, [("user", "a")]), (2, [("user", "b")])]
    assert found(spark, [*rows, (None, [("user", "c")])]) == plain_trie(rows)
    assert found(spark, []) == []


def test_every_parenthesis_closes():
    choose = random.Random(5)
    for n in (1, 2, 600, 5000):
        depth = [0]
        while len(depth) < n:
            depth.append(choose.randint(max(1, depth[-1] - 3), depth[-1] + 1))
        trie, ends, branch = Parentheses(np.array(depth)), {}, []
        for place, excess in enumerate(trie.excess.tolist()):
            if excess > len(branch):
                branch.append(place)
            else:
                ends[branch.pop()] = place
        assert [ends[i] for i in trie.open.tolist()] == trie.close().tolist()
