"""The trie of shared beginnings of conversations, and what storing each beginning once would save.

A conversation is a path of turn hashes. Equal paths are combined, and the distinct ones
sorted, so that each task holds neighbouring branches. It writes these shard by shard as
balanced parentheses, one pair per node. The parenthesis that closes a node, found over
blocks of least excess, delimits its subtree; members, leaves and savings of a subtree are
then differences of cumulative arrays.

Only nodes on the way to a shard's first or last path can go on in another shard: a few for
a million nodes. Their parts are added up and merged in one pass in path order, which
holds no more than one branch in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestflow.operators.loading import stage
from requestflow.session import new_run_dir

SHARD_TURNS = 1_000_000  # a shard closes when its paths have so many turns
BLOCK = 256  # parentheses per block of the excess tree
TURN_BYTES = 16
NO_ENDS = hashlib.sha256().hexdigest()

COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SHARD_NODES = f"{COUNTS}, parent_conv_id long, parent_key binary, key binary, size long, task long, place long"
MERGED = f"key binary, {COUNTS}, parent_conv_id long"


class Parentheses:
    """A forest given by the depths of its nodes in preorder, as balanced parentheses."""

    def __init__(self, depth: np.ndarray):
        n = len(depth)
        # Before a node opens, all earlier ones but its ancestors have closed.
        self.open = 2 * np.arange(n) - depth
        step = np.full(2 * n, -1, np.int64)
        step[self.open] = 1
        self.excess = np.cumsum(step)
        blocks = -(-2 * n // BLOCK)
        self.leaves = 1 << max(blocks - 1, 1).bit_length()
        padded = np.full(self.leaves * BLOCK, n + 1)
        padded[: 2 * n] = self.excess
        self.least = np.empty(2 * self.leaves, np.int64)
        self.least[self.leaves :] = padded.reshape(-1, BLOCK).min(axis=1)
        for i in reversed(range(self.leaves.bit_length() - 1)):
            lo = 1 << i
            self.least[lo : 2 * lo] = self.least[2 * lo : 4 * lo].reshape(-1, 2).min(axis=1)

    def _scan(self, place: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first place from ``place`` on in its block with an excess under ``below``, else the next block's start."""
        place, going = place.copy(), np.arange(len(place))
        while len(going):
            going = going[(place[going] < len(self.excess))]
            going = going[self.excess[place[going]] >= below[going]]
            place[going] += 1
            going = going[place[going] % BLOCK != 0]
        return place

    def close(self) -> np.ndarray:
        """Where each node closes."""
        below = self.excess[self.open]
        place = self._scan(self.open + 1, below)
        found = (place < len(self.excess)) & (self.excess[np.minimum(place, len(self.excess) - 1)] < below)
        # Others close in a later block: up the tree to one that gets low enough, and down to its first such block.
        rest = np.flatnonzero(~found)
        node, low = self.leaves + place[rest] // BLOCK, below[rest]
        while len(high := np.flatnonzero(self.least[node] >= low)):
            node[high] = np.where(node[high] % 2, (node[high] + 1) // 2, node[high] + 1)
        while len(inner := np.flatnonzero(node < self.leaves)):
            node[inner] = 2 * node[inner] + (self.least[2 * node[inner]] >= low[inner])
        place[rest] = self._scan((node - self.leaves) * BLOCK, low)
        return place


def least_in_ranges(values: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The smallest of ``values[lo:hi]`` for each of many ranges, none of them empty."""
    out, power = np.empty(len(lo), values.dtype), np.frexp(hi - lo)[1] - 1
    for k in range(power.max(initial=-1) + 1):
        mine = power == k
        out[mine] = np.minimum(values[lo[mine]], values[hi[mine] - (1 << k)])
        if len(values) > 1 << k:
            values = np.minimum(values[: len(values) - (1 << k)], values[1 << k :])
    return out


def shard_nodes(paths: pa.Table, task: int, shard: int) -> pa.RecordBatch:
    """All nodes of the trie of some neighbouring paths (path, sizes, n, first, ends), in path order.

    Nodes that other shards may share have a key and count only what lies outside their
    shared children.
    """
    path = [p.as_py() for p in paths.column("path")]
    length = np.array([len(p) // TURN_BYTES for p in path])
    turns = np.frombuffer(b"".join(path), np.uint64).reshape(-1, 2)
    row, begin = np.repeat(np.arange(len(path)), length), np.cumsum(length) - length
    level = np.arange(len(turns)) - begin[row]
    # Turns shared with the path before belong to nodes that it has opened.
    earlier = np.maximum(row - 1, 0)
    same = (row > 0) & (level < length[earlier])
    same &= (turns == turns[np.where(same, begin[earlier] + level, 0)]).all(axis=1)
    shared = length.copy()
    np.minimum.at(shared, row[~same], level[~same])
    opened = np.flatnonzero(level >= shared[row])

    depth = np.append(0, level[opened] + 1)
    size = np.append(0, pc.list_flatten(paths.column("sizes")).to_numpy()[opened])
    n = len(depth)
    last = np.cumsum(length - shared)  # the node at which each path ends
    members, first = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    members[last], first[last] = paths.column("n").to_numpy(), paths.column("first").to_numpy()

    trie = Parentheses(depth)
    lo, hi = np.arange(n), np.arange(n) + (trie.close() - trie.open + 1) // 2

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[hi] - sums[lo]

    convs, leaves = total(members), total(hi - lo == 1)
    own = (convs - 1) * size
    saved, first = total(own), least_in_ranges(first, lo, hi)
    order = np.argsort(depth, kind="stable")
    parent = order[np.searchsorted(depth[order] * n + order, (depth - 1) * n + lo) - 1]
    parent[0] = 0
    spine = (lo <= length[0]) | (hi == n)

    # What a spine node has outside its children on the spine.
    below = np.flatnonzero(spine & (lo > 0))
    children = np.bincount(parent[1:], minlength=n)
    is_leaf = children == 0
    for values, without in ((children, np.ones(n, np.int64)), (leaves, leaves.copy()), (saved, saved.copy())):
        np.subtract.at(values, parent[below], without[below])
    saved[spine] -= own[spine]
    leaves[spine & is_leaf] = 0

    keys: list[bytes | None] = [None] * n
    for end in (0, len(path) - 1):
        # The nodes on the way to a path, from the root.
        digest, on_path = hashlib.md5(), np.flatnonzero(lo <= length[0]) if end == 0 else np.flatnonzero(hi == n)
        for d, node in enumerate(on_path):
            keys[node] = digest.digest()
            digest.update(path[end][d * TURN_BYTES : (d + 1) * TURN_BYTES])
    ends = np.full(n, None, dtype=object)
    ends[last] = paths.column("ends").to_pylist()
    under_spine = spine[parent] & ~spine
    columns = {
        "conv_id": first, "depth": depth, "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(ends, pa.string()), "parent_conv_id": pa.array(first[parent], mask=spine | under_spine),
        "parent_key": pa.array([keys[p] if u else None for p, u in zip(parent.tolist(), under_spine.tolist())], pa.binary()),
        "key": pa.array(keys, pa.binary()), "size": size, "task": np.full(n, task), "place": lo + (shard << 40),
    }
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def build_shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Gather sorted paths into shards of about ``shard_turns`` turns and return the nodes of each."""
    task, shard, held, turns = TaskContext.get().partitionId(), 0, [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            turns += len(batch.column("sizes").flatten())
        if turns >= shard_turns:
            yield shard_nodes(pa.Table.from_batches(held), task, shard)
            shard, held, turns = shard + 1, [], 0
    if held:
        yield shard_nodes(pa.Table.from_batches(held), task, shard)


def merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the shared nodes, given in path order, each with what it has outside its shared children."""
    branch: list[dict] = []
    done: list[dict] = []

    def close() -> None:
        node = branch.pop()
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        node["parent_conv_id"] = branch[-1]["conv_id"] if branch else None
        if branch:
            branch[-1]["n_children"] += 1
            branch[-1]["n_leaves"] += node["n_leaves"]
            branch[-1]["saved_tokens"] += node["saved_tokens"]
        done.append(node)

    schema = pa.schema([("key", pa.binary()), *[(c, pa.int64()) for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")],
                        ("ends_sha256", pa.string()), ("parent_conv_id", pa.int64())])
    for batch in batches:
        for node in batch.to_pylist():
            while branch and branch[-1]["depth"] >= node["depth"]:
                close()
            branch.append(node)
        yield pa.RecordBatch.from_pylist(done, schema=schema)
        done.clear()
    while branch:
        close()
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def gather_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path and batch: how many conversations take it, the first, and all ids as text."""
    for batch in batches:
        found: dict[bytes, list[int]] = {}
        for i, key in enumerate(batch.column("key").to_pylist()):
            found.setdefault(key, []).append(i)
        ids = batch.column("conv_id").to_pylist()
        rows = batch.select(["key", "path", "sizes"]).take(pa.array([x[0] for x in found.values()], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array([len(x) for x in found.values()], pa.int64()), pa.array([ids[x[0]] for x in found.values()], pa.int64()),
             pa.array([",".join(str(ids[i]) for i in x) for x in found.values()], pa.string())],
            ["key", "path", "sizes", "n", "first", "ids"])


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its rows in order of ids; the ids are hashed as they pass."""
    path: dict | None = None
    digest, names = hashlib.sha256(), ["path", "sizes", "n", "first", "ends"]

    def finished(rows: list[dict]) -> pa.RecordBatch:
        types = [pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(names, types)], names)

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if path and path["key"] == row["key"]:
                path["n"] += row["n"]
                digest.update(b",")
            else:
                if path:
                    done.append(path | {"ends": digest.hexdigest()})
                path, digest = row, hashlib.sha256()
            digest.update(row["ids"].encode())
        yield finished(done)
    if path:
        yield finished([path | {"ends": digest.hexdigest()}])


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """path, sizes (of its texts), n, first (conv_id) and ends (digest of all ids) per distinct conversation."""
    role, text = (lambda t: F.coalesce(t.role, F.lit(""))), (lambda t: F.coalesce(t.text, F.lit("")))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    hashes = F.transform(turns, lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    paths = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(hashes, "")).alias("path"),
        F.transform(turns, lambda t: F.length(text(t)).cast("long")).alias("sizes"))
    # Sorted by id, so that a path that very many conversations take leaves each task as few rows.
    ordered = paths.withColumn("key", F.unhex(F.md5("path"))).repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    columns = "path binary, sizes array<long>, n long, first long"
    gathered = ordered.mapInArrow(gather_ids, f"key binary, {columns}, ids string")
    return gathered.repartition("key").sortWithinPartitions("key", "first").mapInArrow(join_ids, f"{columns}, ends string")


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations, given as (conv_id, turns), from the empty one on.

    ``turns`` is an array of (role, text). Returns conv_id, the smallest of the conversations
    that begin this way; depth, the turns of the beginning; parent_conv_id, that of the
    beginning without its last turn (null for the empty one); n_convs; n_children;
    n_leaves, the beginnings from here on that nobody continues; saved_tokens, the
    characters that storing each text from here on once would save; and ends_sha256, of the
    comma-joined ids of the conversations that end here, in ascending order.

    Null roles and texts are empty, and null ``turns`` no turns. Rows with a null conv_id are left
    out; repeated rows are conversations of their own. An empty table has no beginnings.
    Other columns are ignored.
    """
    run_dir = new_run_dir(conversations.sparkSession, "prefix-trie")
    sorted_paths = stage(distinct_paths(conversations), f"{run_dir}/paths").repartitionByRange("path").sortWithinPartitions("path")
    nodes = stage(sorted_paths.mapInArrow(lambda batches: build_shards(batches, shard_turns), SHARD_NODES), f"{run_dir}/nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = nodes.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"),
        F.min("size").alias("size"), F.min(F.struct("task", "place")).alias("place"))
    merged = stage(spines.repartition(1).sortWithinPartitions("place").drop("place").mapInArrow(merge_spines, MERGED), f"{run_dir}/shared")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    whole = nodes.where(F.col("key").isNull())
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    under = whole.where(F.col("parent_key").isNotNull()).join(parents, "parent_key").withColumn("parent_conv_id", F.col("shared_parent"))
    return whole.where(F.col("parent_key").isNull()).select(*columns).unionByName(under.select(*columns)).unionByName(merged.select(*columns))
