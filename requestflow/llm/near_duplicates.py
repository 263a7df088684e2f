"""Near-duplicate texts: weighted DartMinHash signatures, banded join, exact check, classes.

A text is a weighted set: its five-word shingles, weighted by how often they occur.
DartMinHash throws darts at the plane of weight and rank above every element. Darts come
from hashes of the element, so equal elements are hit alike in all texts. A text keeps the
darts below its weights, and for each of its signature's coordinates the one of lowest
rank; two texts agree in a coordinate with the probability of their weighted similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.llm.components import BROADCAST_KEYS, connected_components, content_key, keep_keys, relabel
from requestflow.llm.words import Texts, map_texts, mix
from requestflow.session import checkpoint_root
from requestflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
PARITY_LONGS = 8
LISTED_WEIGHT = 2000
BANDS, BAND_ROWS = 24, 6  # a pair at similarity 0.8 meets in a band with probability 0.999
_DART_COUNTS = (np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)]) * 2.0**64 * (1 - 1e-9)).astype(np.uint64)
_STEP, _CELL, _DART = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB), np.uint64(0x8EBC6AF09C88C6E3)


def shingles(texts: Texts, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every shingle; a text of fewer words is one shingle."""
    hashes, words = texts.word_hashes(), texts.count_words()
    first, key = texts.windows(hashes, size)
    docs, keys = [texts.doc[first]], [key]
    for n in range(1, size):
        first, key = texts.windows(hashes, n)
        short = words[texts.doc[first]] == n
        docs.append(texts.doc[first][short])
        keys.append(key[short])
    return np.concatenate(docs), np.concatenate(keys)


def weight_units(doc: np.ndarray, element: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every unit of weight; the copies of an element in a text differ."""
    order = np.argsort(element + doc.astype(np.uint64) * _STEP)
    doc, element = doc[order], element[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (element[1:] != element[:-1]) | (doc[1:] != doc[:-1])
    place = np.arange(len(doc))
    copy = place - np.maximum.accumulate(np.where(new, place, 0))
    return doc, element + copy.astype(np.uint64) * _CELL


def dart_signatures(doc: np.ndarray, element: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates; ``element`` holds one hash per unit of weight."""
    weight = np.bincount(doc, minlength=n_docs)
    # Enough darts below this rank to reach all but a few coordinates of any text.
    top = (size * np.log(size) + 4 * size) / np.maximum(weight, 1)
    doc, unit = weight_units(doc, element)
    cells = np.ceil(top).astype(np.int64)[doc]
    rank = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    doc = np.repeat(doc, cells)
    cell = mix(np.repeat(unit, cells) + rank.astype(np.uint64) * _DART)
    count = np.searchsorted(_DART_COUNTS, cell)  # Poisson with mean 1 for every unit cell
    signature = np.full(n_docs * size, np.iinfo(np.uint64).max)
    at = np.flatnonzero(count)
    for j in range(1, len(_DART_COUNTS) + 1):
        dart = mix(cell[at] + np.uint64(j))
        part = dart >> np.uint64(35)  # 29 bits of rank within the cell
        below = rank[at] + part / 2.0**29 < top[doc[at]]
        dart, hit = dart[below], at[below]
        coordinate = (dart & np.uint64(0xFFFF)).astype(np.int64) * size >> 16
        value = (rank[hit].astype(np.uint64) << np.uint64(53)) | (part[below] << np.uint64(24)) | (mix(dart) >> np.uint64(40))
        np.minimum.at(signature, doc[hit] * size + coordinate, value)
        at = at[count[at] > j]
        if not len(at):
            break
    return signature.reshape(n_docs, size)


def band_keys(column: pa.Array) -> pa.Array:
    """The bucket of every text in each band; none for a text without words."""
    texts = Texts(column, lower=True)
    signature = dart_signatures(*shingles(texts), texts.n, BANDS * BAND_ROWS)
    keys = np.zeros((texts.n, BANDS), np.uint64)
    for band in range(BANDS):
        total = np.full(texts.n, band, np.uint64)
        for value in signature[:, band * BAND_ROWS : (band + 1) * BAND_ROWS].T:
            total = mix(total + value)
        keys[:, band] = total
    worded = texts.count_words() > 0
    offsets = np.concatenate(([0], np.cumsum(worded * BANDS)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[worded].ravel().view(np.int64)))


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    sides = []
    for column in (left, right):
        doc, key = shingles(Texts(column, lower=True))
        keys, index, count = np.unique(key + doc.astype(np.uint64) * _STEP, return_index=True, return_counts=True)
        sides.append((keys, doc[index], count))
    (a, a_doc, a_count), (b, b_doc, b_count) = sides
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = np.bincount(a_doc, a_count, len(left)) + np.bincount(b_doc, b_count, len(left))
    shared = np.bincount(a_doc[i], np.minimum(a_count[i], b_count[j]), len(left))
    return shared / np.maximum(total - shared, 1)


def _texts_of(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """One row (content, text) for each of the distinct contents ``keys``."""
    return keep_keys(texts, keys, "content").groupBy("content").agg(F.first("text").alias("text"))


def _check(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The classes (a, b) of the pairs (left, right) of contents whose texts are similar enough."""
    keys = pairs.select(F.explode(F.array("left.content", "right.content")).alias("content")).distinct()
    held = _texts_of(keys, texts).checkpoint()
    both = pairs.select(F.col("left.component").alias("a"), F.col("right.component").alias("b"), F.col("left.content").alias("content"), F.col("right.content").alias("other"))
    both = both.join(held.withColumnRenamed("content", "other").withColumnRenamed("text", "right"), "other").join(held, "content")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        alike = similarities(batch.column("text"), batch.column("right")) >= SIMILARITY
        return batch.select(["a", "b"]).filter(pa.array(alike))

    return map_texts(both.select("a", "b", "text", "right"), "text", compare, "a binary, b binary")


def _rare_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """New buckets for ``members``: the rarest fifth of the shingles of each text.

    With shingles in one order for all texts, two texts of similarity 0.8 always share one
    among the first fifth (and one more) of each. Rare ones come first, so most texts that
    only have a common passage, or the same distant original, no longer meet. ``parity``
    tells for 512 classes of shingles whether the text has an odd number of them, so two
    texts differ in at least as many shingles as in bits. ``buckets`` lists the new buckets of
    a text, so that a pair can be left to the first bucket it shares; the long lists of
    texts over ``LISTED_WEIGHT`` aren't kept, and their pairs come up in every bucket they share.
    """

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = Texts(batch.column("text"), lower=True)
        doc, unit = weight_units(*shingles(column))
        offsets = np.concatenate(([0], np.cumsum(np.bincount(doc, minlength=column.n))))
        parity = np.zeros(column.n * PARITY_LONGS, np.uint64)
        np.bitwise_xor.at(parity, doc * PARITY_LONGS + (unit >> np.uint64(6)).astype(np.int64) % PARITY_LONGS, np.uint64(1) << (unit & np.uint64(63)))
        units = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(unit[np.argsort(doc, kind="stable")].view(np.int64)))
        bits = pa.ListArray.from_arrays(pa.array(np.arange(column.n + 1) * PARITY_LONGS, pa.int32()), pa.array(parity.view(np.int64)))
        return pa.RecordBatch.from_pydict({"content": batch.column("content"), "units": units, "parity": bits})

    contents = members.select("content", "met", "component").distinct()
    held = map_texts(_texts_of(contents.select("content"), texts), "text", split, "content binary, units array<long>, parity array<long>").checkpoint()
    units = held.select("content", F.size("units").alias("weight"), F.explode("units").alias("bucket"))
    shared = units.groupBy("bucket").agg(F.count("*").alias("holders")).where("holders > 1").checkpoint()
    small = shared.count() <= BROADCAST_KEYS
    of_text = Window.partitionBy("content")
    placed = units.join(F.broadcast(shared) if small else shared, "bucket").withColumn(
        "place", F.row_number().over(of_text.orderBy("holders", "bucket")) + F.col("weight") - F.count("*").over(of_text))
    first = placed.where(F.col("place") <= F.floor(F.col("weight") * (1 - SIMILARITY) + 1e-6) + 1)
    first = first.select("content", "bucket", "weight").checkpoint()
    listed = first.where(F.col("weight") <= LISTED_WEIGHT).groupBy("content").agg(F.collect_list("bucket").alias("buckets"))
    known = contents.join(held.select("content", F.size("units").alias("weight"), "parity"), "content").join(listed, "content", "left")
    return first.select("content", "bucket").join(known, "content")


def _to_compare(one: str, other: str) -> Column:
    """Whether this ``bucket`` has to compare two of its members.

    Not if their parities prove them less similar than ``SIMILARITY``, or if they share a bucket before this one.
    """
    differing = sum(F.bit_count(F.col(f"{one}.parity")[i].bitwiseXOR(F.col(f"{other}.parity")[i])) for i in range(PARITY_LONGS))
    most = (F.col(f"{one}.weight") + F.col(f"{other}.weight")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    shared = F.array_min(F.array_intersect(f"{one}.buckets", f"{other}.buckets"))
    return F.when(differing > most, False).otherwise(F.coalesce(shared == F.col("bucket"), F.lit(True)))


def _unsettled(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one class; of buckets that hold the same texts, one.

    A passage that texts share gives a bucket for each of its shingles, all with these texts.
    """
    texts = [F.bit_xor(F.xxhash64("content", F.lit(i))).alias(f"texts{i}") for i in range(2)]
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), *texts)
    kept = mixed.where("low != high").groupBy("size", "texts0", "texts1").agg(F.min("bucket").alias("bucket"))
    return members.join(kept.select("bucket"), "bucket", "left_semi").checkpoint()


def _links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Classes (node, component) of the contents that share buckets and are similar.

    A bucket's leader is the member that meets most others over all bands, as the original
    of a group of copies does. First every member is compared with the best of its leaders
    alone, which joins most groups. Then the members of each bucket that are not yet in one
    class are compared with its leader, which leaves the bucket. Texts that still share a
    bucket with another class are dealt anew by their rare shingles, and those buckets get
    eight times as many leaders in each step, until every pair has been compared or is
    connected. Each step links the classes of the one before, so old links are not read again.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = buckets.join(sizes, "bucket")
    popularity = members.groupBy("content").agg(F.sum("size").alias("met"))
    members = members.drop("size").join(popularity, "content").withColumn("component", F.col("content")).withColumns(
        {"weight": F.lit(None).cast("int"), "parity": F.lit(None).cast("array<long>"), "buckets": F.lit(None).cast("array<long>")}).checkpoint()
    classes = members.select(F.col("content").alias("node"), "component").distinct()
    leaders = 0
    while not members.isEmpty():
        member = F.struct("content", "component", "weight", "parity", "buckets")
        if leaders <= 1:
            first = members.groupBy("bucket").agg(F.max(F.struct("met", member.alias("leader"))).alias("best")).select("bucket", "best.*")
        else:
            place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), F.desc("content")))
            first = members.withColumn("place", place).where(F.col("place") <= leaders).select("bucket", "met", member.alias("leader"))
        pairs = members.select("bucket", member.alias("member")).join(first, "bucket").where("member.component != leader.component")
        pairs = pairs.where(_to_compare("member", "leader"))
        if leaders == 0:
            pairs = pairs.groupBy("member").agg(F.max(F.struct("met", "leader")).alias("best")).select("member", "best.leader")
        ends = [F.struct(f"{end}.content", f"{end}.component") for end in ("member", "leader")]
        pairs = pairs.select(F.greatest(*ends).alias("left"), F.least(*ends).alias("right")).distinct().checkpoint()
        found = _check(pairs, texts).distinct().checkpoint()
        rest = members
        if leaders:
            rest = members.join(first.select("bucket", "leader.content"), ["bucket", "content"], "left_anti")
        if not found.isEmpty():
            joined = connected_components(found)
            classes, rest = relabel(classes, joined).checkpoint(), relabel(rest, joined)
        members = _unsettled(rest)
        if leaders == 1 and not members.isEmpty():
            members = _unsettled(_rare_shingles(members, texts))
        leaders = max(1, leaders * 8)
    return classes


def _classed_contents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The content key of every row, and per content: copies, least_id and component."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("content", content_key("text"))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "content": batch.column("content"), "bands": band_keys(batch.column("text"))})

    signed = map_texts(rows, "text", sign, "doc_id long, content binary, bands array<long>").checkpoint()
    contents = signed.groupBy("content").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = _links(contents.select("content", F.explode("bands").alias("bucket")), rows.select("content", "text"))
    named = contents.select("content", "least_id", "copies").join(classes.withColumnRenamed("node", "content"), "content", "left")
    return signed, named.withColumn("component", F.coalesce("component", "content"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group the documents (doc_id, text) whose texts are equal or nearly so.

    Returns one row per input row: doc_id, class_id (the smallest doc_id of its class) and
    class_size, its number of rows. Texts are similar from a weighted Jaccard similarity
    of ``SIMILARITY`` of their ``SHINGLE_WORDS``-word shingles, without regard to the case
    of A-Z; classes join chains of similar texts. Null texts count as empty, and empty
    texts equal each other. Rows with a null id take part; a class of them alone has a
    null class_id. Repeated rows are copies. Other columns are ignored.
    """
    signed, named = _classed_contents(docs)
    totals = named.groupBy("component").agg(F.min("least_id").alias("class_id"), F.sum("copies").alias("class_size"))
    of_content = named.join(totals, "component").select("content", "class_id", "class_size")
    return signed.select("doc_id", "content").join(of_content, "content").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of every class of near-duplicates, that of the smallest doc_id, with all columns.

    Nulls and repeated rows are treated as by ``near_duplicate_classes``. Columns may have any names.
    """
    _, named = _classed_contents(docs)
    first = F.min(F.struct(F.col("least_id").isNull().alias("unnamed"), "least_id", "content")).alias("first")
    totals = named.groupBy("component").agg(first, F.sum("copies").alias("size")).where("size > 1")
    # Only classes of several rows are looked up; all other rows pass.
    classed = named.join(totals, "component").select(
        "content", F.when(F.col("content") == F.col("first.content"), F.struct("least_id")).alias("stays"), F.lit(True).alias("classed")).checkpoint()
    small = classed.count() <= BROADCAST_KEYS
    keyed = docs.select(F.struct("*").alias("row"), content_key("text").alias("content")).join(F.broadcast(classed) if small else classed, "content", "left")
    alone = keyed.where(F.col("classed").isNull())
    chosen = keyed.where(F.col("stays").isNotNull() & F.col("row.doc_id").eqNullSafe(F.col("stays.least_id"))).dropDuplicates(["content"])
    return alone.union(chosen).select("row.*")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all rows of ``documents``."""
    checkpoint_root(spark)
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
