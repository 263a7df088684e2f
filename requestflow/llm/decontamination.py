"""Benchmark decontamination through a positional inverted index, in DataFrame operations.

The index holds a posting (row, position) for every occurrence of a benchmark word in the
training texts. A phrase of a benchmark item is looked up by its rarest words; each posting
of one fixes where the item would lie in the text. Only places that all of these words
agree on are left, and there the item's other words are intersected at adjusted offsets.
A proximity search over the same postings finds passages with changed or inserted words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.llm.components import content_key, keep_keys
from requestflow.session import checkpoint_root, new_run_dir
from requestflow.sources.tables import read_table

WINDOW_WORDS = 10
RAREST_WORDS = 3  # of each phrase, looked up first
NEAR_WORDS, NEAR_PERCENT = 20, 80  # a changed passage has this share of so many words
CELL_WORDS = 32
BROADCAST_WORDS = 300_000  # benchmark vocabularies up to this size are sent to all tasks
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text column in order, A-Z in lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_words(items: DataFrame) -> DataFrame:
    """One row per benchmark word: item (a row of ``items``), item_id, size, place, word."""
    numbered = items.select(F.monotonically_increasing_id().alias("item"), "item_id", words("text").alias("words"))
    return numbered.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("place", "word")).checkpoint()


def build_index(docs: DataFrame, vocabulary: DataFrame, path: str) -> DataFrame:
    """Write and return the postings (row, doc_id, term, position) of a vocabulary (word, term).

    Each text also has a posting of the end mark, term -1, whose position is its number
    of words; it stands for texts without any word of the vocabulary, and it alone has the doc_id.
    """
    known = vocabulary.union(docs.sparkSession.createDataFrame([("", -1)], "word string, term long"))
    if vocabulary.count() <= BROADCAST_WORDS:
        known = F.broadcast(known)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.array_append(words("text"), "").alias("words"))
    postings = rows.select("row", "doc_id", F.posexplode("words").alias("position", "word")).join(known, "word")
    postings.select("row", F.when(F.col("term") == -1, F.col("doc_id")).alias("doc_id"), "term", "position").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def phrase_matches(postings: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Exact matches of ``size`` or more consecutive item words: (row, item, first, last).

    ``items`` has item, size, place and term. An item of fewer words must match whole.
    ``first`` and ``last`` are word positions in the text.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    known = items.join(counts, "term", "left").groupBy("item", "size").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("words"))
    by_rarity = F.transform("words", lambda w: F.struct(w.n.alias("n"), w.place.alias("place"), w.term.alias("term")))
    starts = F.sequence(F.lit(1), F.greatest(F.col("size") - size + 1, F.lit(1)))
    rarest = F.array_distinct(F.flatten(F.transform(
        starts, lambda start: F.slice(F.array_sort(F.slice(by_rarity, start, size)), 1, RAREST_WORDS))))
    anchors = known.select("item", "size", F.explode(rarest).alias("rarest")).select("item", "size", "rarest.place", "rarest.term").checkpoint()
    anchors = F.broadcast(anchors) if anchors.count() <= BROADCAST_WORDS else anchors
    begin = (F.col("position") - F.col("place")).alias("begin")
    placed = postings.join(anchors, "term").groupBy("row", "item", begin).agg(F.count("*").alias("n"), F.first("size").alias("size"))
    placed = placed.where(F.col("n") >= F.least("size", F.lit(RAREST_WORDS))).select("row", "item", "begin").checkpoint()
    expected = placed.join(items.select("item", "size", "place", "term"), "item").withColumn("position", F.col("begin") + F.col("place"))
    there = keep_keys(postings.select("row", "term", "position"), placed.select("row").distinct(), "row")
    found = expected.join(there, ["row", "term", "position"])
    run = F.col("place") - F.row_number().over(Window.partitionBy("row", "item", "begin").orderBy("place"))
    runs = found.withColumn("run", run).groupBy("row", "item", "begin", "run").agg(
        F.min("position").alias("first"), F.max("position").alias("last"), F.count("*").alias("n"), F.first("size").alias("size"))
    return runs.where(F.col("n") >= F.least("size", F.lit(size))).select("row", "item", "first", "last")


def proximity_matches(postings: DataFrame, items: DataFrame, within: int = 5, size: int = NEAR_WORDS) -> DataFrame:
    """Passages that hold most words of an item near their places: (row, item, first, last).

    Of ``size`` consecutive item words, or of a shorter item, at least ``NEAR_PERCENT``
    percent must be there, and words put in or left out may shift their places by less
    than ``within``. ``first`` and ``last`` are word positions in the text; overlapping
    passages are one.
    """
    length = F.least("size", F.lit(size))
    need = F.ceil(length * NEAR_PERCENT / 100).cast("int")
    counts = postings.groupBy("term").agg(F.count("*").alias("n"))
    known = items.join(counts, "term", "left").groupBy("item", "size").agg(
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("words"))
    by_rarity = F.transform("words", lambda w: F.struct(w.n.alias("n"), w.place.alias("place"), w.term.alias("term")))
    # With as many more words as may be missing, any match has RAREST_WORDS of those looked up.
    rarest = F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1),
        lambda start: F.slice(F.array_sort(F.slice(by_rarity, start, size)), 1, length - need + RAREST_WORDS))))
    anchors = known.select("item", F.explode(rarest).alias("rarest"), need.alias("need")).select("item", "need", "rarest.place", "rarest.term").checkpoint()
    looked_up = keep_keys(postings.select("row", "term", "position"), anchors.select("term").distinct(), "term")
    anchors = F.broadcast(anchors) if anchors.count() <= BROADCAST_WORDS else anchors

    def cells(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / CELL_WORDS), F.floor(last / CELL_WORDS)))

    # A match begins at ``begin`` if its words point to there or to less than ``within`` words after.
    # Dealt out by text first, the many pairs of posting and anchor are counted without a shuffle.
    points_to = F.col("position") - F.col("place")
    placed = looked_up.repartition("row").join(anchors, "term").select("row", "item", "need", cells(points_to - within + 1, points_to).alias("cell"))
    placed = placed.groupBy("row", "item", "cell").agg(F.count("*").alias("n"), F.first("need").alias("need"))
    placed = placed.where(F.col("n") >= F.least("need", F.lit(RAREST_WORDS))).select("row", "item", "cell").checkpoint()

    lowest = F.col("cell") * CELL_WORDS + F.col("place")
    expected = placed.join(items.select("item", "size", "place", "term"), "item").select(
        "*", cells(lowest, lowest + CELL_WORDS + within - 2).alias("part"))
    there = keep_keys(postings.select("row", "term", "position"), placed.select("row").distinct(), "row")
    found = expected.join(there.withColumn("part", F.floor(F.col("position") / CELL_WORDS)), ["row", "term", "part"])
    begins = found.select("row", "item", "cell", "size", "place", "position", F.explode(F.sequence(points_to - within + 1, points_to)).alias("begin"))
    aligned = begins.where(F.floor(F.col("begin") / CELL_WORDS) == F.col("cell")).groupBy("row", "item", "begin").agg(
        F.first("size").alias("size"), F.array_sort(F.collect_set("place")).alias("places"), F.array_sort(F.collect_set("position")).alias("positions"))

    def close(values: str, most: Column) -> Column:
        """First and last of every ``need`` successive values that span at most ``most``."""
        firsts = F.slice(values, 1, F.greatest(F.size(values) - need + 1, F.lit(0)))
        spans = F.transform(firsts, lambda v, i: F.struct(v.alias("first"), F.get(values, i + need - 1).alias("last")))
        return F.filter(spans, lambda s: s["last"] - s["first"] < most)

    spans = aligned.where(F.size(close("places", length)) > 0).select("row", "item", F.inline(close("positions", length + within - 1))).distinct()
    order = Window.partitionBy("row", "item").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("new", F.coalesce(F.col("first") > before, F.lit(True)).cast("int")).withColumn("passage", F.sum("new").over(order))
    return numbered.groupBy("row", "item", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("passage")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of ``docs`` (doc_id, text) that lie in phrases of ``benchmark`` (item_id, text).

    A phrase is ten consecutive words of an item, or a shorter item as a whole. Returns
    one row per input row: doc_id, n_words, n_hit (words inside phrases), n_items,
    items_sha256 (of the matching item_ids as sorted text, comma-joined), contaminated and
    near_matches. These are passages (item_id, first, last) that hold at least 80% of 20
    consecutive item words, or of an item of 10 to 19, close to their places, so that
    altered copies are found too; they don't count in the other columns.
    Null and empty texts have no words and match nothing; items without words never match;
    repeated items count once by id, and items with a null id hit words but aren't
    counted. Other columns are ignored. The index is written under the checkpoint folder.
    """
    places = item_words(benchmark)
    vocabulary = places.select("word").distinct().withColumn("term", F.monotonically_increasing_id()).checkpoint()
    items = places.join(vocabulary, "word").select("item", "item_id", "size", "place", "term").checkpoint()
    postings = build_index(docs, vocabulary, new_run_dir(docs.sparkSession, "postings"))
    matches = phrase_matches(postings.where("term >= 0"), items).checkpoint()
    hit = matches.select("row", F.explode(F.sequence("first", "last")).alias("position")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    ids = matches.join(items.select("item", "item_id").distinct(), "item").groupBy("row").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    found = hit.join(ids, "row").checkpoint()
    found = F.broadcast(found) if found.count() <= BROADCAST_WORDS else found
    all_rows = postings.where("term = -1").select("row", "doc_id", F.col("position").cast("long").alias("n_words"))
    listed = F.coalesce("ids", F.array().cast("array<string>"))
    near = proximity_matches(postings.where("term >= 0"), items.where(F.col("size") >= WINDOW_WORDS)).join(
        items.select("item", "item_id").distinct(), "item").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("item_id", "first", "last"))).alias("near_matches")).checkpoint()
    near = F.broadcast(near) if near.count() <= BROADCAST_WORDS else near
    return all_rows.join(found, "row", "left").join(near, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
        F.coalesce("near_matches", F.array().cast(near.schema["near_matches"].dataType)).alias("near_matches"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that hold no phrase of ``benchmark``, nor an altered passage.

    Null texts hold none, and repeated rows stay or go together. Columns may have any names.
    """
    key = content_key("text")
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), benchmark)
    held = found.where("contaminated OR size(near_matches) > 0").select(F.col("doc_id").alias("key")).distinct().checkpoint()
    return keep_keys(docs.select(F.struct("*").alias("row"), key.alias("key")), held, "key", "left_anti").select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of ``documents`` against all items of ``benchmark``."""
    checkpoint_root(spark)
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
