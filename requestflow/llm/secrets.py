"""Secret scan: credential patterns, judged by how many owners hold the same value."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.llm.components import BROADCAST_KEYS, content_key
from requestflow.llm.words import map_texts
from requestflow.session import checkpoint_root
from requestflow.sources.tables import read_table

KINDS = ("assign", "access", "hex", "token")
LIVE_OWNERS = 2  # a value held by more owners is an example that many have copied
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Further values without a telling name: long, with digits and both cases.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-])")


def named_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of the three base kinds: (start, kind, end, value), by start, then kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, taken: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Random-looking tokens outside the spans in ``taken``."""
    return [
        (m.start(), 3, m.end(), m[0]) for m in _TOKEN.finditer(text)
        if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and len(set(m[0])) >= 12
        and not any(start < m.end() and m.start() < end for start, _, end, _ in taken)
    ]


def _listed(spans: list[tuple]) -> str:
    return ",".join(f"{KINDS[span[1]]}:{span[0]}:{span[2]}" for span in spans)


def scan_secrets(docs: DataFrame, repository: str | Column = "doc_id", owner: str | Column = "source") -> DataFrame:
    """Find credentials in whole texts and tell live ones from copied examples.

    Hashes of all values found are counted over the corpus by distinct owner and
    repository. A value of more than ``LIVE_OWNERS`` owners is a widely copied example,
    any other one looks live. Returns one row per input row: doc_id, n_assign, n_access,
    n_hex, base_sha256, spans, n_live, most_repositories and found, an array of (start,
    kind, end, live). Spans of the base kinds always stand; other tokens only if live.
    Positions are code points. Null texts are empty; a null owner or repository counts
    as one more; repeated rows are scanned again; other columns are ignored.
    """
    keep = lambda name: F.coalesce((F.col(name) if isinstance(name, str) else name).cast("string"), F.lit(""))
    rows = docs.select("doc_id", "text", keep(repository).alias("repository"), keep(owner).alias("owner"))

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, digests, spans = [], [], []
        for text in batch.column("text").to_pylist():
            base = named_secrets(text or "")
            counts.append([sum(span[1] == kind for span in base) for kind in range(3)])
            digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
            spans.append([
                {"start": s, "kind": k, "end": e, "value": hashlib.blake2b(v.encode(), digest_size=16).digest()}
                for s, k, e, v in sorted(base + other_tokens(text or "", base))])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.binary())]))
        named = {f"n_{KINDS[k]}": pa.array([c[k] for c in counts], pa.int64()) for k in range(3)}
        return pa.RecordBatch.from_pydict(
            {n: batch.column(n) for n in ("doc_id", "repository", "owner")} | named
            | {"base_sha256": pa.array(digests, pa.string()), "spans": pa.array(spans, kind)})

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, repository string, owner string, n_assign long, n_access long, n_hex long, base_sha256 string, "
              "spans array<struct<start:int,kind:int,end:int,value:binary>>")
    scanned = map_texts(rows, "text", scan, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    values = scanned.select("row", "repository", "owner", F.explode("spans").alias("span")).select("row", "repository", "owner", "span.*")
    owners = values.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories")).groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = values.join(owners, "value").withColumn("live", F.col("owners") <= LIVE_OWNERS)
    by_row = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live"))).alias("found"),
        F.max("repositories").alias("most_repositories")).checkpoint()
    by_row = F.broadcast(by_row) if by_row.count() <= BROADCAST_KEYS // 10 else by_row
    found = F.filter(F.coalesce("found", F.array()), lambda s: s.live | (s.kind < 3))
    names = F.array(*map(F.lit, KINDS))
    listed = F.transform("found", lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string")))
    return scanned.drop("spans").join(by_row, "row", "left").withColumn("found", found).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(listed, ",").alias("spans"),
        F.size(F.filter("found", lambda s: s.live)).cast("long").alias("n_live"), "most_repositories", "found")


def mask_spans(text: str, spans: list[dict]) -> str:
    """Replace every run of overlapping spans (start, end) by ``MASK``."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= at:
            parts += [text[at : span["start"]], MASK]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, n_chars) with live secrets masked.

    ``n_chars`` follows the new length of masked texts; other columns, of any names, stay as
    they are. Null texts hold no secrets; repeated rows are masked alike.
    """
    key = content_key("text")
    scanned = scan_secrets(docs.select(key.alias("doc_id"), "text", "source"))
    live = scanned.where("n_live > 0").groupBy(F.col("doc_id").alias("key")).agg(
        F.first(F.filter("found", lambda s: s.live)).alias("live")).checkpoint()
    small, names = live.count() <= BROADCAST_KEYS // 10, docs.columns

    def mask(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [mask_spans(text, spans) for text, spans in zip(batch.column("text").to_pylist(), batch.column("live").to_pylist())]
        columns = dict(zip(names, batch.column("row").flatten()))
        lengths = pa.array([len(text) for text in texts], columns["n_chars"].type)
        return pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, columns["text"].type), "n_chars": lengths})

    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"), "text").join(F.broadcast(live) if small else live, "key", "left")
    masked = map_texts(keyed.where(F.col("live").isNotNull()), "text", mask, docs.schema)
    return keyed.where(F.col("live").isNull()).select("row.*").union(masked)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of ``documents``; each is a repository, its source the owner."""
    checkpoint_root(spark)
    return scan_secrets(read_table(spark, tables_dir, "documents")).drop("found")
