"""Token ids, packing and training-order files, checked by exact round trips."""

import os
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from requestflow.llm.packing import OpenBins, pack_documents
from requestflow.llm.token_ids import text_encoder
from requestflow.llm.training_order import permute, read_sequences, write_training_order
from tests.llm.rows import documents, empty, odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_equal_those_of_the_tokenizer():
    texts = [t for t in odd_texts() if t] + ["two  blanks", "a \n b", " lead", "trail ", "it's 12 o'clock", "x  y", "\n\n  z"]
    known = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(text_encoder(FOLDER)(t), "<u4").tolist() for t in texts] == [k.ids for k in known]


def test_packed_pieces_fill_sequences(spark):
    docs = documents(spark, odd_texts() + [prose(60 + 13 * i, i) for i in range(80)])
    rows = pack_documents(docs, FOLDER, size=256).collect()
    by_sequence, by_doc = defaultdict(list), Counter()
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_doc[r.doc_id] += r.length
    for pieces in by_sequence.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256
    want = Counter()
    for r in docs.collect():
        want[r.doc_id] += len(text_encoder(FOLDER)(r.text or "")) // 4 + 1
    assert by_doc == want
    # The ids of the pieces, in order, are those of the texts, also for null and repeated doc_ids.
    texts = Counter((r.doc_id, text_encoder(FOLDER)(r.text or "") + np.array([2], "<u4").tobytes()) for r in docs.collect())
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert Counter((r.doc_id, r.ids) for r in rows if r.piece == 0 and r.length < 256) == Counter({
        key: n for (doc_id, ids), n in texts.items() if (len(ids) // 4) % 256 for key in [(doc_id, ids[: len(ids) % 1024])]})
    whole = next(ids for (doc_id, ids) in texts if len(ids) > 8000)
    long = {r.start: r.ids for r in rows if r.doc_id in {d for d, ids in texts if ids == whole} and r.ids == whole[4 * r.start : 4 * (r.start + r.length)]}
    assert b"".join(long[start] for start in sorted(long)) == whole
    assert len(by_sequence) <= 1.05 * sum(want.values()) / 256 + 1
    assert pack_documents(empty(spark), FOLDER).count() == 0


def test_full_bins_close_first():
    bins = OpenBins(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6)]
    assert bins.place(3) == (3, 0)  # bin 1, with three places left, was closed for bin 2


def test_training_order_round_trip(spark):
    assert all(sorted(permute(np.arange(n), n, key=3)) == list(range(n)) for n in (1, 2, 5, 64, 1000))
    folder = tempfile.mkdtemp(prefix="order-")
    stored = tempfile.mkdtemp(prefix="docs-") + "/docs"
    documents(spark, odd_texts() + [prose(100, i) for i in range(40)]).repartition(3).write.parquet(stored)
    docs = spark.read.parquet(stored)
    rows = write_training_order(docs, FOLDER, folder, size=64, shard_slots=16).collect()
    sequences = list(read_sequences(folder, size=64, shard_slots=16))
    assert sorted(r.slot for r in rows) == list(range(len(sequences)))
    assert all(zlib.crc32(sequences[r.slot].tobytes()) == r.tokens_crc32 for r in rows)
    assert np.array_equal(next(read_sequences(folder, 21, size=64, shard_slots=16)), sequences[21])
    written, want = Counter(np.concatenate(sequences).tolist()), Counter()
    for r in docs.collect():
        want.update(np.frombuffer(text_encoder(FOLDER)(r.text or ""), "<u4").tolist())
    assert {k: v for k, v in written.items() if k != 2} == {k: v for k, v in want.items() if k != 2}
    assert {d for r in rows for d in r.doc_ids} == {r.doc_id for r in docs.collect()}
