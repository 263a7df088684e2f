"""Operators that filter or change documents keep every column, whatever its name; the texts and the credential are made up."""

from requestflow.llm.decontamination import drop_contaminated
from requestflow.llm.near_duplicates import drop_near_duplicates
from requestflow.llm.secrets import MASK, mask_secrets
from tests.llm.rows import prose

NAMES = ["_key", "_content", "_live", "_classed", "_stays", "key", "row", "live", "content", "classed", "stays"]


def test_columns_with_the_names_of_helpers(spark):
    secret = "password = Zk83hfQ02lsMv91x"
    texts = [prose(60, 1), prose(60, 1), prose(60, 2) + " " + secret, None, prose(60, 3)]
    rows = [(i, text, "en", f"src{i}", len(text or ""), *[f"{name}{i}" for name in NAMES]) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{name}` string" for name in NAMES)
    docs, benchmark = spark.createDataFrame(rows, schema), spark.createDataFrame([(1, prose(60, 3))], "item_id long, text string")
    for found, kept in ((drop_near_duplicates(docs), [0, 2, 3, 4]), (drop_contaminated(docs, benchmark), [0, 1, 2, 3])):
        assert found.columns == docs.columns
        assert sorted(tuple(r) for r in found.collect()) == [rows[i] for i in kept]
    masked = sorted(tuple(r) for r in mask_secrets(docs).collect())
    assert [r for r in masked if r[0] != 2] == [r for r in rows if r[0] != 2]
    assert masked[2][5:] == rows[2][5:] and secret not in masked[2][1] and MASK in masked[2][1] and masked[2][4] == len(masked[2][1])
