import datetime as dt
import json

import pyarrow.parquet as pq

from requestflow.schema import API_FIELDS, REQUIRED_COLUMNS
from requestflow.sources import landed

D = dt.date(2025, 6, 1)
T = dt.datetime(2025, 6, 2, 1, 0)

FULL = {"unique_key": "1", "created_date": "2025-06-01T10:00:00.000", "complaint_type": "Noise",
        "descriptor": "Loud", "latitude": "40.7", "longitude": "-73.9"}

# Made-up landed pages covering each way a page can be odd.
PAGES = [
    (1, D, T, json.dumps([FULL, {**FULL, "unique_key": "2", "latitude": None}])),
    (2, D, T, "[]"),
    (3, D, T, '[{"unique_key": "3", "created_date": '),
    (4, D, T, json.dumps([{k: v for k, v in FULL.items() if k != "latitude"}])),
    (5, D, T, '[{"unique_key": 7, "latitude": 40.75, "longitude": -73.5, "created_date": "x", '
              '"complaint_type": "Caf\\u00e9", "descriptor": "d"}]'),
    (6, D, T, json.dumps([FULL, {**FULL, "unique_key": "2", "latitude": None}])),
    (7, D, T, "null"),
]
SCHEMA = "page_id bigint, batch_date date, landed_at timestamp_ntz, body string"


def pages(spark):
    return spark.createDataFrame(PAGES, SCHEMA)


def test_page_status(spark):
    got = {r["page_id"]: (r["is_valid"], r["n_records"], r["is_empty"]) for r in landed.page_status(pages(spark)).collect()}
    assert got == {1: (True, 2, False), 2: (True, 0, True), 3: (False, None, False), 4: (True, 1, False),
                   5: (True, 1, False), 6: (True, 2, False), 7: (False, None, False)}


def test_missing_required_counts_null_values_as_carried(spark):
    got = [(r["page_id"], r["missing_field"]) for r in landed.missing_required(pages(spark)).collect()]
    assert got == [(4, "latitude")]


def test_quarantine_reasons(spark):
    got = {r["page_id"]: r["reason"] for r in landed.quarantined_pages(pages(spark)).collect()}
    assert got == {3: "invalid_json", 4: "missing_field", 7: "invalid_json"}


def test_explode_records(spark):
    rows = {(r["page_id"], r["position"]): r for r in landed.explode_records(pages(spark)).collect()}
    assert sorted(rows) == [(1, 0), (1, 1), (4, 0), (5, 0), (6, 0), (6, 1)]
    assert rows[(1, 1)]["latitude"] is None
    assert rows[(5, 0)]["unique_key"] == "7"
    assert rows[(5, 0)]["latitude"] == "40.75"
    assert rows[(5, 0)]["complaint_type"] == "Café"
    assert rows[(5, 0)]["closed_date"] is None


def test_field_inventory(spark):
    got = {r["field_name"]: r["n_objects"] for r in landed.field_inventory(pages(spark)).collect()}
    assert got["latitude"] == 5
    assert got["unique_key"] == 6


def test_against_python_json(spark, sf0001):
    """Brute force over the real landed pages with Python's json module."""
    raw = pq.read_table(f"{sf0001}/landed_pages.parquet").to_pylist()
    expected_records, expected_missing = [], []
    for p in raw:
        try:
            arr = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for i, o in enumerate(arr):
            expected_records.append(
                (p["page_id"], i) + tuple(None if o.get(f) is None else (o[f] if isinstance(o[f], str) else json.dumps(o[f]))
                                          for f in API_FIELDS)
            )
        if arr:
            keys = set().union(*[set(o) for o in arr])
            expected_missing += [(p["page_id"], f) for f in REQUIRED_COLUMNS if f not in keys]
    df = spark.read.parquet(f"{sf0001}/landed_pages.parquet")
    assert sorted(tuple(r) for r in landed.explode_records(df).collect()) == sorted(expected_records)
    got_missing = sorted((r["page_id"], r["missing_field"]) for r in landed.missing_required(df).collect())
    assert got_missing == sorted(expected_missing)


def test_read_json_array_files(spark, tmp_path):
    from requestflow.sources.records import read_records

    # made-up API response files: an absent key reads as null, numbers stay text when inferring
    (tmp_path / "a.json").write_text(json.dumps([FULL, {"unique_key": "2", "latitude": 40.5}]))
    (tmp_path / "b.json").write_text(json.dumps([{"unique_key": "3", "extra": "x"}]))
    df = read_records(spark, str(tmp_path))
    rows = {r["unique_key"]: r for r in df.collect()}
    assert sorted(rows) == ["1", "2", "3"]
    assert rows["2"]["latitude"] == "40.5"
    assert rows["2"]["descriptor"] is None
    assert dict(df.dtypes)["latitude"] == "string"
    typed = read_records(spark, str(tmp_path), schema="unique_key string, latitude double")
    assert {r["unique_key"]: r["latitude"] for r in typed.collect()}["2"] == 40.5


def test_pages_are_parsed_element_by_element(spark):
    """Made-up bodies: mixed elements, text behind the array, single quotes, plain decimals."""
    bodies = ['[{"unique_key": "1"}, 5, {"unique_key": "2", "latitude": 12345678.9, "longitude": 0.0005}]',
              '[{"unique_key": "3"}] x', "[{'unique_key': '4'}]"]
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    got = landed.explode_records(pages).select("page_id", "position", "unique_key", "latitude", "longitude").collect()
    assert sorted(map(tuple, got)) == [(0, 0, "1", None, None), (0, 2, "2", "12345678.9", "0.0005")]
    valid = {r["page_id"]: r["is_valid"] for r in landed.with_page_status(pages).collect()}
    assert valid == {0: True, 1: False, 2: False}
