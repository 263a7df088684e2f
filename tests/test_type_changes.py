"""Changes of JSON types between landed pages against Python's own parser; the pages are made up."""

import datetime as dt
import json

from requestflow.sources.landed import type_changes

NAMES = {str: "string", int: "number", float: "number", bool: "boolean", list: "array", dict: "object"}


def test_changes_equal_those_of_a_plain_loop(spark):
    bodies = [
        '[{"a": "1", "b": 1}, {"a": null, "c": {"a": 1}}]', '[{"a": "x", "B": true}]', "[]", "no json", '{"a": 1}', "[1, [2], null]",
        '[{"a": 1}, {"a": "1"}]', '[{"a": 1e5, "b": 1.5}]', '[{"a": [1], "b": false}, {"b": {}}, 7]', '[{"b": {}, "a": null}]', '[{"a": "1", "b": "", "c": []}]',
    ] * 3
    start = dt.datetime(2025, 6, 1, 23, 50)
    # Pages land a quarter of an hour apart, pairs of them at the same time.
    pages = [(i, start + dt.timedelta(minutes=15 * (i // 2)), body) for i, body in enumerate(bodies)]
    seen, want = {}, []
    for page_id, _, body in pages:
        try:
            page = json.loads(body)
        except ValueError:
            continue
        types = {}
        for element in page if isinstance(page, list) else []:
            for field, value in element.items() if isinstance(element, dict) else ():
                if value is not None:
                    types.setdefault(field, set()).add(NAMES[type(value)])
        for field, now in types.items():
            now = ",".join(sorted(now))
            if seen.get(field, now) != now:
                want.append((field, page_id, seen[field], now))
            seen[field] = now
    found = type_changes(spark.createDataFrame(pages, "page_id long, landed_at timestamp_ntz, body string").repartition(3))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert len(want) > 10
