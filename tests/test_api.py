import datetime as dt

from requestflow.sources.api import read_api

# A made-up source: 2,500 records over two days plus some outside the window.
RECORDS = [
    {"unique_key": str(i), "created_date": f"2025-10-0{1 + i % 2}T{(i // 200) % 24:02d}:00:00.000",
     "complaint_type": "Noise", "latitude": 40.75, "longitude": -73.5}
    for i in range(2500)
] + [{"unique_key": "x", "created_date": "2025-09-30T23:59:59.999"}]


def fake_fetch(url, since, until, limit, offset):
    lo, hi = dt.datetime.fromisoformat(since), dt.datetime.fromisoformat(until)
    rows = [r for r in RECORDS if lo <= dt.datetime.fromisoformat(r["created_date"].rstrip("Z")) < hi]
    rows.sort(key=lambda r: r["unique_key"])
    return rows[offset: offset + limit]


def test_read_api_pages_until_exhausted(spark):
    df = read_api(spark, "http://source.invalid", "2025-10-01T00:00:00", "2025-10-03T00:00:00", fetch=fake_fetch,
                  page_size=300)
    rows = df.collect()
    assert len(rows) == 2500
    assert len({r["unique_key"] for r in rows}) == 2500
    assert rows[0]["latitude"] == "40.75"
    assert rows[0]["closed_date"] is None


def test_read_api_half_open_window(spark):
    df = read_api(spark, "http://source.invalid", "2025-10-01T00:00:00", "2025-10-02T00:00:00", fetch=fake_fetch)
    assert df.count() == 1250
