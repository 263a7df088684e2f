"""Hand-written raw feed rows with the odd cases the pipeline must handle.

All values are text, as the API sends them. The rows are made up for the tests.
"""

import datetime as dt

FEED_SCHEMA = (
    "ingest_seq bigint, batch_date date, unique_key string, created_date string, complaint_type string, "
    "descriptor string, latitude string, longitude string"
)

LONG_TEXT = "x" * 101

D1 = dt.date(2025, 5, 5)
D2 = dt.date(2025, 5, 6)

# (seq, batch, key, created, type, descriptor, latitude, longitude)
EDGE_ROWS = [
    (1, D1, "1", "2025-05-04T23:59:59.000", "Noise", "Loud Music", "40.7", "-73.9"),
    (2, D1, "1", "2025-05-05T00:00:00.000", "Noise", "Banging", "40.7", "-73.9"),
    (3, D1, "2", "not-a-date", "Noise", "Banging", "40.7", "-73.9"),
    (4, D1, "2", "2025-05-05T00:00:00.000", "NOISE", "Banging", "40.7", "-73.9"),
    (5, D1, "X3", "2025-05-05T01:00:00.000", "Noise", "Banging", "40.7", "-73.9"),
    (6, D1, "4", "2025-05-05T01:00:00.000", "Noise", None, "40.7", "-73.9"),
    (7, D1, "5", "2025-05-05T01:00:00.000", "Noise", "Banging", "NaN", "-73.9"),
    (8, D2, "6", "2025-12-31T12:00:00.000", "Illegal Parking", "Hydrant", "90", "-180"),
    (9, D2, "7", "2025-12-31T12:00:00.000", "Graffiti", "Wall", "90.0001", "180.5"),
    (10, D2, "8", "2025-05-06T08:00:00.000", "Blocked Driveway", "", "40.8", "-73.8"),
    (11, D2, "9.0", "2025-05-06T09:00:00.000", "Noise", "Banging", "40.8", "-73.8"),
    (12, D2, "9.5", "2025-05-06T09:00:00.000", "Noise", "Banging", "40.8", "-73.8"),
    (13, D2, "10", "2025-05-06T10:00:00.000", "Noise", LONG_TEXT, "40.8", "-73.8"),
]

CLEAN_SEQS = [1, 2, 4, 8, 9, 10, 11, 13]


def edge_feed(spark):
    return spark.createDataFrame(EDGE_ROWS, FEED_SCHEMA)
