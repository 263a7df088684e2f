import pytest

from requestflow.operators.migration import migrate, migration_blockers
from requestflow.session import new_database

SCHEMA = "unique_key string, created_date string, complaint_type string, descriptor string, latitude string, " \
         "longitude string"
# Made-up legacy rows; BAD adds deliberately malformed keys, dates and coordinates.
GOOD = [
    ("1", "2023-01-01T10:00:00.000", "Noise", "Loud", "40.7", "-73.9"),
    (" 2 ", "2023-01-02 11:00:00", "NOISE", None, " 4.07e1 ", "-73.9"),
    ("3", None, None, None, None, None),
]
BAD = GOOD + [
    ("X4", "2023-01-01T10:00:00.000", "Noise", "d", "40.7", "-73.9"),
    ("1", "2023-13-01T10:00:00", "Noise", "d", "NaN", "-73,9"),
    ("5.0", "2023-01-01T10:00:00Z", "Noise", "d", "40.7", "-73.9"),
    (None, "2023-01-01T10:00:00", "Noise", "d", "40.7", "-73.9"),
    ("2", "2023-01-01T10:00:00", "Noise", "d", "40.7", "-73.9"),
    ("9223372036854775808", "2023-01-01T10:00:00", "Noise", "d", "40.7", "-73.9"),
]


def test_blockers(spark):
    got = sorted((tuple(r) for r in migration_blockers(spark.createDataFrame(BAD, SCHEMA)).collect()), key=repr)
    assert got == sorted([
        ("bad_key", "X4", 1),
        ("bad_key", "5.0", 1),
        ("bad_key", None, 1),
        ("bad_key", "9223372036854775808", 1),
        ("bad_created_date", "1", 1),
        ("bad_created_date", "5.0", 1),
        ("bad_latitude", "1", 1),
        ("bad_longitude", "1", 1),
        ("duplicate_key", "1", 2),
        ("duplicate_key", " 2 ", 1),
        ("duplicate_key", "2", 1),
    ], key=repr)
    assert migration_blockers(spark.createDataFrame(GOOD, SCHEMA)).count() == 0


def setup_table(spark, data):
    db = new_database(spark, "mig")
    table = f"{db}.requests"
    spark.createDataFrame(data, SCHEMA).write.format("parquet").saveAsTable(table)
    view = f"{db}.type_totals"
    sql = f"SELECT complaint_type, count(*) AS total FROM {table} GROUP BY complaint_type"
    spark.sql(f"CREATE VIEW {view} AS {sql}")
    return table, {view: sql}


def test_failed_migration_leaves_everything(spark):
    table, views = setup_table(spark, BAD)
    before = sorted((tuple(r) for r in spark.table(table).collect()), key=repr)
    assert migrate(spark, table, views) == (False, len(BAD))
    assert dict(spark.table(table).dtypes)["unique_key"] == "string"
    assert sorted((tuple(r) for r in spark.table(table).collect()), key=repr) == before
    assert spark.table(list(views)[0]).count() == 3


def test_successful_migration_swaps_types_and_views(spark):
    table, views = setup_table(spark, GOOD)
    assert migrate(spark, table, views, drop_old=True) == (True, 3)
    types = dict(spark.table(table).dtypes)
    assert (types["unique_key"], types["created_date"], types["latitude"]) == ("bigint", "timestamp_ntz", "double")
    rows = {r["unique_key"]: r for r in spark.table(table).collect()}
    assert rows[2]["latitude"] == pytest.approx(40.7)
    assert rows[3]["created_date"] is None
    assert spark.table(list(views)[0]).count() == 3
    assert not spark.catalog.tableExists(f"{table}__untyped")


def test_old_table_kept_unless_asked(spark):
    table, views = setup_table(spark, GOOD)
    assert migrate(spark, table, views) == (True, 3)
    assert spark.table(f"{table}__untyped").count() == 3
