"""Wall-clock results do not depend on the session's time zone."""

import pytest

from tests.test_reference_sql import ORDERED, SQL, query
from tests import compare

TIME_QUERIES = ["window_daily", "window_first_run", "complaint_recent", "recent_activity_counts", "dim_time",
                "dim_time_incremental", "dim_time_missed_rows", "monthly_trend", "backfill_range", "json_round_trip"]


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_same_rows_in_another_zone(new_york, data_root, name):
    tables_dir = f"{data_root}/sf0.001"
    df = query(name)(new_york, tables_dir)
    cols, duck = compare.duckdb_rows(tables_dir, SQL[name])
    assert compare.diff([tuple(r) for r in df.collect()], duck, ordered=name in ORDERED) is None
