"""Completed daily counts, on requests made up to arrive late at a steady rate."""

import datetime as dt

import pytest

from requestflow.operators.late_counts import complete_counts

AS_OF = dt.date(2026, 6, 30)
SCHEMA = "unique_key bigint, ingest_seq bigint, batch_date date, created_date timestamp_ntz"


def made_up(days):
    """Twenty requests a day: ten arrive on their day, five after 2 days, five after 6; each is sent again later."""
    rows = []
    for age in range(-3, days):
        day = AS_OF - dt.timedelta(age)
        for k in range(20):
            late = 0 if k < 10 else 2 if k < 15 else 6
            key = (age + 3) * 20 + k
            for again in (0, 30):
                rows.append((key, day.toordinal() * 100 + late * 100 + again * 100 + k, day + dt.timedelta(late + again), dt.datetime.combine(day, dt.time(k))))
    return rows


def test_steady_lateness_is_made_up_for(spark):
    rows = spark.createDataFrame(made_up(190), SCHEMA)
    got = sorted(tuple(r) for r in complete_counts(rows, "2026-06-30").collect())
    assert [day for day, _, _ in got] == [AS_OF - dt.timedelta(age) for age in range(6, -1, -1)]
    assert [n for _, n, _ in got] == [20, 15, 15, 15, 15, 10, 10]
    assert [expected for _, _, expected in got] == pytest.approx([20.0] * 7)


def test_counts_stay_without_complete_days(spark):
    rows = spark.createDataFrame(made_up(10), SCHEMA)
    assert all(r.n_arrived == r.expected_total > 0 for r in complete_counts(rows, "2026-06-30").collect())
    none = complete_counts(rows.where("false"), "2026-06-30").collect()
    assert len(none) == 7 and all(r.n_arrived == r.expected_total == 0 for r in none)
