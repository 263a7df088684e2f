import datetime as dt

from requestflow.operators import quality
from requestflow.operators.migration import non_digit_keys
from requestflow.plans.models import staging
from tests.test_models import stored


def test_not_null_and_ranges(spark):
    stg = staging(stored(spark))
    assert sorted(tuple(r) for r in quality.not_null(stg).collect()) == [
        ("complaint_type", "5"),
    ]
    assert [tuple(r) for r in quality.in_range(stg, "latitude", -90, 90).collect()] == []
    df = spark.createDataFrame(
        [("1", 90.0001, 180.5), ("2", -90.0, -180.0), ("3", None, None)], "unique_key string, latitude double, longitude double"
    )
    assert sorted(r[0] for r in quality.in_range(df, "latitude", -90, 90).collect()) == ["1", "3"]
    assert sorted(r[0] for r in quality.in_range(df, "longitude", -180, 180).collect()) == ["1", "3"]


def test_unique_and_accepted_values(spark):
    # made-up keys and types, including a repeated key and a lower-cased accepted value
    df = spark.createDataFrame(
        [("1", "Noise"), ("1", "noise"), ("2", "Illegal Parking"), (None, None), (None, "Noise")],
        "unique_key string, complaint_type string",
    )
    assert [tuple(r) for r in quality.unique(df).collect()] == [("1", 2)]
    assert [tuple(r) for r in quality.accepted_values(df).collect()] == [("noise", 1)]


def test_run_checks_statuses(spark):
    results = {r["check_name"]: r for r in quality.run_checks(staging(stored(spark))).collect()}
    assert [c for c, _ in quality.CHECKS] == sorted(results, key=[c for c, _ in quality.CHECKS].index)
    assert results["not_null_complaint_type"]["failures"] == 1
    assert results["not_null_complaint_type"]["status"] == "fail"
    assert results["accepted_values_complaint_type"]["severity"] == "warn"
    assert results["accepted_values_complaint_type"]["status"] == "warn"
    assert results["check_latitude"]["status"] == "pass"
    summary = quality.summarize(quality.run_checks(staging(stored(spark)))).first()
    assert (summary["warnings"], summary["failures"]) == (1, 1)


def test_store_results_appends(spark):
    from requestflow.session import new_database

    db = new_database(spark, "checks")
    results = quality.run_checks(staging(stored(spark)))
    quality.store_results(results, f"{db}.check_results", dt.datetime(2025, 5, 6, 1, 0))
    quality.store_results(results, f"{db}.check_results", dt.datetime(2025, 5, 7, 1, 0))
    assert spark.table(f"{db}.check_results").count() == 18


def test_non_digit_keys(spark):
    keys = ["1", "X1", "2.0", " 3", "4\n", "", "+5", None] + [f"Y{i}" for i in range(20)]
    df = spark.createDataFrame([(k,) for k in keys], "unique_key string")
    got = [r[0] for r in non_digit_keys(df).collect()]
    assert len(got) == 10
    bad = {"X1", "2.0", " 3", "4\n", "", "+5"} | {f"Y{i}" for i in range(20)}
    assert set(got) <= bad
    few = spark.createDataFrame([("1",), ("X",), ("X",), (None,)], "unique_key string")
    assert [r[0] for r in non_digit_keys(few).collect()] == ["X"]


def test_check_key_digits_on_tables(spark, data_root):
    import re

    import pyarrow.parquet as pq

    from requestflow.plans.report_jobs import check_key_digits

    for scale in ("sf0.001", "odd"):
        tables_dir = f"{data_root}/{scale}"
        keys = pq.read_table(f"{tables_dir}/legacy_requests.parquet", columns=["unique_key"]).column(0).to_pylist()
        failing = {k for k in keys if k is not None and not re.fullmatch(r"[0-9]+", k)}
        got = [r[0] for r in check_key_digits(spark, tables_dir).collect()]
        assert len(got) == len(set(got)) == min(10, len(failing))
        assert set(got) <= failing
