"""Report views in the catalog: read by other sessions, equal to the reports, and up to date after loads."""

from requestflow.operators.loading import append_keyed, create_keyed_table
from requestflow.plans import models
from requestflow.plans.jobs import Warehouse
from requestflow.plans.published_reports import publish_reports, report_sizes
from requestflow.session import new_database


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_views_follow_loads_in_any_session(spark, odd):
    stored = spark.read.parquet(f"{odd}/stored_requests.parquet")
    wh = Warehouse(new_database(spark, "published"))
    create_keyed_table(spark, wh.requests)
    publish_reports(spark, wh)
    assert {tuple(r)[1:] for r in report_sizes(spark, wh).collect()} == {(0, 0)}
    append_keyed(stored.select(*spark.table(wh.requests).columns), wh.requests)
    publish_reports(spark, wh)
    stg, other = models.staging(stored), spark.newSession()
    assert rows(other.table(wh.vw_top_complaints)) == rows(models.top_complaints(stg))
    assert sorted(rows(other.table(wh.vw_complaint_summary)), key=repr) == sorted(rows(models.complaint_summary(stg)), key=repr)
    trend = other.table(wh.vw_complaint_trend)
    assert trend.dtypes == models.complaint_trend(stg).dtypes
    assert sorted(rows(trend), key=repr) == sorted(rows(models.complaint_trend(stg)), key=repr)
    assert [r["day"] for r in trend.collect()] == sorted(r["day"] for r in trend.collect())
