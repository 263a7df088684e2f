"""Reports on loaded requests joined with their details, against DuckDB."""

import duckdb

from requestflow.plans import report_jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_with_details(spark, sf0001):
    tables = f"'{sf0001}/stored_requests.parquet' s {{}} JOIN '{sf0001}/request_details.parquet' d USING (unique_key) WHERE s.created_date IS NOT NULL"
    backlog = duckdb.sql(f"SELECT agency, lower(complaint_type), count(*) FROM {tables.format('')} AND s.created_date < '2025-07-01' "
                         "AND (closed_date IS NULL OR closed_date >= '2025-07-01') GROUP BY 1, 2").fetchall()
    assert rows(report_jobs.open_backlog(spark, sf0001)) == sorted(backlog, key=repr) != []
    daily = duckdb.sql(f"SELECT borough, CAST(s.created_date AS DATE), count(*) FROM {tables.format('LEFT')} GROUP BY 1, 2").fetchall()
    assert rows(report_jobs.borough_daily_counts(spark, sf0001)) == sorted(daily, key=repr)
