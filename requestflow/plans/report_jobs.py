"""Jobs over the loaded request table: staging, marts, reports, checks and analytics.

Each function takes a session and the folder holding the input tables and returns a
lazy DataFrame over ``stored_requests`` (the loaded, partitioned table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.operators import quality
from requestflow.operators.anomalies import daily_count_anomalies as _daily_count_anomalies
from requestflow.operators.approx import approx_top_types
from requestflow.operators.hotspots import location_hotspots as _location_hotspots
from requestflow.operators.map_tiles import map_tiles as _map_tiles
from requestflow.operators.migration import migration_blockers as _migration_blockers
from requestflow.operators.migration import non_digit_keys
from requestflow.operators.partitioning import partition_bounds, scan_range
from requestflow.operators.planning import demand_forecast as _demand_forecast
from requestflow.operators.planning import repeat_complaints as _repeat_complaints
from requestflow.plans import models
from requestflow.sources.tables import read_table, table_path


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_requests")


def _stg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.staging(_stored(spark, tables_dir))


def staging_view(spark: SparkSession, tables_dir: str, view: str = "stg_requests") -> DataFrame:
    """The staging view over the loaded table, registered under ``view``; reading the view
    again shows rows loaded since."""
    files = f"parquet.`{table_path(tables_dir, 'stored_requests')}`"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS {models.STAGING_SQL.format(table=files)}")
    return spark.table(view)


def dim_complaint_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_complaint_type(_stg(spark, tables_dir))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_location(_stg(spark, tables_dir))


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_time(_stg(spark, tables_dir))


def complaint_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.complaint_summary(_stg(spark, tables_dir))


def complaint_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.complaint_trend(_stg(spark, tables_dir))


def type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.type_totals(_stored(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_trend(_stored(spark, tables_dir))


def top_complaints(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return models.top_complaints(_stg(spark, tables_dir), n)


def top_type_descriptor(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return models.top_type_descriptor(_stored(spark, tables_dir), n)


def top_types_in_load_range(spark: SparkSession, tables_dir: str, lo: str = "2025-05-01", hi: str = "2025-05-31",
                            n: int = 10) -> DataFrame:
    """The benchmark query: top ``n`` types among rows loaded in ``[lo, hi]``."""
    return models.top_types(_stored(spark, tables_dir), lo, hi, n)


def approx_top_types_in_load_range(spark: SparkSession, tables_dir: str, lo: str = "2025-05-01",
                                   hi: str = "2025-05-31", n: int = 10) -> DataFrame:
    return approx_top_types(_stored(spark, tables_dir), lo, hi, n)


def partition_pruned_scan(spark: SparkSession, tables_dir: str, lo: str = "2025-05-01",
                          hi: str = "2025-05-31") -> DataFrame:
    return scan_range(_stored(spark, tables_dir), lo, hi)


def complaint_location(spark: SparkSession, tables_dir: str, view: str = "complaint_location") -> DataFrame:
    """Coordinates with complaint type for maps, published as a view."""
    return models.publish_view(spark, view, models.complaint_location(_stored(spark, tables_dir)))


def complaint_recent(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30",
                     view: str = "complaint_recent") -> DataFrame:
    """Requests created in the seven days up to ``as_of``, published as a view."""
    return models.publish_view(spark, view, models.complaint_recent(_stored(spark, tables_dir), as_of))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.weekday_hour_counts(models.dim_time(_stg(spark, tables_dir)))


def recent_activity_counts(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    return models.recent_activity_counts(_stg(spark, tables_dir), as_of)


def type_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.type_case_variants(_stored(spark, tables_dir))


def partition_day(spark: SparkSession, tables_dir: str, prefix: str = "requests") -> DataFrame:
    return partition_bounds(_stored(spark, tables_dir), "day", prefix)


def partition_week(spark: SparkSession, tables_dir: str, prefix: str = "requests") -> DataFrame:
    return partition_bounds(_stored(spark, tables_dir), "week", prefix)


def partition_month(spark: SparkSession, tables_dir: str, prefix: str = "requests") -> DataFrame:
    return partition_bounds(_stored(spark, tables_dir), "month", prefix)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null(_stg(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str, source: str = "staging") -> DataFrame:
    """Complaint types outside the accepted list, on staging (default) or the stored table."""
    if source not in ("staging", "stored"):
        raise ValueError("source must be 'staging' or 'stored'")
    df = _stg(spark, tables_dir) if source == "staging" else _stored(spark, tables_dir)
    return quality.accepted_values(df)


def check_latitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.in_range(_stg(spark, tables_dir), "latitude", *quality.LATITUDE_RANGE)


def check_longitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.in_range(_stg(spark, tables_dir), "longitude", *quality.LONGITUDE_RANGE)


def map_tiles(spark: SparkSession, tables_dir: str, max_requests: int = 100, max_zoom: int = 20) -> DataFrame:
    """Tiles of the complaint map with at most ``max_requests`` requests each, down to ``max_zoom``."""
    return _map_tiles(models.complaint_location(_stored(spark, tables_dir)), max_requests, max_zoom)


def check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.summarize(quality.run_checks(_stg(spark, tables_dir)))


def check_key_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return non_digit_keys(read_table(spark, tables_dir, "legacy_requests"))


def migration_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _migration_blockers(read_table(spark, tables_dir, "legacy_requests"))


def location_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of dense 0.01-degree cells, for hotspot maps."""
    return _location_hotspots(_stored(spark, tables_dir))


def daily_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose per-type count is three or more standard deviations off its 28-day baseline."""
    return _daily_count_anomalies(_stg(spark, tables_dir))


# DuckDB statements (over tables registered under their own names) stating what the
# queries above return; tests compare each query with its statement.

STG_SQL = """stg AS (
  SELECT CAST(unique_key AS VARCHAR) AS unique_key, created_date, lower(complaint_type) AS complaint_type,
         descriptor, latitude, longitude
  FROM stored_requests WHERE created_date IS NOT NULL
)"""

STAGING_VIEW_SQL = f"WITH {STG_SQL} SELECT * FROM stg"

DIM_COMPLAINT_TYPE_SQL = f"""WITH {STG_SQL}
SELECT complaint_type, count(*) AS total_complaints, min(created_date) AS first_seen, max(created_date) AS last_seen
FROM stg GROUP BY complaint_type"""

DIM_LOCATION_SQL = f"""WITH {STG_SQL}
SELECT latitude, longitude, count(*) AS complaint_count FROM stg GROUP BY latitude, longitude"""

DIM_TIME_SQL = f"""WITH {STG_SQL}
SELECT created_date, CAST(created_date AS DATE) AS complaint_date, CAST(hour(created_date) AS BIGINT) AS hour,
       CAST(dayofweek(created_date) AS BIGINT) AS weekday
FROM stg"""

COMPLAINT_SUMMARY_SQL = f"""WITH {STG_SQL}
SELECT complaint_type, CAST(created_date AS DATE) AS complaint_day, count(*) AS complaint_count
FROM stg GROUP BY 1, 2"""

COMPLAINT_TREND_SQL = f"""WITH {STG_SQL}
SELECT CAST(CAST(created_date AS DATE) AS TIMESTAMP) AS day, complaint_type, count(*) AS total
FROM stg GROUP BY 1, 2 ORDER BY day"""

TYPE_TOTALS_SQL = "SELECT complaint_type, count(*) AS total FROM stored_requests GROUP BY complaint_type"

MONTHLY_TREND_SQL = """
SELECT CAST(date_trunc('month', CAST(created_date AS DATE)) AS TIMESTAMP) AS month, count(*) AS total
FROM stored_requests GROUP BY 1"""

TOP_COMPLAINTS_SQL = f"""WITH {STG_SQL}
SELECT complaint_type, count(*) AS total FROM stg GROUP BY complaint_type
ORDER BY total DESC, complaint_type ASC NULLS LAST LIMIT 50"""

TOP_TYPE_DESCRIPTOR_SQL = """
SELECT complaint_type, descriptor, count(*) AS total FROM stored_requests GROUP BY complaint_type, descriptor
ORDER BY total DESC, complaint_type ASC NULLS LAST, descriptor ASC NULLS LAST LIMIT 50"""

TOP_TYPES_IN_LOAD_RANGE_SQL = """
SELECT complaint_type, count(*) AS count FROM stored_requests
WHERE load_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
GROUP BY complaint_type ORDER BY count DESC, complaint_type ASC NULLS LAST LIMIT 10"""

APPROX_TOP_TYPES_IN_LOAD_RANGE_SQL = """
SELECT complaint_type, count(*) AS est_count FROM stored_requests
WHERE load_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
GROUP BY complaint_type ORDER BY est_count DESC, complaint_type ASC NULLS LAST LIMIT 10"""

PARTITION_PRUNED_SCAN_SQL = """
SELECT * FROM stored_requests WHERE load_date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'"""

COMPLAINT_LOCATION_SQL = "SELECT complaint_type, latitude, longitude FROM stored_requests"

COMPLAINT_RECENT_SQL = """
SELECT * FROM stored_requests
WHERE created_date >= TIMESTAMP '2025-06-24 00:00:00' AND created_date < TIMESTAMP '2025-07-01 00:00:00'"""

WEEKDAY_HOUR_COUNTS_SQL = f"""WITH {STG_SQL}
SELECT CAST(dayofweek(created_date) AS BIGINT) AS weekday, CAST(hour(created_date) AS BIGINT) AS hour,
       count(*) AS n_requests
FROM stg GROUP BY 1, 2"""

RECENT_ACTIVITY_COUNTS_SQL = f"""WITH {STG_SQL}
SELECT complaint_type,
       count(*) FILTER (WHERE CAST(created_date AS DATE) = DATE '2025-06-30') AS today_count,
       count(*) AS last7_count
FROM stg
WHERE created_date >= TIMESTAMP '2025-06-24 00:00:00' AND created_date < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY complaint_type"""

TYPE_CASE_VARIANTS_SQL = """
SELECT lower(complaint_type) AS complaint_type, count(DISTINCT complaint_type) AS n_spellings, count(*) AS n_rows
FROM stored_requests WHERE complaint_type IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT complaint_type) > 1"""

PARTITION_DAY_SQL = """
SELECT DISTINCT load_date, load_date AS period_start, CAST(load_date + 1 AS DATE) AS period_end,
       'requests_day_' || strftime(load_date, '%Y%m%d') AS partition_name
FROM stored_requests"""

PARTITION_WEEK_SQL = """
SELECT DISTINCT load_date, CAST(date_trunc('week', load_date) AS DATE) AS period_start,
       CAST(date_trunc('week', load_date) + INTERVAL 7 DAY AS DATE) AS period_end,
       'requests_week_' || strftime(date_trunc('week', load_date), '%Y%m%d') AS partition_name
FROM stored_requests"""

PARTITION_MONTH_SQL = """
SELECT DISTINCT load_date, CAST(date_trunc('month', load_date) AS DATE) AS period_start,
       CAST(date_trunc('month', load_date) + INTERVAL 1 MONTH AS DATE) AS period_end,
       'requests_month_' || strftime(date_trunc('month', load_date), '%Y%m') AS partition_name
FROM stored_requests"""

CHECK_NOT_NULL_SQL = f"""WITH {STG_SQL}
SELECT 'unique_key' AS column_name, unique_key FROM stg WHERE unique_key IS NULL
UNION ALL SELECT 'created_date', unique_key FROM stg WHERE created_date IS NULL
UNION ALL SELECT 'complaint_type', unique_key FROM stg WHERE complaint_type IS NULL
UNION ALL SELECT 'latitude', unique_key FROM stg WHERE latitude IS NULL
UNION ALL SELECT 'longitude', unique_key FROM stg WHERE longitude IS NULL"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {STG_SQL}
SELECT complaint_type AS value_field, count(*) AS n_records FROM stg
WHERE complaint_type IS NOT NULL AND complaint_type NOT IN ('Noise', 'Illegal Parking', 'Blocked Driveway')
GROUP BY complaint_type"""

CHECK_LATITUDE_SQL = f"""WITH {STG_SQL}
SELECT unique_key, latitude FROM stg WHERE latitude IS NULL OR latitude < -90 OR latitude > 90"""

CHECK_LONGITUDE_SQL = f"""WITH {STG_SQL}
SELECT unique_key, longitude FROM stg WHERE longitude IS NULL OR longitude < -180 OR longitude > 180"""

CHECK_RESULTS_CTE_SQL = f"""WITH {STG_SQL},
counts AS (
  SELECT 'not_null_unique_key' AS check_name, 'error' AS severity, count(*) FILTER (WHERE unique_key IS NULL) AS failures FROM stg
  UNION ALL SELECT 'not_null_created_date', 'error', count(*) FILTER (WHERE created_date IS NULL) FROM stg
  UNION ALL SELECT 'not_null_complaint_type', 'error', count(*) FILTER (WHERE complaint_type IS NULL) FROM stg
  UNION ALL SELECT 'not_null_latitude', 'error', count(*) FILTER (WHERE latitude IS NULL) FROM stg
  UNION ALL SELECT 'not_null_longitude', 'error', count(*) FILTER (WHERE longitude IS NULL) FROM stg
  UNION ALL SELECT 'unique_unique_key', 'error',
    (SELECT count(*) FROM (SELECT unique_key FROM stg WHERE unique_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_values_complaint_type', 'warn',
    (SELECT count(DISTINCT complaint_type) FROM stg WHERE complaint_type IS NOT NULL
       AND complaint_type NOT IN ('Noise', 'Illegal Parking', 'Blocked Driveway'))
  UNION ALL SELECT 'check_latitude', 'error',
    count(*) FILTER (WHERE latitude IS NULL OR latitude < -90 OR latitude > 90) FROM stg
  UNION ALL SELECT 'check_longitude', 'error',
    count(*) FILTER (WHERE longitude IS NULL OR longitude < -180 OR longitude > 180) FROM stg
),
results AS (
  SELECT check_name, severity, failures,
         CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
  FROM counts
)"""

CHECK_SUMMARY_SQL = f"""{CHECK_RESULTS_CTE_SQL}
SELECT count(*) FILTER (WHERE status = 'warn') AS warnings, count(*) FILTER (WHERE status = 'fail') AS failures
FROM results"""

_WS = r"[\t\n\v\f\r ]"

MIGRATION_BLOCKERS_SQL = f"""
WITH flagged AS (
  SELECT unique_key,
    unique_key IS NULL
      OR NOT regexp_full_match(unique_key, '{_WS}*[+-]?[0-9]+{_WS}*')
      OR TRY_CAST(regexp_replace(unique_key, '^{_WS}+|{_WS}+$', '', 'g') AS BIGINT) IS NULL AS bad_key,
    created_date IS NOT NULL AND (
      NOT regexp_full_match(created_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
      OR TRY_CAST(replace(created_date, 'T', ' ') AS TIMESTAMP) IS NULL) AS bad_created_date,
    latitude IS NOT NULL
      AND NOT regexp_full_match(latitude, '{_WS}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*') AS bad_latitude,
    longitude IS NOT NULL
      AND NOT regexp_full_match(longitude, '{_WS}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*') AS bad_longitude
  FROM legacy_requests
),
spellings AS (
  SELECT unique_key, count(*) AS n_rows,
         sum(count(*)) OVER (PARTITION BY regexp_replace(unique_key, '^{_WS}+|{_WS}+$', '', 'g')) AS total
  FROM legacy_requests WHERE unique_key IS NOT NULL GROUP BY unique_key
)
SELECT 'bad_key' AS reason, unique_key, count(*) AS n_rows FROM flagged WHERE bad_key GROUP BY unique_key
UNION ALL SELECT 'bad_created_date', unique_key, count(*) FROM flagged WHERE bad_created_date GROUP BY unique_key
UNION ALL SELECT 'bad_latitude', unique_key, count(*) FROM flagged WHERE bad_latitude GROUP BY unique_key
UNION ALL SELECT 'bad_longitude', unique_key, count(*) FROM flagged WHERE bad_longitude GROUP BY unique_key
UNION ALL SELECT 'duplicate_key', unique_key, n_rows FROM spellings WHERE total >= 2"""


def _stg_details(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    """Staging rows with the details that the source held when last seen."""
    details = read_table(spark, tables_dir, "request_details")
    return _stg(spark, tables_dir).join(details.withColumn("unique_key", F.col("unique_key").cast("string")), "unique_key", how)


def repeat_complaints(spark: SparkSession, tables_dir: str, gap_days: int = 7) -> DataFrame:
    """Places where the same complaint keeps coming back, one row per episode."""
    return _repeat_complaints(_stg(spark, tables_dir), gap_days)


def demand_forecast(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Requests to expect per complaint type on each of the seven days after ``as_of``."""
    return _demand_forecast(_stg(spark, tables_dir), as_of)


def open_backlog(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30") -> DataFrame:
    """Requests open at the end of day ``as_of``, per agency and complaint type."""
    end = F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp_ntz")
    is_open = (F.col("created_date") < end) & (F.col("closed_date").isNull() | (F.col("closed_date") >= end))
    return _stg_details(spark, tables_dir, "inner").where(is_open).groupBy("agency", "complaint_type").agg(F.count(F.lit(1)).alias("open_count"))


def borough_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per borough and day filed; those of unknown borough are one group a day."""
    day = F.to_date("created_date").alias("request_day")
    return _stg_details(spark, tables_dir, "left").groupBy("borough", day).agg(F.count(F.lit(1)).alias("n_requests"))

MAP_TILES_SQL = """
WITH cells AS (
  SELECT least(CAST(floor((longitude + 180) / 360 * 1048576) AS BIGINT), 1048575) AS x,
         least(CAST(floor((latitude + 90) / 180 * 1048576) AS BIGINT), 1048575) AS y
  FROM stored_requests WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
tiles AS (
  SELECT CAST(z AS INTEGER) AS zoom, x >> CAST(20 - z AS BIGINT) AS tile_x, y >> CAST(20 - z AS BIGINT) AS tile_y, count(*) AS n_requests
  FROM cells, range(21) AS zooms(z) GROUP BY ALL
)
SELECT t.* FROM tiles t LEFT JOIN tiles p ON p.zoom = t.zoom - 1 AND p.tile_x = t.tile_x >> 1 AND p.tile_y = t.tile_y >> 1
WHERE (t.zoom = 0 OR p.n_requests > 100) AND (t.n_requests <= 100 OR t.zoom = 20)"""
