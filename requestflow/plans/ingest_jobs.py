"""Jobs over the raw inputs: landed JSON pages and the raw request feed.

Each function takes a session and the folder holding the input tables and returns a
lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestflow.functions.parsing import parse_timestamp
from requestflow.operators import cleaning
from requestflow.operators.approx import approx_distinct_keys
from requestflow.operators.dedupe import first_wins
from requestflow.operators.late_counts import complete_counts
from requestflow.operators.loading import reject_counts, split_rejects, store_rejects
from requestflow.operators.quality import unique
from requestflow.sources import landed
from requestflow.sources.api import api_window
from requestflow.sources.profile import profile
from requestflow.sources.records import decode_records, write_records
from requestflow.sources.tables import PROJECT_TABLES, read_table
from requestflow.session import new_database, new_run_dir


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_feed")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_pages")


def parse_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request object of each valid landed page, every field as text."""
    return landed.explode_records(_pages(spark, tables_dir))


def skip_empty_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page: valid JSON array or not, its record count, and whether it is empty."""
    return landed.page_status(_pages(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid non-empty page, each required field that none of its objects carries."""
    return landed.missing_required(_pages(spark, tables_dir))


def landed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields carried by landed objects, how often, and over which batch dates (schema drift)."""
    return landed.field_inventory(_pages(spark, tables_dir))


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages set aside whole, with the reason (``invalid_json`` or ``missing_field``)."""
    return landed.quarantined_pages(_pages(spark, tables_dir))


def landed_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages on which a field starts to come as another JSON type."""
    return landed.type_changes(_pages(spark, tables_dir))


def api_fetch_window(spark: SparkSession, tables_dir: str, since: str = "2025-10-01T00:00:00",
                     until: str = "2025-10-02T00:00:00") -> DataFrame:
    """Records the source holds with created_date in ``[since, until)``; landed pages serve as the source."""
    records = landed.explode_records(_pages(spark, tables_dir))
    return api_window(records, since, until).select(
        "page_id", "position", "unique_key", "created_date", "complaint_type", "descriptor", "latitude", "longitude"
    )


def project_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with all six required columns present, values unchanged."""
    return cleaning.select_complete(_feed(spark, tables_dir))


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's key and coordinates parsed leniently (null when they do not parse)."""
    return cleaning.coerce_numeric(_feed(spark, tables_dir))


def coerce_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row's created_date parsed as a wall-clock timestamp (null when it does not parse)."""
    return cleaning.coerce_timestamp(_feed(spark, tables_dir))


def clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, typed rows of the whole feed."""
    return cleaning.clean(_feed(spark, tables_dir))


def stamp_load_date(spark: SparkSession, tables_dir: str, run_date: str = "2025-10-01") -> DataFrame:
    """Clean rows of one batch, each stamped with the batch's load date."""
    batch = _feed(spark, tables_dir).where(F.col("batch_date") == F.lit(run_date).cast("date"))
    return cleaning.stamp_load_date(cleaning.clean(batch), run_date).drop("batch_date")


def window_daily(spark: SparkSession, tables_dir: str, run_date: str = "2025-10-01") -> DataFrame:
    """Raw feed rows created on the run day."""
    return cleaning.daily_window(_feed(spark, tables_dir), run_date)


def window_first_run(spark: SparkSession, tables_dir: str, run_date: str = "2026-06-01") -> DataFrame:
    """Raw feed rows of the first load: the 366 calendar days ending with the run day."""
    return cleaning.initial_window(_feed(spark, tables_dir), run_date)


def dedupe_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and key, the first-arrived clean row."""
    return first_wins(cleaning.clean(_feed(spark, tables_dir)), keys=["batch_date", "unique_key"])


def load_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: clean rows and how many of them the typed table refuses.

    The refused rows themselves are kept, with their reason, in a reject table
    partitioned by batch date.
    """
    cleaned = cleaning.clean(_feed(spark, tables_dir))
    _, rejected = split_rejects(cleaned)
    db = new_database(spark, "rejects")
    store_rejects(rejected.withColumn("run_date", F.col("batch_date")), f"{db}.rejected_rows")
    return reject_counts(cleaned)


def complete_recent_counts(spark: SparkSession, tables_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """Requests of each of the last seven days: arrived so far, and expected once late records are in."""
    return complete_counts(cleaning.clean(_feed(spark, tables_dir)), as_of)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw key texts that occur on two or more feed rows."""
    return unique(_feed(spark, tables_dir), "unique_key")


def late_arrivals_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per whole-day lag between the created day and the batch date."""
    lag = F.datediff("batch_date", F.to_date("created_date")).cast("int").alias("lag_days")
    return cleaning.clean(_feed(spark, tables_dir)).groupBy(lag).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on two or more clean rows: rows, batches, first arrival, distinct versions, already stored.

    One aggregate per (key, batch, version) combines repeated rows before the shuffle;
    the distinct batch and version counts per key then run on that smaller result.
    """
    cleaned = cleaning.clean(_feed(spark, tables_dir))
    version = F.struct("created_date", "complaint_type", "descriptor", "latitude", "longitude")
    grouped = cleaned.groupBy("unique_key", "batch_date", version.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingest_seq").alias("_first")
    )
    repeated = grouped.groupBy("unique_key").agg(F.sum("_n").alias("_rows")).where("_rows >= 2").select("unique_key")
    # The distinct counts multiply rows, so only repeated keys reach them.
    per_key = grouped.join(repeated, "unique_key", "left_semi").groupBy("unique_key").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_distinct("batch_date").alias("n_batches"),
        F.min("_first").alias("first_seq"),
        F.count_distinct("_v").alias("n_versions"),
    )
    stored = read_table(spark, tables_dir, "stored_requests").select("unique_key", F.lit(True).alias("_stored"))
    return per_key.join(stored, "unique_key", "left").select(
        "unique_key", "n_rows", "n_batches", "first_seq", "n_versions",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("in_stored"),
    )


def approx_distinct_keys_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: rows, and an estimate of distinct key texts within 5 %."""
    return approx_distinct_keys(_feed(spark, tables_dir))


def json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows written as JSON records and read back, with the hand-off's precision."""
    cols = ["ingest_seq", "unique_key", "created_date", "complaint_type", "descriptor", "latitude", "longitude"]
    path = f"{new_run_dir(spark, 'records')}/records"
    write_records(cleaning.clean(_feed(spark, tables_dir)).select(*cols), path)
    schema = (
        "ingest_seq bigint, unique_key bigint, created_date bigint, complaint_type string, "
        "descriptor string, latitude double, longitude double"
    )
    return decode_records(spark, path, schema).select(*cols)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of the five input tables."""
    out = None
    for i, name in enumerate(PROJECT_TABLES):
        part = profile(read_table(spark, tables_dir, name), name, with_ordinal=True).withColumn("_t", F.lit(i))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("_t", "ordinal").drop("_t", "ordinal")



# Closing times before this are placeholders, not real closings.
def stale_loaded_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded requests whose latest version at the source differs from the loaded row.

    Loads never change a stored row, so a request keeps its first version: the stored one,
    or the first to arrive. First and latest versions come from one aggregate per key.
    """
    fields = ["created_date", "complaint_type", "descriptor", "latitude", "longitude"]
    accepted, _ = split_rejects(cleaning.clean(_feed(spark, tables_dir)))
    version = F.struct("ingest_seq", *fields)
    seen = accepted.groupBy("unique_key").agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    stored = read_table(spark, tables_dir, "stored_requests").select("unique_key", F.struct(*fields).alias("stored"))
    loaded = F.coalesce("stored", F.struct(*[F.col(f"first.{name}") for name in fields]))
    both = seen.join(stored, "unique_key", "left").withColumn("loaded", loaded)
    changed = {f"{name}_changed": ~F.col(f"latest.{name}").eqNullSafe(F.col(f"loaded.{name}")) for name in fields}
    flagged = both.select("unique_key", F.col("latest.ingest_seq").alias("latest_seq"), *[flag.alias(name) for name, flag in changed.items()])
    return flagged.where(" OR ".join(changed))


CLOSED_PLACEHOLDER_BEFORE = "1901-01-01 00:00:00"


def resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased complaint type: how long closed requests took to close, in hours.

    Each request counts once, in its latest version (highest arrival order among its
    clean rows), since a re-sent record carries the newer status. A closing time that
    does not parse, precedes the filing time or is a placeholder (before 1901) does
    not count as closed. Quantiles come from a bounded sketch per group
    (``percentile_approx``), so a type holding a large share of rows needs no more
    memory than a rare one.
    """
    feed = _feed(spark, tables_dir)
    cleaned = cleaning.clean(feed, keep=("ingest_seq", "batch_date", "closed_date"))
    latest = first_wins(cleaned, keys=["unique_key"], order_by=(-F.col("ingest_seq"),))
    closed_at = parse_timestamp("closed_date")
    hours = F.timestamp_diff("SECOND", F.col("created_date"), closed_at) / 3600.0
    valid = closed_at.isNotNull() & (closed_at >= F.col("created_date")) & (
        closed_at >= F.lit(CLOSED_PLACEHOLDER_BEFORE).cast("timestamp_ntz")
    )
    timed = latest.select(F.lower("complaint_type").alias("complaint_type"), F.when(valid, hours).alias("hours"))
    quantiles = F.percentile_approx("hours", [0.5, 0.9], 10000)
    return timed.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count("hours").alias("n_closed"),
        F.avg("hours").alias("mean_hours"),
        quantiles[0].alias("median_hours"),
        quantiles[1].alias("p90_hours"),
    )

# DuckDB statements (over tables registered under their own names) stating what the
# feed queries above return; tests compare each query with its statement.

# Leading and trailing ASCII white space, removed before parsing.
_STRIP = r"regexp_replace({c}, '^[\t\n\v\f\r ]+|[\t\n\v\f\r ]+$', '', 'g')"


def parsed_cte_sql(source: str, keep: str) -> str:
    """CTEs ``parsed`` (lenient typing of every row) and ``clean`` (complete rows that parse)."""
    return f"""
parsed AS (
  SELECT {keep}, complaint_type, descriptor,
         unique_key IS NOT NULL AND created_date IS NOT NULL AND complaint_type IS NOT NULL
           AND descriptor IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AS complete,
         CASE WHEN regexp_full_match({_STRIP.format(c='unique_key')}, '[+-]?[0-9]+(\\.0+)?')
              THEN TRY_CAST(regexp_replace({_STRIP.format(c='unique_key')}, '\\.0+$', '') AS BIGINT) END AS key_v,
         CASE WHEN regexp_full_match({_STRIP.format(c='created_date')},
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z?')
              THEN TRY_CAST(regexp_replace({_STRIP.format(c='created_date')}, 'Z$', '') AS TIMESTAMP) END AS ts_v,
         CASE WHEN regexp_full_match({_STRIP.format(c='latitude')}, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST({_STRIP.format(c='latitude')} AS DOUBLE) END AS lat_v,
         CASE WHEN regexp_full_match({_STRIP.format(c='longitude')}, '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN TRY_CAST({_STRIP.format(c='longitude')} AS DOUBLE) END AS lon_v
  FROM {source}
),
clean AS (
  SELECT {keep}, key_v AS unique_key, ts_v AS created_date, complaint_type, descriptor,
         lat_v AS latitude, lon_v AS longitude,
         length(rtrim(complaint_type, ' ')) > 100 OR length(rtrim(descriptor, ' ')) > 100 AS refused
  FROM parsed
  WHERE complete AND key_v IS NOT NULL AND ts_v IS NOT NULL AND lat_v IS NOT NULL AND lon_v IS NOT NULL
)"""


FEED_PARSED_SQL = parsed_cte_sql("request_feed", "ingest_seq, batch_date")

CLEAN_BATCH_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT ingest_seq, batch_date, unique_key, created_date, complaint_type, descriptor, latitude, longitude FROM clean"""

PROJECT_DROP_NULLS_SQL = """
SELECT ingest_seq, batch_date, unique_key, created_date, complaint_type, descriptor, latitude, longitude
FROM request_feed
WHERE unique_key IS NOT NULL AND created_date IS NOT NULL AND complaint_type IS NOT NULL
  AND descriptor IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""

COERCE_NUMERIC_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT ingest_seq, key_v AS unique_key, lat_v AS latitude, lon_v AS longitude FROM parsed"""

COERCE_TIMESTAMP_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT ingest_seq, ts_v AS created_date FROM parsed"""

STAMP_LOAD_DATE_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT ingest_seq, unique_key, created_date, complaint_type, descriptor, latitude, longitude,
       DATE '2025-10-01' AS load_date
FROM clean WHERE batch_date = DATE '2025-10-01'"""

_RAW_COLUMNS = ("ingest_seq, batch_date, unique_key, created_date, closed_date, agency, complaint_type, descriptor, "
                "incident_zip, borough, status, latitude, longitude")

WINDOW_DAILY_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT {', '.join('f.' + c for c in _RAW_COLUMNS.split(', '))}
FROM request_feed f JOIN parsed p USING (ingest_seq)
WHERE p.ts_v >= TIMESTAMP '2025-10-01 00:00:00' AND p.ts_v < TIMESTAMP '2025-10-02 00:00:00'"""

WINDOW_FIRST_RUN_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT {', '.join('f.' + c for c in _RAW_COLUMNS.split(', '))}
FROM request_feed f JOIN parsed p USING (ingest_seq)
WHERE p.ts_v >= TIMESTAMP '2025-06-01 00:00:00' AND p.ts_v < TIMESTAMP '2026-06-02 00:00:00'"""

DEDUPE_FIRST_WINS_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT ingest_seq, batch_date, unique_key, created_date, complaint_type, descriptor, latitude, longitude
FROM clean
QUALIFY row_number() OVER (PARTITION BY batch_date, unique_key ORDER BY ingest_seq) = 1"""

LOAD_REJECT_COUNTS_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT batch_date, count(*) AS total, count(*) FILTER (WHERE refused) AS failed
FROM clean GROUP BY batch_date"""

CHECK_UNIQUE_SQL = """
SELECT unique_key AS unique_field, count(*) AS n_records
FROM request_feed WHERE unique_key IS NOT NULL
GROUP BY unique_key HAVING count(*) > 1"""

LATE_ARRIVALS_BY_LAG_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT CAST(batch_date - CAST(created_date AS DATE) AS INTEGER) AS lag_days, count(*) AS n_rows
FROM clean GROUP BY 1"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT c.unique_key, count(*) AS n_rows, count(DISTINCT batch_date) AS n_batches, min(ingest_seq) AS first_seq,
       count(DISTINCT (c.created_date, c.complaint_type, c.descriptor, c.latitude, c.longitude)) AS n_versions,
       bool_or(s.unique_key IS NOT NULL) AS in_stored
FROM clean c LEFT JOIN stored_requests s ON s.unique_key = c.unique_key
GROUP BY c.unique_key HAVING count(*) >= 2"""

APPROX_DISTINCT_KEYS_BY_BATCH_SQL = """
SELECT batch_date, count(*) AS raw_rows, count(DISTINCT unique_key) AS est_distinct_keys
FROM request_feed GROUP BY batch_date"""

JSON_ROUND_TRIP_SQL = f"""WITH {FEED_PARSED_SQL}
SELECT ingest_seq, unique_key, date_trunc('millisecond', created_date) AS created_date, complaint_type, descriptor,
       round(latitude, 10) AS latitude, round(longitude, 10) AS longitude
FROM clean"""

# Landed pages: validity, objects at their 0-based position, fields carried.
PAGES_CTE_SQL = """
pages AS (
  SELECT page_id, batch_date, landed_at, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_valid
  FROM landed_pages
),
objs AS (
  SELECT p.page_id, p.batch_date, p.landed_at, CAST(o.pos - 1 AS INTEGER) AS position, o.obj
  FROM pages p,
       unnest(CASE WHEN p.is_valid THEN json_extract(p.body, '$[*]') END) WITH ORDINALITY AS o(obj, pos)
  WHERE json_type(o.obj) = 'OBJECT'
),
carried AS (SELECT DISTINCT page_id, unnest(json_keys(obj)) AS field FROM objs),
required AS (
  SELECT unnest(['unique_key', 'created_date', 'complaint_type', 'descriptor', 'latitude', 'longitude']) AS field
),
missing AS (
  SELECT p.page_id, p.batch_date, r.field AS missing_field
  FROM pages p, required r
  WHERE CASE WHEN p.is_valid THEN json_array_length(p.body) > 0 ELSE false END
    AND NOT EXISTS (SELECT 1 FROM carried c WHERE c.page_id = p.page_id AND c.field = r.field)
),
records AS (
  SELECT page_id, batch_date, landed_at, position,
         obj->>'unique_key' AS unique_key, obj->>'created_date' AS created_date, obj->>'closed_date' AS closed_date,
         obj->>'agency' AS agency, obj->>'complaint_type' AS complaint_type, obj->>'descriptor' AS descriptor,
         obj->>'incident_zip' AS incident_zip, obj->>'borough' AS borough, obj->>'status' AS status,
         obj->>'latitude' AS latitude, obj->>'longitude' AS longitude
  FROM objs
)"""

PARSE_JSON_RECORDS_SQL = f"""WITH {PAGES_CTE_SQL}
SELECT page_id, position, unique_key, created_date, closed_date, agency, complaint_type, descriptor,
       incident_zip, borough, status, latitude, longitude
FROM records"""

SKIP_EMPTY_BATCH_SQL = f"""WITH {PAGES_CTE_SQL}
SELECT page_id, batch_date, is_valid, CASE WHEN is_valid THEN CAST(json_array_length(body) AS BIGINT) END AS n_records,
       CASE WHEN is_valid THEN json_array_length(body) = 0 ELSE false END AS is_empty
FROM pages"""

REQUIRE_COLUMNS_SQL = f"WITH {PAGES_CTE_SQL} SELECT page_id, batch_date, missing_field FROM missing"

STREAM_QUARANTINE_SQL = f"""WITH {PAGES_CTE_SQL}
SELECT page_id, batch_date, 'invalid_json' AS reason FROM pages WHERE NOT is_valid
UNION ALL
SELECT DISTINCT page_id, batch_date, 'missing_field' FROM missing"""

LANDED_FIELD_INVENTORY_SQL = f"""WITH {PAGES_CTE_SQL},
fields AS (SELECT batch_date, unnest(json_keys(obj)) AS field_name FROM objs)
SELECT field_name, count(*) AS n_objects, min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM fields GROUP BY field_name"""

LANDED_TYPE_CHANGES_SQL = f"""WITH {PAGES_CTE_SQL},
vals AS (SELECT page_id, landed_at, obj, unnest(json_keys(obj)) AS field_name FROM objs),
typed AS (
  SELECT page_id, landed_at, field_name, json_type(json_extract(obj, '$."' || field_name || '"')) AS t FROM vals
),
types AS (
  SELECT field_name, page_id, landed_at, string_agg(DISTINCT name, ',' ORDER BY name) AS types
  FROM (SELECT *, CASE WHEN t IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(t) WHEN t = 'VARCHAR' THEN 'string' ELSE 'number' END AS name
        FROM typed WHERE t <> 'NULL')
  GROUP BY ALL
),
compared AS (SELECT *, lag(types) OVER (PARTITION BY field_name ORDER BY landed_at, page_id) AS old_types FROM types)
SELECT field_name, page_id, old_types, types AS new_types FROM compared WHERE old_types <> types"""

API_FETCH_WINDOW_SQL = f"""WITH {PAGES_CTE_SQL},
{parsed_cte_sql("records", "page_id, position, created_date AS created_text")}
SELECT r.page_id, r.position, r.unique_key, r.created_date, r.complaint_type, r.descriptor, r.latitude, r.longitude
FROM records r JOIN parsed p ON p.page_id = r.page_id AND p.position = r.position
WHERE p.ts_v >= TIMESTAMP '2025-10-01 00:00:00' AND p.ts_v < TIMESTAMP '2025-10-02 00:00:00'"""
