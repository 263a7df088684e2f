"""Column names, types and fixed value lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields every request record must carry.
REQUIRED_COLUMNS = (
    "unique_key",
    "created_date",
    "complaint_type",
    "descriptor",
    "latitude",
    "longitude",
)

# Text fields of a request as the API sends them (all strings).
API_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "borough",
    "status",
    "latitude",
    "longitude",
)

# Complaint types the data checks accept, compared exactly.
ACCEPTED_COMPLAINT_TYPES = ("Noise", "Illegal Parking", "Blocked Driveway")

# Longest text the typed tables store in complaint_type and descriptor.
MAX_TEXT_LENGTH = 100

# Partition modes of the partitioned table; week is the default.
PARTITION_MODES = ("day", "week", "month")

# Typed request columns as stored in the keyed table.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType(), False),
        T.StructField("created_date", T.TimestampNTZType(), True),
        T.StructField("complaint_type", T.StringType(), True),
        T.StructField("descriptor", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
    ]
)
REQUEST_COLUMNS = tuple(f.name for f in REQUEST_SCHEMA.fields)

# The partitioned table adds the load day and its period start (the partition column).
PARTITIONED_COLUMNS = REQUEST_COLUMNS + ("load_date", "period_start")

# A landed page: one JSON array of request objects per row.
LANDED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("batch_date", T.DateType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

API_RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in API_FIELDS])
