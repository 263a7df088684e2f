"""JSON record hand-off between steps, with the precision that hand-off keeps.

Timestamps travel as epoch milliseconds (the wall clock read as UTC) and coordinates
are rounded to 10 decimal places, so a round trip truncates times to the millisecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
COORDINATE_DECIMALS = 10


def encode_records(df: DataFrame, time_cols=("created_date",), coord_cols=("latitude", "longitude")) -> DataFrame:
    """Columns as the JSON hand-off carries them: epoch milliseconds and rounded coordinates."""
    out = df
    for c in time_cols:
        out = out.withColumn(c, F.expr(f"timestampdiff(MILLISECOND, {EPOCH}, `{c}`)"))
    for c in coord_cols:
        out = out.withColumn(c, F.round(F.col(c), COORDINATE_DECIMALS))
    return out


def write_records(df: DataFrame, path: str, **kwargs) -> None:
    """Write rows as JSON records (one object per line) to a new folder."""
    encode_records(df, **kwargs).write.mode("errorifexists").json(path)


def decode_records(spark: SparkSession, path: str, schema: str, time_cols=("created_date",)) -> DataFrame:
    """Read records written by ``write_records``; ``schema`` gives time columns as ``bigint``."""
    out = spark.read.schema(schema).json(path)
    for c in time_cols:
        out = out.withColumn(c, F.expr(f"timestampadd(MILLISECOND, `{c}`, {EPOCH})"))
    return out


def read_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read JSON array files (``multiLine``); without a schema every field is read as text."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        return reader.schema(schema).json(path)
    return reader.option("primitivesAsString", "true").json(path)
