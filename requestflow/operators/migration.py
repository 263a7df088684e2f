"""Migrating the old all-text table to strict types, and what would block it.

The migration is all or nothing: it runs only when no row would fail a strict cast
and no key repeats; otherwise the old table and its views stay exactly as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestflow.functions.parsing import strip_ws

# Optional sign and ASCII digits (white space around it is stripped first).
STRICT_KEY = r"\A[+-]?[0-9]+\z"
# A real date and time: YYYY-MM-DD, 'T' or a space, HH:MM:SS, an optional fraction.
STRICT_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# A decimal number with an optional exponent, white space allowed around it.
STRICT_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Text keys that are not one or more ASCII digits from start to end.
ALL_DIGITS = r"\A[0-9]+\z"


def strict_key(c: str = "unique_key"):
    return strip_ws(c).try_cast("bigint")


def strict_timestamp(c: str = "created_date"):
    return F.when(F.col(c).rlike(STRICT_TIMESTAMP), F.regexp_replace(F.col(c), "T", " ").try_cast("timestamp_ntz"))


def strict_number(c: str):
    return F.when(F.col(c).rlike(STRICT_NUMBER), strip_ws(c).try_cast("double"))


REASONS = ("bad_key", "bad_created_date", "bad_latitude", "bad_longitude")


def bad_values(key: str = "unique_key") -> dict[str, Column]:
    """Per reason, whether a row fails the strict cast of that column."""
    return {
        "bad_key": F.col(key).isNull() | ~strip_ws(key).rlike(STRICT_KEY) | strict_key(key).isNull(),
        "bad_created_date": F.col("created_date").isNotNull() & strict_timestamp("created_date").isNull(),
        "bad_latitude": F.col("latitude").isNotNull() & strict_number("latitude").isNull(),
        "bad_longitude": F.col("longitude").isNotNull() & strict_number("longitude").isNull(),
    }


def migration_blockers(legacy: DataFrame, key: str = "unique_key") -> DataFrame:
    """``reason, unique_key, n_rows`` for every row that would abort the strict migration.

    Reasons are ``bad_key``, ``duplicate_key``, ``bad_created_date``, ``bad_latitude`` and
    ``bad_longitude``; a row can block for several reasons. One scan aggregates each
    stored key spelling with its row count and its per-reason counts (partially, so a
    key repeated on many rows is combined before the shuffle); duplicates are then a
    window over those spellings by trimmed key.
    """
    per_key = legacy.groupBy(F.col(key).alias("unique_key")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(flag).alias(name) for name, flag in bad_values(key).items()]
    )
    row_reasons = (
        per_key.select(
            "unique_key",
            F.explode(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("n")) for r in REASONS])).alias("_r"),
        )
        .where(F.col("_r.n") > 0)
        .select(F.col("_r.reason").alias("reason"), "unique_key", F.col("_r.n").alias("n_rows"))
    )
    duplicates = (
        per_key.where(F.col("unique_key").isNotNull())
        .withColumn("_total", F.sum("n_rows").over(Window.partitionBy(strip_ws("unique_key"))))
        .where(F.col("_total") >= 2)
        .select(F.lit("duplicate_key").alias("reason"), "unique_key", "n_rows")
    )
    return row_reasons.unionByName(duplicates)


def non_digit_keys(df: DataFrame, col: str = "unique_key", limit: int = 10) -> DataFrame:
    """Up to ``limit`` distinct non-null keys that are not all ASCII digits (checked before migrating)."""
    bad = df.select(col).where(F.col(col).isNotNull() & ~F.col(col).rlike(ALL_DIGITS)).distinct()
    return bad.orderBy(col).limit(limit)


def strict_projection(df: DataFrame) -> DataFrame:
    """The typed columns of the migrated table."""
    return df.select(
        strict_key("unique_key").alias("unique_key"),
        strict_timestamp("created_date").alias("created_date"),
        F.col("complaint_type"),
        F.col("descriptor"),
        strict_number("latitude").alias("latitude"),
        strict_number("longitude").alias("longitude"),
    )


def migrate(spark: SparkSession, table: str, views: dict[str, str] | None = None,
            drop_old: bool = False) -> tuple[bool, int]:
    """Rewrite ``table`` with strict types and swap it in, or leave everything as it was.

    ``views`` maps each dependent view name to its defining SQL; they are recreated over
    the new table. Steps: check the blockers; write the typed copy; verify it lost no
    row or value; rename the old table aside (``<table>__untyped``), rename the copy in,
    recreate the views, and last, only when ``drop_old`` is set, drop the old table.
    Returns ``(migrated, rows under the name afterwards)``.
    """
    old = spark.table(table)
    if not migration_blockers(old).isEmpty():
        return False, old.count()
    staged = f"{table}__typed"
    strict_projection(old).write.format("parquet").saveAsTable(staged)
    new = spark.table(staged)
    before = old.agg(*[F.count(c).alias(c) for c in ("unique_key", "created_date", "latitude", "longitude")],
                     F.count(F.lit(1)).alias("n")).first()
    after = new.agg(*[F.count(c).alias(c) for c in ("unique_key", "created_date", "latitude", "longitude")],
                    F.count(F.lit(1)).alias("n")).first()
    if before != after:
        spark.sql(f"DROP TABLE {staged}")
        return False, old.count()
    _swap_in(spark, staged, table, views, drop_old)
    return True, spark.table(table).count()


def _swap_in(spark: SparkSession, staged: str, table: str, views: dict[str, str] | None, drop_old: bool) -> None:
    """Put ``staged`` in the place of ``table``, recreate the views, and last drop the old table."""
    old = f"{table}__untyped"
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    for name, sql in (views or {}).items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    if drop_old:
        spark.sql(f"DROP TABLE {old}")


def split_repairable(legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(migrated, set_aside)``: typed rows, one per key, and the old rows left out.

    Rows with a value that fails its strict cast are set aside, and so are all rows of a
    key that still has different typed rows, as nothing tells which is right. They stay
    unchanged and carry their ``reasons``. Equal typed rows count once.
    """
    flags = F.array(*[F.when(flag, F.lit(name)) for name, flag in bad_values().items()])
    marked = legacy.withColumn("reasons", F.array_compact(flags))
    values = F.struct("created_date", "complaint_type", "descriptor", "latitude", "longitude")
    # The least and the greatest version of a key are equal only if it has one version.
    versions = strict_projection(marked.where(F.size("reasons") == 0)).groupBy("unique_key").agg(
        F.min(values).alias("least"), F.max(values).alias("greatest"))
    single = F.col("least").eqNullSafe(F.col("greatest"))
    clashing = versions.where(~single).select(F.col("unique_key").alias("_key"), F.lit(True).alias("_clashes"))
    keyed = marked.withColumn("_key", F.when(F.size("reasons") == 0, strict_key()))
    reasons = F.when(F.col("_clashes"), F.array(F.lit("conflicting_key"))).otherwise(F.col("reasons"))
    set_aside = keyed.join(clashing, "_key", "left").withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return versions.where(single).select("unique_key", "least.*"), set_aside.select(*legacy.columns, "reasons")


def repair(spark: SparkSession, table: str, aside_table: str, views: dict[str, str] | None = None,
           drop_old: bool = False) -> None:
    """Migrate every row of ``table`` that can be, and keep the others in ``aside_table``."""
    migrated, set_aside = split_repairable(spark.table(table))
    set_aside.write.format("parquet").saveAsTable(aside_table)
    migrated.write.format("parquet").saveAsTable(f"{table}__typed")
    _swap_in(spark, f"{table}__typed", table, views, drop_old)
