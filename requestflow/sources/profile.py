"""Column profile of a table: type, row count and non-null count per column, in one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame, table_name: str | None = None, with_ordinal: bool = False) -> DataFrame:
    """One row per column: ``[table_name,] column_name, dtype, n_rows, n_non_null``.

    ``with_ordinal`` keeps the column's 0-based position, to order combined profiles.

    A single global aggregate counts every column at once (partial counts per task,
    one tiny final merge), then the counts are turned into rows.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"_c{i}").alias("n_non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    rows = counts.select("n_rows", F.inline(cells))
    cols = ["column_name", "dtype", "n_rows", "n_non_null"]
    if table_name is not None:
        rows = rows.withColumn("table_name", F.lit(table_name))
        cols = ["table_name"] + cols
    if with_ordinal:
        cols = cols + ["ordinal"]
    return rows.select(*cols)
