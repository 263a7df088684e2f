"""Every query that has DuckDB reference SQL returns the same rows as that SQL."""

import pytest

from requestflow.plans.reference_sql import MODULES, reference_sql
from tests import compare

ORDERED = {"top_complaints", "top_type_descriptor", "top_types_in_load_range", "approx_top_types_in_load_range"}
SQL = reference_sql()


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = query(name)(spark, tables_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck_rows = compare.duckdb_rows(tables_dir, SQL[name])
    assert list(df.columns) == cols
    assert compare.diff(spark_rows, duck_rows, ordered=name in ORDERED) is None
