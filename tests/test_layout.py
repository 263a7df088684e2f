import glob

import pyarrow.parquet as pq
import pytest

from requestflow.operators.layout import CLUSTER_ORDERS, cluster, cluster_by_either
from requestflow.operators.loading import append_keyed, create_keyed_table, new_keys_of_small_batch
from requestflow.session import new_database, new_run_dir


@pytest.mark.parametrize("by", ["created_date", "complaint_type", "load_date"])
def test_cluster_writes_disjoint_sorted_files(spark, sf001, by):
    stored = spark.read.parquet(f"{sf001}/stored_requests.parquet")
    path = f"{new_run_dir(spark, 'layout')}/requests"
    out = cluster(stored, path, CLUSTER_ORDERS[by], partitions=6)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted((tuple(r) for r in stored.collect()), key=repr)
    ranges = []
    for f in sorted(glob.glob(f"{path}/part-*.parquet")):
        values = [v for v in pq.read_table(f, columns=[by]).column(0).to_pylist() if v is not None]
        if values:
            assert values == sorted(values)
            ranges.append((values[0], values[-1]))
    assert len(ranges) > 1
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_either_column_skips_most_files(spark, odd):
    stored = spark.read.parquet(f"{odd}/stored_requests.parquet")
    path = f"{new_run_dir(spark, 'layout')}/requests"
    out = cluster_by_either(stored, path, ("complaint_type", "created_date"), partitions=16)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted((tuple(r) for r in stored.collect()), key=repr)
    files = [pq.read_table(f).to_pydict() for f in glob.glob(f"{path}/part-*.parquet")]
    for column in ("complaint_type", "created_date"):
        values = sorted(v for f in files for v in f[column] if v is not None)
        ranges = [(min(known), max(known)) for f in files if (known := [v for v in f[column] if v is not None])]
        read = [sum(lo <= value <= hi for lo, hi in ranges) for value in values[:: len(values) // 50]]
        assert sum(read) / len(read) < 0.5 * len(files)


def scanned_rows(df):
    """Rows that the plan's file scans return when it runs."""
    df.collect()
    found, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            nodes.append(node.executedPlan())
        elif "QueryStage" in node.nodeName():
            nodes.append(node.plan())
        elif node.nodeName().startswith("Scan"):
            found += node.metrics().apply("numOutputRows").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    return found


def test_key_lookup_skips_files_of_earlier_loads(spark):
    table = f"{new_database(spark, 'lookup')}.requests"
    create_keyed_table(spark, table)
    columns = spark.table(table).columns
    for load in range(4):
        keys = spark.range(load * 10_000, load * 10_000 + 10_000).withColumnRenamed("id", "unique_key")
        append_keyed(keys.selectExpr(*[c if c == "unique_key" else f"CAST(NULL AS {spark.table(table).schema[c].dataType.simpleString()}) AS {c}" for c in columns]), table)
    path = f"{new_run_dir(spark, 'lookup')}/batch"
    spark.range(39_000, 41_000).withColumnRenamed("id", "unique_key").write.parquet(path)
    new = new_keys_of_small_batch(spark.read.parquet(path), spark.table(table))
    assert sorted(r[0] for r in new.collect()) == list(range(40_000, 41_000))
    # One load's keys and the batch, twice; not the 40,000 keys of the table.
    assert scanned_rows(new) <= 10_000 + 2 * 2_000
