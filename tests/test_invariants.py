"""Laws of the warehouse run: accounting, repeatability, partition independence."""

import os
import tempfile
from pyspark.sql import functions as F
from starload.plans.warehouse import build_warehouse
from starload.sinks.store import TableStore
from starload.sources.tables import SourceTables


def test_uncommitted_versions_are_invisible(spark):
    root = tempfile.mkdtemp()
    store = TableStore(spark, root)
    store.replace("T", spark.createDataFrame([(1,)], "x int"))
    os.makedirs(os.path.join(root, "T", "v000002"))
    assert [r["x"] for r in store.read("T").collect()] == [1]
    store.replace("T", spark.createDataFrame([(2,)], "x int"))
    assert [r["x"] for r in store.read("T").collect()] == [2]


def test_lines_are_facts_rejects_and_nothing_else(spark, data_dir):
    wh = build_warehouse(SourceTables(spark, os.path.join(data_dir, "odd")))
    lines = wh.lines.count()
    assert lines == wh.document_facts.count() + wh.lines.where(F.col("reason").isNotNull()).count()
    entries = wh.monthly.entries.count()
    monthly_rejects = wh.monthly.rejects.count()
    assert entries == wh.monthly.facts.count() + monthly_rejects


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        wh = build_warehouse(SourceTables(spark, folder))
        results.append((sorted(map(repr, wh.fact_sales.collect())), sorted(map(repr, wh.product.collect()))))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_a_dimension_load_writes_its_table_and_keeps_keys(spark, data_dir):
    from starload import jobs

    target, folder = tempfile.mkdtemp(), os.path.join(data_dir, "sf0.001")
    first = sorted(map(repr, jobs.load_dim_time(spark, folder, target).collect()))
    store = TableStore(spark, target)
    assert store.read("rejects") is not None
    assert sorted(map(repr, jobs.load_dim_time(spark, folder, target).collect())) == first
    assert len(store.committed_versions("DIM_Time")) == 2
