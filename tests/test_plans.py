"""Physical plans: filters and column pruning reach the scans; no cartesian
products or Python evaluation in the loads; the calendar is broadcast."""

import os
import re

import pytest
from fixture_tables import tables
from pyspark.sql import functions as F

from starload import jobs
from starload.operators.concurrency import tasks_for
from starload.plans import audits, facts, reports
from starload.plans.dimensions import customer_members, product_members, salesperson_members
from starload.plans.warehouse import build_warehouse
from starload.sources.tables import SourceTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_fact_load_plan(spark, folder):
    p = plan(jobs.load_fact_documents(spark, folder))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p
    # Only the columns the facts need are read from the line tables.
    assert "LineTotal" not in p
    assert "DocTotal" not in p


def test_customer_filter_reaches_the_scan(spark, folder):
    t = SourceTables(spark, folder)
    p = plan(customer_members(t["partners"], t["zones"]))
    assert "PushedFilters: [IsNotNull(CardType), EqualTo(CardType,C)]" in p


def test_salesperson_filter_reaches_the_scan(spark, folder):
    p = plan(salesperson_members(SourceTables(spark, folder)["salespeople"]))
    assert "EqualTo(Active,Y)" in p


def test_reports_broadcast_the_calendar(spark, folder):
    wh = build_warehouse(SourceTables(spark, folder))
    p = plan(reports.net_sales_by_month(wh))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "CartesianProduct" not in p


def test_stock_is_aggregated_before_the_product_join(spark, folder):
    t = SourceTables(spark, folder)
    p = plan(product_members(t["articles"], t["brands"], t["warehouse_stock"]))
    # Partial aggregation of the stock rows happens below the join with articles.
    assert "partial_sum" in p and "partial_count" in p


def test_codes_are_counted_before_they_meet_the_master_codes(spark, folder):
    p = plan(audits.case_mismatched_codes(SourceTables(spark, folder)))
    assert "LeftAnti" not in p


def test_miscased_codes_take_the_first_master_that_folds_alike(spark):
    stock = tables(spark)["articles"].where("ItemCode = 'P1'")
    line = tables(spark)["invoice_lines"].limit(1)
    t = tables(spark).with_tables(
        articles=stock.unionByName(stock.withColumn("ItemCode", F.lit("p1"))),
        invoice_lines=line.withColumn("ItemCode", F.explode(F.array(*map(F.lit, ["p1", " p1", "P1 ", "P1 ", "P7"])))),
    )
    found = audits.case_mismatched_codes(t).where("source = 'invoice_lines'").collect()
    assert sorted(tuple(r)[1:] for r in found) == [(" p1", "P1", 1), ("P1 ", "P1", 2)]


def test_tasks_follow_the_number_of_rows(spark):
    few = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(10)) == few
    assert tasks_for(spark.range(1001), rows_per_task=10) == 101


def test_documents_are_dealt_by_their_number_of_lines(spark, folder, monkeypatch):
    monkeypatch.setattr(facts, "tasks_for", lambda df: 37)
    p = plan(build_warehouse(SourceTables(spark, folder)).lines)
    assert len(re.findall(r"hashpartitioning\(doc_type#\d+, DocEntry#\d+L?, 37\), REPARTITION_BY_NUM", p)) == 2


def test_feed_entries_are_not_broadcast(spark, folder):
    p = plan(build_warehouse(SourceTables(spark, folder)).monthly.facts)
    assert re.search(r"SortMergeJoin \[item#\d+\]", p)
