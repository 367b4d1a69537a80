"""Streams over landings made in the test, stopped and restarted midway."""

import os
import tempfile

from fixture_tables import tables
from pyspark.sql import functions as F

from starload.plans.facts import KeyMaps
from starload.plans.warehouse import build_dimensions, build_warehouse
from starload.sources.feeds import periods_to_documents
from starload.streaming import documents as ds
from starload.streaming import files as fs


def _land(df, folder):
    df.coalesce(1).write.mode("errorifexists").parquet(folder)


def _doc_landing(spark):
    t = tables(spark)
    heads = t["invoices"].select(F.lit("invoice").alias("doc_type"), "*").unionByName(
        t["credit_notes"].select(F.lit("credit_note").alias("doc_type"), "*"))
    lines = t["invoice_lines"].select(F.lit("invoice").alias("doc_type"), "*").unionByName(
        t["credit_note_lines"].select(F.lit("credit_note").alias("doc_type"), "*"))
    base = tempfile.mkdtemp()
    # First arrival: documents 1-3; line of document 4 arrives before its header.
    first_heads = heads.where("DocEntry <= 3 AND doc_type = 'invoice'")
    first_lines = lines.where("(DocEntry <= 4 AND doc_type = 'invoice')")
    return t, heads, lines, first_heads, first_lines, base


def _two_arrivals(spark, run):
    t, heads, lines, fh, fl, base = _doc_landing(spark)
    _land(fh, f"{base}/h/0")
    _land(fl, f"{base}/l/0")
    run(base)
    _land(heads.exceptAll(fh), f"{base}/h/1")
    _land(lines.exceptAll(fl), f"{base}/l/1")
    return t, run(base)


def test_document_fact_stream_equals_batch_load_across_a_restart(spark):
    t = tables(spark)
    _, time, customer, product, salesperson = build_dimensions(t)
    keys = KeyMaps.of(time, customer, product, salesperson)
    _, out = _two_arrivals(spark, lambda b: ds.stream_document_facts(spark, f"{b}/h", f"{b}/l", keys, f"{b}/out", f"{b}/ck"))
    batch = build_warehouse(t).document_facts.select(*ds.FACT_COLUMNS)
    assert sorted(map(repr, ds.fact_columns_of(out).collect())) == sorted(map(repr, batch.collect()))


def test_daily_sales_stream_updates_days_with_late_rows(spark):
    t, out = _two_arrivals(spark, lambda b: ds.stream_daily_sales(spark, f"{b}/h", f"{b}/l", f"{b}/out", f"{b}/ck"))
    got = {r["date"].isoformat(): (float(r["usd"]), r["lines"], r["documents"]) for r in out.collect()}
    assert got == {
        "2024-01-02": (20 + 6 + 1, 3, 1), "2024-01-03": (40.0, 4, 3), "2024-04-01": (10.0, 1, 1), "2024-02-29": (-10.0, 1, 1),
    }


def test_daily_sales_stream_keeps_one_row_per_waiting_document(spark):
    _, heads, lines, _, _, base = _doc_landing(spark)
    first = "doc_type = 'invoice' AND DocEntry = 1"
    _land(heads.where(f"NOT ({first})"), f"{base}/h/0")
    _land(lines, f"{base}/l/0")
    ds.stream_daily_sales(spark, f"{base}/h", f"{base}/l", f"{base}/out", f"{base}/ck")
    waiting = spark.read.parquet(f"{base}/ck/documents/waiting").where(first)
    assert lines.where(first).count() > 1
    assert [r["lines"] for r in waiting.collect()] == [lines.where(first).count()]


def test_customer_state_stream(spark):
    t = tables(spark)
    _, time, customer, product, salesperson = build_dimensions(t)
    keys = KeyMaps.of(time, customer, product, salesperson)

    def run(b):
        ds.stream_document_facts(spark, f"{b}/h", f"{b}/l", keys, f"{b}/facts", f"{b}/ck")
        return ds.stream_customer_sales_state(spark, f"{b}/facts", f"{b}/state", f"{b}/ck2")

    _, out = _two_arrivals(spark, run)
    got = {r["idCustomer"]: (float(r["net_usd"]), r["facts"], r["last_doc_date"].isoformat()) for r in out.collect()}
    assert got == {1: (16.0, 3, "2024-02-29"), 2: (20.0, 2, "2024-01-03")}


def test_late_alert_stream(spark):
    t = tables(spark)
    heads = t["invoices"].select(F.lit("invoice").alias("doc_type"), "*")
    base = tempfile.mkdtemp()
    _land(heads.where("DocEntry <= 2"), f"{base}/h/0")
    ds.stream_late_document_alerts(spark, f"{base}/h", f"{base}/out", f"{base}/ck")
    _land(heads.where("DocEntry > 2"), f"{base}/h/1")
    out = ds.stream_late_document_alerts(spark, f"{base}/h", f"{base}/out", f"{base}/ck")
    # Every made-up header reached the source on 2024-06-01, months after its date.
    assert sorted(r["DocEntry"] for r in out.collect()) == [1, 2, 3, 4, 5, 6]


def test_a_landing_of_many_files_is_one_micro_batch(spark):
    _, heads, _, _, _, base = _doc_landing(spark)
    heads.repartition(4, "DocEntry").write.option("maxRecordsPerFile", 1).parquet(f"{base}/h/0")
    ds.stream_late_document_alerts(spark, f"{base}/h", f"{base}/out", f"{base}/ck")
    assert [f for f in os.listdir(f"{base}/ck/offsets") if f.isdigit()] == ["0"]


def test_rate_sheet_stream_keys_follow_date_order_not_arrival(spark):
    t = tables(spark)
    rows = t["rate_sheet"]
    base = tempfile.mkdtemp()
    _land(rows.where("row_no >= 4"), f"{base}/r/0")
    fs.stream_rate_sheet_updates(spark, f"{base}/r", f"{base}/out", f"{base}/ck")
    _land(rows.where("row_no < 4"), f"{base}/r/1")
    out = fs.stream_rate_sheet_updates(spark, f"{base}/r", f"{base}/out", f"{base}/ck")
    batch = build_warehouse(t).time
    assert sorted(map(repr, out.collect())) == sorted(map(repr, batch.collect()))


def test_feed_file_stream_processes_each_file_once(spark):
    import os

    from starload.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_SALESPERSON, DIM_TIME
    from starload.sinks.store import TableStore

    # Five files; later ones first show items whose codes sort before earlier ones.
    feed = [(f"feed_{i}.json", 0, "2024", "1", [("P1", "1", "2"), (f"N{9 - i}", "2", str(i + 1)), ("N9", "1", "3")]) for i in range(5)]
    t = tables(spark, monthly_feed=feed)
    _, time, customer, product, salesperson = build_dimensions(t)
    base = tempfile.mkdtemp()
    store = TableStore(spark, f"{base}/wh")
    for name, df, schema in (("DIM_Time", time, DIM_TIME), ("DIM_Customer", customer, DIM_CUSTOMER),
                             ("DIM_Product", product, DIM_PRODUCT), ("DIM_SalesPerson", salesperson, DIM_SALESPERSON)):
        store.replace(name, df, schema=schema)
    os.makedirs(f"{base}/in")
    documents = sorted(periods_to_documents(t["monthly_feed"]).collect(), key=lambda r: r["feed_file"])
    for part in (documents[:3], documents[3:]):  # the stream stops and starts again between them
        for r in part:
            with open(f"{base}/in/{r['feed_file']}", "w") as f:
                f.write(r["value"])
        fs.stream_monthly_feed_files(spark, f"{base}/in", store, f"{base}/out", f"{base}/ck")
    out = fs.stream_monthly_feed_files(spark, f"{base}/in", store, f"{base}/out", f"{base}/ck")
    # One micro-batch for each time that files landed, however many they were.
    assert sorted(f for f in os.listdir(f"{base}/ck/offsets") if f.isdigit()) == ["0", "1"]
    built = build_warehouse(t)
    batch = built.monthly.facts.select(*ds.FACT_COLUMNS)
    assert sorted(map(repr, out.select(*ds.FACT_COLUMNS).collect())) == sorted(map(repr, batch.collect()))
    assert sorted(map(repr, store.read("DIM_Product", DIM_PRODUCT).collect())) == sorted(map(repr, built.product.select(*DIM_PRODUCT.names).collect()))
