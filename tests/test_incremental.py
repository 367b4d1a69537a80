"""Documents merged in batches: equal to a full load, and only the batch is written."""

import tempfile

import pytest
from fixture_tables import tables
from pyspark.sql import functions as F

from starload.plans import incremental
from starload.plans.facts import KeyMaps
from starload.plans.warehouse import build_dimensions
from starload.sinks.store import TableStore


def rows(frame):
    return sorted(map(repr, frame.collect()))


def headers(t, invoices, credit_notes):
    return t.with_tables(invoices=t["invoices"].where(invoices), credit_notes=t["credit_notes"].where(credit_notes))


@pytest.fixture(scope="module")
def loaded(spark):
    t = tables(spark)
    keys = KeyMaps.of(*build_dimensions(t)[1:])
    return t, keys, rows(incremental.documents_with_origin(t, keys).select(*incremental.FACT_COLUMNS))


def written(store, batch):
    files = store.spark.read.parquet(*store.current_paths(incremental.DOCUMENT_FACTS, f"batch={batch}"))
    return sorted({(r.doc_type, r.DocEntry) for r in files.collect()})


def test_a_merge_writes_only_the_documents_of_its_batch(spark, loaded):
    t, keys, full = loaded
    store = TableStore(spark, tempfile.mkdtemp())
    incremental.write_document_state(headers(t, "DocEntry != 2", "true"), keys, store)
    assert written(store, 1) == [("credit_note", 1), ("invoice", 1)]
    for batch in (2, 3):
        assert incremental.merge_document_batch(headers(t, "DocEntry = 2", "false"), keys, store) == batch
        assert written(store, batch) == [("invoice", 2)]
        assert rows(incremental.read_document_facts(store)) == full
    incremental.merge_document_batch(headers(t, "false", "false"), keys, store)
    assert written(store, 4) == [] and rows(incremental.read_document_facts(store)) == full


def test_a_document_that_comes_again_loses_its_older_facts(spark, loaded):
    t, keys, full = loaded
    store = TableStore(spark, tempfile.mkdtemp())
    incremental.write_document_state(t, keys, store)
    corrected = headers(t, "DocEntry = 1", "false")
    incremental.merge_document_batch(corrected.with_tables(invoice_lines=t["invoice_lines"].limit(0)), keys, store)
    left = incremental.read_stored_documents(store)
    assert {(r.doc_type, r.DocEntry) for r in left.collect()} == {("credit_note", 1), ("invoice", 2)}
    incremental.merge_document_batch(corrected, keys, store)
    assert rows(incremental.read_document_facts(store)) == full


def test_a_merge_stopped_before_its_facts_changes_nothing(spark, loaded, monkeypatch):
    t, keys, full = loaded
    store = TableStore(spark, tempfile.mkdtemp())
    incremental.write_document_state(t, keys, store)
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "documents_with_origin", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            incremental.merge_document_batch(t, keys, store)
    assert rows(incremental.read_document_facts(store)) == full
    incremental.merge_document_batch(headers(t, "DocEntry = 1", "false"), keys, store)
    assert rows(incremental.read_document_facts(store)) == full


def test_rows_of_other_documents_are_dropped_without_a_shuffle(spark):
    lines = spark.range(10_000).select(F.lit("invoice").alias("doc_type"), F.col("id").alias("DocEntry"), (F.col("id") % 7).alias("x"))
    documents = lines.where("DocEntry % 10 = 3").select("doc_type", "DocEntry")
    near = incremental.rows_near(documents, lines)
    found = {r.DocEntry for r in near.collect()}
    assert near.columns == lines.columns and found >= set(range(3, 10_000, 10)) and len(found) < 1_100
