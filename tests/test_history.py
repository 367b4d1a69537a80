"""Ledger, customer history and matching by time, on rows made up here and worked out by hand."""

import datetime as dt
import os
import random
import tempfile

import pytest
from fixture_tables import d, tables
from starload.plans.ledger import LEDGER, append_sales_ledger
from starload.schemas import SALES_LEDGER
from starload.sinks.store import TableStore
from starload.sources.tables import SchemaMismatch


def files(folder):
    return {os.path.join(base, f): os.stat(os.path.join(base, f)).st_mtime_ns for base, _, names in os.walk(folder) for f in names}


def test_appends_leave_earlier_files_alone_and_happen_once(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    t = tables(spark)
    first = append_sales_ledger(t, store).count()
    assert first == t["invoice_lines"].count() + t["credit_note_lines"].count() + 5
    before = files(store.root)
    assert append_sales_ledger(t, store).count() == first and files(store.root) == before
    assert append_sales_ledger(t, store, load="second").count() == 2 * first
    assert before.items() <= files(store.root).items()


def test_an_append_fills_missing_columns_and_refuses_unknown_ones(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    store.append(LEDGER, spark.createDataFrame([("P1", "invoice")], "ItemCode string, source string"), SALES_LEDGER, "one")
    assert store.read(LEDGER, SALES_LEDGER).first().asDict() == dict.fromkeys(SALES_LEDGER.names) | {"ItemCode": "P1", "source": "invoice"}
    with pytest.raises(SchemaMismatch, match="Discount"):
        store.append(LEDGER, spark.createDataFrame([(1,)], "Discount int"), SALES_LEDGER, "two")
    with pytest.raises(SchemaMismatch, match="DocEntry"):
        store.append(LEDGER, spark.createDataFrame([("x",)], "DocEntry string"), SALES_LEDGER, "three")


def test_a_new_version_replaces_what_was_appended(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    row = spark.createDataFrame([("P1",)], "ItemCode string")
    store.append(LEDGER, row, SALES_LEDGER, "one")
    store.replace(LEDGER, store.read(LEDGER).limit(0))
    assert store.read(LEDGER).count() == 0
    store.append(LEDGER, row, SALES_LEDGER, "two")
    assert store.read(LEDGER).count() == 1


def at(day):
    return dt.datetime(2024, 1, day)


def spark_rows(rows):
    """Whole numbers of decimal columns as decimals."""
    from decimal import Decimal

    return [tuple(Decimal(v) if len(r) == 7 and i == 3 and v is not None else v for i, v in enumerate(r)) for r in rows]
