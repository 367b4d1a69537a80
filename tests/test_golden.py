"""The warehouse of the hand-made extract, row by row."""

from decimal import Decimal as Dec

import pytest
from fixture_tables import d, tables

from starload.plans.warehouse import build_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return build_warehouse(tables(spark))


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_calendar(wh):
    assert rows(wh.time, "idTime") == [
        (1, d("2024-01-02"), 2, "January", 2024, Dec("520.500000"), 1, 1),
        (2, d("2024-01-03"), 3, "January", 2024, Dec("521.250000"), 1, 1),
        (3, d("2024-02-29"), 29, "February", 2024, Dec("515.000000"), 2, 1),
        (4, d("2024-10-01"), 1, "October", 2024, Dec("510.100000"), 10, 4),
    ]


def test_customers_with_placeholder(wh):
    assert rows(wh.customer, "idCustomer") == [
        (1, "C1", "Alfa", "C", "CR", "Central"),
        (2, "C2", "Beta", "C", "NA", "Sin Zona"),
        (3, "C3", "Gamma", "C", "PA", "Sin Zona"),
        (4, "DUMMY_JSON", "Cliente JSON", "C", "XXX", "Desconocido"),
    ]


def test_products_with_inferred_members(wh):
    assert rows(wh.product, "idProduct") == [
        (1, "P1", "Bolt", "Acme", 7, Dec("10.01"), "S1", None, None),
        (2, "P2", "Nut", "Sin Marca", -2, Dec("0.00"), "NA", None, None),
        (3, "P3", "Gear", "Sin Marca", None, Dec("2.50"), "S1", None, None),
        (4, "N1", "Producto N1", "Desconocido", 0, Dec("4.00"), "DUMMY", "WH01", "Warehouse JSON"),
        (5, "N2", "Producto N2", "Desconocido", 0, Dec("7.00"), "DUMMY", "WH01", "Warehouse JSON"),
    ]


def test_salespeople_with_placeholder(wh):
    assert rows(wh.salesperson, "idSalesPerson") == [
        (1, 10, "Rep A", "Y", "G1"), (2, 30, "Rep C", "Y", None), (3, -1, "Vendedor JSON", None, None),
    ]


def _fact(*v):
    t, c, p, s, q, pr, crc, usd = v
    return (t, c, p, s, Dec(q).quantize(Dec("0.000001")), Dec(pr).quantize(Dec("0.000001")),
            Dec(crc).quantize(Dec("0.000001")), Dec(usd).quantize(Dec("0.000001")))


def test_document_facts(wh):
    got = sorted(tuple(r) for r in wh.document_facts.select(*wh.fact_sales.columns).collect())
    assert got == sorted([
        _fact(1, 1, 1, 1, 2, 10, 10410, 20), _fact(1, 1, 2, 1, "1.5", 4, 3123, 6),
        _fact(2, 2, 1, 2, 1, 10, "5212.5", 10), _fact(2, 2, 1, 2, 1, 10, "5212.5", 10),
        _fact(3, 1, 1, 1, -1, 10, -5150, -10),
    ])


def test_monthly_facts(wh):
    got = sorted(tuple(r) for r in wh.monthly.facts.select(*wh.fact_sales.columns).collect())
    assert got == sorted([
        _fact(1, 4, 1, 3, 3, 10, 15615, 30), _fact(1, 4, 4, 3, 2, 4, 5205, 10), _fact(1, 4, 4, 3, 1, 6, 3123, 6),
    ])


def test_rejects(wh):
    got = sorted(tuple(r) for r in wh.rejects.collect())
    assert got == sorted([
        ("rates", "rates.xlsx:6", "bad_date"), ("rates", "rates.xlsx:7", "bad_rate"),
        ("documents", "invoice:1:2", "no_product"), ("documents", "invoice:3:5", "no_customer"),
        ("documents", "invoice:4:6", "no_salesperson"), ("documents", "invoice:5:7", "no_time"),
        ("monthly", "feed_2024.json:0:3", "invalid"), ("monthly", "feed_2024.json:1:0", "no_month"),
    ])


def test_every_line_is_a_fact_or_a_reject(wh):
    lines = wh.lines.count()
    assert lines == wh.document_facts.count() + wh.lines.where("reason IS NOT NULL").count()
