"""Parsing and date rules of the column functions."""

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from starload.functions import add_years, month_start, parse_plain_decimal, parse_rate, parse_sheet_date, round_cents


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("520,50", Dec("520.5")), (" 521.25 ", Dec("521.25")), ("515", Dec("515")), ("1,234", Dec("1.234")),
    ("512.12345675", Dec("512.123457")), ("1.234,56", None), ("abc", None), ("#N/A", None), ("s.d.", None),
    ("", None), (None, None), ("1e3", None),
])
def test_parse_rate(spark, text, expected):
    assert one(spark, parse_rate, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-01-02", dt.date(2024, 1, 2)), ("2024-01-02 00:00:00", dt.date(2024, 1, 2)),
    ("03/04/2024", dt.date(2024, 3, 4)), ("1/2/2024", dt.date(2024, 1, 2)), ("45292", dt.date(2024, 1, 1)),
    (" 2024-01-02 ", dt.date(2024, 1, 2)), ("2024-02-30", None), ("n/a", None), (None, None), ("2024-1-2", None),
])
def test_parse_sheet_date(spark, text, expected):
    assert one(spark, parse_sheet_date, text) == expected


def test_day_first_option(spark):
    assert one(spark, lambda c: parse_sheet_date(c, day_first=True), "03/04/2024") == dt.date(2024, 4, 3)


@pytest.mark.parametrize("years,expected", [(4, dt.date(2024, 2, 29)), (1, dt.date(2021, 2, 28)), (-4, dt.date(2016, 2, 29))])
def test_add_years_keeps_month_end(spark, years, expected):
    assert one(spark, lambda c: add_years(c, years), dt.date(2020, 2, 29), "date") == expected


@pytest.mark.parametrize("y,m,expected", [
    ("2024", "3", dt.date(2024, 3, 1)), ("2024", "03", dt.date(2024, 3, 1)), ("2024", "13", None),
    (None, "3", None), ("2024", " 4 ", dt.date(2024, 4, 1)), ("x", "1", None),
])
def test_month_start(spark, y, m, expected):
    df = spark.createDataFrame([(y, m)], "y string, m string")
    assert df.select(month_start("y", "m")).first()[0] == expected


def test_plain_decimal_keeps_commas_invalid(spark):
    assert one(spark, parse_plain_decimal, "5,97") is None
    assert one(spark, parse_plain_decimal, " 5") == Dec("5")


def test_cents_round_half_away_from_zero(spark):
    assert one(spark, round_cents, Dec("2.345"), "decimal(19,6)") == Dec("2.35")
    assert one(spark, round_cents, Dec("-2.345"), "decimal(19,6)") == Dec("-2.35")


def test_cents_overflow_is_an_error(spark):
    with pytest.raises(ArithmeticException):
        one(spark, round_cents, Dec("100000000"), "decimal(19,6)")


def test_labels(spark):
    import datetime as dt

    from starload.functions import member_name, period_label

    df = spark.createDataFrame([(dt.date(2024, 3, 9), "N1")], "d date, c string")
    assert tuple(df.select(period_label("d"), member_name("c")).first()) == ("2024-03", "Producto N1")


def test_split_on_nulls(spark):
    from starload.operators.quality import split_on_nulls

    df = spark.createDataFrame([(1, "a"), (None, "b"), (2, None)], "x int, y string")
    valid, rejects = split_on_nulls(df, df.columns)
    assert [tuple(r) for r in valid.collect()] == [(1, "a")]
    assert sorted(r["reject_reason"] for r in rejects.collect()) == ["null_x", "null_y"]
