"""Column expressions: JVM-side, codegen-friendly building blocks.

Every function takes and returns :class:`pyspark.sql.Column` values, so the
loads stay declarative and Catalyst can push filters and prune columns
through them. Parsing never raises: text that does not fit gives ``NULL`` and
the caller turns that into a reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schemas import AMOUNT, CENTS, MONEY

# A plain decimal number after trimming: optional sign, digits, optional
# fraction. Exponents, thousands separators and words are not numbers here.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Date texts accepted in rate workbooks, besides the day serial.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MONTH_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_SERIAL = r"^[0-9]+$"
# Day zero of workbook day serials (the 1900 date system as stored).
SERIAL_EPOCH = "1899-12-30"
SERIAL_EPOCH_1904 = "1904-01-01"  # of workbooks in the 1904 date system
LAST_SERIAL = 2_958_465  # 9999-12-31


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_default(col: Column | str, default) -> Column:
    """Replace NULL (not the empty string) by ``default``."""
    return F.coalesce(_c(col), F.lit(default))


def parse_plain_decimal(col: Column | str, comma_as_point: bool = False, dtype=MONEY) -> Column:
    """Text to decimal, or NULL unless it is a plain decimal number.

    Blanks around the text are ignored. With ``comma_as_point`` every comma
    becomes a point first, so ``520,50`` reads as 520.5 while ``1.234,56``
    stays invalid. Rounding to the target scale is half up.
    """
    text = F.trim(_c(col))
    if comma_as_point:
        text = F.replace(text, F.lit(","), F.lit("."))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype))


def parse_rate(col: Column | str) -> Column:
    """Exchange-rate cell text: decimal comma or point, rounded to 6 places."""
    return parse_plain_decimal(col, comma_as_point=True, dtype=MONEY)


def parse_sheet_date(col: Column | str, day_first: bool = False) -> Column:
    """Date cell text of a rate workbook, or NULL.

    Accepted: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` (date part kept),
    ``M/d/yyyy`` (``d/M/yyyy`` with ``day_first``) and a whole-number day
    serial counted from 1899-12-30. Impossible dates give NULL.
    """
    text = F.trim(_c(col))
    serial = text.try_cast("int")
    slash_format = "d/M/yyyy" if day_first else "M/d/yyyy"
    return (
        F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(ISO_DATE_TIME), F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(text.rlike(MONTH_FIRST_DATE), F.try_to_date(text, slash_format))
        .when(
            text.rlike(DAY_SERIAL) & (serial <= LAST_SERIAL),
            F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial),
        )
    )


def date_of_serial(number: Column | str, date1904: Column | str) -> Column:
    """Date of a day number in a workbook's date system; a time of day is dropped.

    NULL when negative or after the year 9999.
    """
    days = F.floor(_c(number).try_cast("decimal(19,6)"))
    epoch = F.when(_c(date1904), F.lit(SERIAL_EPOCH_1904)).otherwise(F.lit(SERIAL_EPOCH)).cast("date")
    last = F.date_diff(F.lit("9999-12-31").cast("date"), epoch)
    return F.when((days >= 0) & (days <= last), F.date_add(epoch, F.when(days.between(0, last), days).cast("int")))


def month_name(date: Column | str) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(_c(date), "MMMM")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Day, month name, year, month number and quarter of a date."""
    d = _c(date)
    return {
        "day": F.dayofmonth(d),
        "month": month_name(d),
        "year": F.year(d),
        "numberMonth": F.month(d),
        "quarter": F.quarter(d),
    }


def month_start(year_text: Column | str, month_text: Column | str) -> Column:
    """First day of the month given as texts such as ``2024`` and ``3``/``03``.

    NULL when either is missing, not a whole number, or the month is outside
    1 to 12 (ANSI-safe: ``make_date`` is only reached for valid parts).
    """
    y = F.trim(_c(year_text))
    m = F.trim(_c(month_text))
    year = F.when(y.rlike(r"^[0-9]{1,4}$"), y.try_cast("int"))
    month = F.when(m.rlike(r"^[0-9]{1,2}$"), m.try_cast("int"))
    ok = year.isNotNull() & (year >= 1) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def add_years(date: Column | str, years: int) -> Column:
    """Move a date whole calendar years; 29 February becomes the 28th when needed."""
    return F.add_months(_c(date), F.lit(12 * years))


def truncate_to_int(col: Column | str) -> Column:
    """Truncate toward zero: -2.9 gives -2 (a decimal cast to int truncates)."""
    return _c(col).cast("int")


def round_cents(col: Column | str) -> Column:
    """Round half away from zero to cents; overflow of decimal(10,2) is an error."""
    return _c(col).cast(CENTS)


def line_usd(quantity: Column | str, price: Column | str) -> Column:
    """Dollar amount of a line, quantity x price, as decimal(28,6)."""
    return (_c(quantity) * _c(price)).cast(AMOUNT)


def to_colones(usd: Column | str, rate: Column | str) -> Column:
    """Colon amount at a rate, rounded half up to 6 places, as decimal(28,6)."""
    return (_c(usd) * _c(rate)).cast(AMOUNT)


def period_label(date: Column | str) -> Column:
    """Year-month label of a date, such as ``2024-03``."""
    return F.date_format(_c(date), "yyyy-MM")


def member_name(code: Column | str, prefix: str = "Producto ") -> Column:
    """Name given to a member created from a bare code, such as ``Producto N1``."""
    return F.concat(F.lit(prefix), _c(code))


def first_missing(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first condition that holds, or NULL when none does."""
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


__all__ = [
    "PLAIN_DECIMAL", "SERIAL_EPOCH", "null_default", "parse_plain_decimal", "parse_rate",
    "parse_sheet_date", "date_of_serial", "month_name", "calendar_parts", "month_start", "add_years",
    "truncate_to_int", "round_cents", "line_usd", "to_colones", "first_missing", "period_label", "member_name",
]
