"""Calendar dimension from exchange-rate workbook rows (``DIM_Time``).

Rate sheets arrive as text cells. Rows of the rate sheet are parsed, split
into calendar members and rejects, and numbered by (date, workbook, row).
A date given twice keeps both rows; lookups use the later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import calendar_parts, date_of_serial, parse_rate, parse_sheet_date
from starload.operators.keys import key_map, max_key, number_rows
from starload.operators.quality import require_columns
from starload.schemas import DIM_TIME, MONEY, REJECTS
from starload.sinks.store import TableStore

RATE_SHEET = "Sheet1"
DATE_COLUMN = "Fecha"
RATE_COLUMN = "TipoCambio_USD_CRC"
TIME_COLUMNS = [f.name for f in DIM_TIME.fields]


def rate_sheet_rows(sheet: DataFrame, sheet_name: str = RATE_SHEET) -> DataFrame:
    """Rows of the named sheet with canonical column names.

    Headers are matched after trimming and lower-casing; both the date and
    the rate column must be present or the load fails naming both.
    """
    df = require_columns(sheet, [DATE_COLUMN, RATE_COLUMN])
    if "sheet" in df.columns:
        df = df.where(F.col("sheet") == F.lit(sheet_name))
    return df


def rate_reason() -> Column:
    """Why a parsed row is no calendar member: ``bad_date`` before ``bad_rate``, NULL when it is one."""
    return F.when(F.col("date").isNull(), F.lit("bad_date")).when(F.col("tipoCambio").isNull(), F.lit("bad_rate"))


def parse_rate_rows(sheet: DataFrame, sheet_name: str = RATE_SHEET, day_first: bool = False) -> DataFrame:
    """Parse each sheet row: ``workbook, row_no, date, tipoCambio, reason``.

    ``reason`` is NULL for a valid row, else ``bad_date`` (checked first) or
    ``bad_rate``.
    """
    rows = rate_sheet_rows(sheet, sheet_name)
    date = parse_sheet_date(F.col(DATE_COLUMN), day_first=day_first)
    rate = parse_rate(F.col(RATE_COLUMN))
    parsed = rows.select("workbook", "row_no", date.alias("date"), rate.alias("tipoCambio"))
    return parsed.withColumn("reason", rate_reason())


def parse_typed_cells(cells: DataFrame) -> DataFrame:
    """The same for cells that keep their own types (``read_typed_rate_cells``).

    A date number follows its file's date system and a rate number is taken as
    it is; text follows the rules above.
    """
    date = F.when(F.col("FechaNumber").isNotNull(), date_of_serial("FechaNumber", "date1904")).otherwise(parse_sheet_date("FechaText"))
    rate = F.when(F.col("RateNumber").isNotNull(), F.col("RateNumber").try_cast(MONEY)).otherwise(parse_rate("RateText"))
    return cells.select("workbook", "row_no", date.alias("date"), rate.alias("tipoCambio")).withColumn("reason", rate_reason())


def load_dated_rates(cells: DataFrame, store: TableStore) -> DataFrame:
    """Write the dated rates of typed cells, and the rows without a valid date or rate with their reason."""
    parsed = parse_typed_cells(cells)
    store.replace("rejects", rate_rejects(parsed), partition="feed=dated_rates", schema=REJECTS)
    store.replace("dated_rates", parsed.where("reason IS NULL").select("workbook", "row_no", "date", "tipoCambio"))
    return store.read("dated_rates")


def rate_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected sheet rows in the common reject shape (feed, ref, reason)."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit("rates").alias("feed"),
        F.concat_ws(":", F.col("workbook"), F.col("row_no").cast("string")).alias("ref"),
        "reason",
    )


def _with_occurrence(df: DataFrame, order: list[str]) -> DataFrame:
    # Dates repeat only a handful of times; the window is partitioned by date.
    w = Window.partitionBy("date").orderBy(*order)
    return df.withColumn("_occurrence", F.row_number().over(w))


def calendar_members(parsed: DataFrame) -> DataFrame:
    """Valid rows as calendar members keyed by (date, occurrence)."""
    valid = parsed.where(F.col("reason").isNull())
    valid = _with_occurrence(valid, ["workbook", "row_no"])
    parts = calendar_parts(F.col("date"))
    return valid.select(
        "date", "_occurrence", "tipoCambio", "workbook", "row_no",
        *[expr.alias(name) for name, expr in parts.items()],
    )


def build_dim_time(parsed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``DIM_Time`` from parsed sheet rows, optionally merged into a stored one.

    First load: ``idTime`` numbers valid rows from 1 in (date, workbook,
    row_no) order. Reload: the dates the sheet supplies are replaced, the
    others are kept; a (date, occurrence) already present keeps its key and
    new ones get keys above the current maximum, so loading the same sheet
    twice gives the same table.
    """
    members = calendar_members(parsed)
    if existing is None:
        numbered = number_rows(members, ["date", "workbook", "row_no"], "idTime")
        return numbered.select(*TIME_COLUMNS)
    old = _with_occurrence(existing, ["idTime"])
    current = old.select("date", "_occurrence", "idTime")
    matched = members.join(current, ["date", "_occurrence"], "left")
    survivors = matched.where(F.col("idTime").isNotNull())
    fresh = number_rows(
        matched.where(F.col("idTime").isNull()).drop("idTime"),
        ["date", "workbook", "row_no"], "idTime", start=max_key(existing, "idTime"),
    )
    kept = existing.join(members.select("date").distinct(), "date", "left_anti")
    return (
        survivors.select(*TIME_COLUMNS)
        .unionByName(fresh.select(*TIME_COLUMNS))
        .unionByName(kept.select(*TIME_COLUMNS))
    )


def daily_rates(time_dim: DataFrame) -> DataFrame:
    """One row per calendar date: the highest ``idTime`` of the date and its rate."""
    return key_map(time_dim, "date", "idTime", "tipoCambio")


def month_rate_table(time_dim: DataFrame) -> DataFrame:
    """The calendar row standing for each month: its earliest date, the
    highest ``idTime`` of that date and its rate, plus the month's date count."""
    daily = daily_rates(time_dim)
    first = F.min_by(F.struct("date", "idTime", "tipoCambio"), F.col("date"))
    return (
        daily.groupBy(F.year("date").alias("year"), F.month("date").alias("numberMonth"))
        .agg(first.alias("_first"), F.count(F.lit(1)).cast("int").alias("days"))
        .select(
            "year", "numberMonth",
            F.col("_first.date").alias("date"),
            F.col("_first.idTime").alias("idTime"),
            F.col("_first.tipoCambio").alias("tipoCambio"),
            "days",
        )
    )
