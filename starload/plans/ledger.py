"""A ledger of the sales rows of all sources, each marked with where it came from.

The ledger only grows. Invoice lines, credit-note lines and monthly feed
entries are appended as they are: nothing is negated, merged or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import parse_plain_decimal
from starload.plans.facts import flatten_feed
from starload.plans.reports import WAREHOUSE_TABLES_SQL
from starload.schemas import SALES_LEDGER
from starload.sinks.store import TableStore

LEDGER = "sales_ledger"


def ledger_batches(tables) -> dict[str, DataFrame]:
    """Rows of each source under the ledger's column names, without the columns the source lacks."""
    entries = flatten_feed(tables["monthly_feed"]).select(
        "feed_file", "period_pos", "sale_pos", F.col("item").alias("ItemCode"),
        parse_plain_decimal("cantidad").alias("Quantity"), parse_plain_decimal("precio").alias("Price"),
    )
    batches = {"invoice": tables["invoice_lines"], "credit_note": tables["credit_note_lines"], "monthly": entries}
    return {source: rows.withColumn("source", F.lit(source)) for source, rows in batches.items()}


def append_sales_ledger(tables, store: TableStore, load: str = "first") -> DataFrame:
    """Append the three batches of one load and return the whole ledger.

    Running a stopped load again, under the same name, adds only what is missing.
    """
    for source, rows in ledger_batches(tables).items():
        store.append(LEDGER, rows, SALES_LEDGER, batch=f"{load}-{source}")
    return store.read(LEDGER, SALES_LEDGER)


SALES_LEDGER_SQL = WAREHOUSE_TABLES_SQL + """
SELECT 'invoice' AS source, DocEntry, LineNum, ItemCode, Quantity, Price, LineTotal, WhsCode,
       CAST(NULL AS VARCHAR) AS feed_file, CAST(NULL AS INTEGER) AS period_pos, CAST(NULL AS INTEGER) AS sale_pos
FROM invoice_lines
UNION ALL SELECT 'credit_note', DocEntry, LineNum, ItemCode, Quantity, Price, LineTotal, WhsCode, NULL, NULL, NULL FROM credit_note_lines
UNION ALL SELECT 'monthly', NULL, NULL, item, qty, unit_price, NULL, NULL, feed_file, period_pos, sale_pos FROM feed_parsed
"""
