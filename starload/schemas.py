"""Declared schemas of the source tables and of the warehouse tables.

Nothing is inferred from data: every reader conforms its input to one of
these ``StructType`` values and fails when a declared column is missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(19, 6)
AMOUNT = T.DecimalType(28, 6)
CENTS = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SALE_ENTRY = T.StructType(
    [
        T.StructField("item", S, True),
        T.StructField("cantidad", S, True),
        T.StructField("precio", S, True),
    ]
)

# Source tables as they land from the operational database and the files.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "zones": _schema(("Code", S), ("Name", S)),
    "brands": _schema(("Code", S), ("Name", S)),
    "salespeople": _schema(("SlpCode", I), ("SlpName", S), ("Active", S), ("U_Gestor", S)),
    "rate_sheet": _schema(
        ("workbook", S), ("sheet", S), ("row_no", I), ("Fecha", S), ("TipoCambio_USD_CRC", S)
    ),
    "partners": _schema(
        ("CardCode", S), ("CardName", S), ("CardType", S), ("Country", S), ("U_Zona", S),
        ("UpdateTs", TS),
    ),
    "articles": _schema(
        ("ItemCode", S), ("ItemName", S), ("U_Marca", S), ("OnHand", MONEY), ("CardCode", S),
        ("validFor", S), ("UpdateTs", TS),
    ),
    "warehouse_stock": _schema(("ItemCode", S), ("WhsCode", S), ("AvgPrice", MONEY), ("OnHand", MONEY)),
    "invoices": _schema(
        ("DocEntry", L), ("DocNum", L), ("DocDate", D), ("DocDueDate", D), ("CardCode", S),
        ("SlpCode", I), ("DocTotal", MONEY), ("DocTotalFC", MONEY), ("CreateTs", TS),
    ),
    "invoice_lines": _schema(
        ("DocEntry", L), ("LineNum", I), ("ItemCode", S), ("Quantity", MONEY), ("Price", MONEY),
        ("LineTotal", MONEY), ("WhsCode", S),
    ),
    "monthly_feed": _schema(
        ("feed_file", S), ("period_pos", I), ("anio", S), ("mes", S),
        ("ventas", T.ArrayType(SALE_ENTRY, True)),
    ),
}
SOURCE_SCHEMAS["credit_notes"] = SOURCE_SCHEMAS["invoices"]
SOURCE_SCHEMAS["credit_note_lines"] = SOURCE_SCHEMAS["invoice_lines"]

# Read only by the jobs that look back: earlier versions of partners, and typed workbook cells.
HISTORY_SCHEMAS: dict[str, T.StructType] = {
    "partner_history": _schema(
        ("CardCode", S), ("LogNo", L), ("CardName", S), ("CardType", S), ("Country", S), ("U_Zona", S), ("UpdateTs", TS),
    ),
}

# The ten tables copied from the operational database (the other two are files).
DATABASE_TABLES = (
    "partners", "zones", "articles", "brands", "warehouse_stock", "salespeople",
    "invoices", "invoice_lines", "credit_notes", "credit_note_lines",
)

# Warehouse tables of the star schema.
DIM_TIME = _schema(
    ("idTime", L), ("date", D), ("day", I), ("month", S), ("year", I), ("tipoCambio", MONEY),
    ("numberMonth", I), ("quarter", I),
)
DIM_CUSTOMER = _schema(
    ("idCustomer", L), ("cardCode", S), ("cardName", S), ("cardType", S), ("country", S), ("zone", S)
)
DIM_PRODUCT = _schema(
    ("idProduct", L), ("itemCode", S), ("itemName", S), ("brand", S), ("onHand", I),
    ("avgPrice", CENTS), ("cardCode", S), ("whsCode", S), ("whsName", S),
)
DIM_SALESPERSON = _schema(
    ("idSalesPerson", L), ("slpCode", I), ("slpName", S), ("active", S), ("gestor", S)
)
FACT_SALES = _schema(
    ("idTime", L), ("idCustomer", L), ("idProduct", L), ("idSalesPerson", L), ("quantity", MONEY),
    ("price", MONEY), ("docTotal", AMOUNT), ("doctTotalFC", AMOUNT),
)
CUSTOMER_HISTORY = _schema(
    ("cardCode", S), ("cardName", S), ("country", S), ("zone", S), ("valid_from", TS), ("valid_to", TS)
)
SALES_LEDGER = _schema(
    ("source", S), ("DocEntry", L), ("LineNum", I), ("ItemCode", S), ("Quantity", MONEY), ("Price", MONEY),
    ("LineTotal", MONEY), ("WhsCode", S), ("feed_file", S), ("period_pos", I), ("sale_pos", I),
)
REJECTS = _schema(("feed", S), ("ref", S), ("reason", S))
# Kept of every run, when the next one replaces the warehouse.
RUN_REJECTS = _schema(("run_date", D), ("feed", S), ("ref", S), ("reason", S))
RUN_COUNTS = _schema(
    ("run_date", D), ("load", S), ("rows_read", L), ("rows_written", L), ("rows_rejected", L), ("rows_skipped", L)
)

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "DIM_Time": DIM_TIME,
    "DIM_Customer": DIM_CUSTOMER,
    "DIM_Product": DIM_PRODUCT,
    "DIM_SalesPerson": DIM_SALESPERSON,
    "FACT_Sales": FACT_SALES,
    "rejects": REJECTS,
}

FACT_COLUMNS = [f.name for f in FACT_SALES.fields]
