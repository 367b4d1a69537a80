"""A small hand-made sales extract whose warehouse is worked out by hand.

All names, codes and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as Dec

from starload.schemas import SOURCE_SCHEMAS
from starload.sources.tables import SourceTables

TS = dt.datetime(2024, 6, 1, 12, 0)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def _dec(v):
    return None if v is None else Dec(str(v))


def tables(spark, **overrides) -> SourceTables:
    rows = {
        "zones": [("Z1", "Central"), ("Z2", None)],
        "partners": [
            ("C1", "Alfa", "C", "CR", "Z1", TS), ("C2", "Beta", "C", None, "Z9", TS),
            ("C3", "Gamma", "C", "PA", "Z2", TS), ("C4", "Eco", None, "CR", "Z1", TS),
            ("S1", "Delta", "S", "CR", "Z1", TS),
        ],
        "brands": [("M1", "Acme")],
        "articles": [
            ("P1", "Bolt", "M1", _dec(7.9), "S1", "Y", TS), ("P2", "Nut", "M9", _dec(-2.9), None, "N", TS),
            ("P3", "Gear", None, None, "S1", "Y", TS),
        ],
        "warehouse_stock": [
            ("P1", "01", _dec("10.00"), _dec(1)), ("P1", "02", _dec("10.01"), _dec(1)), ("P1", "03", None, _dec(1)),
            ("P3", "01", _dec("0.00"), _dec(1)), ("P3", "02", _dec("5.00"), _dec(1)),
        ],
        "salespeople": [(10, "Rep A", "Y", "G1"), (20, "Rep B", "N", "G1"), (30, "Rep C", "Y", None)],
        "invoices": [
            (e, 100 + e, d(day), d(day) + dt.timedelta(days=30), card, slp, _dec(999), _dec(999), TS)
            for e, day, card, slp in [
                (1, "2024-01-02", "C1", 10), (2, "2024-01-03", "C2", 30), (3, "2024-01-03", "S1", 10),
                (4, "2024-01-03", "C1", 20), (5, "2024-04-01", "C1", 10), (6, "2024-01-02", "C1", 10),
            ]
        ],
        "invoice_lines": [
            (e, n, item, _dec(q), _dec(p), _dec(999), "01")
            for n, (e, item, q, p) in enumerate([
                (1, "P1", 2, 10), (1, "P2", 1.5, 4), (1, "P9", 1, 1), (2, "P1", 1, 10), (2, "P1", 1, 10),
                (3, "P1", 1, 10), (4, "P1", 1, 10), (5, "P1", 1, 10), (99, "P1", 1, 10),
            ])
        ],
        "credit_notes": [(1, 500, d("2024-02-29"), d("2024-03-30"), "C1", 10, _dec(999), _dec(999), TS)],
        "credit_note_lines": [(1, 0, "P1", _dec(1), _dec(10), _dec(999), "01")],
        "rate_sheet": [
            ("rates.xlsx", "Sheet1", i + 2, f, r)
            for i, (f, r) in enumerate([
                ("2024-01-02", "520,50"), ("2024-01-03", "521.25"), ("2024-02-29", "515"), ("2024-10-01", "510,1"),
                ("n/a", "500"), ("2024-04-01", None),
            ])
        ] + [("rates.xlsx", "Notas", 2, "2024-05-05", "999")],
        "monthly_feed": [
            ("feed_2024.json", 0, "2024", "1", [("P1", "3", "10"), ("N1", "2.5", "4"), ("N1", "1", "6"), ("P2", None, "4")]),
            ("feed_2024.json", 1, "2024", "3", [("N2", "1", "7")]),
            ("feed_2024.json", 2, "2024", "10", []),
            ("feed_2024.json", 3, "2024", "2", None),
        ],
    }
    rows.update(overrides)
    frames = {name: spark.createDataFrame(r, SOURCE_SCHEMAS[name]) for name, r in rows.items()}
    return SourceTables(spark, None, frames)
