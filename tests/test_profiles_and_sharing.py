"""Table profiles and shared documents, against plain Python."""

import datetime as dt
import hashlib
import hmac
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload.plans import profiles, sharing
from starload.sinks.store import TableStore
from starload.sources.tables import SourceTables

SCHEMA = "code string, n int, amount decimal(19,6), day date, at timestamp_ntz, flag boolean, tags array<struct<k:string,v:string>>"


def test_profile_of_every_type(spark):
    rows = [
        ("b", 10, Decimal("0"), dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 120000), True, [("a", None)]),
        ("B ", 9, Decimal("-1.5"), None, dt.datetime(2024, 1, 2, 3, 4, 5), False, [(None, "a")]),
        (" \t", None, None, None, None, None, [("a", None)]),
        ("", 9, None, None, None, None, []), (None, 10, None, None, None, None, None), (None, 10, None, None, None, None, None),
        ("é", 10, None, None, None, None, [None]),
    ]
    found = {r.column: tuple(r)[1:] for r in profiles.profile_table(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        "code": (7, 2, 2, 5, "", "é"), "n": (7, 1, 0, 2, "9", "10"), "amount": (7, 5, 0, 2, "-1.500000", "0.000000"),
        "day": (7, 6, 0, 1, "2024-01-02", "2024-01-02"), "at": (7, 5, 0, 2, "2024-01-02 03:04:05", "2024-01-02 03:04:05.12"),
        "flag": (7, 5, 0, 2, "false", "true"), "tags": (7, 2, 0, 4, None, None),
    }


def test_profile_of_a_table_without_rows(spark):
    found = profiles.profile_tables({"a": spark.createDataFrame([], SCHEMA), "b": spark.range(3)}).collect()
    assert len(found) == 8 and {tuple(r)[2:] for r in found if r.table == "a"} == {(0, 0, 0, 0, None, None)}
    assert [tuple(r) for r in found if r.table == "b"] == [("b", "id", 3, 0, 0, 3, "0", "2")]


@pytest.mark.parametrize("secret", ["made-up secret", "ñ" * 50])
def test_pseudonyms_are_keyed_digests(spark, secret):
    codes = ["CL1", "cl1", "CL1 ", "", "Ñandú"]
    found = spark.createDataFrame([(c,) for c in codes], "code string").select(sharing.pseudonym(F.col("code"), secret)).collect()
    assert [r[0] for r in found] == [hmac.new(secret.encode(), c.encode(), hashlib.sha256).hexdigest() for c in codes]
    with pytest.raises(ValueError):
        sharing.pseudonym(F.col("code"), "")


def test_shared_documents_hide_partners_and_rare_places(spark, data_dir):
    t = SourceTables(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, tempfile.mkdtemp())
    found = sharing.share_sales_documents(t, store, "made-up secret").collect()
    partners = {p.CardCode: (p.Country, p.U_Zona) for p in t["partners"].collect()}
    sizes = Counter(partners.values())
    assert min(sizes.values()) < 5 <= max(sizes.values())
    place = {c: pair if sizes[pair] >= 5 else (None, None) for c, pair in partners.items()}
    hidden = lambda code: hmac.new(b"made-up secret", code.encode(), hashlib.sha256).hexdigest()
    expected = [
        (kind, d.DocEntry, d.DocDate, hidden(d.CardCode), *place.get(d.CardCode, (None, None)), d.DocTotalFC)
        for kind, name in (("invoice", "invoices"), ("credit_note", "credit_notes")) for d in t[name].collect()
    ]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    listed = store.read(sharing.PARTNERS)
    assert listed.columns == ["partner", "country", "zone"]
    assert Counter(map(tuple, listed.collect())) == Counter((hidden(c), *place[c]) for c in partners)
