"""Sales documents to share outside the company, without telling who the partners are.

Each partner code is replaced by a keyed digest (HMAC-SHA-256): documents of
one partner stay linked, and nobody without the secret can test a guess.
Country and zone are given only where enough partners have the same pair.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.sinks.store import TableStore

DOCUMENTS, PARTNERS = "shared_documents", "shared_partners"
BLOCK_BYTES = 64  # of SHA-256


def pseudonym(code: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a code in lower-case hex; null stays null.

    The query plan holds the key, so keep event logs as private as the secret.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK_BYTES else key).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, code.cast("binary")), 256))), 256)


def shared_partners(partners: DataFrame, min_partners: int = 5) -> DataFrame:
    """``CardCode, country, zone``; both are null where fewer than ``min_partners`` partners have that pair."""
    common = (
        partners.groupBy(F.col("Country").alias("country"), F.col("U_Zona").alias("zone"))
        .agg(F.count("*").alias("n")).where(F.col("n") >= min_partners)
    )
    same = partners["Country"].eqNullSafe(common["country"]) & partners["U_Zona"].eqNullSafe(common["zone"])
    return partners.join(common, same, "left").select("CardCode", common["country"], common["zone"])


def share_sales_documents(tables, store: TableStore, secret: str, min_partners: int = 5) -> DataFrame:
    """Write the documents and the partner list under pseudonyms, and return the documents.

    ``store`` gets neither names, codes and document numbers nor the secret.
    """
    partners = shared_partners(tables["partners"], min_partners)
    documents = tables["invoices"].withColumn("doc_type", F.lit("invoice")).unionByName(
        tables["credit_notes"].withColumn("doc_type", F.lit("credit_note"))
    )
    partner = pseudonym(F.col("CardCode"), secret).alias("partner")
    # Written in order of the pseudonyms: the order of the codes would give hints.
    store.replace(PARTNERS, partners.select(partner, "country", "zone").sort("partner"))
    store.replace(DOCUMENTS, documents.join(partners, "CardCode", "left").select(
        "doc_type", "DocEntry", "DocDate", partner, "country", "zone", "DocTotalFC"
    ))
    return store.read(DOCUMENTS)
