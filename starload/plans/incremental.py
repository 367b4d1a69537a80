"""Incremental maintenance: partner snapshots and late-arriving documents.

* :func:`merge_customer_snapshot` upserts ``DIM_Customer`` from a newer
  partner snapshot, keeping the keys of surviving customers, and replaces the
  stored dimension atomically (a new committed version).
* Document facts can be kept per document: each fact remembers its document
  and the arrival time of its header. A batch of newly arrived headers adds
  the facts of exactly those documents, and a list of those among them that
  were stored before, whose older facts are left out from then on. So the
  table always equals a full reload, a repeated batch changes nothing, and
  what a merge writes follows the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.dimensions import build_dim_customer
from starload.plans.facts import DOCUMENT_TYPES, KeyMaps, document_fact_rows, keyed_document_lines
from starload.schemas import DIM_CUSTOMER, FACT_COLUMNS
from starload.sinks.store import TableStore

DOCUMENT_FACTS = "FACT_Sales_documents"
REPLACED_DOCUMENTS = "FACT_Sales_documents_replaced"
DOCUMENT = ["doc_type", "DocEntry"]
ORIGIN_COLUMNS = [*DOCUMENT, "LineNum", "CreateTs"]
MARK_WORDS = 1 << 20


def merge_customer_snapshot(partners: DataFrame, zones: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the stored customer dimension from a partner snapshot."""
    current = store.read("DIM_Customer", DIM_CUSTOMER)
    merged = build_dim_customer(partners, zones, current)
    store.replace("DIM_Customer", merged, schema=DIM_CUSTOMER)
    return store.read("DIM_Customer", DIM_CUSTOMER)


def batch_documents(tables) -> DataFrame:
    """Type and number of every document whose header is in ``tables``."""
    invoices, credit_notes = (tables[h].select(F.lit(t).alias("doc_type"), "DocEntry") for t, h, _, _ in DOCUMENT_TYPES)
    return invoices.unionByName(credit_notes).distinct()


def rows_near(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``documents``, and a few others, found without shuffling ``rows``.

    Each document sets one of 64 million bits, which every task gets as at
    most a million numbers. A row whose bit is not set belongs to none of the
    documents; one that passes by chance is for the join that follows.
    """
    place = F.pmod(F.xxhash64(*DOCUMENT), F.lit(64 * MARK_WORDS))
    word, bit = F.shiftright(place, 6).alias("_word"), F.pmod(place, F.lit(64)).cast("int").alias("_bit")
    marks = documents.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    found = rows.select("*", word, bit).join(F.broadcast(marks), "_word").where(F.getbit("_bits", F.col("_bit")) == 1)
    return found.select(*rows.columns)


def documents_with_origin(tables, keys: KeyMaps) -> DataFrame:
    """Facts of the given headers and lines, with document and arrival time."""
    return document_fact_rows(keyed_document_lines(tables, keys)).select(*FACT_COLUMNS, *ORIGIN_COLUMNS)


def merge_document_batch(tables, keys: KeyMaps, store: TableStore) -> int:
    """Replace the facts of the documents whose headers are in ``tables``.

    ``tables`` holds the batch: the newly arrived headers and their lines
    (lines of other documents are left out). Returns the number of the batch.
    The list of replaced documents is written first and counts only once the
    facts are committed, so a stopped merge changes nothing and can run again.
    """
    batch = max(_stored_batches(store), default=0) + 1
    stored = read_stored_documents(store)
    if stored is not None:
        documents = batch_documents(tables)
        # Not a semi join: the optimizer would move that before the marks and shuffle every stored row.
        replaced = rows_near(documents, stored.select(*DOCUMENT, "batch")).join(documents, DOCUMENT).distinct()
        store.replace(REPLACED_DOCUMENTS, replaced, f"batch={batch}")
        near = {ln: rows_near(documents, tables[ln].withColumn("doc_type", F.lit(t))) for t, _, ln, _ in DOCUMENT_TYPES}
        tables = {**{h: tables[h] for _, h, _, _ in DOCUMENT_TYPES}, **near}
    facts = documents_with_origin(tables, keys).withColumn("batch", F.lit(batch))
    store.replace(DOCUMENT_FACTS, facts, f"batch={batch}")
    return batch


def write_document_state(tables, keys: KeyMaps, store: TableStore) -> None:
    """Load the given documents from scratch into the fact store."""
    merge_document_batch(tables, keys, store)


def _stored_batches(store: TableStore) -> list[int]:
    partitions = [p for p in store.partitions(DOCUMENT_FACTS) if store.current_paths(DOCUMENT_FACTS, p)]
    return sorted(int(p.split("=")[1]) for p in partitions)


def _read_batches(store: TableStore, name: str, batches: list[int]) -> DataFrame | None:
    paths = [path for b in batches for path in store.current_paths(name, f"batch={b}")]
    # The folders are read as plain paths: the batch is a column of the files.
    return store.spark.read.parquet(*paths) if paths else None


def read_stored_documents(store: TableStore) -> DataFrame | None:
    """The facts that hold now, with their document, its arrival time and the batch that brought them."""
    batches = _stored_batches(store)
    replaced = _read_batches(store, REPLACED_DOCUMENTS, batches)
    if replaced is None:
        return _read_batches(store, DOCUMENT_FACTS, batches)
    # Batches that nothing was replaced in, most of a table as a rule, need no join.
    changed = [r["batch"] for r in replaced.select("batch").distinct().collect()]
    whole = _read_batches(store, DOCUMENT_FACTS, [b for b in batches if b not in changed])
    if not changed:
        return whole
    left = _read_batches(store, DOCUMENT_FACTS, changed).join(replaced, [*DOCUMENT, "batch"], "left_anti")
    return left if whole is None else whole.unionByName(left)


def read_document_facts(store: TableStore) -> DataFrame | None:
    df = read_stored_documents(store)
    return None if df is None else df.select(*FACT_COLUMNS)
