"""The warehouse run: calendar, dimensions, document facts, monthly facts.

:func:`build_warehouse` declares the whole run as DataFrames (nothing is
written); the reports read its facts and dimensions. :func:`load_warehouse`
in :mod:`starload.plans.runner` writes the same tables through the versioned
store, stage by stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.calendar import build_dim_time, parse_rate_rows, rate_rejects
from starload.plans.dimensions import build_dim_customer, build_dim_product, build_dim_salesperson
from starload.plans.facts import (
    KeyMaps,
    MonthlyLoad,
    document_fact_rows,
    keyed_document_lines,
    document_rejects,
    flatten_feed,
    monthly_facts,
)
from starload.operators.concurrency import run_concurrently
from starload.schemas import FACT_COLUMNS, FACT_SALES, WAREHOUSE_SCHEMAS
from starload.sinks.store import TableStore


@dataclass
class Warehouse:
    """Tables of one warehouse run, as DataFrames.

    ``facts`` carries the ``FACT_Sales`` columns plus where each fact came
    from (``feed``, ``doc_type``, ``DocEntry``, ``LineNum``, ``DocDate``,
    ``CreateTs`` for documents); :attr:`fact_sales` is the table itself.
    """

    time: DataFrame
    customer: DataFrame
    product: DataFrame
    salesperson: DataFrame
    source_customer: DataFrame
    source_product: DataFrame
    source_salesperson: DataFrame
    rate_rows: DataFrame
    lines: DataFrame
    document_facts: DataFrame
    monthly: MonthlyLoad
    extras: dict = field(default_factory=dict)

    @property
    def facts(self) -> DataFrame:
        doc = self.document_facts.select(*FACT_COLUMNS, "feed", "doc_type", "DocEntry", "DocDate", "CreateTs")
        mon = self.monthly.facts.select(
            *FACT_COLUMNS, "feed",
            F.lit(None).cast("string").alias("doc_type"), F.lit(None).cast("bigint").alias("DocEntry"),
            F.lit(None).cast("date").alias("DocDate"), F.lit(None).cast("timestamp_ntz").alias("CreateTs"),
        )
        return doc.unionByName(mon)

    @property
    def fact_sales(self) -> DataFrame:
        return self.facts.select(*FACT_COLUMNS)

    @property
    def rejects(self) -> DataFrame:
        return (
            rate_rejects(self.rate_rows)
            .unionByName(document_rejects(self.lines))
            .unionByName(self.monthly.rejects)
        )

    def dims(self) -> dict[str, DataFrame]:
        return {
            "DIM_Time": self.time,
            "DIM_Customer": self.customer,
            "DIM_Product": self.product,
            "DIM_SalesPerson": self.salesperson,
        }


FEEDS = ("documents", "monthly")


@dataclass
class StoredWarehouse:
    """The tables that a warehouse run wrote; reading them touches no source table.

    Reports that need no more than the columns of ``FACT_Sales`` and the feed
    take it in place of :class:`Warehouse`.
    """

    time: DataFrame
    customer: DataFrame
    product: DataFrame
    salesperson: DataFrame
    facts: DataFrame

    @classmethod
    def at(cls, store: TableStore, paths: dict[str, list[str]]) -> "StoredWarehouse":
        """The warehouse as it stood when ``stored_paths`` gave these folders."""
        dims = [store.read_paths(paths[name], WAREHOUSE_SCHEMAS[name]) for name in ("DIM_Time", "DIM_Customer", "DIM_Product", "DIM_SalesPerson")]
        feeds = [store.read_paths(paths[f"FACT_Sales/{feed}"], FACT_SALES).withColumn("feed", F.lit(feed)) for feed in FEEDS]
        return cls(*dims, feeds[0].unionByName(feeds[1]))

    @classmethod
    def latest(cls, store: TableStore) -> "StoredWarehouse":
        return cls.at(store, stored_paths(store))

    @property
    def fact_sales(self) -> DataFrame:
        return self.facts.select(*FACT_COLUMNS)

    @property
    def document_facts(self) -> DataFrame:
        return self.facts.where(F.col("feed") == "documents")


def stored_paths(store: TableStore) -> dict[str, list[str]]:
    """The folders that hold each warehouse table now. Later loads write new ones and leave these."""
    found = {name: store.current_paths(name) for name in ("DIM_Time", "DIM_Customer", "DIM_Product", "DIM_SalesPerson")}
    return found | {f"FACT_Sales/{feed}": store.current_paths("FACT_Sales", f"feed={feed}") for feed in FEEDS}


def build_dimensions(tables, existing: dict[str, DataFrame] | None = None):
    """The calendar and the three source dimensions (before monthly additions).

    The four are independent, so their key-numbering jobs are submitted
    concurrently and share the cluster instead of queueing one by one.
    """
    existing = existing or {}
    rate_rows = parse_rate_rows(tables["rate_sheet"])
    time, customer, product, salesperson = run_concurrently(
        lambda: build_dim_time(rate_rows, existing.get("DIM_Time")),
        lambda: build_dim_customer(tables["partners"], tables["zones"], existing.get("DIM_Customer")),
        lambda: build_dim_product(tables["articles"], tables["brands"], tables["warehouse_stock"], existing.get("DIM_Product")),
        lambda: build_dim_salesperson(tables["salespeople"], existing.get("DIM_SalesPerson")),
    )
    return rate_rows, time, customer, product, salesperson


def build_document_load(tables, time: DataFrame, customer: DataFrame, product: DataFrame, salesperson: DataFrame):
    """Looked-up document lines and their facts."""
    keys = KeyMaps.of(time, customer, product, salesperson)
    looked_up = keyed_document_lines(tables, keys)
    return looked_up, document_fact_rows(looked_up)


def build_warehouse(tables, existing: dict[str, DataFrame] | None = None) -> Warehouse:
    """Declare a full warehouse run over ``tables`` (a mapping of source frames)."""
    rate_rows, time, customer, product, salesperson = build_dimensions(tables, existing)
    looked_up, doc_facts = build_document_load(tables, time, customer, product, salesperson)
    monthly = monthly_facts(flatten_feed(tables["monthly_feed"]), time, customer, product, salesperson)
    return Warehouse(
        time=time,
        customer=monthly.customer,
        product=monthly.product,
        salesperson=monthly.salesperson,
        source_customer=customer,
        source_product=product,
        source_salesperson=salesperson,
        rate_rows=rate_rows,
        lines=looked_up,
        document_facts=doc_facts,
        monthly=monthly,
    )
