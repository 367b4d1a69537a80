"""A monthly sales summary kept beside the stored warehouse.

Reports on months, brands, zones and countries read a few thousand rows
instead of all facts. After a load, ``refresh_sales_summary`` finds the months
that changed and recomputes only those. It reads stored tables alone.

The summary remembers which folders of the warehouse it was made from. Loads
write new folders and leave the old ones, so both states can be compared: a
month changed if its facts did, or if a fact's customer or product has other
attributes now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.concurrency import broadcast_if_small
from starload.plans.reports import SUM, WAREHOUSE_TABLES_SQL
from starload.plans.warehouse import StoredWarehouse, stored_paths
from starload.schemas import FACT_COLUMNS
from starload.sinks.store import TableStore

SUMMARY, BASIS = "sales_summary", "sales_summary_basis"
GROUPS = ("year", "numberMonth", "brand", "zone", "country")


def _by_month(wh: StoredWarehouse) -> DataFrame:
    """Facts with ``month``, such as ``2024-03``."""
    months = wh.time.select("idTime", "year", "numberMonth", F.date_format("date", "yyyy-MM").alias("month"))
    return wh.facts.join(broadcast_if_small(months), "idTime")


def _month_prints(wh: StoredWarehouse) -> DataFrame:
    """``month, rows, print``: equal when a month holds the same facts, in whatever order."""
    row = F.xxhash64(*FACT_COLUMNS, *[F.col(c).isNull() for c in FACT_COLUMNS])
    return _by_month(wh).groupBy("month").agg(F.count("*").alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("print"))


def _changed_members(before: DataFrame, after: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Keys of members that are new or have other attributes than before."""
    return after.select(key, *attributes).exceptAll(before.select(key, *attributes)).select(key).distinct()


def changed_months(before: StoredWarehouse, after: StoredWarehouse) -> list[str]:
    """Months in which the summary of the two warehouses can differ."""
    old, new = _month_prints(before), _month_prints(after)
    months = {r["month"] for r in old.exceptAll(new).unionByName(new.exceptAll(old)).select("month").distinct().collect()}
    for key, members in (
        ("idCustomer", _changed_members(before.customer, after.customer, "idCustomer", "zone", "country")),
        ("idProduct", _changed_members(before.product, after.product, "idProduct", "brand")),
    ):
        if not members.isEmpty():
            months |= {r["month"] for r in _by_month(after).join(members, key, "left_semi").select("month").distinct().collect()}
    return sorted(months)


def summarise(wh: StoredWarehouse, months: list[str] | None = None) -> DataFrame:
    """Sales per month, brand, zone and country, of all months or the given ones."""
    facts = _by_month(wh)
    if months is not None:
        facts = facts.where(F.col("month").isin(months))
    # Facts meet the dimensions as one row per month, customer and product.
    sums = {"quantity": "quantity", "usd": "doctTotalFC", "crc": "docTotal"}
    pairs = facts.groupBy("month", "year", "numberMonth", "idCustomer", "idProduct").agg(
        F.count("*").alias("facts"), *[F.sum(c).cast(SUM).alias(name) for name, c in sums.items()])
    return (
        pairs.join(wh.customer.select("idCustomer", "zone", "country"), "idCustomer").join(wh.product.select("idProduct", "brand"), "idProduct")
        .groupBy("month", *GROUPS).agg(F.sum("facts").alias("facts"), *[F.coalesce(F.sum(name), F.lit(0)).cast(SUM).alias(name) for name in sums])
    )


def refresh_sales_summary(store: TableStore) -> list[str]:
    """Bring the summary up to the stored warehouse; returns the months that were written.

    Other months keep their files. A stopped refresh can simply run again.
    """
    paths = stored_paths(store)
    basis = store.read(BASIS)
    after = StoredWarehouse.at(store, paths)
    if basis is None:
        months = None
        written = sorted(r["month"] for r in _by_month(after).select("month").distinct().collect())
    else:
        before = {r["table"]: list(r["paths"]) for r in basis.collect()}
        months = written = [] if before == paths else changed_months(StoredWarehouse.at(store, before), after)
    if written:
        store.replace_partitions(SUMMARY, summarise(after, months), "month", [f"month={m}" for m in written])
    if basis is None or before != paths:
        store.replace(BASIS, store.spark.createDataFrame(list(paths.items()), "table string, paths array<string>"))
    return written


def read_sales_summary(store: TableStore) -> DataFrame | None:
    summary = store.read_partitions(SUMMARY)
    return None if summary is None else summary.drop("month")


SALES_SUMMARY_SQL = WAREHOUSE_TABLES_SQL + """
SELECT t.year, t.numberMonth, p.brand, c.zone, c.country, count(*) AS facts,
       CAST(coalesce(sum(f.quantity), 0) AS DECIMAL(38,6)) AS quantity, CAST(coalesce(sum(f.doctTotalFC), 0) AS DECIMAL(38,6)) AS usd,
       CAST(coalesce(sum(f.docTotal), 0) AS DECIMAL(38,6)) AS crc
FROM facts f JOIN dim_time t ON f.idTime = t.idTime JOIN dim_product p ON f.idProduct = p.idProduct
JOIN dim_customer c ON f.idCustomer = c.idCustomer
GROUP BY t.year, t.numberMonth, p.brand, c.zone, c.country
"""
