"""Which products to keep, and which customers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.keys import number_rows
from starload.plans.reports import SUM, WAREHOUSE_TABLES_SQL, dated_facts
from starload.plans.warehouse import StoredWarehouse, Warehouse

RANKS_PER_BLOCK = 100_000


def product_abc_classes(wh: Warehouse | StoredWarehouse, a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Products by net dollar sales: A until the higher-ranked ones hold ``a_share`` of all sales, B until ``b_share``, else C.

    The running total adds up blocks of ranks first, so no task sorts every product.
    """
    sales = wh.facts.groupBy("idProduct").agg(F.sum("doctTotalFC").cast(SUM).alias("net_usd")).where("net_usd > 0")
    ranked = number_rows(sales, [F.desc("net_usd"), F.asc("idProduct")], "rank").withColumn("block", F.floor((F.col("rank") - 1) / RANKS_PER_BLOCK))
    blocks = ranked.groupBy("block").agg(F.sum("net_usd").cast(SUM).alias("held"))
    total = F.sum("held").over(Window.partitionBy(F.lit(0)))
    before = F.coalesce(F.sum("held").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.select("block", before.cast(SUM).alias("before"), total.cast(SUM).alias("total"))
    within = F.sum("net_usd").over(Window.partitionBy("block").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranked.withColumn("within", within.cast(SUM)).join(F.broadcast(blocks), "block").withColumn("held", (F.col("before") + F.col("within")).cast(SUM))
    higher = (F.col("held") - F.col("net_usd")).cast(SUM)

    def below(share: str):
        return higher < F.col("total") * F.lit(share).cast("decimal(4,3)")

    return placed.join(wh.product.select("idProduct", "itemCode"), "idProduct").select(
        "idProduct", "itemCode", "net_usd", "rank", (F.col("held").cast("double") / F.col("total").cast("double")).alias("cum_share"),
        F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("class"),
    )


PRODUCT_ABC_CLASSES_SQL = WAREHOUSE_TABLES_SQL + """
, sales AS (SELECT idProduct, CAST(sum(doctTotalFC) AS DECIMAL(38,6)) AS net_usd FROM facts GROUP BY idProduct HAVING sum(doctTotalFC) > 0),
ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(net_usd) OVER w AS held, sum(net_usd) OVER () AS total
  FROM sales WINDOW w AS (ORDER BY net_usd DESC, idProduct ROWS UNBOUNDED PRECEDING)
)
SELECT r.idProduct, p.itemCode, r.net_usd, r.rank, CAST(held AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN (held - net_usd) * 100 < total * 80 THEN 'A' WHEN (held - net_usd) * 100 < total * 95 THEN 'B' ELSE 'C' END AS "class"
FROM ranked r JOIN dim_product p ON r.idProduct = p.idProduct
"""


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """How many customers of each first-purchase month buy again in the months after.

    Purchases are document facts with a positive quantity; months without any have no row.
    """
    bought = dated_facts(wh, wh.document_facts.where("quantity > 0"))
    months = bought.select("idCustomer", F.trunc("fact_date", "month").alias("month")).distinct()
    # One row per customer and month is left, so a hot customer weighs no more than its months.
    first = months.groupBy("idCustomer").agg(F.min("month").alias("cohort"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = months.join(first, "idCustomer").groupBy("cohort", since.cast("int").alias("months_since")).agg(F.count("*").alias("customers"))
    # Everybody bought in the first month of their cohort.
    size = active.where("months_since = 0").select("cohort", F.col("customers").alias("cohort_size"))
    return active.join(size, "cohort").withColumn("retention", F.col("customers") / F.col("cohort_size")).select(
        "cohort", "months_since", "customers", "cohort_size", "retention")


CUSTOMER_COHORT_RETENTION_SQL = WAREHOUSE_TABLES_SQL + """
, bought AS (SELECT f.idCustomer, t.date FROM doc_facts f JOIN dim_time t ON f.idTime = t.idTime WHERE f.quantity > 0),
firsts AS (SELECT idCustomer, min(date) AS first_date FROM bought GROUP BY idCustomer),
sizes AS (SELECT date_trunc('month', first_date) AS cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT CAST(s.cohort AS DATE) AS cohort, CAST(date_diff('month', s.cohort, date_trunc('month', b.date)) AS INTEGER) AS months_since,
       count(DISTINCT b.idCustomer) AS customers, s.cohort_size, count(DISTINCT b.idCustomer) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM bought b JOIN firsts f ON b.idCustomer = f.idCustomer JOIN sizes s ON date_trunc('month', f.first_date) = s.cohort
GROUP BY s.cohort, s.cohort_size, 2
"""
