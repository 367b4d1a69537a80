"""Sales reports over the warehouse facts and dimensions.

Every report takes the tables of one warehouse run (:class:`Warehouse`) and
returns a DataFrame. Facts are dated by joining ``DIM_Time`` on ``idTime``;
the calendar is bounded by the days of the rate sheets, so it is broadcast.
Dimensions that grow with the business are joined without hints and left to
adaptive execution. Aggregations are partial-then-final, so a hot customer
or product adds no more than one row per task to the shuffle.

Each report has a ``*_SQL`` constant: the same result stated in plain SQL
over the source tables (after :data:`WAREHOUSE_TABLES_SQL`), used by the
tests as an independent oracle.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.concurrency import broadcast_if_small, run_concurrently
from starload.operators.keys import quantile_groups, top_k_per_group
from starload.plans.calendar import daily_rates
from starload.plans.warehouse import Warehouse

WAREHOUSE_TABLES_SQL = (Path(__file__).with_name("warehouse_tables.sql")).read_text()

SUM = "decimal(38,6)"


def _sum(col: str, alias: str, zero: bool = False):
    s = F.sum(col).cast(SUM)
    return (F.coalesce(s, F.lit(0).cast(SUM)) if zero else s).alias(alias)


def dated_facts(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Facts with their calendar date, year, month number and quarter."""
    facts = wh.facts if facts is None else facts
    cal = wh.time.select(
        "idTime", F.col("date").alias("fact_date"), F.col("year").alias("fact_year"),
        F.col("numberMonth").alias("fact_month"), F.col("quarter").alias("fact_quarter"),
    )
    return facts.join(broadcast_if_small(cal), "idTime", "left")


# ---------------------------------------------------------------------------

def net_sales_by_month(wh: Warehouse) -> DataFrame:
    """Net sales per calendar month in dollars and colones, quantity and fact count."""
    return (
        dated_facts(wh)
        .groupBy(F.col("fact_year").alias("year"), F.col("fact_month").alias("numberMonth"))
        .agg(_sum("doctTotalFC", "net_usd"), _sum("docTotal", "net_crc"), _sum("quantity", "quantity"),
             F.count(F.lit(1)).alias("facts"))
    )


NET_SALES_BY_MONTH_SQL = WAREHOUSE_TABLES_SQL + """
SELECT t.year, t.numberMonth, CAST(sum(f.doctTotalFC) AS DECIMAL(38,6)) AS net_usd,
       CAST(sum(f.docTotal) AS DECIMAL(38,6)) AS net_crc, CAST(sum(f.quantity) AS DECIMAL(38,6)) AS quantity,
       count(*) AS facts
FROM facts f JOIN dim_time t ON f.idTime = t.idTime
GROUP BY t.year, t.numberMonth
"""


def net_sales_by_zone_country(wh: Warehouse) -> DataFrame:
    """Net dollar and colon sales per customer zone and country."""
    cust = wh.customer.select("idCustomer", "zone", "country")
    return (
        wh.facts.join(cust, "idCustomer")
        .groupBy("zone", "country")
        .agg(_sum("doctTotalFC", "net_usd"), _sum("docTotal", "net_crc"),
             F.countDistinct("idCustomer").alias("customers"), F.count(F.lit(1)).alias("facts"))
    )


NET_SALES_BY_ZONE_COUNTRY_SQL = WAREHOUSE_TABLES_SQL + """
SELECT c.zone, c.country, CAST(sum(f.doctTotalFC) AS DECIMAL(38,6)) AS net_usd,
       CAST(sum(f.docTotal) AS DECIMAL(38,6)) AS net_crc, count(DISTINCT f.idCustomer) AS customers, count(*) AS facts
FROM facts f JOIN dim_customer c ON f.idCustomer = c.idCustomer
GROUP BY c.zone, c.country
"""


def net_sales_by_brand_quarter(wh: Warehouse) -> DataFrame:
    """Net sales and units per product brand and calendar quarter."""
    prod = wh.product.select("idProduct", "brand")
    return (
        dated_facts(wh).join(prod, "idProduct")
        .groupBy("brand", F.col("fact_year").alias("year"), F.col("fact_quarter").alias("quarter"))
        .agg(_sum("doctTotalFC", "net_usd"), _sum("docTotal", "net_crc"), _sum("quantity", "units"),
             F.countDistinct("idProduct").alias("products"))
    )


NET_SALES_BY_BRAND_QUARTER_SQL = WAREHOUSE_TABLES_SQL + """
SELECT p.brand, t.year, t.quarter, CAST(sum(f.doctTotalFC) AS DECIMAL(38,6)) AS net_usd,
       CAST(sum(f.docTotal) AS DECIMAL(38,6)) AS net_crc, CAST(sum(f.quantity) AS DECIMAL(38,6)) AS units,
       count(DISTINCT f.idProduct) AS products
FROM facts f JOIN dim_time t ON f.idTime = t.idTime JOIN dim_product p ON f.idProduct = p.idProduct
GROUP BY p.brand, t.year, t.quarter
"""


def salesperson_performance(wh: Warehouse) -> DataFrame:
    """Gross sales, returns and net sales per salesperson, with customers served."""
    sp = wh.salesperson.select("idSalesPerson", "slpCode", "slpName")
    usd = F.col("doctTotalFC")
    per = wh.facts.groupBy("idSalesPerson").agg(
        F.coalesce(F.sum(F.when(usd > 0, usd)), F.lit(0)).cast(SUM).alias("gross_usd"),
        F.coalesce(F.sum(F.when(usd < 0, usd)), F.lit(0)).cast(SUM).alias("returns_usd"),
        _sum("doctTotalFC", "net_usd", zero=True),
        F.countDistinct("idCustomer").alias("customers"),
        F.count(F.lit(1)).alias("facts"),
    )
    return per.join(sp, "idSalesPerson").select(
        "idSalesPerson", "slpCode", "slpName", "gross_usd", "returns_usd", "net_usd", "customers", "facts"
    )


SALESPERSON_PERFORMANCE_SQL = WAREHOUSE_TABLES_SQL + """
SELECT s.idSalesPerson, s.slpCode, s.slpName,
       CAST(coalesce(sum(CASE WHEN f.doctTotalFC > 0 THEN f.doctTotalFC END), 0) AS DECIMAL(38,6)) AS gross_usd,
       CAST(coalesce(sum(CASE WHEN f.doctTotalFC < 0 THEN f.doctTotalFC END), 0) AS DECIMAL(38,6)) AS returns_usd,
       CAST(coalesce(sum(f.doctTotalFC), 0) AS DECIMAL(38,6)) AS net_usd,
       count(DISTINCT f.idCustomer) AS customers, count(*) AS facts
FROM facts f JOIN dim_salesperson s ON f.idSalesPerson = s.idSalesPerson
GROUP BY s.idSalesPerson, s.slpCode, s.slpName
"""


def gestor_team_rollup(wh: Warehouse) -> DataFrame:
    """Net dollar sales rolled up from salesperson to manager to the company.

    ``rollup`` computes the three levels in one aggregation; ``grouping_id``
    tells a NULL manager apart from a subtotal.
    """
    sp = wh.salesperson.select("idSalesPerson", "gestor", "slpCode")
    agg = (
        wh.facts.join(sp, "idSalesPerson")
        .rollup("gestor", "slpCode")
        .agg(_sum("doctTotalFC", "net_usd", zero=True), F.count(F.lit(1)).alias("facts"),
             F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "salesperson").when(F.col("_g") == 1, "gestor").otherwise("all")
    return agg.select(level.alias("level"), "gestor", "slpCode", "net_usd", "facts")


GESTOR_TEAM_ROLLUP_SQL = WAREHOUSE_TABLES_SQL + """
, j AS (SELECT s.gestor, s.slpCode, f.doctTotalFC FROM facts f JOIN dim_salesperson s ON f.idSalesPerson = s.idSalesPerson)
SELECT 'salesperson' AS level, gestor, slpCode, CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)) AS net_usd, count(*) AS facts
FROM j GROUP BY gestor, slpCode
UNION ALL
SELECT 'gestor', gestor, CAST(NULL AS INTEGER), CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)), count(*) FROM j GROUP BY gestor
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)), count(*) FROM j
"""


def top_products_per_month(wh: Warehouse, top: int = 10) -> DataFrame:
    """The ``top`` products by net dollar sales in each month.

    Sales are aggregated per (month, product) first; the ranking window then
    sees one row per product and month, partitioned by month.
    """
    per = (
        dated_facts(wh)
        .groupBy(F.col("fact_year").alias("year"), F.col("fact_month").alias("numberMonth"), "idProduct")
        .agg(F.sum("doctTotalFC").cast(SUM).alias("net_usd"))
        .where(F.col("net_usd").isNotNull())
    )
    order = [F.col("net_usd").desc(), F.col("idProduct").asc()]
    ranked = top_k_per_group(per, ["year", "numberMonth"], order, top, bucket_key=["idProduct"])
    prod = wh.product.select("idProduct", "itemCode")
    return ranked.join(prod, "idProduct", "left").select(
        "year", "numberMonth", F.col("rank").cast("int").alias("rank"), "idProduct", "itemCode", "net_usd"
    )


TOP_PRODUCTS_PER_MONTH_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (
  SELECT t.year, t.numberMonth, f.idProduct, CAST(sum(f.doctTotalFC) AS DECIMAL(38,6)) AS net_usd
  FROM facts f JOIN dim_time t ON f.idTime = t.idTime GROUP BY 1, 2, 3 HAVING sum(f.doctTotalFC) IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, numberMonth ORDER BY net_usd DESC, idProduct) AS INTEGER) AS rank FROM per
)
SELECT r.year, r.numberMonth, r.rank, r.idProduct, p.itemCode, r.net_usd
FROM ranked r LEFT JOIN dim_product p ON r.idProduct = p.idProduct WHERE r.rank <= 10
"""


def top_customers_per_year(wh: Warehouse, top: int = 5) -> DataFrame:
    """The ``top`` customers by net colon sales in each year, with their share."""
    per = (
        dated_facts(wh)
        .groupBy(F.col("fact_year").alias("year"), "idCustomer")
        .agg(F.sum("docTotal").cast(SUM).alias("net_crc"))
        .where(F.col("net_crc").isNotNull())
    )
    cust = wh.customer.select("idCustomer", "cardCode")
    per = per.join(cust, "idCustomer", "left")
    # The year total is an aggregation joined back, not a window over every
    # customer of the year; the ranking is a two-level top-k.
    totals = per.groupBy("year").agg(F.sum("net_crc").alias("_total"))
    order = [F.col("net_crc").desc(), F.col("cardCode").asc()]
    ranked = top_k_per_group(per, ["year"], order, top, bucket_key=["idCustomer"]).join(broadcast_if_small(totals), "year")
    return ranked.select(
        "year", F.col("rank").cast("int").alias("rank"), "idCustomer", "cardCode", "net_crc",
        (F.col("net_crc").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


TOP_CUSTOMERS_PER_YEAR_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (
  SELECT t.year, f.idCustomer, CAST(sum(f.docTotal) AS DECIMAL(38,6)) AS net_crc
  FROM facts f JOIN dim_time t ON f.idTime = t.idTime GROUP BY 1, 2 HAVING sum(f.docTotal) IS NOT NULL
), ranked AS (
  SELECT p.*, c.cardCode, sum(p.net_crc) OVER (PARTITION BY p.year) AS total,
         CAST(row_number() OVER (PARTITION BY p.year ORDER BY p.net_crc DESC, c.cardCode) AS INTEGER) AS rank
  FROM per p LEFT JOIN dim_customer c ON p.idCustomer = c.idCustomer
)
SELECT year, rank, idCustomer, cardCode, net_crc, CAST(net_crc AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM ranked WHERE rank <= 5
"""


def credit_note_ratio_by_customer(wh: Warehouse) -> DataFrame:
    """Share of each customer's invoiced dollars that credit notes gave back."""
    f = wh.document_facts
    usd = F.col("doctTotalFC")
    per = f.groupBy("idCustomer").agg(
        F.coalesce(F.sum(F.when(F.col("doc_type") == "invoice", usd)), F.lit(0)).cast(SUM).alias("invoiced_usd"),
        F.coalesce(-F.sum(F.when(F.col("doc_type") == "credit_note", usd)), F.lit(0)).cast(SUM).alias("credited_usd"),
    )
    cust = wh.customer.select("idCustomer", "cardCode")
    ratio = F.when(F.col("invoiced_usd") > 0, F.col("credited_usd").cast("double") / F.col("invoiced_usd").cast("double"))
    return per.join(cust, "idCustomer", "left").select(
        "idCustomer", "cardCode", "invoiced_usd", "credited_usd", ratio.alias("ratio")
    )


CREDIT_NOTE_RATIO_BY_CUSTOMER_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (
  SELECT idCustomer,
    CAST(coalesce(sum(CASE WHEN doc_type = 'invoice' THEN doctTotalFC END), 0) AS DECIMAL(38,6)) AS invoiced_usd,
    CAST(coalesce(-sum(CASE WHEN doc_type = 'credit_note' THEN doctTotalFC END), 0) AS DECIMAL(38,6)) AS credited_usd
  FROM doc_facts GROUP BY idCustomer
)
SELECT p.idCustomer, c.cardCode, p.invoiced_usd, p.credited_usd,
       CASE WHEN p.invoiced_usd > 0 THEN CAST(p.credited_usd AS DOUBLE) / CAST(p.invoiced_usd AS DOUBLE) END AS ratio
FROM per p LEFT JOIN dim_customer c ON p.idCustomer = c.idCustomer
"""


def price_vs_average_price(wh: Warehouse) -> DataFrame:
    """Average selling price on invoices against average warehouse cost."""
    f = wh.document_facts.where(
        (F.col("doc_type") == "invoice") & F.col("quantity").isNotNull() & F.col("price").isNotNull()
    )
    per = f.groupBy("idProduct").agg(
        F.sum("quantity").cast(SUM).alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("_value"),
    ).where(F.col("units") > 0)
    prod = wh.source_product.select("idProduct", "itemCode", "avgPrice")
    sold = (F.col("_value").cast("double") / F.col("units").cast("double"))
    markup = F.when(F.col("avgPrice") != 0, F.col("sold_price") / F.col("avgPrice").cast("double") - 1)
    return (
        per.join(prod, "idProduct")
        .withColumn("sold_price", sold)
        .select("idProduct", "itemCode", "units", "sold_price", "avgPrice", markup.alias("markup"))
    )


PRICE_VS_AVERAGE_PRICE_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (
  SELECT idProduct, CAST(sum(quantity) AS DECIMAL(38,6)) AS units, sum(quantity * price) AS value
  FROM doc_facts WHERE doc_type = 'invoice' AND quantity IS NOT NULL AND price IS NOT NULL
  GROUP BY idProduct HAVING sum(quantity) > 0
)
SELECT p.idProduct, d.itemCode, p.units, CAST(p.value AS DOUBLE) / CAST(p.units AS DOUBLE) AS sold_price, d.avgPrice,
       CASE WHEN d.avgPrice <> 0 THEN (CAST(p.value AS DOUBLE) / CAST(p.units AS DOUBLE)) / CAST(d.avgPrice AS DOUBLE) - 1 END AS markup
FROM per p JOIN dim_product_src d ON p.idProduct = d.idProduct
"""


def fx_monthly_rate_stats(time_dim: DataFrame) -> DataFrame:
    """Minimum, maximum, mean, first, last and change of the daily rate per month."""
    daily = daily_rates(time_dim)
    return (
        daily.groupBy(F.year("date").alias("year"), F.month("date").alias("numberMonth"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("days"),
            F.min("tipoCambio").alias("min_rate"),
            F.max("tipoCambio").alias("max_rate"),
            F.avg(F.col("tipoCambio").cast("double")).alias("avg_rate"),
            F.min_by("tipoCambio", "date").alias("first_rate"),
            F.max_by("tipoCambio", "date").alias("last_rate"),
        )
        .withColumn("change_pct", (F.col("last_rate").cast("double") / F.col("first_rate").cast("double") - 1) * 100)
    )


MOVING_AVERAGE_RATE_SQL = WAREHOUSE_TABLES_SQL + """
SELECT d.date, d.tipoCambio AS rate, avg(CAST(p.tipoCambio AS DOUBLE)) AS avg_30d, CAST(count(*) AS INTEGER) AS days
FROM time_keys d JOIN time_keys p ON p.date BETWEEN d.date - 29 AND d.date GROUP BY 1, 2
"""


def moving_average_rate(time: DataFrame, days: int = 30) -> DataFrame:
    """Mean rate of the calendar dates in the ``days`` days up to each date; missing days are not filled.

    One task sorts the calendar, which has a row per day however much is sold.
    """
    day = F.date_diff("date", F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(day).rangeBetween(1 - days, 0)
    return daily_rates(time).select(
        "date", F.col("tipoCambio").alias("rate"), F.avg(F.col("tipoCambio").cast("double")).over(trailing).alias(f"avg_{days}d"),
        F.count("*").over(trailing).cast("int").alias("days"),
    )


FX_MONTHLY_RATE_STATS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS numberMonth, CAST(count(*) AS INTEGER) AS days,
       min(tipoCambio) AS min_rate, max(tipoCambio) AS max_rate, avg(CAST(tipoCambio AS DOUBLE)) AS avg_rate,
       arg_min(tipoCambio, date) AS first_rate, arg_max(tipoCambio, date) AS last_rate,
       (CAST(arg_max(tipoCambio, date) AS DOUBLE) / CAST(arg_min(tipoCambio, date) AS DOUBLE) - 1) * 100 AS change_pct
FROM time_keys GROUP BY 1, 2
"""


def sales_pivot_by_quarter(wh: Warehouse) -> DataFrame:
    """Net dollar sales per brand and year, one column per quarter.

    ``pivot`` with the quarter values given up front needs no extra pass to
    discover them.
    """
    prod = wh.product.select("idProduct", "brand")
    base = dated_facts(wh).join(prod, "idProduct").select(
        "brand", F.col("fact_year").alias("year"), F.col("fact_quarter").alias("quarter"), "doctTotalFC"
    )
    pivoted = base.groupBy("brand", "year").pivot("quarter", [1, 2, 3, 4]).agg(F.sum("doctTotalFC").cast(SUM))
    totals = base.groupBy("brand", "year").agg(F.sum("doctTotalFC").cast(SUM).alias("total_usd"))
    return pivoted.join(totals, ["brand", "year"]).select(
        "brand", "year", *[F.col(str(q)).alias(f"q{q}_usd") for q in (1, 2, 3, 4)], "total_usd"
    )


SALES_PIVOT_BY_QUARTER_SQL = WAREHOUSE_TABLES_SQL + """
SELECT p.brand, t.year,
  CAST(sum(CASE WHEN t.quarter = 1 THEN f.doctTotalFC END) AS DECIMAL(38,6)) AS q1_usd,
  CAST(sum(CASE WHEN t.quarter = 2 THEN f.doctTotalFC END) AS DECIMAL(38,6)) AS q2_usd,
  CAST(sum(CASE WHEN t.quarter = 3 THEN f.doctTotalFC END) AS DECIMAL(38,6)) AS q3_usd,
  CAST(sum(CASE WHEN t.quarter = 4 THEN f.doctTotalFC END) AS DECIMAL(38,6)) AS q4_usd,
  CAST(sum(f.doctTotalFC) AS DECIMAL(38,6)) AS total_usd
FROM facts f JOIN dim_time t ON f.idTime = t.idTime JOIN dim_product p ON f.idProduct = p.idProduct
GROUP BY p.brand, t.year
"""


def sales_rollup_zone_country_customer(wh: Warehouse) -> DataFrame:
    """Net sales subtotals from customer up through country and zone to a total."""
    cust = wh.customer.select("idCustomer", "zone", "country", "cardCode")
    agg = (
        wh.facts.join(cust, "idCustomer")
        .rollup("zone", "country", "cardCode")
        .agg(_sum("doctTotalFC", "net_usd", zero=True), _sum("docTotal", "net_crc", zero=True),
             F.count(F.lit(1)).alias("facts"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "zone", "country", "cardCode", "net_usd", "net_crc", "facts")


SALES_ROLLUP_ZONE_COUNTRY_CUSTOMER_SQL = WAREHOUSE_TABLES_SQL + """
, j AS (SELECT c.zone, c.country, c.cardCode, f.doctTotalFC, f.docTotal FROM facts f JOIN dim_customer c ON f.idCustomer = c.idCustomer)
SELECT 3 AS level, zone, country, cardCode, CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)) AS net_usd,
       CAST(coalesce(sum(docTotal), 0) AS DECIMAL(38,6)) AS net_crc, count(*) AS facts FROM j GROUP BY zone, country, cardCode
UNION ALL
SELECT 2, zone, country, NULL, CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(docTotal), 0) AS DECIMAL(38,6)), count(*) FROM j GROUP BY zone, country
UNION ALL
SELECT 1, zone, NULL, NULL, CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(docTotal), 0) AS DECIMAL(38,6)), count(*) FROM j GROUP BY zone
UNION ALL
SELECT 0, NULL, NULL, NULL, CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)), CAST(coalesce(sum(docTotal), 0) AS DECIMAL(38,6)), count(*) FROM j
"""


def feed_vs_documents_by_item_month(wh: Warehouse) -> DataFrame:
    """Monthly feed dollars against document dollars per product and month."""
    prod = wh.product.select("idProduct", "itemCode")
    usd = F.col("doctTotalFC")
    agg = (
        dated_facts(wh).join(prod, "idProduct")
        .groupBy("itemCode", F.col("fact_year").alias("year"), F.col("fact_month").alias("numberMonth"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("feed") == "monthly", usd)), F.lit(0)).cast(SUM).alias("feed_usd"),
            F.coalesce(F.sum(F.when(F.col("feed") == "documents", usd)), F.lit(0)).cast(SUM).alias("documents_usd"),
        )
    )
    return agg.withColumn("difference", (F.col("feed_usd") - F.col("documents_usd")).cast(SUM))


FEED_VS_DOCUMENTS_BY_ITEM_MONTH_SQL = WAREHOUSE_TABLES_SQL + """
, agg AS (
  SELECT p.itemCode, t.year, t.numberMonth,
    CAST(coalesce(sum(CASE WHEN f.feed = 'monthly' THEN f.doctTotalFC END), 0) AS DECIMAL(38,6)) AS feed_usd,
    CAST(coalesce(sum(CASE WHEN f.feed = 'documents' THEN f.doctTotalFC END), 0) AS DECIMAL(38,6)) AS documents_usd
  FROM facts f JOIN dim_time t ON f.idTime = t.idTime JOIN dim_product p ON f.idProduct = p.idProduct
  GROUP BY 1, 2, 3
)
SELECT *, CAST(feed_usd - documents_usd AS DECIMAL(38,6)) AS difference FROM agg
"""


def year_over_year_growth_by_brand(wh: Warehouse) -> DataFrame:
    """Net dollar sales per brand and year with growth against the year before.

    The previous year is found by an equi-join on (brand, year - 1), so a gap
    year gives no previous value.
    """
    prod = wh.product.select("idProduct", "brand")
    per = (
        dated_facts(wh).join(prod, "idProduct")
        .groupBy("brand", F.col("fact_year").alias("year"))
        .agg(_sum("doctTotalFC", "net_usd", zero=True))
    )
    prev = per.select("brand", (F.col("year") + 1).alias("year"), F.col("net_usd").alias("prev_usd"))
    growth = F.when(
        F.col("prev_usd").isNotNull() & (F.col("prev_usd") != 0),
        (F.col("net_usd") - F.col("prev_usd")).cast("double") / F.abs(F.col("prev_usd")).cast("double"),
    )
    return per.join(prev, ["brand", "year"], "left").select("brand", "year", "net_usd", "prev_usd", growth.alias("growth"))


YEAR_OVER_YEAR_GROWTH_BY_BRAND_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (
  SELECT p.brand, t.year, CAST(coalesce(sum(f.doctTotalFC), 0) AS DECIMAL(38,6)) AS net_usd
  FROM facts f JOIN dim_time t ON f.idTime = t.idTime JOIN dim_product p ON f.idProduct = p.idProduct GROUP BY 1, 2
)
SELECT a.brand, a.year, a.net_usd, b.net_usd AS prev_usd,
       CASE WHEN b.net_usd IS NOT NULL AND b.net_usd <> 0 THEN CAST(a.net_usd - b.net_usd AS DOUBLE) / CAST(abs(b.net_usd) AS DOUBLE) END AS growth
FROM per a LEFT JOIN per b ON a.brand = b.brand AND a.year = b.year + 1
"""


def running_customer_sales(wh: Warehouse) -> DataFrame:
    """Each customer's daily net dollar sales and running total to date.

    The running sum is a window partitioned by customer over daily rows (one
    row per customer and day, not per fact), so even the largest customer's
    partition holds only its active days.
    """
    daily = (
        dated_facts(wh)
        .groupBy("idCustomer", F.col("fact_date").alias("date"))
        .agg(_sum("doctTotalFC", "day_usd", zero=True))
    )
    w = Window.partitionBy("idCustomer").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_usd", F.sum("day_usd").over(w).cast(SUM))


RUNNING_CUSTOMER_SALES_SQL = WAREHOUSE_TABLES_SQL + """
, daily AS (
  SELECT f.idCustomer, t.date, CAST(coalesce(sum(f.doctTotalFC), 0) AS DECIMAL(38,6)) AS day_usd
  FROM facts f JOIN dim_time t ON f.idTime = t.idTime GROUP BY 1, 2
)
SELECT idCustomer, date, day_usd,
       CAST(sum(day_usd) OVER (PARTITION BY idCustomer ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS running_usd
FROM daily
"""


def customer_first_last_purchase(wh: Warehouse) -> DataFrame:
    """First and last purchase date, active days and net sales per customer."""
    f = dated_facts(wh)
    positive = F.col("quantity") > 0
    per = f.groupBy("idCustomer").agg(
        F.min(F.when(positive, F.col("fact_date"))).alias("first_date"),
        F.max(F.when(positive, F.col("fact_date"))).alias("last_date"),
        F.countDistinct(F.when(positive, F.col("fact_date"))).cast("int").alias("active_days"),
        _sum("doctTotalFC", "net_usd", zero=True),
    ).where(F.col("first_date").isNotNull())
    cust = wh.customer.select("idCustomer", "cardCode")
    return per.join(cust, "idCustomer", "left").select(
        "idCustomer", "cardCode", "first_date", "last_date", "active_days", "net_usd"
    )


CUSTOMER_FIRST_LAST_PURCHASE_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (
  SELECT f.idCustomer, min(CASE WHEN f.quantity > 0 THEN t.date END) AS first_date,
         max(CASE WHEN f.quantity > 0 THEN t.date END) AS last_date,
         CAST(count(DISTINCT CASE WHEN f.quantity > 0 THEN t.date END) AS INTEGER) AS active_days,
         CAST(coalesce(sum(f.doctTotalFC), 0) AS DECIMAL(38,6)) AS net_usd
  FROM facts f JOIN dim_time t ON f.idTime = t.idTime GROUP BY f.idCustomer
)
SELECT p.idCustomer, c.cardCode, p.first_date, p.last_date, p.active_days, p.net_usd
FROM per p LEFT JOIN dim_customer c ON p.idCustomer = c.idCustomer WHERE p.first_date IS NOT NULL
"""


def dormant_customers(wh: Warehouse, days: int = 180) -> DataFrame:
    """Customers with no purchase in the last ``days`` days of the data, or none."""
    f = dated_facts(wh)
    as_of = f.agg(F.max("fact_date")).first()[0]
    last = f.where(F.col("quantity") > 0).groupBy("idCustomer").agg(F.max("fact_date").alias("last_date"))
    cust = wh.customer.select("idCustomer", "cardCode", "zone")
    out = cust.join(last, "idCustomer", "left")
    if as_of is None:
        return out.select("idCustomer", "cardCode", "zone", "last_date", F.lit(None).cast("int").alias("days_since"))
    cutoff = F.date_sub(F.lit(as_of), days)
    return out.where(F.col("last_date").isNull() | (F.col("last_date") < cutoff)).select(
        "idCustomer", "cardCode", "zone", "last_date",
        F.datediff(F.lit(as_of), F.col("last_date")).cast("int").alias("days_since"),
    )


DORMANT_CUSTOMERS_SQL = WAREHOUSE_TABLES_SQL + """
, dated AS (SELECT f.*, t.date FROM facts f JOIN dim_time t ON f.idTime = t.idTime),
as_of_day AS (SELECT max(date) AS d FROM dated),
last AS (SELECT idCustomer, max(date) AS last_date FROM dated WHERE quantity > 0 GROUP BY idCustomer)
SELECT c.idCustomer, c.cardCode, c.zone, l.last_date, CAST(date_diff('day', l.last_date, (SELECT d FROM as_of_day)) AS INTEGER) AS days_since
FROM dim_customer c LEFT JOIN last l ON c.idCustomer = l.idCustomer
WHERE l.last_date IS NULL OR l.last_date < (SELECT d FROM as_of_day) - INTERVAL 180 DAY
"""


def customer_rfm_measures(wh: Warehouse) -> DataFrame:
    """Recency (days), frequency (purchase days) and monetary value per customer."""
    f = dated_facts(wh)
    positive = F.col("quantity") > 0
    per = f.groupBy("idCustomer").agg(
        F.max(F.when(positive, F.col("fact_date"))).alias("_last"),
        F.countDistinct(F.when(positive, F.col("fact_date"))).cast("int").alias("frequency"),
        F.coalesce(F.sum("doctTotalFC"), F.lit(0)).cast(SUM).alias("monetary"),
    ).where(F.col("_last").isNotNull())
    as_of = per.agg(F.max("_last")).first()[0]
    return per.withColumn("recency_days", F.datediff(F.lit(as_of), F.col("_last")).cast("int")).select(
        "idCustomer", "recency_days", "frequency", "monetary"
    )


def customer_rfm_scores(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary quintile scores for customers with purchases.

    The measures (one row per customer) are pinned once with a checkpoint;
    the three scores are then cut concurrently, each with a distributed
    ranking (no single-task window), and joined back by customer.
    """
    m = customer_rfm_measures(wh).checkpoint(eager=True)
    cuts = run_concurrently(
        lambda: quantile_groups(m.select("idCustomer", "recency_days"), ["recency_days", "idCustomer"], 5, "_r"),
        lambda: quantile_groups(m.select("idCustomer", "frequency"), ["frequency", "idCustomer"], 5, "f_score"),
        lambda: quantile_groups(m.select("idCustomer", "monetary"), ["monetary", "idCustomer"], 5, "m_score"),
    )
    out = m
    for cut in cuts:
        out = out.join(cut.drop("recency_days", "frequency", "monetary"), "idCustomer")
    return out.select(
        "idCustomer", "recency_days", "frequency", "monetary",
        (6 - F.col("_r")).cast("int").alias("r_score"), "f_score", "m_score",
    )


CUSTOMER_RFM_SCORES_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (
  SELECT f.idCustomer, max(CASE WHEN f.quantity > 0 THEN t.date END) AS last_date,
         CAST(count(DISTINCT CASE WHEN f.quantity > 0 THEN t.date END) AS INTEGER) AS frequency,
         CAST(coalesce(sum(f.doctTotalFC), 0) AS DECIMAL(38,6)) AS monetary
  FROM facts f JOIN dim_time t ON f.idTime = t.idTime GROUP BY f.idCustomer HAVING max(CASE WHEN f.quantity > 0 THEN t.date END) IS NOT NULL
), m AS (SELECT idCustomer, CAST(date_diff('day', last_date, max(last_date) OVER ()) AS INTEGER) AS recency_days, frequency, monetary FROM per)
SELECT idCustomer, recency_days, frequency, monetary,
  CAST(6 - ntile(5) OVER (ORDER BY recency_days, idCustomer) AS INTEGER) AS r_score,
  CAST(ntile(5) OVER (ORDER BY frequency, idCustomer) AS INTEGER) AS f_score,
  CAST(ntile(5) OVER (ORDER BY monetary, idCustomer) AS INTEGER) AS m_score
FROM m
"""


def salesperson_customer_concentration(wh: Warehouse) -> DataFrame:
    """Share of each salesperson's net sales from their single largest customer."""
    per = wh.document_facts.groupBy("idSalesPerson", "idCustomer").agg(_sum("doctTotalFC", "net_usd", zero=True))
    top = F.max_by(F.struct("idCustomer", "net_usd"), F.struct(F.col("net_usd"), -F.col("idCustomer")))
    agg = per.groupBy("idSalesPerson").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("net_usd").cast(SUM).alias("total_usd"),
        top.alias("_top"),
    )
    share = F.when(F.col("total_usd") > 0, F.col("_top.net_usd").cast("double") / F.col("total_usd").cast("double"))
    return agg.select(
        "idSalesPerson", "customers", "total_usd", F.col("_top.idCustomer").alias("top_customer"),
        F.col("_top.net_usd").alias("top_usd"), share.alias("top_share"),
    )


SALESPERSON_CUSTOMER_CONCENTRATION_SQL = WAREHOUSE_TABLES_SQL + """
, per AS (SELECT idSalesPerson, idCustomer, CAST(coalesce(sum(doctTotalFC), 0) AS DECIMAL(38,6)) AS net_usd FROM doc_facts GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY idSalesPerson ORDER BY net_usd DESC, idCustomer) AS rn,
                  sum(net_usd) OVER (PARTITION BY idSalesPerson) AS total, count(*) OVER (PARTITION BY idSalesPerson) AS n FROM per)
SELECT idSalesPerson, n AS customers, CAST(total AS DECIMAL(38,6)) AS total_usd, idCustomer AS top_customer, net_usd AS top_usd,
       CASE WHEN total > 0 THEN CAST(net_usd AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM ranked WHERE rn = 1
"""


def fx_effect_daily_vs_monthly(wh: Warehouse) -> DataFrame:
    """Colon sales at each day's rate against the month's average rate."""
    daily = daily_rates(wh.time)
    month_avg = daily.groupBy(F.year("date").alias("year"), F.month("date").alias("numberMonth")).agg(
        F.avg(F.col("tipoCambio").cast("double")).alias("month_avg_rate")
    )
    f = dated_facts(wh, wh.document_facts).where(F.col("doctTotalFC").isNotNull() & F.col("docTotal").isNotNull())
    per = f.groupBy(F.col("fact_year").alias("year"), F.col("fact_month").alias("numberMonth")).agg(
        F.sum("doctTotalFC").cast(SUM).alias("usd"), F.sum("docTotal").cast(SUM).alias("crc_daily")
    )
    out = per.join(broadcast_if_small(month_avg), ["year", "numberMonth"], "left")
    crc_avg = F.col("usd").cast("double") * F.col("month_avg_rate")
    return out.select(
        "year", "numberMonth", "usd", "crc_daily", "month_avg_rate", crc_avg.alias("crc_month_avg"),
        (F.col("crc_daily").cast("double") - crc_avg).alias("fx_effect"),
    )


FX_EFFECT_DAILY_VS_MONTHLY_SQL = WAREHOUSE_TABLES_SQL + """
, mavg AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS numberMonth, avg(CAST(tipoCambio AS DOUBLE)) AS month_avg_rate FROM time_keys GROUP BY 1, 2),
per AS (
  SELECT t.year, t.numberMonth, CAST(sum(f.doctTotalFC) AS DECIMAL(38,6)) AS usd, CAST(sum(f.docTotal) AS DECIMAL(38,6)) AS crc_daily
  FROM doc_facts f JOIN dim_time t ON f.idTime = t.idTime WHERE f.doctTotalFC IS NOT NULL AND f.docTotal IS NOT NULL GROUP BY 1, 2
)
SELECT p.year, p.numberMonth, p.usd, p.crc_daily, m.month_avg_rate, CAST(p.usd AS DOUBLE) * m.month_avg_rate AS crc_month_avg,
       CAST(p.crc_daily AS DOUBLE) - CAST(p.usd AS DOUBLE) * m.month_avg_rate AS fx_effect
FROM per p LEFT JOIN mavg m ON p.year = m.year AND p.numberMonth = m.numberMonth
"""


def item_price_changes(wh: Warehouse) -> DataFrame:
    """Days on which a product's invoiced unit price changed from its previous day.

    Prices are first reduced to one row per (product, day), so the lag
    window per product runs over days, not lines.
    """
    f = dated_facts(wh, wh.document_facts).where((F.col("doc_type") == "invoice") & F.col("price").isNotNull())
    day = f.groupBy("idProduct", F.col("fact_date").alias("date")).agg(F.max("price").alias("day_price"))
    w = Window.partitionBy("idProduct").orderBy("date")
    day = day.withColumn("prev_date", F.lag("date").over(w)).withColumn("prev_price", F.lag("day_price").over(w))
    change = F.when(F.col("prev_price") != 0, (F.col("day_price").cast("double") / F.col("prev_price").cast("double") - 1) * 100)
    return day.where(F.col("prev_date").isNotNull() & (F.col("day_price") != F.col("prev_price"))).select(
        "idProduct", "date", "day_price", "prev_date", "prev_price", change.alias("change_pct")
    )


ITEM_PRICE_CHANGES_SQL = WAREHOUSE_TABLES_SQL + """
, d AS (SELECT f.idProduct, t.date, max(f.price) AS day_price FROM doc_facts f JOIN dim_time t ON f.idTime = t.idTime
        WHERE f.doc_type = 'invoice' AND f.price IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(date) OVER (PARTITION BY idProduct ORDER BY date) AS prev_date,
             lag(day_price) OVER (PARTITION BY idProduct ORDER BY date) AS prev_price FROM d)
SELECT idProduct, date, day_price, prev_date, prev_price,
       CASE WHEN prev_price <> 0 THEN (CAST(day_price AS DOUBLE) / CAST(prev_price AS DOUBLE) - 1) * 100 END AS change_pct
FROM l WHERE prev_date IS NOT NULL AND day_price <> prev_price
"""


def stock_value_by_brand(products: DataFrame) -> DataFrame:
    """Stock on hand and its value per brand, from the product dimension."""
    has = F.col("onHand").isNotNull()
    return products.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum(F.col("onHand").cast("bigint")), F.lit(0)).cast("bigint").alias("on_hand"),
        F.coalesce(F.sum(F.when(has, F.col("onHand").cast("decimal(20,0)") * F.col("avgPrice"))), F.lit(0)).cast("decimal(38,2)").alias("stock_value"),
        F.count(F.when(F.col("avgPrice") == 0, 1)).alias("zero_price"),
    )


STOCK_VALUE_BY_BRAND_SQL = WAREHOUSE_TABLES_SQL + """
SELECT brand, count(*) AS products, CAST(coalesce(sum(onHand), 0) AS BIGINT) AS on_hand,
       CAST(coalesce(sum(CASE WHEN onHand IS NOT NULL THEN CAST(onHand AS DECIMAL(20,0)) * avgPrice END), 0) AS DECIMAL(38,2)) AS stock_value,
       count(CASE WHEN avgPrice = 0 THEN 1 END) AS zero_price
FROM dim_product_src GROUP BY brand
"""


def slow_moving_stock(wh: Warehouse, days: int = 365) -> DataFrame:
    """Products holding stock that sold nothing on invoices in the last ``days`` days."""
    sales = dated_facts(wh, wh.document_facts).where((F.col("doc_type") == "invoice") & (F.col("quantity") > 0))
    as_of = sales.agg(F.max("fact_date")).first()[0]
    last = sales.groupBy("idProduct").agg(F.max("fact_date").alias("last_sale"))
    prods = wh.source_product.where(F.col("onHand") > 0).join(last, "idProduct", "left")
    if as_of is not None:
        cutoff = F.date_sub(F.lit(as_of), days)
        prods = prods.where(F.col("last_sale").isNull() | (F.col("last_sale") <= cutoff))
    return prods.select(
        "idProduct", "itemCode", "onHand", "last_sale",
        (F.col("onHand").cast("decimal(20,0)") * F.col("avgPrice")).cast("decimal(38,2)").alias("stock_value"),
    )


SLOW_MOVING_STOCK_SQL = WAREHOUSE_TABLES_SQL + """
, s AS (SELECT f.idProduct, t.date FROM doc_facts f JOIN dim_time t ON f.idTime = t.idTime WHERE f.doc_type = 'invoice' AND f.quantity > 0),
as_of_day AS (SELECT max(date) AS d FROM s),
last AS (SELECT idProduct, max(date) AS last_sale FROM s GROUP BY idProduct)
SELECT p.idProduct, p.itemCode, p.onHand, l.last_sale, CAST(CAST(p.onHand AS DECIMAL(20,0)) * p.avgPrice AS DECIMAL(38,2)) AS stock_value
FROM dim_product_src p LEFT JOIN last l ON p.idProduct = l.idProduct
WHERE p.onHand > 0 AND (l.last_sale IS NULL OR l.last_sale <= (SELECT d FROM as_of_day) - INTERVAL 365 DAY)
"""
