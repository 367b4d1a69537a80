"""Reports about a warehouse run itself: rejects, counts, key maps, key audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.concurrency import run_concurrently
from starload.operators.keys import key_map
from starload.operators.quality import audit_foreign_keys, schema_report
from starload.plans.calendar import daily_rates
from starload.plans.reports import WAREHOUSE_TABLES_SQL
from starload.plans.warehouse import Warehouse
from starload.schemas import SOURCE_SCHEMAS

LOADS = (
    "load_dim_time", "load_dim_customer", "load_dim_product", "load_dim_salesperson",
    "load_fact_documents", "load_fact_monthly",
)


COLLECT_LOAD_REJECTS_SQL = WAREHOUSE_TABLES_SQL + "SELECT feed, ref, reason FROM rejects"


def audit_warehouse_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose key points at no dimension member, per key column."""
    return audit_foreign_keys(wh.fact_sales, wh.dims())


AUDIT_FOREIGN_KEYS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT 'idTime' AS key_column, 'DIM_Time' AS dimension, count(*) FILTER (WHERE idTime IS NULL OR idTime NOT IN (SELECT idTime FROM dim_time)) AS orphan_rows FROM facts
UNION ALL SELECT 'idCustomer', 'DIM_Customer', count(*) FILTER (WHERE idCustomer IS NULL OR idCustomer NOT IN (SELECT idCustomer FROM dim_customer)) FROM facts
UNION ALL SELECT 'idProduct', 'DIM_Product', count(*) FILTER (WHERE idProduct IS NULL OR idProduct NOT IN (SELECT idProduct FROM dim_product)) FROM facts
UNION ALL SELECT 'idSalesPerson', 'DIM_SalesPerson', count(*) FILTER (WHERE idSalesPerson IS NULL OR idSalesPerson NOT IN (SELECT idSalesPerson FROM dim_salesperson)) FROM facts
"""


def load_run_counts(tables, wh: Warehouse) -> DataFrame:
    """Rows read, written, rejected, skipped and filtered by each load of a run."""
    spark = wh.time.sparkSession
    rej = wh.rejects
    by_feed = rej.groupBy("feed").agg(
        F.count(F.when(F.col("reason") != "no_month", 1)).alias("rejected"),
        F.count(F.when(F.col("reason") == "no_month", 1)).alias("skipped"),
    )
    frames = [
        wh.rate_rows, wh.time, tables["partners"], wh.source_customer, tables["articles"], wh.source_product,
        tables["salespeople"], wh.source_salesperson, wh.lines, wh.document_facts, wh.monthly.entries, wh.monthly.facts,
    ]
    # Independent counts, submitted together.
    n = run_concurrently(*[(lambda f=f: f.count()) for f in frames], lambda: by_feed.collect())
    feed_rows = n.pop()
    counts = {
        "load_dim_time": (n[0], n[1], "rates"),
        "load_dim_customer": (n[2], n[3], None),
        "load_dim_product": (n[4], n[5], None),
        "load_dim_salesperson": (n[6], n[7], None),
        "load_fact_documents": (n[8], n[9], "documents"),
        "load_fact_monthly": (n[10], n[11], "monthly"),
    }
    feed_counts = {r["feed"]: (r["rejected"], r["skipped"]) for r in feed_rows}
    rows = []
    for load in LOADS:
        read, written, feed = counts[load]
        rejected, skipped = feed_counts.get(feed, (0, 0)) if feed else (0, 0)
        rows.append((load, read, written, rejected, skipped, read - written - rejected - skipped))
    return spark.createDataFrame(
        rows, "load string, rows_read bigint, rows_written bigint, rows_rejected bigint, rows_skipped bigint, rows_filtered bigint"
    )


LOAD_RUN_COUNTS_SQL = WAREHOUSE_TABLES_SQL + """
, c AS (
  SELECT 'load_dim_time' AS load, (SELECT count(*) FROM rate_rows) AS r, (SELECT count(*) FROM dim_time) AS w, 'rates' AS feed
  UNION ALL SELECT 'load_dim_customer', (SELECT count(*) FROM partners), (SELECT count(*) FROM dim_customer_src), NULL
  UNION ALL SELECT 'load_dim_product', (SELECT count(*) FROM articles), (SELECT count(*) FROM dim_product_src), NULL
  UNION ALL SELECT 'load_dim_salesperson', (SELECT count(*) FROM salespeople), (SELECT count(*) FROM dim_salesperson_src), NULL
  UNION ALL SELECT 'load_fact_documents', (SELECT count(*) FROM doc_lines), (SELECT count(*) FROM doc_facts), 'documents'
  UNION ALL SELECT 'load_fact_monthly', (SELECT count(*) FROM feed_entries), (SELECT count(*) FROM monthly_facts), 'monthly'
), rj AS (
  SELECT feed, count(*) FILTER (WHERE reason <> 'no_month') AS rejected, count(*) FILTER (WHERE reason = 'no_month') AS skipped FROM rejects GROUP BY feed
)
SELECT c.load, CAST(c.r AS BIGINT) AS rows_read, CAST(c.w AS BIGINT) AS rows_written,
       CAST(coalesce(rj.rejected, 0) AS BIGINT) AS rows_rejected, CAST(coalesce(rj.skipped, 0) AS BIGINT) AS rows_skipped,
       CAST(c.r - c.w - coalesce(rj.rejected, 0) - coalesce(rj.skipped, 0) AS BIGINT) AS rows_filtered
FROM c LEFT JOIN rj ON c.feed = rj.feed
"""


def dimension_key_map(wh: Warehouse) -> DataFrame:
    """The surrogate key fact loads use for each natural key of the four dimensions."""
    t = daily_rates(wh.time).select(
        F.lit("time").alias("dimension"), F.date_format("date", "yyyy-MM-dd").alias("natural_key"),
        F.col("idTime").alias("surrogate"), F.col("tipoCambio").alias("rate"),
    )
    none = F.lit(None).cast("decimal(19,6)").alias("rate")
    c = key_map(wh.source_customer, "cardCode", "idCustomer").select(
        F.lit("customer").alias("dimension"), F.col("cardCode").alias("natural_key"), F.col("idCustomer").alias("surrogate"), none)
    p = key_map(wh.source_product, "itemCode", "idProduct").select(
        F.lit("product").alias("dimension"), F.col("itemCode").alias("natural_key"), F.col("idProduct").alias("surrogate"), none)
    s = key_map(wh.source_salesperson, "slpCode", "idSalesPerson").select(
        F.lit("salesperson").alias("dimension"), F.col("slpCode").cast("string").alias("natural_key"),
        F.col("idSalesPerson").alias("surrogate"), none)
    return t.unionByName(c).unionByName(p).unionByName(s)


DIMENSION_KEY_MAP_SQL = WAREHOUSE_TABLES_SQL + """
SELECT 'time' AS dimension, strftime(date, '%Y-%m-%d') AS natural_key, idTime AS surrogate, tipoCambio AS rate FROM time_keys
UNION ALL SELECT 'customer', cardCode, max(idCustomer), CAST(NULL AS DECIMAL(19,6)) FROM dim_customer_src GROUP BY cardCode
UNION ALL SELECT 'product', itemCode, max(idProduct), NULL FROM dim_product_src GROUP BY itemCode
UNION ALL SELECT 'salesperson', CAST(slpCode AS VARCHAR), max(idSalesPerson), NULL FROM dim_salesperson_src GROUP BY slpCode
"""

MONTH_RATE_TABLE_SQL = WAREHOUSE_TABLES_SQL + "SELECT year, numberMonth, date, idTime, tipoCambio, days FROM month_rates"


def validate_source_schemas(spark: SparkSession, raw_tables, fail: bool = True) -> DataFrame:
    """Declared against present columns of every source table.

    With ``fail`` a missing column or a type mismatch raises before any load
    runs; only table schemas are read.
    """
    from starload.operators.quality import assert_schemas

    report = schema_report(spark, raw_tables, SOURCE_SCHEMAS)
    if fail:
        assert_schemas(report.collect())
    return report


WAREHOUSE_TABLE_COUNTS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT 'DIM_Time' AS "table", CAST(count(*) AS BIGINT) AS rows FROM dim_time
UNION ALL SELECT 'DIM_Customer', count(*) FROM dim_customer
UNION ALL SELECT 'DIM_Product', count(*) FROM dim_product
UNION ALL SELECT 'DIM_SalesPerson', count(*) FROM dim_salesperson
UNION ALL SELECT 'FACT_Sales', count(*) FROM facts
UNION ALL SELECT 'rejects', count(*) FROM rejects
"""
