"""Publishing finished warehouse tables to a relational database.

Each table is appended by column name in batched inserts (``batchsize``
rows per round trip, one connection per task); columns the database table
has and the warehouse table lacks stay NULL. Rows are counted while they
are written, so each table is read once per run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_TABLES = ("DIM_Time", "DIM_Customer", "DIM_Product", "DIM_SalesPerson", "FACT_Sales")


def publish_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10000) -> int:
    seen = Observation(f"publish_{table}")
    (
        df.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, mode="append", properties=dict(properties))
    )
    return int(seen.get["rows"])


def publish_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str], batch_size: int = 10000
) -> DataFrame:
    """Insert each warehouse table once; return the rows inserted per table."""
    rows = [(name, publish_table(tables[name], url, name, properties, batch_size)) for name in WAREHOUSE_TABLES]
    return spark.createDataFrame(rows, "table string, rows bigint")
