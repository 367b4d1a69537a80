"""Extracting the operational database over JDBC into the landing store.

Large tables are read in parallel key ranges: Spark splits ``[lower,
upper]`` of a numeric key into ``partitions`` ranges, one query per task.
Bounds come from one ``MIN``/``MAX`` query pushed to the database. Tables
without a numeric key are read with caller-given predicates (one task per
predicate) or, for small code tables, as one query. Every landed table is
conformed to its declared schema, so a missing column fails the extract.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starload.schemas import DATABASE_TABLES, SOURCE_SCHEMAS
from starload.sinks.store import TableStore
from starload.sources.tables import conform

# Numeric keys used to split the reads of the big tables.
RANGE_KEYS = {
    "invoices": "DocEntry",
    "credit_notes": "DocEntry",
    "invoice_lines": "DocEntry",
    "credit_note_lines": "DocEntry",
    "salespeople": "SlpCode",
}


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: Mapping[str, str]) -> tuple:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partitions: int = 8,
    predicates: Iterable[str] | None = None,
) -> DataFrame:
    """One source table over JDBC, split by key range or predicates, conformed."""
    props = dict(properties)
    if predicates:
        df = spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    elif table in RANGE_KEYS:
        key = RANGE_KEYS[table]
        lo, hi = key_bounds(spark, url, table, key, props)
        if lo is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                                 numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, SOURCE_SCHEMAS[table], table)


def extract_source_tables(
    spark: SparkSession,
    url: str,
    store: TableStore,
    properties: Mapping[str, str],
    tables: Iterable[str] = DATABASE_TABLES,
    partitions: int = 8,
    predicates: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Copy the sales tables into landing tables unchanged; return row counts.

    Rows are counted while they are written (an observed metric), so each
    table is read from the database once.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    counts = []
    for name in tables:
        df = read_jdbc_table(spark, url, name, properties, partitions, (predicates or {}).get(name))
        seen = Observation(f"extract_{name}")
        store.replace(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        counts.append((name, int(seen.get["rows"])))
    return spark.createDataFrame(counts, "table string, rows bigint")
