"""Monthly sales feeds: JSON documents, each an array of periods.

A document is read whole (``wholetext``) and parsed with a declared schema
whose leaves are all strings, so quoted and bare numbers both arrive as
text and nothing is inferred. Parsing fails on a malformed document
(``FAILFAST``) instead of producing an all-null row. Positions of periods and
sales are kept with ``posexplode``, which preserves document order. A
document cannot be split across tasks; parallelism comes from many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.schemas import SALE_ENTRY

PERIOD = T.StructType(
    [
        T.StructField("anio", T.StringType(), True),
        T.StructField("mes", T.StringType(), True),
        T.StructField("ventas", T.ArrayType(SALE_ENTRY, True), True),
    ]
)
DOCUMENT = T.ArrayType(PERIOD, True)

FLAT_COLUMNS = ["feed_file", "period_pos", "sale_pos", "anio", "mes", "item", "cantidad", "precio"]


def parse_documents(docs: DataFrame) -> DataFrame:
    """``feed_file, value`` (document text) to one row per period.

    Output: ``feed_file, period_pos, anio, mes, ventas`` — the shape of a
    landed feed table. A document must be exactly one JSON array: invalid
    JSON, a blank document, or anything after the array fails the job.
    """
    # Read as a list of documents, text after the first array cannot go unseen.
    read = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), T.ArrayType(DOCUMENT, True), {"mode": "FAILFAST"})
    said = F.concat(F.lit("feed document is not one JSON array: "), "feed_file")
    one = F.when((F.size("found") == 1) & F.get("found", F.lit(0)).isNotNull(), F.get("found", F.lit(0)))
    parsed = docs.select("feed_file", read.alias("found")).select("feed_file", one.otherwise(F.raise_error(said)).alias("periods"))
    return parsed.select("feed_file", F.posexplode("periods").alias("period_pos", "p")).select(
        "feed_file", F.col("period_pos").cast("int").alias("period_pos"),
        F.col("p.anio").alias("anio"), F.col("p.mes").alias("mes"), F.col("p.ventas").alias("ventas"),
    )


def read_feed_documents(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Read every JSON feed document under ``path`` as text with its file name."""
    raw = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_name").alias("feed_file"), "value")


def read_monthly_feed(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Feed folder to period rows (``feed_file, period_pos, anio, mes, ventas``).

    A document is parsed by one task, but its periods are then hash-spread
    over tasks (``spread``), so one very large file does not also make every
    later step of its sales run in a single task.
    """
    periods = parse_documents(read_feed_documents(spark, path))
    return periods.repartition("feed_file", "period_pos") if spread else periods


def flatten_periods(periods: DataFrame) -> DataFrame:
    """Period rows to one row per sale entry with its positions."""
    return periods.select(
        "feed_file", "period_pos", "anio", "mes", F.posexplode("ventas").alias("sale_pos", "s")
    ).select(
        "feed_file", "period_pos", F.col("sale_pos").cast("int").alias("sale_pos"), "anio", "mes",
        F.col("s.item").alias("item"), F.col("s.cantidad").alias("cantidad"), F.col("s.precio").alias("precio"),
    )


def periods_to_documents(periods: DataFrame) -> DataFrame:
    """The inverse of :func:`parse_documents`: one JSON text per feed file.

    Periods are ordered by position inside each file with ``array_sort`` on
    the collected structs, so the text keeps document order.
    """
    collected = periods.groupBy("feed_file").agg(
        F.array_sort(F.collect_list(F.struct("period_pos", "anio", "mes", "ventas"))).alias("ps")
    )
    doc = F.transform("ps", lambda p: F.struct(p["anio"].alias("anio"), p["mes"].alias("mes"), p["ventas"].alias("ventas")))
    return collected.select("feed_file", F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))
