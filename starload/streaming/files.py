"""File-landing streams: rate-sheet rows and monthly feed documents.

Both use ``foreachBatch`` with outputs keyed by micro-batch id, so a batch
replayed after a failure rewrites the same folders instead of adding to
them, and the stream's checkpoint records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.calendar import build_dim_time, parse_rate_rows, rate_rejects
from starload.plans.facts import flatten_feed, monthly_facts
from starload.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_SALESPERSON, DIM_TIME, SOURCE_SCHEMAS
from starload.sinks.store import TableStore
from starload.sources.feeds import parse_documents
from starload.streaming.documents import BATCH_BYTES, _run


def stream_rate_sheet_updates(spark: SparkSession, rows_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Apply landed rate-sheet rows to the calendar as they arrive.

    Each batch logs its parsed rows and rejects under its batch id, then
    rebuilds the calendar from every row logged so far (the calendar is
    bounded by the days of the sheets). Keys therefore follow (date,
    workbook, row) order however the rows arrived, and the final calendar
    equals a batch load of the whole sheet.
    """
    stream = (
        spark.readStream.schema(SOURCE_SCHEMAS["rate_sheet"]).option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", "true").parquet(rows_path)
    )
    log_path, rej_path, cal_path = f"{out_path}/rows", f"{out_path}/rejects", f"{out_path}/calendar"

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rate_rows(batch)
        parsed.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id:09d}")
        rate_rejects(parsed).write.mode("overwrite").parquet(f"{rej_path}/batch={batch_id:09d}")
        logged = spark.read.parquet(log_path).where(F.col("batch") <= batch_id).drop("batch")
        build_dim_time(logged).write.mode("overwrite").parquet(f"{cal_path}/batch={batch_id:09d}")

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    latest = spark.read.parquet(cal_path).agg(F.max("batch")).first()[0]
    cal = spark.read.parquet(cal_path).where(F.col("batch") == latest)
    return cal.select(*[f.name for f in DIM_TIME.fields])


def stream_rate_rejects(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(f"{out_path}/rejects").drop("batch")


def stream_monthly_feed_files(
    spark: SparkSession, feed_path: str, store: TableStore, out_path: str, checkpoint: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Load monthly feed documents as they land, each file exactly once.

    A batch takes as many files as fit ``batch_bytes``, since each one reads and
    writes the dimensions. Within it, files are handled in name order; unknown products are
    added to the stored product dimension as the batch that first shows them
    is processed (adding a member is idempotent by item code, so a replayed
    batch adds nothing). Facts and rejects of a batch are written under its
    batch id.
    """
    docs = (
        spark.readStream.option("wholetext", True).option("maxBytesPerTrigger", batch_bytes)
        .option("pathGlobFilter", "*.json").text(feed_path)
        .select(F.col("_metadata.file_name").alias("feed_file"), "value")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        entries = flatten_feed(parse_documents(batch))
        dims = [
            store.read("DIM_Time", DIM_TIME), store.read("DIM_Customer", DIM_CUSTOMER),
            store.read("DIM_Product", DIM_PRODUCT), store.read("DIM_SalesPerson", DIM_SALESPERSON),
        ]
        load = monthly_facts(entries, *dims)
        load.facts.drop("month").write.mode("overwrite").parquet(f"{out_path}/facts/batch={batch_id:09d}")
        # Rejects are kept per feed file, so each file's set-aside rows can be found and replayed.
        per_file = load.rejects.withColumn("feed_file", F.substring_index(F.col("ref"), ":", 1))
        per_file.write.mode("overwrite").partitionBy("feed_file").parquet(f"{out_path}/rejects/batch={batch_id:09d}")
        store.replace("DIM_Customer", load.customer, schema=DIM_CUSTOMER)
        store.replace("DIM_SalesPerson", load.salesperson, schema=DIM_SALESPERSON)
        store.replace("DIM_Product", load.product, schema=DIM_PRODUCT)

    _run(docs.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    return spark.read.parquet(f"{out_path}/facts").drop("batch")


def stream_feed_rejects(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows the feed stream set aside, with the file each came from."""
    return spark.read.option("recursiveFileLookup", "false").parquet(f"{out_path}/rejects").drop("batch")
