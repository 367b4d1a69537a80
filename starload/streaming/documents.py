"""Document streams: facts, daily sales, customer state and late alerts.

Landed header rows carry ``doc_type`` ('invoice' or 'credit_note') and the
header columns; landed line rows carry ``doc_type`` and the line columns.
A line is held until its header arrives and a header is kept for lines that
come later, so no row is ever dropped as late. Both are kept as Parquet, not
in a state store: a micro-batch joins its lines, and those still waiting, to
the headers so far with an ordinary join that spills and splits hot keys. A
micro-batch takes as many files as fit its size, so landings of many files
need no more micro-batches. Every query here is restartable from its
checkpoint without losing or repeating output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.concurrency import broadcast_if_small
from starload.plans.audits import late_documents
from starload.plans.facts import KeyMaps, document_fact_rows, lookup_document_keys
from starload.schemas import FACT_COLUMNS, SOURCE_SCHEMAS
from starload.sinks.store import TableStore

HEADER_SCHEMA = T.StructType([T.StructField("doc_type", T.StringType())] + SOURCE_SCHEMAS["invoices"].fields)
LINE_SCHEMA = T.StructType([T.StructField("doc_type", T.StringType())] + SOURCE_SCHEMAS["invoice_lines"].fields)

BATCH_BYTES = 512 << 20
HEADER_COLUMNS = ["doc_type", "DocEntry", "DocDate", "CreateTs", "CardCode", "SlpCode"]
LINE_COLUMNS = ["doc_type", "DocEntry", "LineNum", "ItemCode", "WhsCode", "Quantity", "Price"]


def document_sign():
    """+1 for invoices, -1 for credit notes."""
    return F.when(F.col("doc_type") == "credit_note", F.lit(-1)).otherwise(F.lit(1))


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Parquet files under ``path`` as they land, about ``batch_bytes`` of them per micro-batch."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).option("recursiveFileLookup", "true").parquet(path)


def read_header_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return read_file_stream(spark, path, HEADER_SCHEMA, batch_bytes)


def read_line_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return read_file_stream(spark, path, LINE_SCHEMA, batch_bytes)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
    return query


def run_joined_lines(
    spark: SparkSession, headers_path: str, lines_path: str, state_path: str, checkpoint: str,
    handle: Callable[[DataFrame, int], None], sums: dict[str, F.Column] | None = None,
) -> None:
    """Hand each line to ``handle`` in the micro-batch that completes it: its own or its header's.

    With ``sums``, lines are summed up per document before they meet or await
    their header, and ``handle`` gets these sums instead of the lines.

    ``state_path`` keeps the headers so far, and the lines that wait after
    each batch. A replayed batch finds the state that the batch before it left
    and writes its own anew, so ``handle`` gets the same lines again.
    """
    headers = read_header_stream(spark, headers_path).select(F.lit(True).alias("is_header"), *HEADER_COLUMNS)
    lines = read_line_stream(spark, lines_path).select(F.lit(False).alias("is_header"), *LINE_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        known_path, waiting_path = f"{state_path}/headers", f"{state_path}/waiting"
        batch.where("is_header").select(*HEADER_COLUMNS).write.mode("overwrite").parquet(f"{known_path}/batch={batch_id:09d}")
        known = spark.read.parquet(known_path).where(F.col("batch") <= batch_id).select(*HEADER_COLUMNS)
        open_lines = batch.where("NOT is_header").select(*LINE_COLUMNS)
        document = ["doc_type", "DocEntry"]
        if sums:
            open_lines = open_lines.select(*document, *[value.alias(name) for name, value in sums.items()])
        if batch_id > 0:
            open_lines = open_lines.unionByName(spark.read.parquet(f"{waiting_path}/batch={batch_id - 1:09d}"))
        if sums:
            open_lines = open_lines.groupBy(*document).agg(*[F.sum(name).cast(open_lines.schema[name].dataType).alias(name) for name in sums])
        open_lines.join(known.select(*document), document, "left_anti").write.mode("overwrite").parquet(f"{waiting_path}/batch={batch_id:09d}")
        handle(open_lines.join(known, document).withColumn("sign", document_sign()), batch_id)

    arrivals = headers.unionByName(lines, allowMissingColumns=True)
    _run(arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def stream_document_facts(
    spark: SparkSession, headers_path: str, lines_path: str, keys: KeyMaps, out_path: str, checkpoint: str
) -> DataFrame:
    """Run the fact stream over everything landed so far and return all facts.

    Facts are keyed against fixed dimensions and written under their batch
    id. A batch written whole is left as it is when replayed, so streams that
    read the facts after this one has ended see each file once. Facts also
    carry their document, line and arrival time.
    """
    facts = TableStore(spark, out_path)

    def write(lines: DataFrame, batch_id: int) -> None:
        if not facts.is_complete(f"batch={batch_id:09d}"):
            rows = document_fact_rows(lookup_document_keys(lines, keys)).drop("feed")
            rows.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id:09d}")

    run_joined_lines(spark, headers_path, lines_path, f"{checkpoint}/documents", checkpoint, write)
    return spark.read.parquet(out_path).drop("batch")


def stream_daily_sales(
    spark: SparkSession, headers_path: str, lines_path: str, out_path: str, checkpoint: str
) -> DataFrame:
    """Daily net dollar sales by document date, updated as lines arrive.

    Each micro-batch appends its lines to a log partitioned by batch and
    document month, summed up per document; it then recomputes only the days
    it touched from that log (reading just the touched months), and writes
    those day rows as the batch's update. Both writes are keyed by batch id and
    overwrite on a replay, so a restart neither loses nor double-counts
    anything. The current table is the latest update of each day.
    """
    log_path = f"{out_path}/lines"
    day_path = f"{out_path}/days"

    def apply(joined: DataFrame, batch_id: int) -> None:
        documents = joined.groupBy("DocDate", "doc_type", "DocEntry").agg(
            F.sum("usd").alias("usd"), F.sum("lines").alias("lines"),
        )
        # One task holds a month, or a part of it, so a batch leaves few files.
        month = F.date_format("DocDate", "yyyy-MM")
        own_path = f"{log_path}/batch={batch_id:09d}"
        documents.withColumn("month", month).repartition("DocDate").write.mode("overwrite").partitionBy("month").parquet(own_path)
        days = documents_of(own_path).select("DocDate", "month").distinct()
        months = [r["month"] for r in days.select("month").distinct().collect()]
        if not months:
            return
        log = documents_of(log_path).where(F.col("month").isin(months) & (F.col("batch") <= batch_id))
        touched = log.join(broadcast_if_small(days.select("DocDate")), "DocDate", "left_semi")
        daily = touched.groupBy(F.col("DocDate").alias("date")).agg(
            F.coalesce(F.sum("usd"), F.lit(0)).cast("decimal(38,6)").alias("usd"),
            F.sum("lines").alias("lines"),
            F.countDistinct("doc_type", "DocEntry").alias("documents"),
        )
        daily.write.mode("overwrite").parquet(f"{day_path}/batch={batch_id:09d}")

    def documents_of(path: str) -> DataFrame:
        schema = "DocDate date, doc_type string, DocEntry bigint, usd decimal(38,6), lines bigint, batch int, month string"
        return spark.read.schema(schema).parquet(path)

    sums = {"usd": document_sign() * F.col("Quantity") * F.col("Price"), "lines": F.lit(1).cast("bigint")}
    run_joined_lines(spark, headers_path, lines_path, f"{checkpoint}/documents", checkpoint, apply, sums)
    return latest_per_key(spark.read.parquet(day_path), ["date"], ["date", "usd", "lines", "documents"])


def latest_per_key(changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """The row of the highest ``batch`` for every key of a change log."""
    pick = F.max_by(F.struct(*[c for c in columns if c not in key]), F.col("batch"))
    out = changes.groupBy(*key).agg(pick.alias("_r"))
    return out.select(*key, *[F.col(f"_r.{c}").alias(c) for c in columns if c not in key]).select(*columns)


def stream_customer_sales_state(spark: SparkSession, facts_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Running net sales per customer over a stream of facts.

    A streaming aggregation keeps one state row per customer in the
    checkpoint's state store (sums, count, latest dates are all mergeable, so
    the result does not depend on arrival order or batch sizes). Each batch's
    updated customers are written keyed by batch id; the current state is the
    latest row per customer.
    """
    facts = read_file_stream(spark, facts_path, spark.read.parquet(f"{facts_path}/batch=*").schema)
    state = facts.groupBy("idCustomer").agg(
        F.coalesce(F.sum("doctTotalFC"), F.lit(0)).cast("decimal(38,6)").alias("net_usd"),
        F.coalesce(F.sum("docTotal"), F.lit(0)).cast("decimal(38,6)").alias("net_crc"),
        F.count(F.lit(1)).alias("facts"),
        F.max("DocDate").alias("last_doc_date"),
        F.max("CreateTs").alias("last_arrival"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id:09d}")

    writer = state.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    _run(writer)
    cols = ["idCustomer", "net_usd", "net_crc", "facts", "last_doc_date", "last_arrival"]
    return latest_per_key(spark.read.parquet(out_path), ["idCustomer"], cols)


def stream_late_document_alerts(
    spark: SparkSession, headers_path: str, out_path: str, checkpoint: str, min_days: int = 3
) -> DataFrame:
    """Alert on each arriving header that reached the source ``min_days`` late.

    A stateless filter: an alert is written in the micro-batch its header
    arrives in, and the file sink's commit log keeps alerts unique across
    restarts.
    """
    alerts = late_documents(read_header_stream(spark, headers_path), min_days)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_path)
    _run(writer.outputMode("append"))
    return spark.read.parquet(out_path)


def fact_columns_of(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)


__all__: list[str] = [
    "read_header_stream", "read_line_stream", "run_joined_lines", "stream_document_facts", "stream_daily_sales",
    "stream_customer_sales_state", "stream_late_document_alerts", "latest_per_key", "fact_columns_of",
]
