"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a random but repeatable order.
A document's virtual finish time is the number of words its source has sent
up to and including it, divided by the source's target. Serving all queues
in the order of these times, until the budget is spent, gives every source
its share at any moment, so a reader may also stop early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.keys import number_rows
from starload.session import ensure_checkpoint_dir

WORD = r"[^ \t-\r]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than blank, tab and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def repeating_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``source, weight``: the weights in turn over the sources in code point order, null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    numbered = number_rows(sources, [F.col("source").isNull(), F.col("source")], "position")
    choice = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    return numbered.select("source", choice.cast("double").alias("weight"))


def source_targets(sources: DataFrame, budget: float, most_repeats: int) -> DataFrame:
    """Add ``target``: the budget by weight, no source above ``most_repeats`` times its size.

    What a capped source cannot use goes to the others by weight. With a level
    L, each target is the smaller of its cap and L x weight; L rises until the
    set of capped sources stays the same. Only sums reach the driver.
    """
    cap = F.col("source_size") * most_repeats
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        row = sources.agg(
            F.count(F.when(full, 1)).alias("capped"), F.sum(F.when(full, cap)).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if row["capped"] == capped or not row["weight"]:
            break
        capped, level = row["capped"], max(0.0, budget - (row["used"] or 0)) / row["weight"]
    open_target = cap if not row["weight"] else F.least(cap, F.col("weight") * level)
    return sources.withColumn("target", open_target.cast("double"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget_share: float = 1.5, most_repeats: int = 2,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has ``source, weight``, one row per source (null is a source).
    The budget is ``budget_share`` times all words. Returns ``doc_id, source,
    size, source_size, target, copies``; ``copies`` is 0 to ``most_repeats``.
    Rows that share id and source are taken together and give one row. Null or
    empty texts have size 0 and add nothing. An empty table gives no rows.

    No queue is read by one task: each is cut into about as many buckets as a
    bucket has documents, and only the buckets' totals are summed along it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = (
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
        .groupBy("id", "source").agg(F.sum("size").alias("size"))
        .withColumn("queue", key).withColumn("draw", F.xxhash64(F.lit(seed), F.col("id").cast("string")))
        .checkpoint()
    )
    totals = sized.groupBy("queue").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    sources = source_targets(
        totals.join(weights.select(key.alias("queue"), "weight"), "queue").checkpoint(), budget_share * total, most_repeats
    )
    placed = sized.join(sources, "queue").withColumn(
        "bucket", F.pmod(F.col("draw"), F.ceil(F.sqrt("documents")).cast("bigint"))
    ).repartition("queue", "bucket")
    before = placed.groupBy("queue", "bucket").agg(F.sum("size").alias("words")).select(
        "queue", "bucket",
        (F.sum("words").over(Window.partitionBy("queue").orderBy("bucket")) - F.col("words")).alias("before"),
    )
    inside = F.sum("size").over(
        Window.partitionBy("queue", "bucket").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    )
    queued = placed.join(before, ["queue", "bucket"]).withColumn("sent", F.col("before") + inside).checkpoint()

    def finish(turn: Column) -> Column:
        """Place in the global order of the document's copy number ``turn``."""
        time = (F.col("sent") + turn * F.col("source_size")) / F.col("target")
        return F.struct(F.coalesce(time, F.lit(0.0)).alias("time"), F.col("queue"), F.col("draw"), turn.alias("turn"))

    turns = F.sequence(F.lit(0), F.lit(most_repeats - 1))
    served = (
        queued.where("size > 0 AND target > 0")
        .select("size", F.explode(F.transform(turns, finish)).alias("finish"))
        .repartitionByRange("finish").withColumn("part", F.spark_partition_id()).checkpoint()
    )
    # One row per range partition: the words served before it.
    starts = served.groupBy("part").agg(F.sum("size").alias("words")).select(
        "part", (F.sum("words").over(Window.orderBy("part")) - F.col("words")).alias("start")
    )
    running = F.sum("size").over(Window.partitionBy("part").orderBy("finish").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        served.withColumn("running", running).join(starts, "part")
        .where(F.col("start") + F.col("running") <= budget_share * total).agg(F.max("finish").alias("last"))
    ).first()["last"]
    if last is None:
        taken = F.lit(0)
    else:
        end = F.struct(*[F.lit(v).cast(t).alias(n) for n, v, t in zip(
            ("time", "queue", "draw", "turn"), last, ("double", "string", "bigint", "int"), strict=True)])
        taken = F.size(F.filter(turns, lambda turn: finish(turn) <= end))
    return queued.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        taken.alias("copies"),
    )


def draw_mixture(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` (from ``mix_sources``) takes them; all columns stay."""
    taken = mix.where("copies > 0").select(
        F.col(id_col).alias("mix_id"), F.col(source_col).alias("mix_source"), F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    same = docs[id_col].eqNullSafe(taken["mix_id"]) & docs[source_col].eqNullSafe(taken["mix_source"])
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns])
