"""How fingerprints respond to an edit: each text against itself with a new ending.

The ending comes from the next document, by descending id (the first follows
the last). Texts are range-partitioned and sorted once, and each task pairs
neighbours as they stream by. Only the two texts at the ends of a partition
leave it, to meet those of the partitions beside it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.arrow_rows import slices
from starload.llm.fingerprints import fingerprint_texts, likeness, to_text
from starload.session import ensure_checkpoint_dir, ship_package

RESULT = pa.schema([
    ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])
RESULT_SQL = (
    "n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def replace_ending(text: str, other: str) -> str:
    """The last third of the text gives way to as much of the other one's beginning, or all of it."""
    part = len(text) // 3
    return text[:len(text) - part] + other[:part]


def _compare(texts: list[str], following: list[str]) -> list[pa.Array]:
    """Result columns for texts and the texts that follow them."""
    edited = [replace_ending(a, b) for a, b in zip(texts, following, strict=True)]
    n = len(texts)
    # Neighbours in a list share one fingerprint computation.
    chained = texts[1:] == following[:-1]
    own = fingerprint_texts([*texts, following[-1]] if chained else [*texts, *following])
    changed = fingerprint_texts(edited)
    after = own[1:] if chained else own[n:]
    own = own[:n]
    columns = (
        map(len, texts), (hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited),
        to_text(own), to_text(changed), likeness(own, changed), likeness(own, after),
    )
    return [pa.array(c, f.type) for c, f in zip(columns, RESULT, strict=True)]


def _compare_partition(batches):
    """Rows with results, and a last row that carries the partition's first and last text."""
    ids = texts = head = None
    ends = pa.schema([("part", pa.int32()), ("head", pa.string()), ("tail", pa.string())])
    for part in slices(batches, 1, 1 << 20):
        new = [t or "" for t in part.column(1).to_pylist()]
        head = new[0] if head is None else head
        ids = part.column(0) if ids is None else pa.concat_arrays([ids, part.column(0)])
        texts = new if texts is None else texts + new
        if len(texts) > 1:
            done = len(texts) - 1
            nulls = [pa.nulls(done, f.type) for f in ends]
            yield pa.RecordBatch.from_arrays([ids[:done], *_compare(texts[:-1], texts[1:]), *nulls], names=["id", *RESULT.names, *ends.names])
            ids, texts = ids[done:], texts[done:]
    if texts:
        last = [pa.array([v], f.type) for v, f in zip((TaskContext.get().partitionId(), head, texts[0]), ends, strict=True)]
        yield pa.RecordBatch.from_arrays([ids, *[pa.nulls(1, f.type) for f in RESULT], *last], names=["id", *RESULT.names, *ends.names])


def _compare_ends(batches):
    for part in slices(batches, 1):
        yield pa.RecordBatch.from_arrays(
            [part.column(0), *_compare(part.column(1).to_pylist(), part.column(2).to_pylist())], names=["id", *RESULT.names]
        )


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, and their likeness.

    Returns ``id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per input row. Null texts count as empty.
    Rows of one id follow each other by text; a null id comes last. A single
    document follows itself.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    order = F.col("id").desc()
    compared = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange(order).sortWithinPartitions(order, "text")
        .mapInArrow(_compare_partition, f"id {id_type}, {RESULT_SQL}, part int, head string, tail string")
        .checkpoint()
    )
    ends = compared.where("part IS NOT NULL")
    parts = ends.select("part")
    # One small row per partition; the first follows the last.
    following = F.coalesce(F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy(F.lit(0))))
    beside = parts.select("part", following.alias("next"))
    met = ends.join(beside, "part").join(ends.select(F.col("part").alias("next"), F.col("head").alias("after")), "next")
    rest = met.select("id", "tail", "after").mapInArrow(_compare_ends, f"id {id_type}, {RESULT_SQL}")
    return compared.where("part IS NULL").select("id", *RESULT.names).unionByName(rest).withColumnRenamed("id", id_col)
