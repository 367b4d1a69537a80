"""From raw documents to token ids in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before kept. ``run`` applies them to the table ``documents``; every stage's
result is written to the shared checkpoint folder and read again, so a stage
never repeats the work before it.

Null texts never pass the first stage. The later stages accept them, and
repeated rows and empty tables too, as their operators state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import bpe, language, line_dedup, mixing, near_duplicates
from starload.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognisable language."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long lines that many documents hold out of all but one."""
    index = line_dedup.LineIndex.empty(spark, docs.schema["doc_id"].dataType.simpleString()).insert(docs)
    cleaned = index.clean_texts(docs, index.references)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; a repeated row stays once."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").distinct()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document may come twice."""
    mix = mixing.mix_sources(docs, mixing.repeating_weights(docs, [5, 2, 1]))
    return mixing.draw_mixture(docs, mix)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of their decoding."""
    return bpe.encoding_digests(docs, bpe.read_definition(), with_ids=True)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
