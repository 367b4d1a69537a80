"""One function per corpus job: ``job(spark, root)`` reads ``root/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    bpe, fingerprint_trials, language, license_scan, line_dedup, line_quality, mixing, near_duplicates, private_data,
    token_counts, whitening,
)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and word-piece tokens of every document."""
    return token_counts.count_tokens(documents(spark, root), token_counts.read_piece_vocabulary())


def corpus_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Length and digest of every document's token ids, and the digest of their decoding."""
    return bpe.encoding_digests(documents(spark, root), bpe.read_definition())


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, root)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.learn_languages(docs.where(~held_out))
    return language.identify_languages(docs, model).withColumn("held_out", held_out)


def corpus_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many documents repeat, as counts and a digest."""
    docs = documents(spark, root)
    index = line_dedup.LineIndex.empty(spark).insert(docs)
    kept = index.clean(docs, index.references)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def corpus_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of each document, sources weighing 5, 2, 1 in turn."""
    docs = documents(spark, root)
    mix = mixing.mix_sources(docs, mixing.repeating_weights(docs, [5, 2, 1]))
    return mix.withColumn("taken", F.col("copies") * F.col("size"))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, root), size=3, similarity=85)


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return line_quality.judge_documents(documents(spark, root)).drop("text")


def corpus_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and the next document."""
    return fingerprint_trials.compare_with_edits(documents(spark, root))


def corpus_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in place of private data."""
    return private_data.replace_private_data(documents(spark, root), key="corpus")


def corpus_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings projected on their four strongest components, each scaled to deviation 1."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    x = whitening.fixed_point(F.col("embedding"), 256)
    whitened = whitening.whiten(rows.select("vec_id", x.alias("vector")), count=4)
    return whitened.withColumn("deviation", F.col("deviation").cast("bigint"))


def corpus_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or grants."""
    return license_scan.scan_licenses(documents(spark, root))
