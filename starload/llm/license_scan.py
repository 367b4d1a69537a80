"""License notices in texts, by an exact set-similarity join with known wordings.

A text block is a paragraph, and its tokens are its distinct pairs of
neighbouring words. A notice is found in a block that contains at least a set
share of the notice's tokens. Comparing every block with every notice is
avoided by filters that lose nothing:

* prefix: tokens are ordered by how many blocks hold them, rarest first. A
  block that contains enough of a notice holds one of its first few tokens.
* length: a block with too few tokens is not compared.
* position: where the first common token stands, enough tokens must follow on
  both sides.

Everything here is Spark's own functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.expressions import let
from starload.llm.license_notices import NOTICES, PHRASES
from starload.session import ensure_checkpoint_dir

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANK_LINES = r"\n[ \t\r]*\n"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z as a-z."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), "")


def word_pairs(words: Column) -> Column:
    """Distinct hashes of neighbouring words."""
    return let(words, lambda w: F.array_distinct(F.slice(
        F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1))), F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))
    )))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places, from 0, where the words of a phrase follow each other; ``words`` must not be computed per use."""
    first, *rest = phrase.split(" ")
    # Places of the first word, or null; few remain to be checked.
    places = F.array_compact(F.transform(words, lambda word, i: F.when(word == first, i)))

    def here(i: Column) -> Column:
        found = F.lit(True)
        for k, part in enumerate(rest, 1):
            found = found & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return found

    return F.when(F.array_contains(words, phrase.split(" ")[-1]), F.filter(places, here)).otherwise(F.array().cast("array<int>"))


def _longs(values: Sequence[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def tokens_of(notices: DataFrame, share: float) -> list[tuple[str, list[int], int]]:
    """Label, tokens and the number of tokens needed of every notice (``label, text``) that has any."""
    rows = notices.select("label", word_pairs(words_of(F.col("text"))).alias("tokens")).collect()
    return [(r["label"], r["tokens"], math.ceil(share * len(r["tokens"]))) for r in rows if r["tokens"]]


def join_notices(blocks: DataFrame, known: list[tuple[str, list[int], int]]) -> DataFrame:
    """``row, found_labels, best``: notices in the blocks (``row, n_pairs, shared``) of each text.

    ``shared`` are the tokens that some notice has too; ``best`` is the
    greatest share of a notice that one block holds.
    """
    counts = Counter({r["token"]: r["n"] for r in blocks.select(F.explode("shared").alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()})
    order = {token: i for i, token in enumerate(sorted({t for _, tokens, _ in known for t in tokens}, key=lambda t: (counts[t], t)))}
    index = [
        (token, place, label, tokens, needed)
        for label, tokens, needed in known
        for place, token in enumerate(sorted(tokens, key=order.__getitem__)[:len(tokens) - needed + 1])
    ]
    index = blocks.sparkSession.createDataFrame(index, "token bigint, place int, label string, tokens array<bigint>, needed int")
    candidates = (
        blocks.withColumn("shared", F.array_intersect(_longs(list(order)), F.col("shared")))
        .select("row", "n_pairs", "shared", F.posexplode("shared").alias("position", "token")).join(F.broadcast(index), "token")
        .where(F.col("n_pairs") >= F.col("needed"))
        .where(F.least(F.size("tokens") - F.col("place"), F.size("shared") - F.col("position")) >= F.col("needed"))
    )
    common = F.size(F.array_intersect("tokens", "shared"))
    return candidates.where(common >= F.col("needed")).groupBy("row").agg(
        F.collect_set("label").alias("found_labels"), F.max(common / F.size("tokens")).alias("best")
    )


def scan_licenses(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, phrases: Sequence[tuple[str, str]] = PHRASES,
    share: float = 0.85, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Licenses named or granted in every text, one row per input row.

    Returns ``id_col, n_words``; ``n_base, first_word, last_word``, how often
    and between which words one of the ``phrases`` starts (null without any);
    ``base_labels``, the labels of the phrases found; ``labels``, with those of
    ``notices`` of which one paragraph holds at least ``share``; and ``score``,
    the greatest such share (1 with a phrase, 0 with nothing). Labels are
    distinct, sorted and joined by commas. A null text counts as empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # Notices are an argument of the job: their tokens fit the driver and every task.
    known = tokens_of(spark.createDataFrame(notices, "label string, text string"), share)
    fewest = min((needed for _, _, needed in known), default=1)
    relevant = _longs(sorted({token for _, tokens, _ in known for token in tokens}))

    def measures(words: Column) -> Column:
        starts = [phrase_starts(words, phrase) for phrase, _ in phrases]
        labels = [F.when(F.size(found) > 0, F.lit(label)) for found, (_, label) in zip(starts, phrases, strict=True)]
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), F.flatten(F.array(*starts)).alias("starts"),
            F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base"),
        )

    def block(words: Column) -> Column:
        return let(word_pairs(words), lambda pairs: F.struct(F.size(pairs).alias("n_pairs"), F.array_intersect(relevant, pairs).alias("shared")))

    paragraphs = F.transform(F.split(F.coalesce(text_col, F.lit("")), BLANK_LINES), words_of)
    scanned = docs.select(
        F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        let(paragraphs, lambda p: F.struct(
            let(F.flatten(p), measures).alias("text"), F.filter(F.transform(p, block), lambda b: F.size(b["shared"]) >= fewest).alias("blocks"),
        )).alias("found"),
    ).checkpoint()
    blocks = scanned.select("row", F.inline("found.blocks"))
    n_base = F.size("starts").cast("bigint")
    every = F.array_union("base", F.coalesce("found_labels", F.array().cast("array<string>")))
    return scanned.select("id", "row", "found.text.*").join(join_notices(blocks, known), "row", "left").select(
        F.col("id").alias(id_col), "n_words", n_base.alias("n_base"),
        F.array_min("starts").cast("bigint").alias("first_word"), F.array_max("starts").cast("bigint").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(n_base > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
