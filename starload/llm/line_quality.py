"""Quality rules: repetition inside a text, and lines that a whole host repeats.

Menus, notices and templates recur over the pages of a host. Each normalised
line is hashed and the distinct texts of the host that hold it are counted.
Lines above a share of the host's texts are removed; a document that loses most of what it says
is rejected. Everything here is Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""

    def windows(hashes: Column) -> Column:
        def window(i: Column) -> Column:
            return F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2))

        # Each number holds the upper part of a window's hash, then its position in the low bits.
        low = F.expr("1L") * F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes)))).cast("bigint") - 1
        return _let(low, lambda mask: _let(F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(hashes) - 3),
            lambda i: window(i).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("bigint")),
        )), lambda ordered: alike(ordered, mask, window)))

    def alike(ordered: Column, mask: Column, window: Callable[[Column], Column]) -> Column:
        """Of the windows that agree in the upper part, those that agree in the whole hash."""
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(x.bitwiseXOR(F.get(ordered, j)).between(0, mask), F.lit(False))

        found = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
        places = F.transform(found, lambda x: x.bitwiseAND(mask))
        whole = F.transform(places, lambda i: F.struct(window(i.cast("int")).alias("hash"), i.alias("place")))
        return _let(F.sort_array(whole), covered)

    def covered(ordered: Column) -> Column:
        def same(x: Column, j: Column) -> Column:
            return F.coalesce(x["hash"] == F.get(ordered, j)["hash"], F.lit(False))

        found = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
        start = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(F.sort_array(F.transform(found, lambda x: x["place"])), start, lambda seen, i: F.struct(
            i.alias("last"), (seen["n"] + F.least(F.lit(3).cast("bigint"), i - seen["last"])).alias("n")
        ))["n"]

    return F.when(F.size(words) >= 3, _let(F.transform(words, lambda w: F.xxhash64(w)), windows)).otherwise(0).cast("bigint")


def _solid_chars(text: Column) -> Column:
    """Code points that are not white space."""
    return F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over one text; a null text counts as empty.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in repeated three-word windows.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return {
        "counts": _let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).alias("n_repeat_words"))),
        "word_chars": _solid_chars(text),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
    }


def normalised(line: Column) -> Column:
    """A line in lower case, without outer blanks, each run of white space as one blank."""
    return F.lower(F.trim(F.regexp_replace(line, SPACES, " ")))


def frequent_lines(
    docs: DataFrame, max_documents: int = 3,
    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_share: float = 0.05,
) -> DataFrame:
    """``id, removed`` of every id with a line that its host repeats.

    A line is repeated when more than the share ``max_share`` of the host's
    distinct texts hold it, and more than ``max_documents`` of them; copies of
    one text count once. ``removed`` lists the hashes of such lines. Null is a host of its own.
    """
    # A host that is null gets a key that no other host can have.
    host = F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit(""))
    lines = F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), normalised))
    texts = docs.where(F.col(text_col).isNotNull())
    keys = F.xxhash64(host).alias("host"), F.xxhash64(F.col(text_col)).alias("copy")
    sizes = texts.select(*keys).groupBy("host").agg(F.countDistinct("copy").alias("size"))
    each = texts.select(
        F.col(id_col).alias("id"), *keys,
        F.explode(F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.xxhash64(x))).alias("line"),
    )
    repeated = (
        each.groupBy("host", "line").agg(F.countDistinct("copy").alias("documents"))
        .where(F.col("documents") > max_documents).join(sizes, "host")
        .where(F.col("documents") > max_share * F.col("size")).select("host", "line")
    )
    return each.join(repeated, ["host", "line"]).groupBy("id").agg(F.collect_set("line").alias("removed"))


def judge_documents(
    docs: DataFrame, max_documents: int = 3, min_left: float = 0.3,
    id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_share: float = 0.05,
) -> DataFrame:
    """Statistics, cleaned text and verdict of every document, one row per input row.

    A document fails the base rules with under 50 words or with more than half
    of its words in repeated windows. Otherwise it is kept if at least
    ``min_left`` of its characters in words remain once the lines that its host
    repeats (see ``frequent_lines``) are gone. ``text`` is what remains and
    ``removed_chars`` counts what the words lost. Rows that share an id share
    the lines removed. Null and empty texts fail; an empty table gives no rows.
    """
    found = text_statistics(F.col(text_col))
    measured = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *[c.alias(n) for n, c in found.items()])
    removed = frequent_lines(docs, max_documents, id_col, text_col, host_col, max_share)
    kept_lines = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains("removed", F.xxhash64(normalised(x))), F.lit(False)))
    cleaned = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept_lines, "\n"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.join(removed, "id", "left")
        .select(
            F.col("id").alias(id_col), cleaned.alias("text"), "counts.n_words", "word_chars",
            "n_symbols", "n_dup_lines", "counts.n_repeat_words",
        )
        .withColumn("removed_chars", F.col("word_chars") - F.coalesce(_solid_chars(F.col("text")), F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("word_chars") - F.col("removed_chars") >= min_left * F.col("word_chars")))
    )
