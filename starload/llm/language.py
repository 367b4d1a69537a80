"""Language identification: known words first, character n-grams for the rest.

A word that the training texts hold scores by its log frequency in each
language. An unseen word falls back to the longest character n-grams that are
known: first those of four characters, then three, two and one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrow_rows import map_texts
from starload.session import ship_package

UNDETERMINED = "und"
LONGEST_GRAM = 4
# A word or n-gram that a language lacks counts as this many occurrences there.
ABSENT = 0.1


@dataclass
class LanguageModel:
    """Log frequencies by language, in the order of ``languages``.

    ``entries[0]`` holds words, ``entries[n]`` the character n-grams of length n
    (words are framed by ``^`` and ``$``).
    """

    languages: list[str] = field(default_factory=list)
    entries: list[dict[str, tuple[float, ...]]] = field(default_factory=lambda: [{} for _ in range(LONGEST_GRAM + 1)])

    def score_word(self, word: str) -> Iterable[float]:
        if known := self.entries[0].get(word):
            return known
        framed = f"^{word}$"
        for n in range(LONGEST_GRAM, 0, -1):
            grams = self.entries[n]
            found = [v for i in range(len(framed) - n + 1) if (v := grams.get(framed[i:i + n]))]
            if found:
                return [sum(x) / len(found) for x in zip(*found, strict=True)]
        return [0.0] * len(self.languages)


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    max_documents: int = 2000,
) -> LanguageModel:
    """Learn from labelled documents (rows without a language or text teach nothing).

    About ``max_documents`` documents of each language are used, chosen by a
    hash of their id. All their words and n-grams are kept. The number of
    documents bounds the model, so it can be collected and sent to tasks.
    """
    labelled = docs.select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel()
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, max_documents / sizes[k])])
    draw = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1_000_003)) / 1_000_003
    words = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("entry"))
        .groupBy("lang", "entry").agg(F.count("*").alias("n"))
    )
    # A small table of words makes many n-grams: spread it over all cores first.
    spread = words.repartition(docs.sparkSession.sparkContext.defaultParallelism, "entry")
    places = spread.select("lang", "n", F.concat(F.lit("^"), "entry", F.lit("$")).alias("word")).select(
        "lang", "n", "word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("at")
    )
    grams = [
        F.when(F.col("at") + size - 1 <= F.length("word"), F.substring("word", F.col("at"), F.lit(size)))
        for size in range(1, LONGEST_GRAM + 1)
    ]
    counted = (
        places.select("lang", "n", F.explode(F.array(*grams)).alias("entry")).where("entry IS NOT NULL")
        .groupBy("lang", "entry").agg(F.sum("n").alias("n")).withColumn("size", F.length("entry"))
        .unionByName(words.withColumn("size", F.lit(0)))
    )
    position = {k: i for i, k in enumerate(languages)}
    counts: list[dict[str, list[float]]] = [{} for _ in range(LONGEST_GRAM + 1)]
    rows = counted.select("lang", "size", "entry", "n").toArrow()
    for lang, size, entry, n in zip(*(c.to_pylist() for c in rows.columns), strict=True):
        counts[size].setdefault(entry, [ABSENT] * len(languages))[position[lang]] = n
    model = LanguageModel(languages)
    for size, found in enumerate(counts):
        totals = [sum(x) for x in zip(*found.values(), strict=True)]
        # Rare entries have few different counts: those with the same counts share one tuple.
        logs = {v: tuple(math.log(c / t) for c, t in zip(v, totals, strict=True)) for v in set(map(tuple, found.values()))}
        model.entries[size] = {k: logs[tuple(v)] for k, v in found.items()}
    return model


class PartScores:
    """Scores of the parts between white space, as rows of one growing array.

    Row 0 stands for every part without a letter.
    """

    def __init__(self, model: LanguageModel, limit: int = 200_000):
        self.model, self.limit = model, limit
        self.find_words = regex.compile(r"\p{L}+").findall
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages)))
        self.used = 1

    def row(self, part: str) -> int:
        words = self.find_words(part.lower())
        if not words:
            return 0
        if self.used == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        for word in words:
            self.scores[self.used] += self.model.score_word(word)
        self.used += 1
        return self.used - 1

    def predict(self, text: str | None) -> tuple[str, float]:
        if len(self.rows) > self.limit:
            self.clear()
        rows, parts = self.rows, (text or "").split()
        for part in parts:
            if part not in rows:
                rows[part] = self.row(part)
        at = np.fromiter(map(rows.__getitem__, parts), np.int64, len(parts))
        if not self.model.languages or not at.any():
            return UNDETERMINED, 0.0
        total = self.scores[at].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, lang_pred, score``, one row per input row.

    The whole text counts. ``score`` is the probability of the predicted
    language among the learned ones. A null text, one without a letter, and
    any text under an empty model give ``und`` with score 0. Of languages with
    equal scores the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        parts = PartScores(shared.value)
        return lambda texts: [parts.predict(text) for text in texts]

    return map_texts(
        docs.select(id_col, text_col), make, pa.schema([("lang_pred", pa.string()), ("score", pa.float64())]),
        "lang_pred string, score double",
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose text has a language with at least ``min_score``; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        parts = PartScores(shared.value)
        for texts in batches:
            yield pd.Series([parts.predict(text)[1] for text in texts], dtype="float64")

    return docs.where(score(F.col(text_col)) >= min_score)
