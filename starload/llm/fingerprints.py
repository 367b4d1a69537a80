"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases at places that depend only on a few symbols
around them, found by deterministic coin tossing. Each phrase gets a name, the
names are parsed again, and so on. Equal passages therefore get equal names in
their interior, wherever they stand. The names of two levels are summed up in
a fixed number of minima, whose agreement measures likeness.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.arrow_rows import map_texts
from starload.llm.word_hashes import mix, powers

# Minima kept of the phrase names of each level: phrases of about 9 and 27 characters.
LEVELS = {2: 16, 3: 48}
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _toss(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Labels below 6 such that neighbours differ, each from a few symbols to its left."""
    labels = names
    for _ in range(4):
        differ = np.empty_like(labels)
        differ[1:] = labels[1:] ^ labels[:-1]
        differ[starts] = 1
        low = np.bitwise_count((differ & -differ) - labels.dtype.type(1))
        labels = (2 * low + (labels >> low & labels.dtype.type(1)).astype(np.uint8)).astype(np.uint8)
    return labels


def parse_phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut sequences of 64-bit names into phrases and name those.

    ``starts`` has the first position of each sequence, none of them empty;
    the result has the same form. Runs of one symbol are taken as one first.
    """
    head = np.empty(len(names), bool)
    head[1:] = names[1:] != names[:-1]
    head[starts] = True
    at = np.flatnonzero(head)
    runs = mix(names[at] + np.diff(at, append=len(names)).astype(np.uint64) * np.uint64(_STEP))
    starts = np.searchsorted(at, starts)
    labels = _toss(runs, starts)
    rising = np.zeros(len(runs) + 1, bool)
    rising[1:-1] = labels[1:] > labels[:-1]
    rising[starts] = True  # the last symbol of a sequence never begins a phrase
    cut = rising[:-1] & ~rising[1:]
    cut[-1] = False
    cut[starts] = True
    begin = np.flatnonzero(cut)
    sums = np.zeros(len(runs) + 1, np.uint64)
    np.add.accumulate(runs * powers(_STEP, len(runs)), out=sums[1:])
    phrases = (sums[np.append(begin[1:], len(runs))] - sums[begin]) * powers(_BACK, len(runs))[begin]
    return mix(phrases), np.searchsorted(begin, starts)


def fingerprint_texts(texts: list[str | None]) -> np.ndarray:
    """One row of 16-bit minima per text; zeros for null and empty texts."""
    full = [i for i, t in enumerate(texts) if t]
    prints = np.zeros((len(texts), sum(LEVELS.values())), np.uint16)
    if not full:
        return prints
    starts = np.cumsum([0, *(len(texts[i]) for i in full[:-1])])
    joined = "".join(texts[i] for i in full).encode("utf-32-le", "surrogatepass")
    names, columns = np.frombuffer(joined, "<u4").astype(np.uint64), []
    for level in range(1, max(LEVELS) + 1):
        names, starts = parse_phrases(names, starts)
        for seed in mix(np.arange(LEVELS.get(level, 0), dtype=np.uint64) + np.uint64(1000 * level)):
            least = np.minimum.reduceat((names ^ seed) * (seed | np.uint64(1)), starts)
            columns.append(mix(least) % np.uint64(65535) + np.uint64(1))
    prints[full] = np.stack(columns, axis=1).astype(np.uint16)
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal minima, row by row: about the share of phrases that two texts have in common."""
    return (a == b).mean(axis=-1)


def to_text(prints: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in prints]


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` (hexadecimal), one row per input row.

    Equal texts have equal fingerprints; null counts as empty.
    """
    return map_texts(
        docs.select(id_col, text_col), lambda: lambda texts: [(x,) for x in to_text(fingerprint_texts(texts))],
        pa.schema([("fingerprint", pa.string())]), "fingerprint string",
    )
