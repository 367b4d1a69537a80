"""Hashing words and word shingles of many texts at once with numpy."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
_STEP = int(_RANDOM.integers(1 << 62)) | 1
_BYTES = _RANDOM.integers(1 << 63, size=256).astype(np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(step: int, n: int) -> np.ndarray:
    out = np.full(n, step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts).

    Words are runs of characters other than blanks, tabs and line ends, with
    A-Z taken as a-z. A null text has no words.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(space[1:] != space[:-1])
    begin, end = edge[::2], edge[1::2]  # the blank before a word, and its last byte
    sums = np.add.accumulate(_BYTES[raw] * powers(_STEP, len(raw)))
    words = (sums[end] - sums[begin]) * powers(pow(_STEP, -1, 1 << 64), len(raw))[begin]
    bounds = np.cumsum([0, *(len(d) + 1 for d in data)])
    return mix(words ^ (end - begin).astype(np.uint64)), np.searchsorted(begin, bounds)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    words, bounds = word_hashes(texts)
    runs = words.copy()
    for k in range(1, size):
        runs = mix(runs[:len(words) - k]) + words[k:] if len(words) > k else runs[:0]
    runs = mix(runs)
    found = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            found.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mix(np.array([whole], np.uint64) ^ word)[0]
            found.append(np.array([whole], np.uint64))
        else:
            found.append(words[:0])
    return found
