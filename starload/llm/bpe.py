"""Byte-pair encoding with a segment tree, and decoding.

A word starts as single bytes. The leaves of a segment tree hold the merge
rank of each adjacent pair, every inner node the least of its children, so
the root names the leftmost pair of the lowest rank. A merge changes at most
three leaves, each updated in logarithmic time. Merging ends when the root
holds no rank. A word of n bytes costs n log n, however odd it is.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starload.llm.arrow_rows import WordCache, map_texts

NO_PAIR = 1 << 62
# Children of a tree node: few enough for one quick minimum, and short words need a root alone.
FAN = 16
# How pre-tokenization cuts lower-cased text into words; white space is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
SPACE = regex.compile(r"\p{White_Space}+")
SEPARATORS = regex.compile("[\x1c-\x1f]")


def refresh(levels: list[list[int]], leaf: int) -> None:
    """Renew the nodes above a changed leaf, up to the first that stays as it was."""
    for below, level in zip(levels, levels[1:], strict=False):
        leaf //= FAN
        low = min(below[leaf * FAN:(leaf + 1) * FAN])
        if level[leaf] == low:
            break
        level[leaf] = low


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordPairEncoder:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file.

    Covers lower-casing word-level BPE with a word-end suffix: NFC, lower
    case, the split pattern above, bytes as characters, ranked merges.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.tokens = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        letters = byte_characters()
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + suffix] for c in letters]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.find_words = regex.compile(WORDS).findall
        special = sorted(self.special, key=len, reverse=True)
        self.find_special = regex.compile(f"({'|'.join(map(regex.escape, special))})")

    def merge(self, word: str) -> bytes:
        """Token ids of one word, packed as little-endian unsigned 32-bit integers."""
        data = word.encode("utf-8", "surrogatepass")
        last = len(data) - 1
        symbols = [*map(self.inner.__getitem__, data[:last]), self.final[data[last]]]
        find, shift = self.merges.get, last.bit_length()
        # A leaf holds rank and position in one number: the minimum is the leftmost lowest rank.
        leaves = [
            (found[0] << shift | i) if (found := find(pair)) else NO_PAIR
            for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
        ]
        levels = [leaves]
        while len(levels[-1]) > FAN:
            below = levels[-1]
            levels.append([min(below[i:i + FAN]) for i in range(0, len(below), FAN)])
        top, tall = levels[-1], len(levels) > 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        mask = (1 << shift) - 1
        while top and (best := min(top)) != NO_PAIR:
            i = best & mask
            j = after[i]
            symbols[i] = merged = find((symbols[i], symbols[j]))[1]
            symbols[j] = -1
            k = after[i] = after[j]
            if k <= last:
                before[k] = i
                leaves[j] = NO_PAIR
                leaves[i] = found[0] << shift | i if (found := find((merged, symbols[k]))) else NO_PAIR
            else:
                leaves[i] = NO_PAIR
            if (h := before[i]) >= 0:
                leaves[h] = found[0] << shift | h if (found := find((symbols[h], merged))) else NO_PAIR
            if tall:
                for leaf in {h, i, j}:
                    if 0 <= leaf < last:
                        refresh(levels, leaf)
        kept = [s for s in symbols if s >= 0]
        return struct.pack(f"<{len(kept)}I", *kept)

    def words(self, text: str) -> list[str]:
        """The words of a text in lower case.

        Each capital is lowered by itself: a final sigma has no form of its own here.
        """
        return self.find_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def pack(self, text: str, merge: Callable[[str], bytes] | None = None) -> bytes:
        """Packed ids of a text without special tokens; ``merge`` may cache words."""
        return b"".join(map(merge or self.merge, self.words(text)))

    def encode(self, text: str, pack: Callable[[str], bytes] | None = None) -> bytes:
        """Packed ids of a text; ``pack`` may cache the parts between white space.

        No word spans white space, so each part can be encoded by itself.
        """
        pack = pack or self.pack
        found = []
        for k, part in enumerate(self.find_special.split(text) if any(s in text for s in self.special) else [text]):
            if k % 2:
                found.append(struct.pack("<I", self.special[part]))
            else:
                # str.split() also cuts at four control characters that are not white space here.
                found.extend(map(pack, SPACE.split(part) if SEPARATORS.search(part) else part.split()))
        return b"".join(found)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens as the vocabulary writes them, joined by blanks (this vocabulary has no decoder)."""
        return " ".join(map(self.tokens.__getitem__, ids))


def unpack(ids: bytes) -> tuple[int, ...]:
    return struct.unpack(f"<{len(ids) // 4}I", ids)


def as_array(ids: bytes) -> np.ndarray:
    """Packed ids as an array over the same bytes: a slice of texts holds no Python number per token."""
    return np.frombuffer(ids, "<i4")


def read_definition(path: str | None = None) -> str:
    """The JSON of a tokenizer; by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> WordPairEncoder:
    return WordPairEncoder(definition)


def _map_encoded(docs, definition, id_col, text_col, row, fields, schema) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        encoder = _encoder(shared.value)
        merge = WordCache(encoder.merge).__getitem__
        pack = WordCache(lambda part: encoder.pack(part, merge)).__getitem__
        return lambda texts: [row(encoder, encoder.encode(text or "", pack)) for text in texts]

    return map_texts(docs.select(id_col, text_col), make, fields, schema)


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the token ids of every text, one row per input row.

    A null or empty text has an empty array. ``definition`` is the tokenizer's
    JSON; it goes to the tasks, and its size does not depend on the corpus.
    """
    return _map_encoded(
        docs, definition, id_col, text_col, lambda encoder, ids: (as_array(ids),),
        pa.schema([("ids", pa.list_(pa.int32()))]), "ids array<int>",
    )


def decode(encoded: DataFrame, definition: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col, decoded``: the tokens of every id array as text; null ids count as none."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def make():
        encoder = _encoder(shared.value)
        return lambda rows: [(encoder.decode(ids or ()),) for ids in rows]

    return map_texts(encoded.select(id_col, ids_col), make, pa.schema([("decoded", pa.string())]), "decoded string")


def encoding_digests(
    docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Encode every text, decode the ids again, and return lengths and digests of both.

    Columns: ``id_col, n_tokens, ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8), then ``ids`` if ``with_ids``; one row per input row. Null texts
    count as empty.
    """

    def row(encoder: WordPairEncoder, ids: bytes) -> tuple:
        decoded = encoder.decode(unpack(ids)).encode("utf-8")
        made = len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()
        return (*made, as_array(ids)) if with_ids else made

    fields = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        fields, schema = fields.append(pa.field("ids", pa.list_(pa.int32()))), f"{schema}, ids array<int>"
    return _map_encoded(docs, definition, id_col, text_col, row, fields, schema)
