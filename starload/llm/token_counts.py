"""Token counts by greedy longest match, in time linear in the text.

A trie of the vocabulary carries two precomputed facts per node: a failure
link, and how many pieces are popped when the match fails there. Reading a
word then only follows links and adds counts. No piece is ever built and no
character is read twice, however long the word. A character that no piece can
take counts as its UTF-8 bytes, and matching goes on after it.
"""

from __future__ import annotations

import functools
import os
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.arrow_rows import WordCache, map_texts

WORD_START = "▁"
# Added to a count for each character spelled as bytes; the tokens are what is below.
IN_BYTES = 1 << 40


def _as_bytes(char: str) -> int:
    return IN_BYTES + len(char.encode())


class LongestMatch:
    """Counts the pieces of greedy longest-match segmentation."""

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        ends: dict[int, int] = {}
        for piece in pieces:
            node = 0
            for char in piece:
                node = self.next[node].setdefault(char, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            if node:
                ends[node] = 1
        # With every character of the pieces below the root, a match can always go on.
        for char in {char for following in self.next for char in following}:
            node = self.next[0].setdefault(char, len(self.next))
            if node == len(self.next):
                self.next.append({})
            ends.setdefault(node, _as_bytes(char))
        self.fail = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    # The whole path is a piece: pop it and start afresh.
                    self.fail[child], self.popped[child] = 0, ends[child]
                    continue
                at, count = self.fail[node], self.popped[node]
                while char not in self.next[at]:
                    count += self.popped[at]
                    at = self.fail[at]
                self.fail[child], self.popped[child] = self.next[at][char], count

    def spell(self, word: str) -> tuple[int, int]:
        """Tokens of ``word``, and how many of its characters are spelled as bytes."""
        following, fail, popped = self.next, self.fail, self.popped
        node = total = 0
        for char in word:
            while (step := following[node].get(char)) is None:
                if not node:
                    total += _as_bytes(char)
                    step = 0
                    break
                total += popped[node]
                node = fail[node]
            node = step
        while node:
            total += popped[node]
            node = fail[node]
        return total % IN_BYTES, total // IN_BYTES

    def count(self, word: str) -> int:
        """Number of pieces of ``word``; 0 if the pieces cannot spell it."""
        tokens, in_bytes = self.spell(word)
        return 0 if in_bytes else tokens


def read_piece_vocabulary(path: str | None = None) -> list[str]:
    """The ordinary pieces of a sentencepiece model (control and byte pieces left out).

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@functools.lru_cache(maxsize=2)
def _automaton(pieces: tuple[str, ...]) -> LongestMatch:
    return LongestMatch(pieces)


def count_tokens(docs: DataFrame, pieces: Iterable[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and greedy word-piece tokens of every text.

    Words are runs of characters that are not white space, each read with a
    leading word-start mark. A character without a piece counts as its UTF-8
    bytes; ``n_unknown`` is the number of words with such a character.

    Returns ``id_col, n_words, n_tokens, n_unknown``, one row per input row
    (repeated rows stay). A null or empty text has zeros. The vocabulary is
    the only thing sent to the tasks; its size does not depend on the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def make():
        automaton = _automaton(shared.value)
        spelled = WordCache(lambda word: automaton.spell(WORD_START + word))

        def run(texts):
            rows = []
            for text in texts:
                counts = list(map(spelled.__getitem__, text.split())) if text else []
                rows.append((len(counts), sum(n for n, _ in counts), sum(in_bytes > 0 for _, in_bytes in counts)))
            return rows

        return run

    names = ("n_words", "n_tokens", "n_unknown")
    return map_texts(
        docs.select(id_col, text_col), make, pa.schema([(n, pa.int64()) for n in names]),
        ", ".join(f"{n} bigint" for n in names),
    )
