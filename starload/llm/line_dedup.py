"""Removing repeated lines from a corpus that grows and shrinks.

The index keeps an exact table of references (which document holds which
line) with the count and the keeper of every line. Cuckoo filters, one per
shard of line keys, name the lines that are repeated; unlike Bloom filters
they can forget, so deleting documents brings their lines back elsewhere.
Cleaning first asks the filters, and only what passes them is looked up in
the exact table: most lines of a corpus are unique and stop there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.arrow_rows import slices
from starload.session import ensure_checkpoint_dir, ship_package

BLANKS = b" \t\n\r\x0b\x0c"
SLOTS = 4
FILTER_SCHEMA = "shard int, slots binary, spill binary"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks, A-Z lower-cased; None for a short line."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


class CuckooFilter:
    """A set of 16-byte keys, kept as 16-bit marks in one of two buckets each.

    Marks that find no place after many moves go to ``spill``, so an insertion
    never fails. A key that was inserted is always found.
    """

    def __init__(self, slots: np.ndarray, spill: np.ndarray):
        self.slots, self.spill = slots.reshape(-1, SLOTS), spill

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(2, (2 * keys // SLOTS).bit_length())
        return cls(np.zeros((buckets, SLOTS), np.uint16), np.zeros(0, np.uint64))

    def places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Mark, first and second bucket of each key."""
        parts = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
        marks = (parts[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (parts[:, 1] & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self.other(first, marks)

    def other(self, bucket, mark):
        return bucket ^ (np.asarray(mark, np.int64) * 0x5BD1E995 & len(self.slots) - 1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        marks, first, second = self.places(keys)
        wanted = marks[:, None]
        found = (self.slots[first] == wanted).any(axis=1) | (self.slots[second] == wanted).any(axis=1)
        return found | np.isin(self._spilled(first, marks), self.spill) | np.isin(self._spilled(second, marks), self.spill)

    @staticmethod
    def _spilled(bucket, mark) -> np.ndarray:
        return np.asarray(bucket, np.uint64) << np.uint64(16) | np.asarray(mark, np.uint64)

    def insert(self, keys: list[bytes]) -> None:
        for mark, first, second in zip(*map(np.ndarray.tolist, self.places(keys)), strict=True):
            at = first if (self.slots[first] == 0).any() else second
            for move in range(200):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = mark
                    break
                slot = move % SLOTS
                mark, self.slots[at, slot] = int(self.slots[at, slot]), mark
                at = int(self.other(at, mark))
            else:
                self.spill = np.append(self.spill, self._spilled(at, mark))

    def delete(self, keys: list[bytes]) -> None:
        """Forget keys that were inserted before."""
        for mark, first, second in zip(*map(np.ndarray.tolist, self.places(keys)), strict=True):
            for bucket in (first, second):
                held = np.flatnonzero(self.slots[bucket] == mark)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break
            else:
                held = np.flatnonzero(np.isin(self.spill, self._spilled([first, second], [mark, mark])))
                self.spill = np.delete(self.spill, held[:1])


def _filter_of(rows: pd.DataFrame, keys: int) -> CuckooFilter:
    if rows.empty:
        return CuckooFilter.sized(keys)
    return CuckooFilter(np.frombuffer(rows["slots"][0], np.uint16).copy(), np.frombuffer(rows["spill"][0], np.uint64).copy())


def _change_filter(rows: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    shard = int((changes if rows.empty else rows)["shard"].iloc[0])
    marks = _filter_of(rows, len(changes))
    for added in (False, True):
        keys = changes["key"][changes["added"] == added].tolist()
        if keys:
            (marks.insert if added else marks.delete)(keys)
    return pd.DataFrame({"shard": [shard], "slots": [marks.slots.tobytes()], "spill": [marks.spill.tobytes()]})


def _screen(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or asked.empty:
        return asked[["key"]].iloc[:0]
    return asked.loc[_filter_of(rows, 0).contains(asked["key"].tolist()), ["key"]]


@dataclass(frozen=True)
class LineIndex:
    """Lines of the documents inserted so far. Every change gives a new index.

    ``references`` has one row per line key and document, ``counts`` one per
    key: ``n_documents`` and ``keeper``, the largest document id. The tables
    are checkpoints in the shared folder; the index writes nothing else.
    A line counts if it has ``min_chars`` code points, and is repeated from
    ``min_documents`` documents on.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_chars: int = 40
    min_documents: int = 5
    shards: int = 256
    id_col: str = "doc_id"
    text_col: str = "text"

    @classmethod
    def empty(cls, spark: SparkSession, id_type: str = "bigint", **settings) -> LineIndex:
        ensure_checkpoint_dir(spark)
        return cls(
            spark.createDataFrame([], f"key binary, id {id_type}"),
            spark.createDataFrame([], f"key binary, n_documents bigint, keeper {id_type}"),
            spark.createDataFrame([], FILTER_SCHEMA), **settings,
        )

    def read_references(self, docs: DataFrame) -> DataFrame:
        """``key, id`` for each distinct long line of each document; ids that are null hold no lines."""
        ship_package(docs.sparkSession)
        min_chars = self.min_chars

        def run(batches):
            for part in slices(batches, 1):
                keys, rows = [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    if text:
                        own = {line_key(line, min_chars) for line in text.encode("utf-8", "surrogatepass").split(b"\n")} - {None}
                        keys.extend(own)
                        rows.extend([row] * len(own))
                ids = part.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), ids], names=["key", "id"])

        id_type = docs.schema[self.id_col].dataType.simpleString()
        chosen = docs.where(F.col(self.id_col).isNotNull()).select(self.id_col, self.text_col)
        return chosen.mapInArrow(run, f"key binary, id {id_type}")

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def _recounted(self, references: DataFrame, changed: DataFrame | None) -> LineIndex:
        """The index over ``references``; only lines in ``changed`` (all if None) can differ from now."""
        def count(rows: DataFrame) -> DataFrame:
            return rows.groupBy("key").agg(F.count("*").alias("n_documents"), F.max("id").alias("keeper"))

        often = F.col("n_documents") >= self.min_documents
        if changed is None:
            counts = count(references).checkpoint()
            moved = counts.where(often).select("key", F.lit(True).alias("added"))
        else:
            fresh = count(references.join(changed, "key", "left_semi")).checkpoint()
            counts = self.counts.join(changed, "key", "left_anti").unionByName(fresh).checkpoint()
            now, then = (x.where(often).select("key") for x in (fresh, self.counts.join(changed, "key", "left_semi")))
            moved = now.join(then, "key", "left_anti").withColumn("added", F.lit(True)).unionByName(
                then.join(now, "key", "left_anti").withColumn("added", F.lit(False)))
        filters = (
            self.filters.groupBy("shard").cogroup(moved.select(self._shard(), "key", "added").groupBy("shard"))
            .applyInPandas(_change_filter, FILTER_SCHEMA).checkpoint()
        )
        return replace(self, references=references, counts=counts, filters=filters)

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents. Lines of a document that is already there are not counted again."""
        fresh = self.read_references(docs).distinct()
        if self.references.isEmpty():
            return self._recounted(fresh.checkpoint(), None)
        fresh = fresh.join(self.references, ["key", "id"], "left_anti").checkpoint()
        return self._recounted(self.references.unionByName(fresh).checkpoint(), fresh.select("key").distinct())

    def delete(self, ids: DataFrame) -> LineIndex:
        """Take out the documents whose ids the column ``id_col`` of ``ids`` lists."""
        gone = ids.select(F.col(self.id_col).alias("id")).distinct()
        changed = self.references.join(gone, "id", "left_semi").select("key").distinct().checkpoint()
        return self._recounted(self.references.join(gone, "id", "left_anti").select("key", "id").checkpoint(), changed)

    def repeated(self, references: DataFrame) -> DataFrame:
        """``key, keeper`` of those lines in ``references`` that are repeated in the index."""
        asked = references.select("key").distinct().select(self._shard(), "key")
        passed = self.filters.groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(_screen, "key binary")
        return passed.join(self.counts, "key").where(F.col("n_documents") >= self.min_documents).select("key", "keeper")

    def clean(self, docs: DataFrame, references: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
        """``id_col, n_lines, n_dropped, text`` and the columns in ``carry``, one row per input row.

        A repeated line goes from every document but its keeper, with all its
        occurrences; other lines stay, joined by line feeds. A null or empty
        text is one empty line. ``references`` may pass on the lines of
        ``docs`` where they are known.
        """
        references = self.read_references(docs) if references is None else references
        lost = (
            references.join(self.repeated(references), "key").where(F.col("id") < F.col("keeper"))
            .groupBy("id").agg(F.collect_set("key").alias("lost"))
        )
        carried = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
        joined = docs.select(F.col(self.id_col).alias("id"), F.col(self.text_col).alias("text"), *carried).join(lost, "id", "left")
        min_chars, id_col = self.min_chars, self.id_col

        def run(batches):
            for part in slices(batches, 1):
                rows = []
                for text, keys in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                    text = text or ""
                    if not keys:
                        rows.append((text.count("\n") + 1, 0, text))
                        continue
                    lines, keys = text.encode("utf-8", "surrogatepass").split(b"\n"), set(keys)
                    kept = [line for line in lines if line_key(line, min_chars) not in keys]
                    rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "surrogatepass")))
                n_lines, n_dropped, texts = zip(*rows, strict=True)
                made = [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *made, *part.columns[3:]], names=[id_col, "n_lines", "n_dropped", "text", *carry]
                )

        id_type = docs.schema[self.id_col].dataType.simpleString()
        rest = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
        ordered = joined.select("id", "text", "lost", *[f"carried_{i}" for i in range(len(carry))])
        return ordered.mapInArrow(run, f"`{id_col}` {id_type}, n_lines bigint, n_dropped bigint, text string{rest}")

    def clean_texts(self, docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
        """``docs`` with the text that ``clean`` leaves; all other columns stay, whatever their names."""
        places = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in (self.id_col, self.text_col)}
        cleaned = self.clean(docs.withColumnsRenamed(places), references, carry=list(places.values()))
        names = {self.id_col: self.id_col, self.text_col: "text", **places}
        return cleaned.select(*[F.col(names[c]).alias(c) for c in docs.columns])
