"""Near-duplicate documents by MinHash with tensored banding.

Banding needs many tables, each keyed by several minhashes. Here two small
collections of groups are computed instead, and every pair of a group from
the first and a group from the second keys one table: m + m groups serve
m x m tables. Documents that meet in a table are candidates; a link counts
only after their full shingle sets are compared.

Work per document stays small in large groups of copies. Equal sets count as
one. In each table all members are first compared with one central member
only; what is linked by then need not be compared again. What remains open
is compared where two sets share one of their rarest shingles, which every
link does: documents that merely quote the same passage are never paired.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrow_rows import slices
from starload.llm.components import connected_components
from starload.llm.word_hashes import mix, shingle_sets
from starload.session import ensure_checkpoint_dir, ship_package

GROUP = 3  # minhashes in a group; a table key holds two groups
COUNTER_BITS = 20  # shingles are counted in 2**20 counters by their first bits


def groups_needed(similarity: float, missed: float = 1e-4) -> int:
    """Groups in each collection so that a pair at ``similarity`` is missed with this probability at most."""
    return math.ceil(math.log(missed / 2) / math.log(1 - similarity**GROUP))


def _signature(shingles: np.ndarray, starts: np.ndarray, groups: int) -> np.ndarray:
    """A number for each set and each group of both collections."""
    seeds = mix(np.arange(1, 2 * groups * GROUP + 1, dtype=np.uint64))
    columns = []
    for g in range(2 * groups):
        value = np.full(len(starts), g, np.uint64)
        for seed in seeds[g * GROUP:(g + 1) * GROUP]:
            value = mix(value) ^ np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
        columns.append(mix(value))
    return np.stack(columns, axis=1)


def _digest(shingles: np.ndarray) -> bytes:
    return np.array([shingles.sum(), mix(shingles).sum()], "<u8").tobytes()


def sign_documents(docs: DataFrame, size: int, groups: int) -> DataFrame:
    """``id, n, node, first, second``: set size, digest of the set, and both collections of groups."""
    ship_package(docs.sparkSession)
    lists = pa.list_(pa.int64())

    def run(batches):
        for part in slices(batches, 1, 1 << 20):
            sets = shingle_sets(part.column(1).to_pylist(), size)
            full = [i for i, s in enumerate(sets) if len(s)]
            first, second = [None] * len(sets), [None] * len(sets)
            if full:
                lengths = np.cumsum([0, *(len(sets[i]) for i in full)])
                signed = _signature(np.concatenate([sets[i] for i in full]), lengths[:-1], groups).view(np.int64)
                for i, row in zip(full, signed, strict=True):
                    first[i], second[i] = row[:groups], row[groups:]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array(first, lists), pa.array(second, lists)],
                names=["id", "n", "node", "first", "second"],
            )

    id_type = docs.schema.fields[0].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, n bigint, node binary, first array<bigint>, second array<bigint>")


def read_sets(docs: DataFrame, size: int) -> DataFrame:
    """``node, shingles`` of every text in the second column."""
    ship_package(docs.sparkSession)
    lists = pa.list_(pa.int64())

    def run(batches):
        for part in slices(batches, 1, 1 << 20):
            sets = shingle_sets(part.column(1).to_pylist(), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_digest, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], lists)],
                names=["node", "shingles"],
            )

    return docs.mapInArrow(run, "node binary, shingles array<bigint>")


def _table_entries(signed: DataFrame) -> DataFrame:
    """``key, node, support`` for each table in which a set can meet another one.

    A pair meets in a table only if it shares a group of each collection, so
    groups that one set alone has are left out first. ``support`` tells how
    many sets share the groups of this one: the highest is the most central.
    """
    nodes = signed.where("n > 0").groupBy("node").agg(F.first("first").alias("first"), F.first("second").alias("second")).checkpoint()

    def groups(side: str) -> Column:
        return F.transform(side, lambda group: F.struct(F.lit(side == "first").alias("first"), group.alias("group")))

    held = nodes.select("node", F.explode(F.concat(groups("first"), groups("second"))).alias("x")).select("node", "x.*")
    shared = held.groupBy("group").agg(F.count("*").alias("sets")).where("sets > 1")
    met = held.join(shared, "group").groupBy("node").agg(
        F.sum("sets").alias("support"),
        F.collect_list(F.when(F.col("first"), F.col("group"))).alias("first"),
        F.collect_list(F.when(~F.col("first"), F.col("group"))).alias("second"),
    ).checkpoint()
    keys = F.flatten(F.transform("first", lambda a: F.transform("second", lambda b: F.xxhash64(a, b))))
    return met.select("node", "support", F.explode(keys).alias("key"))


def _distinct_tables(entries: DataFrame) -> DataFrame:
    """``key, center`` of the tables with several members; of tables with the same members only one.

    Close copies meet in nearly every table, and each would give the same
    pairs again. Two parities of the members' hashes tell the tables apart.
    """
    tables = entries.groupBy("key").agg(
        F.count("*").alias("sets"), F.max_by("node", F.struct("support", "node")).alias("center"),
        F.bit_xor(F.xxhash64("node")).alias("members"), F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("again"),
    ).where("sets > 1")
    return tables.groupBy("sets", "center", "members", "again").agg(F.min("key").alias("key")).select("key", "center")


def _linked(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets overlap by ``similarity`` percent."""
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    )
    return both.where(100 * F.col("common") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def near_duplicates(
    docs: DataFrame, size: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col, n_shingles, component_id, kept``, one row per input row.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``similarity`` percent of the union. ``component_id`` is the smallest
    id that links lead to; ``kept`` holds for that document. Texts without
    words are linked with nothing. Repeated ids stay in separate rows; null
    ids are never a component's smallest unless it has no other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = sign_documents(texts, size, groups_needed(similarity / 100)).checkpoint()
    entries = _table_entries(signed)
    met = entries.join(_distinct_tables(entries), "key").select("key", "node", "center").checkpoint()

    # One document of each candidate set stands for it; its text gives the full set.
    chosen = signed.join(met.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))
    sets = read_sets(texts.join(chosen.select("id").distinct(), "id", "left_semi").select("id", "text"), size).dropDuplicates(["node"]).checkpoint()

    spokes = met.where("node != center").select(F.col("center").alias("a"), F.col("node").alias("b")).distinct()
    links = _linked(spokes, sets, similarity).checkpoint()
    roots = connected_components(links)
    rest = _open_pairs(met, roots, sets, similarity).checkpoint()
    if not rest.isEmpty():
        more = _linked(rest, sets, similarity).checkpoint()
        if not more.isEmpty():
            roots = connected_components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    placed = signed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("smallest"))
    component = F.coalesce("smallest", "id")
    return placed.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def rarest(shingles: np.ndarray, counts: np.ndarray, similarity: int) -> np.ndarray:
    """The rarest shingles of a set: as many as a linked set cannot all lack.

    A linked set shares at least ``similarity`` percent of these shingles.
    Sorted alike everywhere, the first shared one is among the rarest of both.
    """
    shared = -(-similarity * len(shingles) // 100)
    order = np.lexsort((shingles, counts[shingles >> np.uint64(64 - COUNTER_BITS)]))
    return shingles[order[:len(shingles) - shared + 1]]


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall to each counter; their number is fixed."""
    counter = F.shiftrightunsigned("shingle", 64 - COUNTER_BITS).alias("counter")
    found = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter).agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_shingles(members: DataFrame, counts: np.ndarray, similarity: int) -> DataFrame:
    """``shingle, node, root, n, rest`` for the rarest shingles of ``members`` (``node, root, shingles``).

    ``n`` is the size of the set, ``rest`` how many shingles are not rarer than this one.
    """
    counters = members.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        for part in batches:
            lists = part.column(2)
            values = lists.values.to_numpy().view(np.uint64)
            rare = [rarest(values[a:b], counters.value, similarity) for a, b in pairwise(lists.offsets.to_pylist())]
            rows = pa.array(np.repeat(np.arange(len(rare)), [len(x) for x in rare]))
            shingles = np.concatenate([values[:0], *rare]).view(np.int64)
            sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
            rest = np.concatenate([sizes[:0], *(n - np.arange(len(x)) for n, x in zip(sizes, rare, strict=True))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles), part.column(0).take(rows), part.column(1).take(rows), pa.array(sizes).take(rows), pa.array(rest)],
                names=["shingle", "node", "root", "n", "rest"],
            )

    return members.mapInArrow(run, "shingle bigint, node binary, root bigint, n bigint, rest bigint")


def _open_pairs(met: DataFrame, roots: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs of sets that may still be linked, though in different components.

    Only members of tables that hold several components are looked at. The
    first shingle that a linked pair shares must leave enough shingles in both
    sets for the whole overlap, and in the smaller set (``a``) even enough for
    a partner of its own size.
    """
    placed = met.join(roots, "node", "left").select("key", "node", F.xxhash64(F.coalesce("root", "node")).alias("root"))

    def mixed(rows: DataFrame, key: str) -> DataFrame:
        several = rows.groupBy(key).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        return rows.join(several, key, "left_semi")

    members = mixed(placed, "key").select("node", "root").distinct().join(sets, "node").select("node", "root", "shingles")
    entries = mixed(_rare_shingles(members, _shingle_counts(sets), similarity).checkpoint(), "shingle")
    small, large = (entries.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "root", "n", "rest")]) for s in "ab")
    small = small.where((100 + similarity) * F.col("rest_a") >= 2 * similarity * F.col("n_a"))
    return (
        small.join(large, "shingle")
        .where("root_a != root_b AND (n_a < n_b OR n_a = n_b AND node_a < node_b)")
        .where((100 + similarity) * F.least("rest_a", "rest_b") >= similarity * (F.col("n_a") + F.col("n_b")))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    )
