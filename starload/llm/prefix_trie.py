"""The trie of turns that conversations begin with, built from blocks of turns.

Every conversation is cut into blocks of a fixed number of turns. A block's
digest covers its turns and all before them, so conversations fall into
groups by one digest for several turns. Only where the conversations of one
group go on with different blocks are those blocks taken apart, to find the
turn at which they part. Elsewhere a block is a plain chain of nodes.

The smallest member of a node owns it. Along a conversation, the nodes that
it owns come last: what stands before them is shared with a smaller one.
That makes sums over subtrees plain sums over conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrow_rows import slices
from starload.session import ensure_checkpoint_dir, ship_package

ROOT = b""
IDS_PER_CHUNK = 50_000


def gather_turns(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col, turns``: the turns ``role, text`` of every conversation, in order.

    A turn without a number comes first, and turns of one number go by role
    and text. A null role or text becomes empty. Rows without a conversation
    id belong to none.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = messages.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select(id_col, F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _blocks_of(turns: list[dict], size: int) -> Iterator[tuple[bytes, int, int, list[bytes], list[int]]]:
    """``parent, depth, before, nodes, lengths`` of each block; one without nodes if there are no turns.

    ``nodes`` are the digests of all turns up to each of the block, ``before``
    the bytes of the texts before the block.
    """
    parent, before = ROOT, 0
    for depth in range(0, len(turns) or 1, size):
        state, nodes, lengths = hashlib.blake2b(parent, digest_size=16), [], []
        for turn in turns[depth:depth + size]:
            role, text = ((turn[c] or "").encode("utf-8", "surrogatepass") for c in ("role", "text"))
            state.update(b"%d:%d:" % (len(role), len(text)) + role + text)
            nodes.append(state.digest())
            lengths.append(len(text))
        yield parent, depth, before, nodes, lengths
        parent, before = nodes[-1] if nodes else ROOT, before + sum(lengths)


def cut_blocks(conversations: DataFrame, size: int) -> DataFrame:
    """One row per conversation (``id, turns``) and block; ``last`` marks its end, ``total`` is its length in bytes.

    ``row`` numbers the conversations, so that those with one id stay apart.
    """
    ship_package(conversations.sparkSession)
    binary, long = pa.binary(), pa.int64()
    kinds = [binary, long, long, pa.list_(binary), pa.list_(long), pa.bool_(), long, long]
    names = ["id", "parent", "depth", "before", "nodes", "lengths", "last", "total", "row"]

    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for part in slices(batches, 1):
            rows, taken = [], []
            for i, turns in enumerate(part.column(1).to_pylist()):
                blocks = list(_blocks_of(turns or [], size))
                total = blocks[-1][2] + sum(blocks[-1][4])
                rows += [(*block, block is blocks[-1], total, row + i) for block in blocks]
                taken += [i] * len(blocks)
            row += part.num_rows
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(taken)), *columns], names=names)

    id_type = conversations.schema.fields[0].dataType.simpleString()
    return conversations.mapInArrow(
        run, f"id {id_type}, parent binary, depth bigint, before bigint, nodes array<binary>, lengths array<bigint>, last boolean, total bigint, row bigint"
    )


def find_nodes(blocks: DataFrame) -> DataFrame:
    """``node, parent, depth, n_convs, id, length, upto``: every node but the root.

    ``id`` is the smallest member, ``length`` the bytes of the node's last text, ``upto`` those of all its texts.
    """
    groups = (
        blocks.where(F.size("nodes") > 0).groupBy("parent", F.try_element_at("nodes", F.lit(-1)).alias("block"))
        .agg(F.count("*").alias("n_convs"), F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("depth", "before", "nodes", "lengths")])
    )
    siblings = groups.groupBy("parent").agg((F.count("*") > 1).alias("diverge"))
    groups = groups.join(siblings, "parent").checkpoint()
    turns = groups.select("diverge", "n_convs", "id", "depth", "before", "nodes", "lengths", "parent", F.posexplode("nodes").alias("at", "node")).select(
        "diverge", "node", F.when(F.col("at") == 0, F.col("parent")).otherwise(F.get("nodes", F.col("at") - 1)).alias("parent"),
        (F.col("depth") + F.col("at") + 1).alias("depth"), "n_convs", "id", F.get("lengths", "at").alias("length"),
        (F.col("before") + F.aggregate(F.slice("lengths", F.lit(1), F.col("at") + 1), F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("upto"),
    )
    parted = turns.where("diverge").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth")], F.sum("n_convs").alias("n_convs"), F.min("id").alias("id"),
        *[F.first(c).alias(c) for c in ("length", "upto")],
    )
    return turns.where("NOT diverge").drop("diverge").unionByName(parted)


def _subtree_sums(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, n_leaves, saved`` of every node, the root included.

    A conversation saves, below any of its nodes, the texts that a smaller one
    holds too. A leaf counts for all nodes on its owner's path.
    """
    owned = nodes.groupBy("id").agg(F.min(F.col("upto") - F.col("length")).alias("shared"), F.max("leaf").cast("bigint").alias("leaf"))
    placed = blocks.join(owned, "id", "left").select(
        "parent", "depth", "before", "nodes", "lengths",
        F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
    )
    # Conversations that share as much of a block are added up before it is taken apart.
    alike = placed.groupBy("parent", F.try_element_at("nodes", F.lit(-1)).alias("block"), "shared").agg(
        F.count("*").alias("n"), F.sum("leaf").alias("leaf"), *[F.first(c).alias(c) for c in ("depth", "before", "nodes", "lengths")]
    )
    above = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), (
        F.col("before") + F.aggregate(F.slice("lengths", F.lit(1), i), F.lit(0).cast("bigint"), lambda a, b: a + b)
    ).alias("above")))
    root = F.when(F.col("depth") == 0, F.array(F.struct(F.lit(ROOT).alias("node"), F.lit(0).cast("bigint").alias("above"))))
    every = F.concat(F.coalesce(root, F.slice(above, 1, 0)), above)
    return alike.select("n", "leaf", "shared", F.inline(every)).groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.col("n") * F.greatest(F.col("shared") - F.col("above"), F.lit(0))).alias("saved"),
    )


def _id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``node, id`` rows to ``node, first, ids``: runs of ids of one node, joined by commas."""

    def chunk(node: bytes, ids: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([node], pa.binary()), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])], names=["node", "first", "ids"]
        )

    node, ids = None, []
    for batch in batches:
        for at, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if ids and (at != node or len(ids) == IDS_PER_CHUNK):
                yield chunk(node, ids)
                ids = []
            node = at
            ids.append(key)
    if ids:
        yield chunk(node, ids)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of ids to ``node, ends_sha256``; only the state of one digest is held."""
    node, state, nodes, digests = None, None, [], []
    for part in slices(batches, 2):
        for at, ids in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), strict=True):
            if state is not None and at == node:
                state.update(b",")
            else:
                if state is not None:
                    nodes.append(node)
                    digests.append(state.hexdigest())
                node, state = at, hashlib.sha256()
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        nodes, digests = [], []
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def _end_digests(blocks: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of the ids of the conversations that end at each node.

    Ids are sorted and joined over all tasks; one task only digests the texts of a node, in order.
    """
    ends = blocks.where("last").select(F.coalesce(F.try_element_at("nodes", F.lit(-1)), F.lit(ROOT)).alias("node"), F.col("id.id").cast("bigint").alias("id"))
    runs = ends.repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(_id_texts, "node binary, first bigint, ids string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_id_digests, "node binary, ends_sha256 string")


def build_trie(conversations: DataFrame, block: int = 4, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Every distinct beginning of the conversations as a node, the empty one included.

    ``conversations`` has one row each, with whole-number ids and an array of
    ``role, text`` (see ``gather_turns``). Returns

    * ``id_col``, the smallest member, and ``depth``, the number of turns;
    * ``parent_<id_col>``, the parent's smallest member (null for the root);
    * ``n_convs`` members, ``n_children``, and ``n_leaves`` of the subtree;
    * ``saved_tokens``: bytes of text that the subtree holds once instead of once per member;
    * ``ends_sha256``: digest of the ids of the members that end here, ascending, joined by commas.

    A null array counts as no turns, and null roles and texts as empty. Rows
    with a null id are left out; a repeated id counts as often as it comes.
    No conversation gives no node, not even the root.
    """
    ensure_checkpoint_dir(conversations.sparkSession)
    rows = conversations.select(F.col(id_col).alias("id"), F.col(turns_col).alias("turns")).where("id IS NOT NULL")
    blocks = cut_blocks(rows, block).checkpoint().withColumn("id", F.struct("id", "row"))
    zero = F.lit(0).cast("bigint")
    root = blocks.where("depth = 0").agg(F.count("*").alias("n_convs"), F.min("id").alias("id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), zero.alias("depth"), "n_convs", "id", zero.alias("length"), zero.alias("upto"),
    )
    nodes = find_nodes(blocks).unionByName(root)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)).withColumn("leaf", F.col("n_children") == 0).checkpoint()
    above = nodes.where("NOT leaf").select(F.col("node").alias("parent"), F.col("id").alias("parent_id"))
    return (
        nodes.join(_subtree_sums(blocks, nodes), "node").join(_end_digests(blocks), "node", "left").join(above, "parent", "left")
        .select(
            F.col("id.id").alias(id_col), "depth", F.col("parent_id.id").alias(f"parent_{id_col}"), "n_convs", "n_children", "n_leaves",
            F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
