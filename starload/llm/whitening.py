"""Whitening embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X that stays distributed.
Starting from a direction v, products Xv and X'u alternate; every new vector
is made orthogonal to all earlier ones. The coefficients form a small
bidiagonal matrix whose singular values and vectors give the deviations and
the components of X.

A left vector u has one entry per row, so it is never stored: each one is X
times a short vector, which tasks apply to their rows. One scan of the rows
serves both products of a step. The driver only handles vectors as long as
an embedding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrow_rows import slices
from starload.session import ensure_checkpoint_dir, ship_package

TASK_BYTES = 8 << 20  # of vectors that are worth a task of their own in each scan
PRECISION = 1e-14  # of a converged component, against the largest deviation


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Entries as whole multiples of ``1/scale``, rounded down; null unless all are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("bigint")))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


@dataclass
class Blocks:
    """Distinct vectors, packed into blocks of rows, and their exact sums."""

    table: DataFrame
    dimension: int
    n: int
    sums: np.ndarray  # of each dimension
    squares: int  # sum of all squared entries

    @property
    def mean(self) -> np.ndarray:
        return self.sums.astype(np.float64) / self.n

    @property
    def variance(self) -> float:
        """Total variance over all dimensions, from whole numbers."""
        return (self.n * self.squares - sum(int(s) ** 2 for s in self.sums)) / self.n**2

    def scan(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``function(centred rows)`` over all blocks.

        Each task adds up its own blocks, so the driver gets one short vector per task; there are
        no more tasks than the cluster runs at a time.
        """
        mean, dimension = self.mean, self.dimension

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch.column(0):
                    part = function(np.frombuffer(block.as_py(), np.int64).reshape(-1, dimension) - mean)
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["total"])

        found = self.table.select("block").mapInArrow(run, "total array<double>").toArrow()["total"].combine_chunks()
        return _matrix(found).sum(axis=0)


def pack_distinct(vectors: DataFrame, dimension: int) -> Blocks | None:
    """Every distinct vector of the first column once; None if there is none."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            rows = _matrix(part.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows.tobytes()], pa.binary()), pa.array([len(rows)], pa.int64()),
                 pa.array([rows.sum(axis=0)], pa.list_(pa.int64())), pa.array([int((rows * rows).sum())], pa.int64())],
                names=["block", "n", "sums", "squares"],
            )

    packed = vectors.distinct().mapInArrow(pack, "block binary, n bigint, sums array<bigint>, squares bigint").checkpoint()
    total = packed.agg(F.sum("n").alias("n"), F.sum(F.col("squares").cast("decimal(38,0)")).alias("squares")).first()
    if not total["n"]:
        return None
    sums = np.zeros(dimension, np.int64)
    for row in packed.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
        sums[row["pos"]] = row["total"]
    tasks = min(-(-total["n"] * dimension * 8 // TASK_BYTES), vectors.sparkSession.sparkContext.defaultParallelism)
    return Blocks(packed.coalesce(max(1, tasks)), dimension, total["n"], sums, int(total["squares"]))


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for b in basis:
            vector = vector - (b @ vector) * b
    return vector


def principal_components(blocks: Blocks, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit directions of the greatest variance, as columns, and their variances.

    Directions without variance are no components, so there may be fewer than ``count``.

    The steps end when the components have converged and the variance not yet
    reached is less than that of the last one: no equal direction can be missed.
    """
    dimension, total = blocks.dimension, blocks.variance * blocks.n
    if total <= 0:
        return np.zeros((dimension, 0)), np.zeros(0)
    random = np.random.Generator(np.random.PCG64(1))
    right: list[np.ndarray] = []  # v of each step
    left = np.zeros((dimension, 0))  # u of each step is X times a column
    products = np.zeros((dimension, 0))  # X'u of each step
    rows: list[tuple[float, float]] = []  # diagonal of the bidiagonal matrix, and what stands right of it
    scale = total**0.5
    direction, beta = random.standard_normal(dimension), 0.0
    direction /= np.linalg.norm(direction)
    while True:
        right.append(direction)
        recent = direction - beta * left[:, -1] if beta else direction

        def step(x: np.ndarray, recent=recent, left=left) -> np.ndarray:
            u = x @ recent
            return np.concatenate([[u @ u], (x @ left).T @ u, x.T @ u])

        sums = blocks.scan(step)
        k = left.shape[1]
        # What is left of earlier u in the new one goes.
        overlap, product = sums[1:k + 1], sums[k + 1:] - products @ sums[1:k + 1]
        alpha = max(sums[0] - overlap @ overlap, 0.0) ** 0.5
        reached = alpha > PRECISION * scale
        if reached:
            left = np.column_stack([left, (recent - left @ overlap) / alpha])
            products = np.column_stack([products, product / alpha])
        else:  # v has no variance of its own
            alpha = 0.0
            left, products = np.column_stack([left, np.zeros(dimension)]), np.column_stack([products, np.zeros(dimension)])
        following = _orthogonal(products[:, -1], right)
        beta = float(np.linalg.norm(following))
        if beta <= PRECISION * scale:
            beta = 0.0
        rows.append((alpha, beta))
        steps = len(rows)
        u, deviations, v = np.linalg.svd(np.diag([a for a, _ in rows]) + np.diag([b for _, b in rows[:-1]], 1))
        wanted = min(count, steps)
        rest = total - sum(a * a + b * b for a, b in rows)
        settled = wanted == count and beta * np.abs(u[-1, :wanted]).max() <= PRECISION * scale and rest < deviations[wanted - 1] ** 2
        if steps == dimension or settled:
            found = deviations[:wanted] > 1e-12 * scale
            return (np.column_stack(right) @ v[:wanted].T)[:, found], deviations[:wanted][found] ** 2 / blocks.n
        if beta:
            direction = following / beta
        else:  # the directions so far are closed under both products: go on from a new one
            direction = _orthogonal(random.standard_normal(dimension), right)
            direction /= np.linalg.norm(direction)


def whiten(vectors: DataFrame, count: int = 4, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Project whole-number vectors on their principal components, each scaled to deviation 1.

    Returns ``id_col, component, n, deviation, whitened, explained,
    identity_error``: a row for every vector and component. Mean and
    components come from the distinct vectors, ``n`` of them. ``deviation``
    sums ``(n * x - sum)**2`` over the dimensions exactly. ``explained`` is the
    component's share of all variance. ``identity_error`` is how far the
    covariance of the whitened vectors is from the identity, at most.

    Rows with a null or empty vector are left out, as are vectors of another
    length than most. Repeated rows stay. Vectors that are all equal have no
    component, and so no rows.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(F.size("x") > 0)
    id_type = rows.schema["id"].dataType.simpleString()
    result = (
        f"id {id_type}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    lengths = rows.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("rows"))
    usual = lengths.agg(F.max_by("length", F.struct("rows", "length"))).first()[0]
    rows = rows.where(F.size("x") == (usual or 0))
    blocks = pack_distinct(rows.select("x"), usual) if usual else None
    components, variances = principal_components(blocks, count) if blocks else (np.zeros((0, 0)), [])
    k = len(variances)
    if not k:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    n, mean, sums = blocks.n, blocks.mean, blocks.sums
    scaled = components / np.sqrt(variances)
    middle = blocks.scan(lambda x: (x @ scaled).sum(axis=0)) / n
    covariance = blocks.scan(lambda x: ((x @ scaled - middle).T @ (x @ scaled - middle)).ravel()) / n
    error = float(np.abs(covariance.reshape(k, k) - np.eye(k)).max())
    explained = variances / blocks.variance
    squared_sums = sum(int(s) ** 2 for s in sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            x = _matrix(part.column(1))
            # The sum of (n x - s)^2, multiplied out: the whole numbers outgrow 64 bits for large n.
            each = zip((x * x).sum(axis=1).tolist(), (x @ sums).tolist(), strict=True)
            deviation = [Decimal(n * n * squares - 2 * n * crossed + squared_sums) for squares, crossed in each]
            take = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(take)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(take), n)), pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(take)),
                 pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(take), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, result).withColumnRenamed("id", id_col)
