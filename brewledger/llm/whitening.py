"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Each step takes the centred rows X once: every task forms u = Xv for its rows and adds up its part of
Xᵀu. A vector u is as long as the table, so it is never stored: it stays a combination of X's
columns, and its products with earlier ones follow from Xᵀu. Both families of vectors are fully
reorthogonalised. The singular values of the small bidiagonal matrix that results are the
components' deviations, and its vectors turn into the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Values smaller than this part of the largest are rounding errors of no spread at all.
NOTHING = 1e-13


class Whitening(NamedTuple):
    """What whitening needs: the number of distinct rows, their sums, the components as columns, each one's
    variance and part of the whole variance, and how far the whitened rows' covariance is from the identity."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def steps_of(embedding: Column, steps_a_unit: int = 256) -> Column:
    """Each entry rounded down to whole steps; NULL if the vector or an entry is NULL or not finite."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * steps_a_unit)))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum of ``part(rows)`` over all blocks; a task sends one row for each of its entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(np.frombuffer(b.as_buffer(), np.int64).reshape(-1, width)) for batch in batches for b in batch.column(0)]
        if sums:
            whole = sum(sums)
            values = pa.array(whole) if kind == "double" else pa.array(map(Decimal, whole.tolist()), pa.decimal128(38, 0))
            yield pa.record_batch({"place": np.arange(len(whole)), "value": values})
    rows = blocks.mapInArrow(run, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return [value for _, value in sorted(rows)]


def _apart(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its parts along ``basis``; twice, as rounding leaves some of them the first time."""
    for _ in range(2 if basis else 0):
        vector = vector - (np.array(basis) @ vector) @ np.array(basis)
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], width: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions V as columns and an upper bidiagonal B with XV = UB, given ``product(w) = Xᵀ(Xw)``.

    U's columns are Xw for the vectors w kept here. Where a direction leads nowhere new, the
    next starts afresh, so that all ``width`` steps find every singular value, repeated ones too.
    """
    draw = np.random.default_rng(7)
    rights, lefts, images = [], [], []
    b = np.zeros((steps, steps))
    right, beta = draw.standard_normal(width), 0.0
    right /= np.linalg.norm(right)
    for k in range(steps):
        rights.append(right)
        left = right - beta * lefts[-1] if k else right
        image = product(left)
        for _ in range(2 if k else 0):
            along = np.array(lefts) @ image
            left, image = left - along @ np.array(lefts), image - along @ np.array(images)
        alpha = np.sqrt(max(left @ image, 0.0))
        if alpha <= NOTHING * b.max(initial=0):
            alpha, left, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            left, image = left / alpha, image / alpha
        lefts.append(left)
        images.append(image)
        b[k, k] = alpha
        if k + 1 < steps:
            rest = _apart(image - alpha * right, rights)
            beta = np.linalg.norm(rest)
            if beta <= NOTHING * b.max():
                beta, rest = 0.0, _apart(draw.standard_normal(width), rights)
            right = rest / np.linalg.norm(rest)
            b[k, k + 1] = beta
    return np.array(rights).T, b


def fit(vectors: DataFrame, components: int, steps: int | None = None) -> Whitening | None:
    """The leading components of the distinct rows of ``vectors(x array<bigint>)``, all of one length.

    Each step reads the rows once. There are as many steps as entries unless ``steps`` says
    fewer, which suits wide vectors whose leading components stand out. None if there is no row.
    Fewer components result where the rows spread in fewer directions.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            if len(lists):
                yield pa.record_batch({"block": [lists.flatten().to_numpy(zero_copy_only=False).astype("<i8").tobytes()],
                                       "n": pa.array([len(lists)], pa.int64())})
    blocks = stored(vectors.select("x").distinct().mapInArrow(pack, "block binary, n bigint"))
    n, size = blocks.agg(F.sum("n"), F.sum(F.length("block"))).first()
    if not size:
        return None
    width = size // 8 // n
    blocks = blocks.select("block")
    sums = [int(s) for s in _total(blocks, width, lambda x: x.astype(object).sum(0) if np.abs(x.astype(float)).max() > 2.0**40
                                   else x.sum(0).astype(object), "decimal(38,0)")]
    mean = np.array([s / n for s in sums])

    def product(w: np.ndarray) -> np.ndarray:
        return np.array(_total(blocks, width, lambda x: ((x - mean) @ w) @ (x - mean)))
    rights, b = bidiagonalise(product, width, min(width, steps or width))
    _, deviations, inner = np.linalg.svd(b)
    found = [i for i, s in enumerate(deviations[:components]) if s > 1e-7 * deviations[0]]
    axes, variances = rights @ inner[found].T, deviations[found] ** 2 / n

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ (axes / np.sqrt(variances))
        return np.append((white.T @ white).ravel(), ((x - mean) ** 2).sum())
    *covariance, whole = np.array(_total(blocks, width, spread)) / n
    error = np.abs(np.reshape(covariance, (len(found), -1)) - np.eye(len(found))).max() if found else 0.0
    return Whitening(n, sums, axes, variances, variances / whole if found else variances, float(error))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal | None]:
    """The exact sum of (n x - S)² of each row; None beyond 38 digits."""
    reach = n * int(np.abs(x.astype(float)).max()) + max(map(abs, sums))
    kind = np.int64 if reach * reach * len(sums) < 2**62 else object
    apart = x.astype(kind) * n - np.array(sums, dtype=kind)
    return [Decimal(d) if d < 10**38 else None for d in (apart * apart).sum(1).tolist()]


def whiten(vectors: DataFrame, components: int = 4, steps: int | None = None) -> DataFrame:
    """The whitened coordinates of ``vectors(vec_id, embedding)``, a row for each vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``, ``deviation`` decimal,
    ``whitened``, ``explained`` and ``identity_error``. Vectors that are NULL, empty, shorter than the longest or
    hold NULL or non-finite entries are left out. Repeated vectors count once in the fit, and each
    has its rows in the result. Vectors that are all equal have no components, so no rows.
    """
    rows = vectors.select("vec_id", steps_of(F.col("embedding")).alias("x")).where("size(x) > 0")
    width = rows.agg(F.max(F.size("x"))).first()[0]
    rows = rows.where(F.size("x") == F.lit(width))
    model = fit(rows, components, steps)
    schema = "vec_id bigint, deviation decimal(38,0), whitened array<double>"
    if model is None:
        model = Whitening(0, [], np.empty((0, 0)), np.empty(0), np.empty(0), 0.0)
    mean = np.array([s / model.n for s in model.sums])
    axes = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1), len(mean))
                yield pa.record_batch({"vec_id": batch.column(0),
                                       "deviation": pa.array(_deviations(x, model.n, model.sums), pa.decimal128(38, 0)),
                                       "whitened": pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))})
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (rows.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(run, schema)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
