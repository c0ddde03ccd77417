"""Whitening of embeddings by their leading principal components.

The components come from a Chebyshev-filtered subspace iteration. Vectors stay
on the executors: the driver only sees products of the covariance with a narrow
matrix, each of them one pass over the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

LARGEST = 2.0**40  # entries beyond this would leave exact whole-number sums
PIECE_ENTRIES = 1 << 21
SPARE, DEGREE, BOUND_STEPS = 40, 6, 10
CERTAIN, PLAIN = 1e-14, 1e-11
MOST_ROUNDS = 200


def _pieces(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    step = max(1, PIECE_ENTRIES // width)
    for batch in batches:
        for lo in range(0, batch.num_rows, step):
            part = batch.slice(lo, step)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(rows: DataFrame, width: int, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray],
           kind: str = "double") -> np.ndarray:
    """Add up ``part(vectors)``, a matrix of this shape, over all vectors."""
    names = [f"c{j}" for j in range(shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _pieces(batches, width):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0])), *[pa.array(c) for c in total.T.copy()]],
                                             names=["line", *names])

    sums = (
        rows.select("x").mapInArrow(run, ", ".join(["line long", *[f"{c} {kind}" for c in names]]))
        .groupBy("line").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    )
    order = np.argsort(sums["line"].to_numpy())
    return np.stack([sums[c].to_numpy() for c in names], axis=1)[order]


def _least_eigenvalue(times: Callable[[np.ndarray], np.ndarray], width: int, rng: np.random.Generator) -> float:
    """A lower bound of the spectrum from a few Lanczos steps."""
    basis = [np.linalg.qr(rng.standard_normal((width, 1)))[0]]
    images = []
    for _ in range(min(BOUND_STEPS, width)):
        images.append(times(basis[-1]))
        rest = images[-1]
        for _ in range(2):
            for done in basis:
                rest = rest - done * (done.T @ rest)
        size = float(np.linalg.norm(rest))
        if size <= CERTAIN * float(np.linalg.norm(images[0])):
            break
        basis.append(rest / size)
    known = np.hstack(basis[: len(images)])
    values, vectors = np.linalg.eigh(known.T @ np.hstack(images))
    return max(0.0, float(values[0] - abs(vectors[-1, 0]) * size))


def components(times: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit eigenvectors (as
    columns) of the symmetric matrix that ``times`` multiplies with.

    Each round applies a Chebyshev polynomial of the matrix that stays small over
    the unwanted part of the spectrum and grows fast above it, makes the result
    orthogonal and solves the small problem within it (Rayleigh-Ritz). It ends when
    all residuals are at rounding level relative to the greatest eigenvalue.
    """
    rng = np.random.default_rng(seed)
    low = _least_eigenvalue(times, width, rng)
    block = np.linalg.qr(rng.standard_normal((width, min(width, count + SPARE))))[0]
    last = np.inf
    for _ in range(MOST_ROUNDS):
        image = times(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = float(values[0])
        if top <= 0:
            return values[:0], block[:, :0]
        worst = float(np.linalg.norm(image - block * values, axis=0)[:count].max()) / top
        if worst <= CERTAIN or (worst <= PLAIN and worst > last / 2):
            return values[:count], block[:, :count]
        last = worst
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, CERTAIN * top)
        first = scale = half / (top - middle)
        before, block = block, (image - middle * block) * (scale / half)
        for _ in range(1, DEGREE):
            step = 1 / (2 / first - scale)
            before, block = block, (times(block) - middle * block) * (2 * step / half) - before * (scale * step)
            scale = step
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"the components did not settle within {MOST_ROUNDS} rounds")


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", count: int = 8,
             scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Every vector's coordinates along the ``count`` leading principal components,
    each scaled to variance 1; one row per vector and component.

    Entries are first put on a whole-number grid, ``floor(scale * entry) + offset``,
    so that counts, sums and ``deviation`` (the sum over dimensions of
    ``(n * x - sum) ** 2``) are exact and centring loses nothing to a large mean.
    ``deviation`` is null where 64 bits can't hold it. ``explained`` is the component's
    share of the total variance, and ``identity_error`` the largest entry by which the
    covariance of all ``whitened`` values differs from the identity.

    Vectors that are null, or hold null, NaN, infinite or astronomically large
    entries (2**40 grid steps), are left out, as are those of another length than most. Directions
    without variance give no component, so equal vectors and an empty table give
    an empty result.
    """
    x = F.transform(F.col(vector), lambda c: c.cast("double") * scale)
    fits = F.forall(x, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    clean = vectors.where(fits & (F.size(vector) > 0)).select(
        F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c) + offset).alias("x"))
    rows = stored(clean, "vectors")
    kind = vectors.select(id_col).schema[0].dataType.simpleString()
    schema = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    width, n = usual
    rows = rows.where(F.size("x") == width)
    whole, rest = np.divmod(_total(rows, width, (1, width), lambda x: x.sum(axis=0)[None], "long")[0], n)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            own = centred(x)
            return own.T @ (own @ block)

        return _total(rows, width, block.shape, part) / n

    variance = float(_total(rows, width, (1, width), lambda x: (centred(x) ** 2).sum(axis=0)[None]).sum()) / n
    values, axes = components(times, width, min(count, width))
    real = values > 1e-12 * variance
    values, axes = values[real], axes[:, real]
    found = len(values)
    if not found:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    axes = axes / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        own = centred(x) @ axes
        return np.column_stack([own.T @ own, own.sum(axis=0)])

    sums = _total(rows, width, (found, found + 1), spread) / n
    error = float(np.abs(sums[:, :-1] - np.outer(sums[:, -1], sums[:, -1]) - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _pieces(batches, width):
            steps = n * (x - whole) - rest  # wraps beyond 64 bits, like the sum of squares
            exact = (steps * steps).sum(axis=1)
            about = ((centred(x) * n) ** 2).sum(axis=1)
            owner = np.repeat(np.arange(len(x)), found)
            each = np.tile(np.arange(found), len(x))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owner)), pa.array((each + 1).astype(np.int32)),
                 pa.array(np.full(len(owner), n)), pa.array(exact[owner], mask=about[owner] >= 2.0**63 * (1 - 1e-9)),
                 pa.array((centred(x) @ axes).reshape(-1)), pa.array((values / variance)[each]),
                 pa.array(np.full(len(owner), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)
