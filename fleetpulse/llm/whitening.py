"""Whitening of embeddings on their strongest directions.

The directions are eigenvectors of the covariance, found by Chebyshev-filtered
subspace iteration. The covariance itself is never built: one pass over the
stored vectors multiplies it with a narrow block of directions, and every task
returns only a block of that size. A polynomial of the covariance, evaluated by
its three-term recurrence with one pass for each degree, damps the directions
that are not wanted. QR and a Rayleigh-Ritz step then give the best directions
of the block, until their residuals certify them to double precision.

Vectors are centred before they are multiplied, so large means cost no digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.tables import saved

COMPONENTS = 8
EXTRA = 24  # further directions in the block, which sharpen the filter
TOLERANCE = 1e-13  # largest residual, relative to the largest eigenvalue
_DEGREE, _ROUNDS, _BOUND_STEPS = 10, 60, 12
_BLOCK_BYTES = 4 << 20
_SEED = 13

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Whitening:
    """The strongest directions of a table of vectors."""

    n: int
    sums: np.ndarray  # of each dimension, exact
    variances: np.ndarray  # eigenvalues, falling
    directions: np.ndarray  # unit eigenvectors, as columns
    total_variance: float
    passes: int

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of vectors (rows)."""
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.variances)


def integer_blocks(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Store usable vectors as blocks of whole numbers: ids, and x = floor(1024 c) + 100000.

    Left out are null vectors and those with a null or non-finite entry. If
    lengths differ, the most frequent one counts (of equally frequent ones, the
    longest) and vectors of other lengths are left out. Entries lie within
    +-2**40.
    """
    entry = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("vec_id"), entry.alias("v")).where("size(v) > 0 AND forall(v, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('inf'))")
    common = rows.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width = common.width if common else 0
    whole = rows.where(F.size("v") == width).select("vec_id", F.transform("v", lambda c: F.floor(c * 1024) + 100_000).alias("x"))
    kind = vectors.schema[id_col].dataType.simpleString()
    return saved(whole.mapInArrow(_pack, f"vec_ids array<{kind}>, width int, x binary"), "vectors")


def _pack(batches: Batches) -> Batches:
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            width = len(batch["x"][start])
            part = batch.slice(start, max(1, _BLOCK_BYTES // (8 * width)))
            first = part["x"].offsets.to_numpy()
            x = part["x"].values.slice(first[0], first[-1] - first[0]).to_numpy(zero_copy_only=False)
            small = x.astype(np.int32)
            x = small if (small == x).all() else x
            ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["vec_id"])
            yield pa.RecordBatch.from_arrays([ids, pa.array([width], pa.int32()), pa.array([x.tobytes()])], names=["vec_ids", "width", "x"])
            start += len(part)


def _matrices(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for width, n, x in zip(batch["width"].to_pylist(), batch["n"].to_pylist(), batch["x"], strict=True):
            data = x.as_buffer()
            yield np.frombuffer(data, dtype=np.int32 if data.size == 4 * n * width else np.int64).reshape(n, width)


def _total(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all blocks; tasks add up their own blocks first."""
    names = [f"c{k}" for k in range(columns)]

    def run(batches: Batches) -> Batches:
        total = None
        for x in _matrices(batches):
            total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, total.T.copy())], names=["row", *names])

    rows = blocks.select("width", F.size("vec_ids").alias("n"), "x").mapInArrow(run, ", ".join(["row long", *(f"{c} {kind}" for c in names)]))
    summed = rows.groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).toPandas().sort_values("row")
    return summed[names].to_numpy()


def _lowest_eigenvalue(apply: Callable[[np.ndarray], np.ndarray], width: int) -> float:
    """A lower bound of the spectrum, from a few Lanczos steps."""
    q = np.random.default_rng(_SEED).standard_normal((width, 1))
    basis, diagonal, beside = [q / np.linalg.norm(q)], [], []
    for _ in range(min(_BOUND_STEPS, width)):
        w = apply(basis[-1])
        diagonal.append(float((basis[-1].T @ w)[0, 0]))
        known = np.hstack(basis)
        for _ in range(2):
            w -= known @ (known.T @ w)
        beside.append(float(np.linalg.norm(w)))
        if beside[-1] <= 1e-12 * max(diagonal):
            beside[-1] = 0.0
            break
        basis.append(w / beside[-1])
    tridiagonal = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    return max(0.0, float(np.linalg.eigvalsh(tridiagonal)[0]) - beside[-1])


def _filtered(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """The Chebyshev polynomial that is small on [low, high] and 1 at ``top``, times ``block``.

    ``image`` is the covariance times ``block``, known from the step before.
    """
    half, middle = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - middle)
    before, now = block, (image - middle * block) * (scale / half)
    for _ in range(_DEGREE - 1):
        after = 1 / (2 / first - scale)
        before, now = now, 2 * after / half * (apply(now) - middle * now) - scale * after * before
        scale = after
    return now


def fit_whitening(blocks: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The strongest directions of the vectors that ``integer_blocks`` stored.

    Returns None without a vector. Directions in which the vectors do not differ
    can't be whitened and are left out, as are those whose variance is lost in the
    rounding of the strongest (a share below 1e-12). The driver holds blocks of at most
    ``components + EXTRA`` directions.
    """
    size = blocks.agg(F.sum(F.size("vec_ids")).alias("n"), F.max("width").alias("width")).first()
    if not size.n:
        return None
    n, width, passes = size.n, size.width, 0
    sums = _total(blocks, lambda x: x.sum(axis=0, dtype=np.int64)[:, None], 1, "long")[:, 0]
    mean = sums / n
    spread = _total(blocks, lambda x: np.square(x - mean).sum(axis=0)[:, None], 1)[:, 0].sum() / n

    def apply(q: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _total(blocks, part, q.shape[1]) / n

    if not spread:
        return Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), 0.0, passes)
    block = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((width, min(width, components + EXTRA))))[0]
    low = _lowest_eigenvalue(apply, width) if block.shape[1] < width else 0.0
    for _ in range(_ROUNDS):
        image = apply(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:components]
        if (residual <= TOLERANCE * values[0]).all():
            break
        block = np.linalg.qr(_filtered(apply, block, image, low, values[-1], values[0]))[0]
    else:
        raise ArithmeticError(f"directions not certified after {passes} passes: residuals {residual}")
    used = int((values[:components] > 1e-12 * values[0]).sum())
    return Whitening(n, sums, values[:used], block[:, :used], spread, passes)


def _whiten(model: Whitening, identity_error: float) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        k = len(model.variances)
        for batch in batches:
            for ids, x in zip(batch["vec_ids"], _matrices(iter([batch])), strict=True):
                away = model.n * x.astype(np.int64) - model.sums
                fits = float(np.abs(away).max()) ** 2 * away.shape[1] < 2**62
                deviation = (away * away).sum(axis=1) if fits else (away.astype(object) ** 2).sum(axis=1)
                each = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(each), model.n)),
                        pa.array(deviation).cast(pa.decimal128(38, 0)).take(pa.array(each)) if fits else pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(pa.array(each)),
                        pa.array(model.project(x).reshape(-1)),
                        pa.array(np.tile(model.variances / model.total_variance, len(x))),
                        pa.array(np.full(len(each), identity_error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector on the strongest directions.

    Returns one row for each usable vector (see ``integer_blocks``) and
    component: vec_id, component (from 1, strongest first), n (vectors in the
    fit), deviation (exact squared distance from the mean, times n squared),
    whitened, explained (the component's share of all variance) and
    identity_error (how far the covariance of the whitened vectors is from the
    identity). Repeated rows count, and come back, as often as they occur; null
    ids are kept. Directions of equal variance come in any order. No vectors, or
    only equal ones, give no rows. Other columns are not read.
    """
    blocks = integer_blocks(vectors, id_col, vector_col)
    model = fit_whitening(blocks, components)
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)

    def product(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return y.T @ y

    covariance = _total(blocks, product, len(model.variances)) / model.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return blocks.select("vec_ids", "width", F.size("vec_ids").alias("n"), "x").mapInArrow(_whiten(model, error), schema)
