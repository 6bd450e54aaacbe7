"""Whitening of embeddings: their strongest directions, each scaled to unit variance.

Every task reduces its centred rows to a triangular factor, block by block, and the factors are
stacked and reduced again until one is left, as wide and as high as the vectors are long. Householder
reflections make it bidiagonal, the dqds algorithm finds its singular values, and for each of the
largest ones a twisted factorisation of the tridiagonal matrix gives the direction. The covariance
matrix is never formed, so small singular values keep their accuracy.

Vectors are compared on a grid of whole numbers, which makes counts, sums and deviations exact, and
each different vector counts once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.storage import stored

_EPS = float(np.finfo(float).eps)
# Rows of a block, and factors that one task stacks.
_BLOCK = 4096
_STACK = 8
# Whole numbers up to here can be summed in a long.
_LARGEST = 2**31


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, where ``matrix`` = U B V' with U and V orthogonal."""
    a = matrix.copy()
    size = len(a)
    v = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        x = x.copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(x)
        return x / norm if norm else x

    for k in range(size):
        w = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < size - 1:
            w = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if ``shift`` is larger than the smallest value."""
    new_q, new_e = [], []
    d = q[0] - shift
    for i, coupling in enumerate(e):
        if d < 0:
            return None
        total = d + coupling
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(coupling * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix by dqds, largest first."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, taken = blocks.pop()
        while len(q) > 1:
            parts = [i for i, coupling in enumerate(e) if coupling <= _EPS**2 * (taken + q[i])]
            if parts:
                i = parts[-1]
                blocks.append((q[: i + 1], e[:i], taken))
                q, e = q[i + 1 :], e[i + 1 :]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            # The smaller eigenvalue of the last two rows is near the smallest value.
            half = (q[-2] + q[-1] + e[-1]) / 2
            product = q[-2] * q[-1]
            shift = product / (half + np.sqrt(max(half * half - product, 0.0))) if half else 0.0
            while (step := _shifted(q, e, shift)) is None:
                shift = shift / 2 if shift > _EPS * (taken + q[-1]) else 0.0
            (q, e), taken = step, taken + shift
        found += [taken + value for value in q]
    return np.sort(np.array(found))[::-1]


def _direction(diagonal: np.ndarray, above: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for a squared singular value, at right
    angles to the rows of ``others``."""
    size = len(diagonal)
    main = diagonal**2 + np.r_[0.0, above**2] - value
    side = diagonal[:-1] * above
    tiny = max(_EPS**2 * np.abs(main).max(), float(np.finfo(float).tiny))
    down, up = main.copy(), main.copy()
    for i in range(1, size):
        down[i] -= side[i - 1] ** 2 / (down[i - 1] or tiny)
        up[-i - 1] -= side[-i] ** 2 / (up[-i] or tiny)
    best, reach = None, 0.0
    for twist in np.argsort(np.abs(down + up - main), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for i in range(twist - 1, -1, -1):
            z[i] = -side[i] / (down[i] or tiny) * z[i + 1]
        for i in range(twist + 1, size):
            z[i] = -side[i - 1] / (up[i] or tiny) * z[i - 1]
        z /= np.linalg.norm(z)
        for _ in range(2):
            z -= (others @ z) @ others
        rest = np.linalg.norm(z)
        if best is None or rest > reach:
            best, reach = z / (rest or 1.0), rest
        # Equal singular values: another twist shows another of their vectors.
        if reach > 0.5:
            break
    return best - (others @ best) @ others


def principal_directions(factor: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, and its first ``count`` right singular vectors
    as rows."""
    scale = np.abs(factor).max(initial=0.0) or 1.0
    diagonal, above, v = bidiagonal(factor / scale)
    values = squared_singular_values(diagonal, above)
    found = np.empty((0, len(factor)))
    for value in values[:count]:
        found = np.vstack([found, _direction(diagonal, above, value, found)])
    return values * scale**2, found @ v.T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            yield _matrix(batch.column("x").slice(at, _BLOCK))


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for x in _blocks(batches):
        n, total = n + len(x), total + x.sum(axis=0)
    if n:
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "total": pa.array(total), "n": pa.array([n] * len(total))})


def _reduce(mean: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.empty((0, len(mean)))
        for x in _blocks(batches):
            factor = np.linalg.qr(np.vstack([factor, x - mean]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_pydict({"factor": pa.array([factor.tobytes()], pa.binary())})

    return run


def _stack(width: int):
    def run(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["factor"].to_pylist())).reshape(-1, width)
        return pa.table({"part": pa.array([table["part"][0].as_py() // _STACK], pa.int32()), "factor": pa.array([np.linalg.qr(rows, mode="r").tobytes()], pa.binary())})

    return run


class Whitening(NamedTuple):
    """What was learnt from ``n`` different vectors: their sums, the scaled directions as rows (not
    a number where there is no variance), each direction's share of the variance, and how far the
    whitened vectors' covariance is from the identity."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    explained: list[float | None]
    identity_error: float | None


def _spread(model: Whitening):
    """Sums of the whitened vectors' products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(model.directions)
        products = np.zeros((count, count))
        for x in _blocks(batches):
            w = (x - model.total / model.n) @ model.directions.T
            products += w.T @ w
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(count * count), pa.int32()), "total": pa.array(products.ravel())})

    return run


def _on_grid(vectors: DataFrame, column: str, steps: int) -> DataFrame:
    """Each row that has a vector of finite entries as the struct ``row``, and ``x``, the vector on
    the grid."""
    others = [vectors[f"`{c}`"] for c in vectors.columns if c != column] or [vectors[f"`{column}`"]]
    rows = vectors.select(F.struct(*others).alias("row"), vectors[f"`{column}`"].cast("array<double>").alias("vector"))
    fits = F.forall("vector", lambda c: F.coalesce(F.abs(c) < _LARGEST / steps, F.lit(False)))
    return rows.where((F.size("vector") > 0) & fits).select("row", F.transform("vector", lambda c: F.floor(c * steps)).alias("x"))


def _fit(x: DataFrame, width: int, components: int) -> Whitening:
    sums = x.mapInArrow(_sum, "place int, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    sums = sums.orderBy("place").collect()
    n, total = sums[0]["n"], np.array([r["total"] for r in sums])
    factors = stored(x.mapInArrow(_reduce(total / n), "factor binary").select(F.spark_partition_id().alias("part"), "factor"), "whitening_factors")
    while factors.count() > 1:
        factors = stored(factors.groupBy(F.floor(F.col("part") / _STACK).alias("group")).applyInArrow(_stack(width), "part int, factor binary"), "whitening_factors")
    factor = np.frombuffer(factors.first()["factor"]).reshape(-1, width)
    values, directions = principal_directions(np.vstack([factor, np.zeros((width - len(factor), width))]), components)
    # Singular values at the level of rounding stand for no variance.
    kept = values[:components] > values[0] * (width * _EPS) ** 2
    scale = np.where(kept, np.sqrt(np.where(kept, values[:components], 1.0) / n), np.nan)
    everything = values.sum()
    model = Whitening(n, total, directions / scale[:, None], [float(v / everything) if everything else None for v in values[:components]], None)
    many = len(directions)
    spread = x.mapInArrow(_spread(model), "place int, total double").groupBy("place").agg((F.sum("total") / n).alias("mean")).orderBy("place")
    error = np.abs(np.array([r["mean"] for r in spread.collect()]).reshape(many, many) - np.eye(many))[np.ix_(kept, kept)]
    return model._replace(identity_error=float(error.max()) if error.size else None)


def _apply(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                part = batch.slice(at, _BLOCK)
                x = _matrix(part.column("x"))
                white = (x - model.total / model.n) @ model.directions.T
                about = ((model.n * x.astype(float) - model.total) ** 2).sum(axis=1)
                deviation = ((model.n * x - model.total) ** 2).sum(axis=1)
                flat = pa.array(white.ravel(), mask=np.isnan(white.ravel()))
                bounds = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_pydict(
                    {"row": part.column("row"), "deviation": pa.array(deviation, mask=about >= 2.0**63), "whitened": pa.ListArray.from_arrays(bounds, flat)}
                )

    return run


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 4, steps: int = 256) -> tuple[DataFrame, Whitening | None]:
    """Every vector along the ``components`` strongest directions, and the model.

    An entry c becomes the whole number ``floor(steps * c)``. The model is fitted to each different
    vector once. Returns one row per input row with a vector: ``row`` (the other columns, whatever
    their names), ``deviation`` (the exact squared distance of n times the vector from the sum of
    all n, null where a long cannot hold it) and ``whitened``, an array that holds null where a
    direction has no variance.

    Rows are left out if their vector is null or empty, has a null, infinite or undefined entry, or
    one whose whole number does not fit in an int, or if it is not as long as most of the others.
    Repeated rows stay separate. Without any vector there is no model.
    """
    rows = _on_grid(vectors, column, steps)
    x = stored(rows.select("x").distinct(), "whitening_vectors")
    widths = x.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    schema = rows.drop("x").withColumns({"deviation": F.lit(None).cast("long"), "whitened": F.lit(None).cast("array<double>")}).schema
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    usual = F.size("x") == widths["width"]
    model = _fit(x.where(usual), widths["width"], min(components, widths["width"]))
    return rows.where(usual).mapInArrow(_apply(model), schema), model
