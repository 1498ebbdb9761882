"""Whitening of embeddings: uncorrelated directions of unit variance.

Every entry is first rounded down to a whole number of fixed steps, so that counts
and sums are exact and do not depend on how rows are dealt to tasks.  The centred
rows are then reduced by blockwise QR: each task keeps one small triangle R, and
triangles are stacked and reduced again.  R has the singular values of all rows.
Householder reflections make it bidiagonal, the qd algorithm with shifts finds the
squared singular values to full relative accuracy, and a twisted factorisation per
value gives its direction.  No covariance matrix is formed, so small variances do
not drown in rounding errors of large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.vectors import blocks, dimensions, lists, matrix

EPS = np.finfo(float).eps
#: Groups that merge the tasks' triangles before the last step.
GROUPS = 64


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, upper diagonal b and orthogonal v, with r = u (a, b) v' for some orthogonal u."""
    r, n = r.copy(), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for k in range(n):
        w = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(w, w @ r[k:, k:])
        if k + 2 < n:
            w = reflector(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(r).copy(), np.diag(r, 1).copy(), v


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential qd step: the next q and e, and the remainders d, negative if the shift is too large."""
    n = len(q)
    d, new_q, new_e = np.empty(n), np.empty(n), np.empty(n - 1)
    d[0] = q[0] - shift
    for i in range(n - 1):
        new_q[i] = d[i] + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d[i + 1] = (d[i] * ratio if new_q[i] else q[i + 1]) - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first, by dqds.

    The sum of 1/d after a step without shift is the sum of the inverse squared
    singular values, so its inverse never exceeds the smallest: a safe shift.
    """
    found, parts = [], [(a * a, b * b, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            split = np.flatnonzero(e <= EPS * EPS * (moved + np.minimum(q[:-1], q[1:])))
            if len(split):
                at = split[-1] + 1
                parts.append((q[:at], e[: at - 1], moved))
                q, e = q[at:], e[at:]
                continue
            d = _sweep(q, e, 0.0)[2]
            shift = (1 - 8 * len(q) * EPS) / np.sum(1 / d) if d.min() > 0 else 0.0
            new_q, new_e, d = _sweep(q, e, shift)
            while shift and d.min() < 0:
                shift = shift / 2 if shift > EPS * moved else 0.0
                new_q, new_e, d = _sweep(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _twisted(pivots: np.ndarray, lower: np.ndarray, value: float) -> Iterator[tuple[np.ndarray, float]]:
    """Unit vectors z with L D L' z = value z nearly, and by how much they miss it, one for each place to join the factors."""
    n = len(pivots)
    tiny = np.finfo(float).tiny / EPS
    s, p, down, up = np.empty(n), np.empty(n), np.empty(n - 1), np.empty(n - 1)
    s[0], p[-1] = -value, pivots[-1] - value
    for i in range(n - 1):
        down[i] = pivots[i] * lower[i] / (s[i] + pivots[i] or tiny)
        s[i + 1] = down[i] * lower[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = pivots[i] / (pivots[i] * lower[i] ** 2 + p[i + 1] or tiny)
        up[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    miss = np.abs(s + p + value)
    for at in np.argsort(miss):
        z = np.zeros(n)
        z[at] = 1
        for i in range(at - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(at, n - 1):
            z[i + 1] = -up[i] * z[i]
        size = np.linalg.norm(z)
        yield z / size, miss[at] / size


def principal_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of r'r, largest first, and their unit eigenvectors as columns."""
    a, b, v = bidiagonalise(r)
    size = max(np.abs(a).max(), np.abs(b).max(initial=0.0))
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    # Entries below the rounding error of the reflections: b splits the matrix there, a must not be zero.
    a = np.where(np.abs(a) < EPS * size, EPS * size, a) / size
    b = np.where(np.abs(b) < len(a) * EPS * size, 0.0, b) / size
    values, vectors = [], []
    edges = [0, *(np.flatnonzero(b == 0) + 1), len(a)]
    for start, end in zip(edges[:-1], edges[1:]):
        own, inner = a[start:end], b[start : end - 1]
        kept = np.zeros((0, end - start))
        for value in squared_singular_values(own, inner):
            best, least = None, np.inf
            axes = ((axis, value) for axis in np.eye(len(own)))
            for z, error in chain(_twisted(own**2, inner / own[:-1], value), axes):
                # Directions of close values may lean on each other: take out what is shared, twice for full accuracy.
                rest = z - kept.T @ (kept @ z)
                length = np.linalg.norm(rest)
                if length > 1e-3 and error / length < least:
                    best, least = rest / length, error / length
                if least < 4 * len(own) * EPS * value:
                    break
            best = best - kept.T @ (kept @ best)
            kept = np.vstack([kept, best / np.linalg.norm(best)])
            values.append(value)
        vectors.append(np.pad(kept, ((0, 0), (start, len(a) - end))))
    order = np.argsort(values)[::-1]
    return np.array(values)[order] * size**2, v @ np.vstack(vectors)[order].T


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into whitened components.

    ``count`` and ``sums`` describe the fitted rows in steps, ``variances`` and
    ``directions`` (columns) the components, ``total`` the variance of all dimensions.
    """

    steps: int
    offset: int
    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def apart(self, values: np.ndarray) -> np.ndarray:
        """``count`` times each row's distance from the mean, exact."""
        return _stepped(values, self.steps, self.offset) * self.count - self.sums

    def components(self, values: np.ndarray) -> np.ndarray:
        return self.apart(values) / self.count @ self.directions / np.sqrt(self.variances)


def _stepped(values: np.ndarray, steps: int, offset: int) -> np.ndarray:
    return np.floor(values * steps).astype(np.int64) + offset


def _triangle(rows: list[np.ndarray]) -> np.ndarray:
    """The triangle of a QR decomposition of all rows, padded to a square."""
    stacked = np.vstack(rows)
    r = np.linalg.qr(stacked, mode="r")
    return np.pad(r, ((0, stacked.shape[1] - len(r)), (0, 0)))


def fit(vectors: DataFrame, components: int = 32, steps: int = 64, offset: int = 0) -> Whitening | None:
    """The whitening of all vectors, to at most ``components`` components.

    ``vectors`` needs the column embedding.  Null vectors, those with a null or
    non-finite entry and those of another length than most take no part.  Entries are
    rounded down to multiples of 1/``steps``; ``offset`` steps are added to each.
    Directions without any variance are left out.  None if there are no vectors.
    """
    size = dimensions(vectors)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for _, values in blocks(batches, size):
            total[:size] += _stepped(values, steps, offset).sum(axis=0)
            total[size] += len(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["cell", "n"])

    rows = vectors.select("embedding")
    summed = dict(map(tuple, rows.mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())) if size else {}
    count = summed.get(size, 0)
    if not count:
        return None
    sums = np.array([summed[i] for i in range(size)])
    rough = Whitening(steps, offset, count, sums, np.ones(size), np.eye(size), 0.0)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for _, values in blocks(batches, size):
            r = _triangle([r, rough.components(values)])
        yield pa.RecordBatch.from_arrays([lists(r.reshape(-1, size))], ["r"])

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"r": lists(_triangle([matrix(table["r"], size)[1]]))})

    parts = rows.mapInArrow(reduce, "r array<double>").withColumn("group", F.spark_partition_id() % GROUPS)
    merged = parts.groupBy("group").applyInArrow(merge, "r array<double>").collect()
    values, directions = principal_directions(_triangle([np.array([r for (r,) in merged])]))
    kept = min(components, int((values > values[0] * (size * EPS) ** 2).sum()) if values[0] > 0 else 0)
    return Whitening(steps, offset, count, sums, values[:kept] / count, directions[:, :kept], float(values.sum()) / count)


def _whole(apart: np.ndarray) -> pa.Array:
    """The sum of squares of each row, exact at any size."""
    if not apart.size or float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2**62:
        return pa.array((apart * apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(x * x for x in row)) for row in apart.tolist()], pa.decimal128(38, 0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every vector that can take part, see :func:`fit`.

    ``whitened`` holds the components by falling variance.  ``deviation`` is the squared
    distance from the mean in steps, times the squared number of fitted rows, exact.
    Repeated rows and null ids are kept as they are; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in blocks(batches, len(model.sums)):
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], _whole(model.apart(values)), lists(model.components(values))], ["vec_id", "deviation", "whitened"]
            )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, at its worst entry."""
    size = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, values in blocks(batches, len(model.sums)):
            white = model.components(values)
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "n"])

    if not size:
        return 0.0
    rows = vectors.select("embedding").mapInArrow(products, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    expected = F.when(F.col("cell") % (size + 1) == 0, 1.0).otherwise(0.0)
    return rows.agg(F.max(F.abs(F.col("n") / model.count - expected))).first()[0]
