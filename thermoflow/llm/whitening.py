"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is summed up on the cluster from centred vectors.  Only that small matrix, one
row per dimension, reaches the driver, which finds its leading eigenvectors: Householder
reflections make it tridiagonal, Sturm counts bisect its largest eigenvalues, and inverse
iteration finds their vectors.  The projection then goes to all rows.

Repeated vectors count once in the mean and the covariance, so that copies don't stretch them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.tables import written
from thermoflow.llm.vectors import has_integers, int_matrix, integer_vector

BLOCK = 8192
# Eigenvalues closer than this share of the matrix's size count as one cluster.
CLUSTER_GAP = 1e-3
# Components with less than this share of the largest variance have none but rounding errors.
LEAST_SHARE = 1e-12


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, off_diagonal, q`` with ``a = q @ tridiagonal @ q.T``, by Householder reflections."""
    a, n = np.array(a, dtype=float), len(a)
    q = np.eye(n)
    for i in range(n - 2):
        v = a[i + 1 :, i].copy()
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v[0] += np.copysign(size, v[0])
        v /= np.linalg.norm(v)
        a[i + 1 :] -= 2 * np.outer(v, v @ a[i + 1 :])
        a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ v, v)
        q[:, i + 1 :] -= 2 * np.outer(q[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a symmetric tridiagonal matrix, largest first.

    The signs of the Sturm sequence at ``x`` tell how many eigenvalues lie below ``x``.  All
    intervals are halved together until no double lies between their ends.
    """
    n = len(diagonal)
    squares = np.concatenate([[0.0], off**2])
    reach = np.concatenate([[0.0], np.abs(off)]) + np.concatenate([np.abs(off), [0.0]])
    size = max(np.abs(diagonal).max() + reach.max(), np.finfo(float).tiny)
    least = np.finfo(float).eps * size * 1e-3 + np.finfo(float).tiny
    low, high = np.full(count, (diagonal - reach).min() - least), np.full(count, (diagonal + reach).max() + least)
    below_wanted = n - 1 - np.arange(count)
    while True:
        x = (low + high) / 2
        if ((x <= low) | (x >= high) | (high - low <= least)).all():
            return x
        below, pivot = np.zeros(count, dtype=int), np.ones(count)
        for d, s in zip(diagonal, squares):
            pivot = d - x - s / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            below += pivot < 0
        low, high = np.where(below <= below_wanted, x, low), np.where(below <= below_wanted, high, x)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray, steps: int = 6) -> np.ndarray:
    """Unit eigenvectors, one column per value, by inverse iteration.

    Vectors whose eigenvalues lie close together are made orthogonal to each other in every
    step, as the iteration alone can't tell them apart.
    """
    n = len(diagonal)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = max(np.abs(matrix).sum(axis=1).max(), np.finfo(float).tiny)
    rng = np.random.default_rng(1)
    found = np.zeros((n, len(values)))
    start = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLUSTER_GAP * size:
            start = i
        near = found[:, start:i]
        # Equal eigenvalues are moved apart a little, and none is hit exactly.
        shifted = matrix - (value - (i - start + 1) * 4 * np.finfo(float).eps * size) * np.eye(n)
        v = rng.normal(size=n)
        for _ in range(steps):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= near @ (near.T @ v)
        found[:, i] = v / np.linalg.norm(v)
    return found


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix and their unit eigenvectors.

    Directions without variance are left out.  Each vector's largest entry is positive.
    """
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(count, len(diagonal)))
    values = values[values > max(values[0], 0) * LEAST_SHARE]
    vectors = q @ eigenvectors(diagonal, off, values)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    return values, vectors * signs


@dataclass
class Centre:
    """Number of vectors ``n`` and sum per dimension: the exact mean."""

    n: int
    sums: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance to the mean, exact for up to 2**40 vectors."""
        return x * self.n - self.sums


def _column_sums(partial: DataFrame, key: str, names: list[str]) -> list:
    return partial.groupBy(key).agg(*[F.sum(n).alias(n) for n in names]).orderBy(key).collect()


def find_centre(rows: DataFrame, width: int) -> Centre:
    """Exact mean of the vectors in the column ``x``."""
    names = [f"s{i}" for i in range(width)]
    wide = [F.sum(F.col("x")[i]).alias(n) for i, n in enumerate(names)]
    found = rows.agg(F.count(F.lit(1)).alias("n"), *wide).first()
    return Centre(found["n"], np.array([int(found[n] or 0) for n in names], dtype=np.int64))


def centred_covariance(rows: DataFrame, centre: Centre, basis: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors in ``x``, or of their projections onto ``basis``.

    Vectors are centred before they are multiplied.  A task sends one matrix, row by row, and
    the rows of all tasks are added up by number.
    """
    basis = np.eye(len(centre.sums)) if basis is None else basis
    width = basis.shape[1]
    names = [f"c{i}" for i in range(width)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = int_matrix(batch.column(0))
            for i in range(0, len(x), BLOCK):
                centred = centre.deviations(x[i : i + BLOCK]) / centre.n @ basis
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), *map(pa.array, total)], ["row", *names])

    partial = rows.select("x").mapInArrow(multiply, "row int, " + ", ".join(f"{n} double" for n in names))
    return np.array([[r[n] for n in names] for r in _column_sums(partial, "row", names)]) / centre.n


@dataclass
class Whitening:
    """A fitted projection: ``components`` has one column per component, divided by its deviation."""

    centre: Centre
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: Column) -> Column:
        """``struct<deviation long, whitened array<double>>`` of a column of integer vectors.

        ``deviation`` is the squared distance to the mean times the squared number of fitted
        vectors, an exact integer; null where it doesn't fit into a long.
        """
        model = self

        @F.arrow_udf("deviation long, whitened array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            x = int_matrix(vectors)
            exact, fits, out = [], [], []
            for i in range(0, len(x), BLOCK):
                apart = model.centre.deviations(x[i : i + BLOCK])
                exact.append((apart**2).sum(axis=1))
                fits.append((apart.astype(float) ** 2).sum(axis=1) < 2.0**63)
                out.append(apart / model.centre.n @ model.components)
            if not out:
                return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
            whitened = np.vstack(out)
            offsets = np.arange(0, whitened.size + 1, whitened.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))
            deviation = pa.array(np.concatenate(exact), mask=~np.concatenate(fits))
            return pa.StructArray.from_arrays([deviation, lists], ["deviation", "whitened"])

        return project(x)


def fit_whitening(distinct: DataFrame, width: int, components: int = 16) -> Whitening | None:
    """Fit the projection on distinct integer vectors in the column ``x``; ``None`` without variance.

    ``identity_error`` is measured: the largest difference between the covariance of the
    projected vectors and the identity.
    """
    centre = find_centre(distinct, width)
    covariance = centred_covariance(distinct, centre) if centre.n else np.zeros((width, width))
    if not np.trace(covariance) > 0:
        return None
    values, vectors = leading_components(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = np.abs(centred_covariance(distinct, centre, scaled) - np.eye(len(values))).max()
    return Whitening(centre, scaled, values / np.trace(covariance), float(error))


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16, shift: int = 1_000_000) -> DataFrame:
    """Whitened components of every vector, taken as integers ``floor(64 * c) + shift``.

    Returns one row per vector and component, the component with most variance being number 1:
    ``vec_id, component, n, deviation, whitened, explained, identity_error`` (see ``Whitening``;
    ``n`` is the number of distinct vectors, ``explained`` the component's share of all variance).

    Left out are vectors that are null or empty, hold a component that is null, not finite or
    2**21 or more, or have another number of dimensions than most.  Directions without variance
    have no component, so equal vectors alone give no rows.  Repeated rows are all returned.
    """
    kept = vectors.where((F.size(vector_col) > 0) & has_integers(F.col(vector_col)))
    rows = kept.select(F.col(id_col).alias("vec_id"), F.transform(integer_vector(F.col(vector_col)), lambda i: i + F.lit(shift)).alias("x"))
    usual = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    model = None
    if usual:
        rows = rows.where(F.size("x") == usual["width"])
        model = fit_whitening(written(rows.select("x").distinct(), "whitening"), usual["width"], components)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    projected = rows.select("vec_id", model.project(F.col("x")).alias("p"))
    each = projected.select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(e)) for e in model.explained])[F.col("place")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
