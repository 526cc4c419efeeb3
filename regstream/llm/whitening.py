"""Whitening of embeddings along their principal components, found by FEAST contour integration.

Spark sums the vectors and their products; the covariance that remains has one row and
column per dimension. Its eigenvectors within an interval come from a contour around
it: a quadrature of solves with the shifted covariance projects trial vectors onto the
wanted space, and Rayleigh-Ritz extracts the components there. The signs of the pivots
of the shifted covariance count the eigenvalues above a shift. They place the interval
in a gap and tell whether all components were found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regstream.sources.tables import read_table

SCALE, SHIFT = 1024, 100_000
NODES = 16  # solves on the upper half of the contour
ROUNDS = 30
ROWS = 8192  # vectors that a task holds at a time
LONG = float(2**63)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues of a symmetric matrix above `shift`: positive pivots of the shifted matrix."""
    left = matrix - shift * np.eye(len(matrix))
    least = np.finfo(float).eps * (np.abs(left).max(initial=0) or 1)
    above = 0
    for k in range(len(left)):
        pivot = left[k, k] if abs(left[k, k]) > least else -least
        above += pivot > 0
        column = left[k + 1 :, k]
        left[k + 1 :, k + 1 :] -= np.outer(column, column / pivot)
    return above


def eigenvalue(matrix: np.ndarray, place: int, top: float) -> float:
    """The eigenvalue at `place` (from 1, falling) within [0, top], to a millionth of `top` or of itself, by counting."""
    low, high = 0.0, top
    while high - low > 1e-6 * high and high > 1e-14 * top:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= place else (low, middle)
    return (low + high) / 2


def eigenpairs(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix between `low` and `high`, falling, and their unit eigenvectors as columns."""
    wanted = count_above(matrix, low) - count_above(matrix, high)
    size = min(len(matrix), wanted + wanted // 2 + 4)
    vectors = np.random.default_rng(1).standard_normal((len(matrix), size))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    around = radius * np.exp(0.5j * np.pi * (1 + nodes))
    best = None
    for _ in range(ROUNDS):
        projected = np.zeros_like(vectors)
        for step, weight in zip(around, weights, strict=True):
            solved = np.linalg.solve((centre + step) * np.eye(len(matrix)) - matrix, vectors.astype(complex))
            projected += weight / 2 * (step * solved).real
        basis, _ = np.linalg.qr(projected)
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turn
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0)
        if len(inside) == wanted:
            if best is not None and error >= best[0] / 2:
                break  # as exact as doubles allow
            best = error, values[inside], vectors[:, inside]
    if best is None or best[0] > 1e-9 * high:
        raise ArithmeticError(f"{wanted} eigenvalues lie between {low} and {high}, but their vectors were not found")
    return best[1:]


def components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, `most` at most, and their unit eigenvectors as columns. Those without variance are left out."""
    top = float(np.trace(covariance)) * (1 + 1e-9)
    rank = count_above(covariance, 1e-12 * top) if top > 0 else 0
    most = last = min(most, rank)
    if not most:
        return np.zeros(0), np.zeros((len(covariance), 0))
    edge = eigenvalue(covariance, last, top)
    while last < rank and (after := eigenvalue(covariance, last + 1, top)) > 0.999 * edge:  # no gap yet
        last, edge = last + 1, after
    below = eigenvalue(covariance, last + 1, top) if last < rank else 0.0
    values, vectors = eigenpairs(covariance, (edge + below) / 2, 1.2 * eigenvalue(covariance, 1, top))
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    return values[:most], (vectors * np.sign(largest))[:, :most]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows and their vectors as whole numbers, in doubles."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            own = batch.slice(at, ROWS)
            entries = own.column("vector").flatten().to_numpy().astype(np.float64)
            yield own, np.floor(SCALE * entries.reshape(own.num_rows, -1)) + SHIFT


def whiten(vectors: DataFrame, most: int = 8, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each vector along the `most` principal components of all, scaled to unit variance: key, component,
    n, deviation, whitened, explained, identity_error; one row for each vector and component.

    Rows whose vector is NULL, empty or holds NULL or non-finite entries are left out; all others must have
    one length. An entry counts as the whole number floor(1024 * entry) + 100000. `deviation` is n squared times
    the squared distance from the mean, NULL beyond a long. Components without variance are left out, so equal
    vectors, a single one or none give no rows. Repeated rows and keys, and NULL keys, are kept; other
    columns are ignored. The covariance, of one number for each pair of dimensions, is all that the driver holds.
    """
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(finite & (F.size(column) > 0)).select(key, F.col(column).cast("array<double>").alias("vector"))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for _, x in _matrices(batches):
            n, total = n + len(x), total + x.astype(np.int64).sum(axis=0)
        if n:
            yield pa.record_batch([pa.array(range(len(total))), pa.array([n] * len(total)), pa.array(total)], ["i", "n", "total"])

    sums = rows.mapInArrow(totals, "i long, n long, total long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
    n, total = (sums[0]["n"] if sums else 0), np.array([row["total"] for row in sums], np.int64)
    near = np.round(total / max(n, 1))  # whole, so that products of centred vectors are exact in any order
    rest = (total - n * near.astype(np.int64)) / max(n, 1)

    def products(convert):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = 0
            for _, x in _matrices(batches):
                centred = convert(x)
                out = out + centred.T @ centred
            if np.ndim(out):
                i, j = np.indices(out.shape)
                yield pa.record_batch([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(out.ravel())], ["i", "j", "total"])

        found = rows.mapInArrow(work, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
        out = np.zeros((max((row["i"] for row in found), default=-1) + 1,) * 2)
        for row in found:
            out[row["i"], row["j"]] = row["total"] / n
        return out

    covariance = products(lambda x: x - near) - np.outer(rest, rest) if n else np.zeros((0, 0))
    values, directions = components(covariance, most)
    explained = values / np.trace(covariance) if len(values) else values

    def project(x: np.ndarray) -> np.ndarray:
        return (x - near - rest) @ directions / np.sqrt(values)

    error = float(np.abs(products(project) - np.eye(len(values))).max()) if len(values) else 0.0

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches if len(values) else iter(())):
            apart = n * x.astype(np.int64) - total
            far = np.square(apart.astype(np.float64)).sum(axis=1) >= LONG * (1 - 1e-9)
            deviation = pa.array(np.square(apart).sum(axis=1), mask=far)
            each, component = np.divmod(np.arange(len(x) * len(values)), len(values))
            columns = [batch.column(key).take(pa.array(each)), pa.array(component + 1, pa.int32()), pa.array(np.full(len(each), n)),
                       deviation.take(pa.array(each)), pa.array(project(x).ravel()), pa.array(explained[component]), pa.array(np.full(len(each), error))]
            yield pa.record_batch(columns, [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema[key].dataType.simpleString()
    return rows.mapInArrow(tell, f"{key} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding along the eight principal components of all."""
    return whiten(read_table(spark, base, "embeddings"))
