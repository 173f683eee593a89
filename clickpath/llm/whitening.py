"""Whiten embeddings: centre them and scale their principal components to unit variance.

Spark sums up the covariance of all vectors, one partial matrix for each task.  Its
size depends on the dimension only, so the eigenvectors are worked out on the driver:
Householder reflections make the matrix tridiagonal, bisection with Sturm counts
finds the leading eigenvalues, and inverse iteration finds their vectors, which are made
orthogonal again within clusters of close eigenvalues.  The projection, a small matrix,
is then broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.llm.tables import table

LARGEST = float(1 << 40)


class Moments(NamedTuple):
    """Count, sums and covariance (divisor ``n``) of vectors; ``sums`` are exact for whole numbers."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


class Components(NamedTuple):
    """Leading eigenvalues of a covariance, falling, with unit eigenvectors as columns."""

    values: np.ndarray
    vectors: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean; whole numbers are subtracted before they are divided."""
    return (n * vectors - sums) / n


def moments(vectors: DataFrame, column: str) -> Moments:
    """Moments of a column of vectors without nulls, all of one length.

    Reads the table twice, since values are centred before they are multiplied.
    """
    kind = vectors.schema[column].dataType.elementType.simpleString()
    only = vectors.select(column)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            n, total = n + len(batch), total + _matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array([n] * len(total))], names)

    names = ["place", "total", "n"]
    rows = only.mapInArrow(add_up, f"place long, total {kind}, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
    found = sorted(rows.collect())
    if not found:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n, sums = found[0][2], np.array([row[1] for row in found])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(sums), len(sums)))
        for batch in batches:
            apart = centred(_matrix(batch.column(0)), n, sums)
            products += apart.T @ apart
        places = np.arange(len(sums) ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(products.ravel())], ["place", "total"])

    rows = only.mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total"))
    covariance = np.array([row[1] for row in sorted(rows.collect())]).reshape(len(sums), -1) / n
    return Moments(n, sums, (covariance + covariance.T) / 2)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and ``q``, so that ``matrix = q @ T @ q.T``, by Householder reflections."""
    a, size = matrix.astype(float), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0 or not np.any(mirror[1:]):
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value of ``at`` (Sturm count)."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.concatenate([[0.0], off**2])
    pivot, count = np.ones_like(at), np.zeros(len(at), int)
    for value, square in zip(diagonal, squares):
        pivot = value - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny + np.finfo(float).eps * np.sqrt(square), -tiny - np.finfo(float).eps * np.sqrt(square), pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, number: int) -> np.ndarray:
    """The largest eigenvalues, falling, by bisection of the range that holds them all."""
    radius = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    rank = len(diagonal) - np.arange(number)  # as many eigenvalues lie at or below the one sought
    low, high = np.full(number, (diagonal - radius).min()), np.full(number, (diagonal + radius).max())
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, off, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system, exchanging neighbouring rows where the pivot is the smaller one."""
    size = len(diagonal)
    rows = np.zeros((size, 3))  # each row's entries from its own column on
    rows[:, 0], rows[:-1, 1] = diagonal, off
    x = right.copy()
    for k in range(size - 1):
        lower = np.array([off[k], diagonal[k + 1], off[k + 1] if k + 2 < size else 0.0])
        if abs(lower[0]) > abs(rows[k, 0]):
            rows[k], lower = lower, rows[k].copy()
            x[k], x[k + 1] = x[k + 1], x[k]
        factor = lower[0] / (rows[k, 0] or least)
        rows[k + 1, :2] = lower[1:] - factor * rows[k, 1:]
        rows[k + 1, 2] = 0.0
        x[k + 1] -= factor * x[k]
    for k in range(size - 1, -1, -1):
        known = rows[k, 1] * x[k + 1] if k + 1 < size else 0.0
        known += rows[k, 2] * x[k + 2] if k + 2 < size else 0.0
        pivot = rows[k, 0]
        x[k] = (x[k] - known) / (pivot if abs(pivot) > least else least)
    return x


def tridiagonal_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the given eigenvalues, as columns, by inverse iteration."""
    size = len(diagonal)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    least = np.finfo(float).eps * norm
    vectors = np.zeros((size, len(values)))
    start = np.random.default_rng(0)
    first = 0  # of the cluster of close eigenvalues
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * norm:
            first = k
        x = start.standard_normal(size)
        for _ in range(4):
            x = _solve(diagonal - value, off, x / np.linalg.norm(x), least)
            for _ in range(2):
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return vectors


def leading_components(covariance: np.ndarray, number: int) -> Components:
    """Up to ``number`` components; those without variance beyond rounding are left out."""
    number = min(number, len(covariance))
    if not number or not np.any(covariance):
        return Components(np.zeros(0), np.zeros((len(covariance), 0)))
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, number)
    values = values[values > values[0] * len(covariance) * np.finfo(float).eps * 16]
    return Components(values, q @ tridiagonal_vectors(diagonal, off, values))


def whiten(vectors: DataFrame, column: str, fitted: Moments, components: Components, new: str = "whitened") -> DataFrame:
    """Add each vector's coordinates along the components, with unit variance over the fitted vectors."""
    sent = vectors.sparkSession.sparkContext.broadcast(components.vectors / np.sqrt(components.values))
    n, sums, place = fitted.n, fitted.sums, vectors.columns.index(column)
    schema = T.StructType([*vectors.schema.fields, T.StructField(new, T.ArrayType(T.DoubleType(), False))])
    names = schema.names

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = centred(_matrix(batch.column(place)), n, sums) @ sent.value if len(batch) else np.zeros((0, 0))
            ends = np.arange(len(batch) + 1, dtype=np.int32) * sent.value.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names)

    return vectors.mapInArrow(project, schema)


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Leave out rows whose vector is null, empty or holds a null or non-finite entry.

    A matrix needs vectors of one length: where lengths differ, the commonest stays (of
    several, the longest).
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = embeddings.filter(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    commonest = lengths.limit(1).collect()
    return whole.filter(F.size(column) == (commonest[0]["length"] if commonest else 0))


def whitened_embeddings(spark: SparkSession, base_dir: str, number: int = 32) -> DataFrame:
    """The leading components of every embedding, whitened.

    Entries are first put on a grid: ``x = floor(64 * c) + 1,000,000``, where ``64 * c``
    counts as 2**40 at most, so that sums fit a long.  Returns one row for each usable
    vector and component, numbered from 1 by falling eigenvalue:

    * ``n``: usable vectors in the table; all of them are fitted,
    * ``deviation``: sum over the dimensions of ``(n * x - sum of x) ** 2``, exact; null
      where that number is too large for a long,
    * ``whitened``: the coordinate, with mean 0 and variance 1,
    * ``explained``: the component's share of all variance,
    * ``identity_error``: how far the covariance of the whitened vectors, measured over
      the table, is from the identity at most.

    Vectors that ``usable_vectors`` leaves out have no rows.  Repeated rows count, and are
    returned, as often as they occur.  There are fewer components if the vectors are
    shorter or vary in fewer directions, and none if all are equal.
    """
    embeddings = usable_vectors(table(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    grid = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c * F.lit(64.0), F.lit(LARGEST)), F.lit(-LARGEST))) + 1_000_000)
    vectors = embeddings.select("vec_id", grid.alias("x"))
    fitted = moments(vectors, "x")
    components = leading_components(fitted.covariance, number)
    found = whiten(vectors, "x", fitted, components)
    error = 0.0
    if len(components.values):
        error = float(np.abs(moments(found, "whitened").covariance - np.eye(len(components.values))).max())
    explained = components.values / max(np.trace(fitted.covariance), np.finfo(float).tiny)
    n, sums, each = fitted.n, fitted.sums, len(components.values)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                apart = n * _matrix(batch.column("x")) - sums
                too_large = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
                rows = np.repeat(np.arange(len(batch)), each)
                deviation = pa.array((apart**2).sum(axis=1), mask=too_large)
                columns = [
                    batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)), batch.column("whitened").flatten(),
                    pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(rows), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    names = [field.split()[0] for field in schema.split(", ")]
    return found.mapInArrow(spread, schema)
