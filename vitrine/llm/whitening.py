"""Embedding whitening: leading principal components of all vectors, each scaled to variance one.

Vectors are whole numbers (fixed-point embeddings), so sums over any number of rows are exact.
Each distinct vector counts once in the statistics; otherwise many copies of one text would set
the directions. Spark sums the distinct vectors, then the products of their distances from the
mean. What reaches the driver is one covariance matrix, whose size depends on the dimension alone.

Its leading eigenvalues are found by spectrum slicing. The signs of D in ``V - s = L D L'`` say
how many eigenvalues lie below ``s``. Such counts isolate one eigenvalue after the other by
bisection, Rayleigh quotient iteration then finds it and its vector to full precision in a few
steps, and two more counts beside the value certify that it is the one with this number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch

COMPONENTS = 16
ROWS_PER_STEP = 4096
COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")
# Directions with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-12
PIVOT_RATIO = (1 + 17 ** 0.5) / 8


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are smaller than ``shift``.

    By the law of inertia these are the negative ones in D of a pivoted LDL' factorisation. D has blocks of
    two rows where no diagonal entry is a safe pivot; such a block has one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(rest):
        size = len(rest)
        diagonal = np.abs(np.diagonal(rest))
        top = int(diagonal.argmax())
        apart = np.abs(rest - np.diag(np.diagonal(rest)))
        row, column = divmod(int(apart.argmax()), size)
        if diagonal[top] == 0 and apart[row, column] == 0:
            return below
        pivots = [top] if diagonal[top] >= PIVOT_RATIO * apart[row, column] else [row, column]
        others = np.delete(np.arange(size), pivots)
        block, side = rest[np.ix_(pivots, pivots)], rest[np.ix_(others, pivots)]
        below += 1 if len(pivots) == 2 else int(block[0, 0] < 0)
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return below


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows.

    Equal eigenvalues get orthogonal vectors.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).sum(1).max())
    values, vectors = np.zeros(0), np.zeros((0, size))
    if scale == 0:
        return np.zeros(wanted), np.eye(size)[:wanted]
    near, start = 1e-11 * scale, np.random.default_rng(0).standard_normal(size)
    above = {-1.01 * scale: size, 1.01 * scale: 0}  # eigenvalues at or above each cut
    for number in range(1, wanted + 1):
        while True:
            low = max(cut for cut, count in above.items() if count >= number)
            high = min(cut for cut, count in above.items() if count < number)
            middle = (low + high) / 2
            above[middle] = size - eigenvalues_below(matrix, middle)
            if above[low] - above[high] > 1 and high - low > near:
                continue
            value, vector = rayleigh_iteration(matrix, middle, start, vectors, scale)
            if high - low <= near / 100 or (size - eigenvalues_below(matrix, value - near) >= number
                                            > size - eigenvalues_below(matrix, value + near)):
                break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[order]


def rayleigh_iteration(matrix: np.ndarray, shift: float, start: np.ndarray, known: np.ndarray,
                       scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, orthogonal to the rows of ``known``."""
    best, vector, value = np.inf, start, shift
    for step in range(20):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known.T @ (known @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if step > 2 and error >= best / 2:
            return quotient, vector
        # Two steps with the given shift first settle on the eigenvalue nearest to it.
        best, value = min(best, error), quotient if step else shift
    return quotient, vector


@dataclass
class Whitening:
    """Sums over ``n`` distinct vectors, and the components as rows with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, exact."""
        return self.n * vectors - self.sums

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.distances(vectors) / self.n @ self.components.T / np.sqrt(self.variances)


def matrix_of(batch: pa.RecordBatch) -> np.ndarray:
    flat = batch.column("vector").flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of a small array that ``of_rows`` gives for a block of vectors.

    Each task adds up its own blocks; Spark adds the tasks' sums entry by entry.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                total = total + of_rows(matrix_of(batch.slice(at, ROWS_PER_STEP)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                                             ["cell", "value"])

    cells = vectors.mapInArrow(work, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in cells.orderBy("cell").collect()])


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of a saved table of distinct vectors (column ``vector``, all of one length); None without variance."""
    n = distinct.count()
    if not n:
        return None
    sums = summed(distinct, lambda x: x.sum(0), "long")
    size = len(sums)
    if not size:
        return None

    def products(x: np.ndarray) -> np.ndarray:
        apart = (n * x - sums) / n
        return apart.T @ apart

    covariance = summed(distinct, products).reshape(size, size) / n
    total = float(np.trace(covariance))
    variances, vectors = leading_eigenpairs(covariance, min(components, size))
    real = variances > LEAST_SHARE * total
    return Whitening(n, sums, vectors[real], variances[real], total) if real.any() else None


def identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    count = len(fitted.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        y = fitted.whiten(x)
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])

    found = summed(distinct, moments) / fitted.n
    mean = found[:count]
    return float(np.abs(found[count:].reshape(count, count) - np.outer(mean, mean) - np.eye(count)).max())


def whiten_vectors(vectors: DataFrame, scratch: Scratch, components: int = COMPONENTS) -> DataFrame:
    """``COLUMNS`` for each row of ``vectors`` (``vec_id``, ``vector`` array of long) and component.

    ``deviation`` is the sum of squares of ``n`` times the distance from the mean, null where it exceeds a long.
    ``explained`` is the component's share of all variance. Rows without a vector, with a null inside it, or with
    a length other than that of most distinct vectors are left out, and so are components without variance: equal
    vectors alone, or none, give no rows. Repeated rows stay.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(
        "vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    distinct = scratch.save("distinct", rows.select("vector").distinct())
    sizes = distinct.groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    distinct, rows = distinct.where(F.size("vector") == size), rows.where(F.size("vector") == size)
    fitted = fit_whitening(distinct, components) if size else None
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    error, count = identity_error(distinct, fitted), len(fitted.variances)
    explained = fitted.variances / fitted.total_variance

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                part = batch.slice(at, ROWS_PER_STEP)
                x = matrix_of(part)
                distances = fitted.distances(x)
                fits = (distances.astype(float) ** 2).sum(1) < 2 ** 63 * (1 - 1e-9)
                deviation = pa.array((distances ** 2).sum(1), mask=~fits)
                each = pa.array(np.repeat(np.arange(part.num_rows), count))
                total = part.num_rows * count
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), part.num_rows)),
                     pa.array(np.full(total, fitted.n)), pc.take(deviation, each), pa.array(fitted.whiten(x).ravel()),
                     pa.array(np.tile(explained, part.num_rows)), pa.array(np.full(total, error))],
                    [c.split()[0] for c in COLUMNS.split(", ")])

    return rows.mapInArrow(work, COLUMNS)
