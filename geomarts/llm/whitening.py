"""Whitened principal components of vectors.

Spark sums up the vectors' covariance, which has as many rows and columns as a vector has
entries whatever the number of vectors. Its largest eigenvalues are found by contour
integration: the range is cut into intervals with few eigenvalues each, an integral around an
interval projects random vectors onto its eigenvectors, and a small dense problem in that space
gives them. How many eigenvalues an interval must hold is known beforehand from the signs of a
factorisation (its inertia), so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.llm.storage import stored

#: Eigenvalues that one contour encloses, unless more of them are equal.
ENCLOSED = 8
#: Points of the quadrature on the upper half of a contour.
POINTS = 8
#: Vectors are taken as whole multiples of 1 / STEPS, moved up by SHIFT.
STEPS, SHIFT = 64, 1_000_000
#: Entries from this size on count as infinite, since whole numbers of theirs could not be summed up exactly.
HUGE = 2.0**40


def tridiagonal(matrix: np.ndarray) -> tuple[list[float], list[float]]:
    """Diagonal and squared side diagonal of a tridiagonal matrix with the same eigenvalues."""
    rest, side = matrix.copy(), []
    for i in range(len(rest) - 2):
        own = rest[i + 1 :, i]
        mirror = own.copy()
        mirror[0] += np.copysign(np.linalg.norm(own), own[0])
        length = mirror @ mirror
        if length:
            part = rest[i + 1 :, i:]
            part -= np.outer(mirror, 2 / length * (mirror @ part))
            part = rest[i:, i + 1 :]
            part -= np.outer(part @ mirror, 2 / length * mirror)
        side.append(rest[i + 1, i])
    side += [rest[-1, -2]] if len(rest) > 1 else []
    return np.diag(rest).tolist(), [0.0, *(x * x for x in side)]


def eigenvalues_above(bands: tuple[list[float], list[float]], bound: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed ``bound``: as many as there are
    positive pivots when the matrix less the bound is factorised (Sylvester's law of inertia)."""
    pivot, above = 1.0, 0
    for own, side in zip(*bands, strict=True):
        pivot = own - bound - side / pivot or 1e-300
        above += pivot > 0
    return above


def _located(bands: tuple[list[float], list[float]], number: int, low: float, high: float) -> float:
    """The eigenvalue with this number from the top, nearly; ``low`` if it is no larger."""
    if eigenvalues_above(bands, low) < number:
        return low
    while high - low > 1e-10 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(bands, middle) >= number else (low, middle)
    return low


def _interval(bands: tuple[list[float], list[float]], found: int, wanted: int, least: float, high: float) -> tuple[float, float, int]:
    """An interval from which the next eigenvalues below ``high`` are taken, and how many it holds.

    Both ends keep their distance from all eigenvalues, measured by the interval's length, and
    it spans no more than about a power of ten; a contour would blur what lies closer.
    """
    first = _located(bands, found + 1, least, high)
    held = min(wanted, found + ENCLOSED, max(found + 1, eigenvalues_above(bands, first / 10)))
    last = _located(bands, held, least, high)
    below = _located(bands, held + 1, least, high)
    while below > least and last - below < 1e-3 * (first - below) + 1e-9 * first:
        held, last = held + 1, below
        below = _located(bands, held + 1, least, high)
    low = (last + below) / 2
    return low, first + min(first - low, (high - first) / 2), held - found


def _enclosed(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, largest first, with unit eigenvectors."""
    n = len(matrix)
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius = (high + low) / 2, (high - low) / 2
    inverses = [np.linalg.inv((centre + radius * t) * np.eye(n) - matrix) for t in turn]
    basis = np.random.default_rng(0).standard_normal((n, min(n, 2 * count + 4)))
    scale = np.abs(matrix).max()
    for _ in range(60):
        projected = sum(w * (radius * t * (inverse @ basis)).real for w, t, inverse in zip(weights, turn, inverses, strict=True)) / 2
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        found = basis[:, inside]
        if len(inside) == count and np.abs(matrix @ found - found * values[inside]).max() <= 1e-14 * n * scale:
            return values[inside], found
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, {len(inside)} were found")


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest positive eigenvalues of a covariance, and unit eigenvectors as columns.

    Eigenvalues below a 10**12th of the largest entry count as zero and are left out.
    """
    scale = float(np.abs(matrix).max(initial=0))
    least = 1e-12 * scale * len(matrix)
    bands = tridiagonal(matrix)
    wanted = min(wanted, eigenvalues_above(bands, least))
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    high = 1.01 * float(np.abs(matrix).sum(axis=1).max(initial=0))
    while len(values) < wanted:
        low, top, held = _interval(bands, len(values), wanted, least, high)
        more = _enclosed(matrix, low, top, held)
        values, vectors, high = np.append(values, more[0]), np.hstack([vectors, more[1]]), low
    # Once more in the space of all that was found, so that vectors of different contours are orthogonal.
    basis = np.linalg.qr(vectors)[0]
    values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted], (basis @ mix)[:, ::-1][:, :wanted]


def _in_steps(vectors: DataFrame) -> DataFrame:
    """vec_id and ``steps``, the entries as whole numbers, of all usable vectors of the commonest length."""
    entries = F.col("embedding")
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        (F.size(entries) > 0) & F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < HUGE), F.lit(False)))
    )
    commonest = usable.groupBy(F.size(entries).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = F.transform(entries, lambda c: F.floor(c * STEPS) + SHIFT)
    return usable.where(F.size(entries) == (commonest["length"] if commonest else 0)).select("vec_id", steps.alias("steps"))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("steps").flatten().to_numpy().reshape(batch.num_rows, -1)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact sums of a task's vectors, one row per entry."""
    n, total = 0, np.zeros(0, object)
    for batch in batches:
        if batch.num_rows:
            own = _rows(batch).sum(axis=0).astype(object)
            n, total = n + batch.num_rows, total + own if n else own
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total), pa.int64()), pa.array(list(map(int, total)), pa.decimal128(38))], ["entry", "n", "total"]
    )


class Centre:
    """The mean of ``n`` whole vectors as whole part and remainder, so that nothing is rounded."""

    def __init__(self, n: int, total: list[int]):
        self.n = n
        self.whole = np.array([t // n for t in total], np.int64)
        self.rest = np.array([t % n for t in total], np.int64)

    def less(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` less the mean."""
        return (rows - self.whole) - self.rest / self.n

    def deviation(self, rows: np.ndarray) -> pa.Array:
        """Sum of the squares of n times the difference from the mean; null beyond 64 bits."""
        exact = ((rows - self.whole) * self.n - self.rest) ** 2
        return pa.array(exact.sum(axis=1), mask=((self.less(rows) * self.n) ** 2).sum(axis=1) > 9.2e18)


def _products(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the outer product of ``values(row)`` with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            if batch.num_rows:
                own = values(_rows(batch))
                total = own.T @ own + (total if len(total) else 0)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], ["a", "products"])

    parts = rows.mapInArrow(run, "a int, products array<double>").select("a", F.posexplode("products").alias("b", "product"))
    # One row per pair of entries, whatever the number of vectors.
    summed = parts.groupBy("a", "b").agg(F.sum("product").alias("product")).toPandas()
    matrix = np.zeros((summed["a"].max() + 1, summed["a"].max() + 1))
    matrix[summed["a"], summed["b"]] = summed["product"]
    return (matrix + matrix.T) / 2


_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_components(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector and principal component: vec_id, component, n, deviation, whitened,
    explained and identity_error.

    An entry c counts as the whole number floor(64 c) + 1,000,000. Mean and covariance are those
    of the ``n`` different vectors, so copies weigh nothing. ``component`` numbers the largest
    eigenvalues of the covariance from 1, ``explained`` is the eigenvalue's share of their sum,
    and ``whitened`` the vector less the mean along the unit eigenvector, over the eigenvalue's
    root. ``deviation`` is the exact squared distance from the mean times n squared, null if it
    exceeds 64 bits. ``identity_error`` says how far the covariance of the whitened vectors is
    from the identity: its largest difference, measured on all of them.

    Vectors that are null or empty, hold a null, infinite or huge entry, or have another length
    than most are left out. Repeated rows, and rows without a vec_id, have results of their own.
    There are fewer components if the vectors vary in fewer directions, and no rows if all are
    equal or the table is empty. Further columns of ``vectors`` are not read.
    """
    spark = vectors.sparkSession
    steps = _in_steps(vectors)
    fitted = stored(steps.select("steps").distinct(), "different-vectors")
    sums = fitted.mapInArrow(_totals, "entry int, n long, total decimal(38,0)").groupBy("entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = sums.orderBy("entry").collect()
    if not found or found[0]["n"] < 2:
        return spark.createDataFrame([], _WHITENED)
    n = found[0]["n"]
    centre = Centre(n, [int(row["total"]) for row in found])
    covariance = _products(fitted, centre.less) / n
    values, directions = leading_eigenvectors(covariance, components)
    turned = directions / np.sqrt(values)
    whitened = _products(fitted, lambda rows: centre.less(rows) @ turned) / n
    error = float(np.abs(whitened - np.eye(len(values))).max())
    shares = values / np.trace(covariance)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(shares)
        for batch in batches:
            rows = _rows(batch) if batch.num_rows else np.zeros((0, len(directions)), np.int64)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            columns = [
                batch.column("vec_id").take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                pa.array(np.full(len(each), n)),
                centre.deviation(rows).take(each),
                pa.array((centre.less(rows) @ turned).ravel()),
                pa.array(np.tile(shares, len(rows))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return steps.mapInArrow(run, _WHITENED)
