"""Embedding whitening by Golub-Kahan-Lanczos bidiagonalisation.

The rows X, centred on their mean, are never multiplied with each other. Each
step takes one product Xv and one product Xᵀu over all rows and adds a column to
an upper bidiagonal matrix, whose small singular value decomposition gives the
components and their deviations. Both sequences of vectors are kept orthogonal
to all earlier ones. A left vector u has an entry for every row, so it isn't
stored: it is Xw for a short w, and tasks make their part of it again from w.
Every pass reads the saved rows and returns one short vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import free_name, in_row_slices, saved
from cairn.session import ship_package

#: Entries are put on a grid of this many steps to 1, and shifted, so that sums over rows are exact.
GRID, SHIFT = 64, 1_000_000
#: Larger entries count as this, which keeps grid values within 64 bits.
_LARGEST = float(1 << 40)
_ROWS = 4096
_PRECISION = 1e-14


@dataclass
class Whitening:
    """Where rows lie (``sums`` over ``n`` rows) and the directions in which they spread.

    ``directions`` has a unit column for each component, by falling variance;
    ``explained`` is each one's share of the whole variance. ``identity_error``
    is the largest entry by which the covariance of the whitened rows misses
    the identity.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def __post_init__(self) -> None:
        near = [round(s / self.n) if self.n else 0 for s in self.sums]
        self.near = np.array(near, np.int64)
        self.rest = [s - self.n * m for s, m in zip(self.sums, near)]

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Rows less their mean. The large common part goes first, in whole numbers."""
        return (grid - self.near) - np.array([float(r) / self.n for r in self.rest])

    def deviations(self, grid: np.ndarray) -> list[int]:
        """For each row the sum over dimensions of (n * entry - sum)², exactly."""
        apart = grid - self.near
        most = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        kind = np.int64 if most * most * max(1, len(self.near)) < 1 << 63 else object
        return ((apart.astype(kind) * self.n - np.array(self.rest, kind)) ** 2).sum(1).tolist()


def _on_grid(vector: Column) -> Column:
    held = lambda e: F.least(F.greatest(e, F.lit(-_LARGEST)), F.lit(_LARGEST))
    return F.transform(vector.cast("array<double>"), lambda e: F.floor(held(e) * GRID) + SHIFT)


def _is_whole(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, NaN or infinite."""
    finite = lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector.cast("array<double>"), finite), F.lit(False))


def _matrix(grid: pa.Array, size: int) -> np.ndarray:
    return grid.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(grid: DataFrame, size: int, function: Callable[[np.ndarray], np.ndarray]) -> list:
    """The sum of the vectors that ``function`` makes of blocks of rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in in_row_slices(batches, _ROWS):
            if batch.num_rows:
                total = total + function(_matrix(batch[0], size))
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    kind = function(np.zeros((0, size), np.int64)).dtype
    exact = kind == np.int64
    parts = grid.mapInArrow(work, f"i long, v {'long' if exact else 'double'}")
    value = F.col("v").cast("decimal(38,0)") if exact else F.col("v")
    return [v for _, v in sorted(parts.groupBy("i").agg(F.sum(value)).collect())]


def _bidiagonalise(grid: DataFrame, rows: Whitening, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors (as columns) and values of the centred rows."""
    size = len(rows.sums)
    random = np.random.default_rng(0)

    def apart(v: np.ndarray, right: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - right @ (right.T @ v)
        return v

    def products(w: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """For u = Xw: Xᵀu, its products with the earlier left vectors, and its squared length."""

        def block(own: np.ndarray) -> np.ndarray:
            x = rows.centred(own)
            u = x @ w
            return np.concatenate([x.T @ u, (x @ left).T @ u, [u @ u]])

        found = np.array(_summed(grid, size, block))
        return found[:size], found[size:-1], float(found[-1])

    right, left, back = (np.zeros((size, 0)) for _ in range(3))  # v, w and Xᵀu of each step
    diagonal, above = [], []
    v = random.standard_normal(size)
    v /= np.linalg.norm(v)
    while True:
        w = v - above[-1] * left[:, -1] if above else v
        length, before = 1.0, np.inf
        while before > 2 * length:  # once more where taking off the earlier vectors left little, and so little precision
            xu, along, square = products(w, left)
            before = length * square ** 0.5
            rest = max(0.0, square - float(along @ along)) ** 0.5
            if length * rest <= _PRECISION * max([0.0, *diagonal, *above]):
                length = 0.0
                break
            w, xu, length = (w - left @ along) / rest, (xu - back @ along) / rest, length * rest
        right = np.column_stack([right, v])
        diagonal.append(length)
        if length:
            left, back = np.column_stack([left, w]), np.column_stack([back, xu])
            v = apart(xu - length * v, right)
        else:  # Xv lies among the earlier left vectors
            left, back = np.column_stack([left, np.zeros(size)]), np.column_stack([back, np.zeros(size)])
            v = np.zeros(size)
        beta = float(np.linalg.norm(v))
        small = np.diag(diagonal) + np.diag(above, 1)
        p, values, q = np.linalg.svd(small)
        lost = beta * np.abs(p[-1, :wanted])
        converged = len(values) >= wanted and lost.max() <= _PRECISION * values[0] and beta > _PRECISION * values[0]
        fresh = not above or not above[-1]
        if len(diagonal) == size or converged or (fresh and not length):
            return right @ q[:wanted].T, values[:wanted]
        if beta <= _PRECISION * values[0]:  # the vectors so far are closed under X: go on from outside, while that has spread
            v, beta = apart(random.standard_normal(size), right), 0.0
        above.append(beta)
        v /= np.linalg.norm(v)


def fit_whitening(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening:
    """The mean of all vectors and up to ``components`` directions of their greatest variance.

    Left out are null and empty vectors, those with a null, NaN or infinite
    entry, and those whose length isn't the commonest one (the longest, if
    several are). Directions without variance aren't components, so that equal
    vectors, or none, have none. Repeated rows count each time.
    """
    ship_package(vectors.sparkSession)
    grid = saved(vectors.filter(_is_whole(F.col(column))).select(_on_grid(F.col(column)).alias("x")), "vectors")
    lengths = grid.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    nothing = np.zeros(0)
    if not common:
        return Whitening(0, [], np.zeros((0, 0)), nothing, nothing, 0.0)
    size, n = common
    grid = grid.filter(F.size("x") == size)
    rows = Whitening(n, [int(s) for s in _summed(grid, size, lambda own: own.sum(0))], np.zeros((size, 0)), nothing, nothing, 0.0)
    total = sum(_summed(grid, size, lambda own: (rows.centred(own) ** 2).sum(0))) / n
    if not total:
        return rows
    directions, values = _bidiagonalise(grid, rows, min(components, size))
    spread = values > values[0] * max(size, 100) * np.finfo(float).eps
    directions, variances = directions[:, spread], values[spread] ** 2 / n
    found = Whitening(n, rows.sums, directions, variances, variances / total, 0.0)

    def squares(own: np.ndarray) -> np.ndarray:
        y = found.centred(own) @ (directions / np.sqrt(variances))
        return (y.T @ y).ravel()

    covariance = np.array(_summed(grid, size, squares)).reshape(len(variances), -1) / n
    found.identity_error = float(np.abs(covariance - np.eye(len(variances))).max())
    return found


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", output: str = "whitening") -> DataFrame:
    """The rows with a usable vector, with a struct ``output`` (deviation, whitened).

    ``whitened`` has one value for each component: the row's place along it, in
    standard deviations from the mean. ``deviation`` is the sum over dimensions
    of (n * entry - sum)² on the grid, as an exact whole number. Rows that
    ``fit_whitening`` leaves out are left out here too. A column that already has
    the name ``output`` is replaced.
    """
    ship_package(vectors.sparkSession)
    scaled = model.directions / np.sqrt(model.variances)

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            grid = _matrix(batch, len(model.sums))
            whitened = model.centred(grid) @ scaled
            ends = np.arange(len(grid) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.StructArray.from_arrays(
                [pa.array([Decimal(d) for d in model.deviations(grid)], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))], ["deviation", "whitened"])

    usable = vectors.filter(_is_whole(F.col(column)) & (F.size(column) == len(model.sums)))
    grid = free_name(vectors, "grid")
    placed = F.arrow_udf(place, "struct<deviation:decimal(38,0),whitened:array<double>>")
    return usable.withColumn(grid, _on_grid(F.col(column))).withColumn(output, placed(grid)).drop(grid)
