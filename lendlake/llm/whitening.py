"""Whitening of embedding vectors: uncorrelated components of unit variance.

The leading eigenvectors of the covariance come from Chebyshev-filtered subspace
iteration. Each step of the filter's recurrence is one distributed pass that
multiplies the centred vectors, and their transpose, with a narrow block of
columns; the covariance itself is never formed. The filter damps the unwanted
part of the spectrum, QR and a Rayleigh-Ritz step turn the block towards the
eigenvectors, and their residuals decide when it ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.llm.common import saved, shuffle_cleanup

#: Filter steps between two Rayleigh-Ritz steps, at most.
MAX_DEGREE = 12


@dataclass
class Whitening:
    """Vectors are counted in whole steps: x = floor(steps * entry) + offset."""

    steps: int
    offset: int
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.sums // max(self.n, 1)
        return (x - whole) - (self.sums - self.n * whole) / max(self.n, 1)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite entries."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~broken


def _matrix(column: pa.Array, steps: int, offset: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(steps * entries).astype(np.int64).reshape(len(column), -1) + offset


def _summed(blocks: DataFrame, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; only one ``shape`` matrix reaches the driver."""
    rows, columns = shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            for n, data in zip(batch.column("n").to_pylist(), batch.column("data")):
                total += part(np.frombuffer(data.as_buffer(), np.int64).reshape(n, -1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"]
        )

    cells = blocks.select("n", "data").mapInArrow(run, "cell long, value double")
    with shuffle_cleanup(blocks.sparkSession):
        found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(rows * columns)
    total[found.column("cell").to_numpy()] = found.column("value").to_numpy()
    return total.reshape(shape)


class _LowerBound:
    """A bound below the spectrum from a few Lanczos steps, whose products ride along with the block's."""

    def __init__(self, dim: int, draw: np.random.Generator) -> None:
        start = draw.standard_normal(dim)
        self.basis = [start / np.linalg.norm(start)]
        self.diagonal: list[float] = []
        self.beside: list[float] = []

    def add(self, image: np.ndarray) -> None:
        self.diagonal.append(float(self.basis[-1] @ image))
        known = np.column_stack(self.basis)
        for _ in range(2):
            image = image - known @ (known.T @ image)
        self.beside.append(float(np.linalg.norm(image)))
        self.basis.append(image / max(self.beside[-1], np.finfo(float).tiny))

    def value(self) -> float:
        if len(self.diagonal) < 4:
            return 0.0
        between = self.beside[:-1]
        ritz = np.linalg.eigvalsh(np.diag(self.diagonal) + np.diag(between, 1) + np.diag(between, -1))
        return max(0.0, float(ritz[0]) - self.beside[-1])


def leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], dim: int, wanted: int, tolerance: float = 1e-11
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their vectors of a matrix known only by its products.

    ``multiply`` returns the symmetric, positive semidefinite matrix times a
    block of columns. An eigenvector is done when its residual is below
    ``tolerance`` times the gap to its neighbours, or at rounding error.
    """
    wanted = min(wanted, dim)
    draw = np.random.default_rng(7)
    basis = np.linalg.qr(draw.standard_normal((dim, min(dim, wanted + max(8, wanted // 2)))))[0]
    product, bound = multiply(basis), _LowerBound(dim, draw)
    while True:
        values, turn = np.linalg.eigh(basis.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        residual = np.linalg.norm(product - basis * values, axis=0)[:wanted]
        between = np.r_[np.inf, -np.diff(values), np.inf]
        gap = np.minimum(between[:-1], between[1:])[:wanted]
        rounding = 8 * np.finfo(float).eps * np.sqrt(dim) * values[0]
        if basis.shape[1] == dim or (residual <= np.maximum(rounding, tolerance * gap)).all():
            return values[:wanted], basis[:, :wanted]
        low = min(bound.value(), float(values[-1]))
        cut = max(values[-1] - 0.05 * (values[-1] - low), low + 1e-9 * values[0])
        middle, half = (cut + low) / 2, (cut - low) / 2
        # No column may grow so far that what it holds of a leading vector swamps the rest.
        growth = np.arccosh(np.maximum((values[:wanted] - middle) / half, 1 + 1e-9))
        room = np.arccosh(np.maximum(1e8 * values[0] / np.maximum(residual, rounding), 1))
        degree = int(np.clip((room / growth).min(), 1, MAX_DEGREE))
        before, now = basis, (product - middle * basis) / half
        for _ in range(degree - 1):
            if len(bound.diagonal) < MAX_DEGREE:
                image = multiply(np.column_stack([now, bound.basis[-1]]))
                bound.add(image[:, -1])
                image = image[:, :-1]
            else:
                image = multiply(now)
            before, now = now, 2 * (image - middle * now) / half - before
        basis = np.linalg.qr(now)[0]
        product = multiply(basis)


def same_length(vectors: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """The usable rows whose vectors have the most common length, the longer one on a tie; and that length."""
    rows = vectors.where(usable(F.col(vector_col)))
    length = F.size(vector_col)
    most = rows.groupBy(length.alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    dim = most["dim"] if most else 0
    return rows.where(length == dim), dim


def fit_whitening(
    vectors: DataFrame, vector_col: str = "embedding", components: int = 32, steps: int = 64, offset: int = 0
) -> Whitening:
    """Fit on all vectors that ``whiten`` returns. Directions without any variance get no component."""
    rows, dim = same_length(vectors, vector_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"), steps, offset)
                columns = [pa.array([len(x)]), pa.array([x.sum(axis=0).tolist()]), pa.array([x.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["n", "sums", "data"])

    packed = rows.select(F.col(vector_col).alias("vector")).mapInArrow(pack, "n long, sums array<long>, data binary")
    blocks = saved(packed, "vector-blocks")
    sums = np.zeros(dim, np.int64)
    for row in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
        sums[row["pos"]] = row["total"]
    n = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    fit = Whitening(steps, offset, n, sums, np.zeros(0), np.zeros((dim, 0)), 0.0)
    if not n:
        return fit

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = fit.centred(x)
            return y.T @ (y @ columns)

        return _summed(blocks, columns.shape, part) / n

    fit.variance = float(_summed(blocks, (1, 1), lambda x: np.square(fit.centred(x)).sum().reshape(1, 1))[0, 0]) / n
    values, basis = leading_eigenpairs(multiply, dim, components)
    real = values > 1e-13 * dim * fit.variance
    final = Whitening(steps, offset, n, sums, values[real], basis[:, real], fit.variance)
    if real.any():
        # Sums of y yᵀ about the mean of y, which is zero but for rounding.
        size = int(real.sum())

        def moments(x: np.ndarray) -> np.ndarray:
            y = final.project(x)
            return np.vstack([y.T @ y, y.sum(axis=0)])

        found = _summed(blocks, (size + 1, size), moments) / n
        covariance = found[:-1] - np.outer(found[-1], found[-1])
        final.identity_error = float(np.abs(covariance - np.eye(size)).max())
    return final


def whiten(vectors: DataFrame, fit: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Whitened components of every vector, under ``row`` (a struct of all input columns).

    ``deviation`` is the exact sum over dimensions of (n * x - sum of x) squared,
    ``whitened`` holds one double per component, largest variance first. Rows
    whose vector is null, empty, or holds a null, NaN or infinite entry are left
    out, and so are those of another length than most. Repeated rows count and
    return as often as they occur; an empty table gives an empty result.
    """
    rows = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) == len(fit.sums)))
    rows = rows.select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("vector"), fit.steps, fit.offset)
            off = fit.n * x - fit.sums
            if np.square(off.astype(np.float64)).sum(axis=1).max() > 2.0**62:
                off = off.astype(object)
            deviation = pa.array([int(d) for d in np.square(off).sum(axis=1)], pa.decimal128(38, 0))
            y = fit.project(x)
            offsets = np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(y.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), deviation, whitened], ["row", "deviation", "whitened"])

    schema = rows.select("row").schema.add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(run, schema)
