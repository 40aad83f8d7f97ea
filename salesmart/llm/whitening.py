"""Whitening vectors with their leading principal components, found over distributed passes.

The covariance matrix is never formed. A pass multiplies it with a thin matrix, each task over its
own rows. A Chebyshev polynomial of the covariance, one pass per degree, damps the unwanted part of
the spectrum; the result is made orthonormal and rotated to the best approximations it holds. This
is repeated until a further pass certifies the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import new_run_dir

#: Steps between whole numbers that a component of 1 is divided into, and the number that stands for 0.
SCALE, ZERO = 64, 1_000_000
#: Passes of each filter, and most filters. Few are needed unless eigenvalues lie very close.
DEGREE, FILTERS = 6, 60
#: Residual of a certified component, relative to the largest eigenvalue.
CERTIFIED = 1e-13
#: Directions below this share of the largest eigenvalue have no variance but rounding.
NO_VARIANCE = 1e-12
BLOCK = 4096


def whole_numbers(vector: str) -> Column:
    """Each entry c of a vector as floor(64 c) + 1,000,000. Null if the vector is null or has an
    entry that is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * SCALE) + ZERO))


@dataclass
class Whitening:
    """Fitted components: ``count`` distinct vectors with the entries' ``sums``, the unit
    ``directions`` as columns, the ``variances`` along them, and the ``total`` variance.
    ``identity_error`` is how far the covariance of the whitened vectors is from the identity."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        return (self.variances / self.total).tolist() if len(self.variances) else []


def _stored_blocks(numbers: DataFrame, width: int) -> DataFrame:
    """Distinct vectors of whole numbers as a stored table of matrices, 0 standing for 0 again."""

    def pack(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch["x"].slice(start, BLOCK)
                matrix = rows.flatten().to_numpy().reshape(len(rows), width) - ZERO
                yield pa.RecordBatch.from_pydict({"block": [matrix.astype(float).tobytes()]})

    path = new_run_dir(numbers.sparkSession, "whole-vectors")
    numbers.mapInArrow(pack, "block binary").write.option("compression", "zstd").parquet(path)
    return numbers.sparkSession.read.parquet(path)


class Covariance:
    """Multiplies the covariance of stored vectors with thin matrices, one pass each."""

    def __init__(self, blocks: DataFrame, width: int):
        self.blocks, self.width = blocks, width
        ones = self._pass(lambda x: np.stack([np.full(width, len(x)), x.sum(axis=0), np.zeros(width)], axis=1))
        self.count = int(ones[0, 0]) if width else 0
        self.sums = [int(s) for s in ones[:, 1]]
        self.mean = np.array([s / self.count for s in self.sums]) if self.count else np.zeros(width)
        squares = self._pass(lambda x, mean=self.mean: ((x - mean) ** 2).sum(axis=0)[:, None])
        self.trace = float(squares.sum()) / max(self.count, 1)

    def _pass(self, product) -> np.ndarray:
        """The sum over all blocks of a matrix with one row per dimension, as ``product`` gives it."""
        width = self.width
        columns = product(np.zeros((1, width))).shape[1]

        def multiply(batches: Iterator[pa.RecordBatch]):
            total = np.zeros((width, columns))
            for batch in batches:
                for block in batch["block"]:
                    total += product(np.frombuffer(block.as_buffer()).reshape(-1, width))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), *(pa.array(c) for c in total.T.copy())], ["row", *(f"c{k}" for k in range(columns))])

        parts = self.blocks.mapInArrow(multiply, ", ".join(["row long", *(f"c{k} double" for k in range(columns))]))
        total = np.zeros((width, columns))
        for row, *values in parts.groupBy("row").agg(*(F.sum(f"c{k}") for k in range(columns))).collect():
            total[row] = values
        return total

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The covariance times ``matrix``; rows are centred first."""

        def product(x, mean=self.mean):
            centred = x - mean
            return centred.T @ (centred @ matrix)

        return self._pass(product) / self.count


def leading_components(covariance: Covariance, wanted: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The eigenvectors (columns) of the ``wanted`` largest eigenvalues, these values, and how far
    whitening with them is from the identity."""
    size = min(covariance.width, max(3 * wanted, 8))
    basis, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((covariance.width, size)))
    before = np.inf
    for _ in range(FILTERS):
        image = covariance.times(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        rest = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        # At the limit of double precision the residual stops falling.
        if values[0] <= 0 or rest <= CERTIFIED or rest < 100 * CERTIFIED and rest > before / 2:
            break
        before = rest
        # Chebyshev recurrence: small on all eigenvalues from 0 to the least one found, growing above.
        middle = max(values[-1], NO_VARIANCE * values[0]) / 2
        last, filtered = basis, (image - middle * basis) / middle
        for _ in range(DEGREE - 1):
            last, filtered = filtered, 2 / middle * (covariance.times(filtered) - middle * filtered) - last
            size_now = np.abs(filtered).max(axis=0)
            last, filtered = last / size_now, filtered / size_now
        basis, _ = np.linalg.qr(filtered)
    keep = np.flatnonzero(values[:wanted] > NO_VARIANCE * max(values[0], 0))
    basis, image, values = basis[:, keep], image[:, keep], values[keep]
    scale = np.sqrt(values)
    error = np.abs(basis.T @ image / scale / scale[:, None] - np.eye(len(keep))).max(initial=0)
    return basis, values, float(error)


def fit_whitening(numbers: DataFrame, wanted: int = 16) -> Whitening:
    """Components of the distinct vectors in ``x`` (arrays of whole numbers, all of one length)."""
    width = numbers.agg(F.max(F.size("x"))).first()[0] or 0
    covariance = Covariance(_stored_blocks(numbers.select("x").distinct(), width), width)
    directions, variances, error = np.zeros((width, 0)), np.zeros(0), 0.0
    if covariance.trace > 0:
        directions, variances, error = leading_components(covariance, min(wanted, width))
    sums = [s + covariance.count * ZERO for s in covariance.sums]
    return Whitening(covariance.count, sums, directions, variances, covariance.trace, error)


def whiten(vectors: DataFrame, wanted: int = 16) -> tuple[DataFrame, Whitening]:
    """``vec_id, x, whitened`` of every vector and the fitted components: ``x`` are its whole
    numbers, ``whitened`` its coordinates along the components, each of variance 1.

    Vectors that are null or have a null or non-finite entry take no part. Shorter vectors count
    as filled up with zeros. Repeated vectors count once for the fit, and all get coordinates.
    Without variance there are no components. Other columns are ignored.
    """
    numbers = vectors.select("vec_id", whole_numbers("embedding").alias("x")).where("x is not null")
    width = numbers.agg(F.max(F.size("x"))).first()[0] or 0
    numbers = numbers.withColumn("x", F.concat("x", F.array_repeat(F.lit(ZERO).cast("long"), F.lit(width) - F.size("x"))))
    fitted = fit_whitening(numbers, wanted)
    mean = np.array([(s - fitted.count * ZERO) / fitted.count for s in fitted.sums])
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = batch["x"].flatten().to_numpy().reshape(batch.num_rows, width) - ZERO
            found = (rows - mean) @ scaled
            ends = pa.array(np.arange(len(found) + 1) * scaled.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["x"], pa.ListArray.from_arrays(ends, found.ravel())], ["vec_id", "x", "whitened"])

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, x array<long>, whitened array<double>"
    return numbers.mapInArrow(project, schema), fitted
