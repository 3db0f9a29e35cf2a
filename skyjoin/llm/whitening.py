"""Whitening of embeddings: decorrelated components of unit variance.

The leading eigenvectors of the covariance are found by Chebyshev-filtered
subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).  Spark only ever
multiplies the covariance by a narrow block of vectors, in one pass over the
embeddings; a polynomial of the covariance damps the part of the spectrum that
is not wanted, and QR and Rayleigh-Ritz turn the block into eigenvectors.  It
ends when the residual of every wanted one is down to rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, stored

COMPONENTS = 32
_TOLERANCE = 1e-10  # largest accepted residual, as a share of the greatest variance
_SPREAD = 1e8  # how much more than the least vector of a block a filter may strengthen the greatest one
_MOST_ROUNDS = 500


def whole_numbers(column: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry x as floor(scale * x) + offset; null if the vector is null or has null or non-finite entries."""
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long") + offset))


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    return np.asarray(batch["vector"].flatten()).reshape(len(batch), dimensions)


@dataclass
class Centred:
    """Stored whole-number vectors (columns vector and others) and what centring them takes."""

    vectors: DataFrame
    n: int
    sums: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> Centred:
        """``vectors`` written and counted; shorter ones are filled up with 0."""
        width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
        pad = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
        vectors = stored(vectors.withColumn("vector", pad), "whitening")

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, sums = 0, np.zeros(width, np.int64)
            for batch in batches:
                n, sums = n + len(batch), sums + _matrix(batch, width).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width)), pa.array([n, *sums], pa.int64())], ["at", "value"])

        parts = vectors.select("vector").mapInArrow(add, "at long, value long")
        found = dict(parts.groupBy("at").agg(F.sum("value")).collect())
        return cls(vectors, found.get(-1, 0), np.array([found.get(i, 0) for i in range(width)], np.int64))

    def times(self, block: np.ndarray) -> tuple[np.ndarray, float]:
        """The covariance times ``block``, and its trace, in one pass over the vectors."""
        n, sums, (width, columns) = self.n, self.sums, block.shape

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            product, trace = np.zeros((width, columns)), 0.0
            for batch in batches:
                rows = (_matrix(batch, width) * n - sums) / n
                product += rows.T @ (rows @ block)
                trace += np.square(rows).sum()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, width * columns)), pa.array([trace, *product.ravel()])], ["at", "value"])

        parts = self.vectors.select("vector").mapInArrow(multiply, "at long, value double")
        found = dict(parts.groupBy("at").agg(F.sum("value")).collect())
        return np.array([found[i] for i in range(width * columns)]).reshape(width, columns) / n, found[-1] / n


def _lower_bound(centred: Centred, rng: np.random.Generator, steps: int = 10) -> float:
    """A bound close below the least variance, by a few Lanczos steps."""
    basis, alphas, betas = [], [], []
    v = rng.normal(size=len(centred.sums))
    for _ in range(min(steps, len(v))):
        basis.append(v / np.linalg.norm(v))
        v = centred.times(basis[-1][:, None])[0][:, 0]
        alphas.append(basis[-1] @ v)
        for _ in range(2):
            v -= np.array(basis).T @ (np.array(basis) @ v)
        betas.append(np.linalg.norm(v))
        if betas[-1] <= 1e-12 * abs(alphas[0]):
            break
    values, vectors = np.linalg.eigh(np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1))
    return max(0.0, values[0] - betas[-1] * abs(vectors[-1, 0]))


def leading_eigenvectors(centred: Centred, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``count`` greatest variances, their directions as columns, and the sum of all variances.

    Directions without variance are left out.
    """
    width = len(centred.sums)
    count, size = min(count, width), min(width, count + count // 2 + 1)
    rng = np.random.default_rng(seed)
    block = np.linalg.qr(rng.normal(size=(width, size)))[0]
    low = _lower_bound(centred, rng) if size < width else 0.0
    least = np.inf
    for _ in range(_MOST_ROUNDS):
        product, trace = centred.times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = max(values[0], 0.0)
        residual = np.linalg.norm(product - block * values, axis=0)[:count].max()
        # Certified once it is small and no longer falls, which is when only rounding is left.
        if residual <= 1e-14 * top or residual <= _TOLERANCE * top and residual > least / 2 or size == width:
            kept = values[:count] > 1e-12 * top
            return values[:count][kept], block[:, :count][:, kept], trace
        least = min(least, residual)
        # Chebyshev polynomial that is at most 1 from ``low`` to the least value of the block and grows quickly above it.
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-6 * top)
        degree = int(np.clip(np.log(_SPREAD) / np.arccosh(max((top - centre) / half, 1 + 1e-9)), 2, 20))
        first = scale = half / (top - centre)
        before, block = block, (product - centre * block) * (scale / half)
        for _ in range(degree - 1):
            after = 1 / (2 / first - scale)
            before, block = block, (centred.times(block)[0] - centre * block) * (2 * after / half) - scale * after * before
            scale = after
        block = np.linalg.qr(block)[0]
    raise RuntimeError(f"no certified eigenvectors after {_MOST_ROUNDS} rounds; residual {least}")


def _squares(rows: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null where it exceeds 64 bits."""
    if rows.size and max(-int(rows.min()), int(rows.max())) ** 2 * rows.shape[1] >= 1 << 63:
        exact = np.square(rows.astype(object)).sum(axis=1)
        return pa.array([int(x) if x < 1 << 63 else None for x in exact], pa.int64())
    return pa.array(np.square(rows).sum(axis=1), pa.int64())


def whiten(vectors: DataFrame, key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, from whole-number vectors (``key`` and vector, an array of long).

    Components are numbered from 1 by falling variance; those without variance
    are left out, so equal vectors give no rows, nor does an empty table.
    Null vectors are dropped, and shorter ones are filled up with 0.  Returns
    ``key``, component, n (vectors), deviation (sum over dimensions of the
    squares of n times the entry less the entries' sum), whitened (the centred
    vector along the component, in standard deviations), explained (the
    component's share of all variance) and identity_error (largest entry of
    the whitened vectors' covariance less the identity).
    """
    centred = Centred.of(vectors.where("vector is not null").select(key, "vector"))
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not centred.n or not len(centred.sums):
        return vectors.sparkSession.createDataFrame([], schema)
    values, directions, trace = leading_eigenvectors(centred, components)
    n, sums, found = centred.n, centred.sums, len(values)
    axes = directions / np.sqrt(values)
    error = float(np.abs(axes.T @ centred.times(axes)[0] - np.eye(found)).max()) if found else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, each = _matrix(batch, len(sums)) * n - sums, pa.array(np.repeat(np.arange(len(batch)), found))
            yield pa.RecordBatch.from_arrays([
                batch[key].take(each), pa.array(np.tile(np.arange(1, found + 1), len(batch)), pa.int32()), pa.array(np.full(len(each), n)),
                _squares(rows).take(each), pa.array((rows / n @ axes).ravel()), pa.array(np.tile(values / trace, len(batch))),
                pa.array(np.full(len(each), error))], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return centred.vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding in the folder."""
    return whiten(read_table(spark, folder, "embeddings").select("vec_id", whole_numbers().alias("vector")))
