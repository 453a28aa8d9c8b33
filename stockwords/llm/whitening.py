"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first rounded down to whole units, so that sums over all vectors are
exact and the result doesn't depend on how rows are split or ordered.  Spark adds
up the sums and then the products of centred entries; what reaches the driver has
the size of one covariance matrix, whatever the number of vectors.

The covariance is split by spectral divide and conquer.  The unitary polar factor
of the covariance less a shift has an eigenvalue of 1 for each eigenvalue above the
shift and of -1 for each below, so it gives the projector onto the invariant
subspace of the larger ones.  Each half is split again until single directions
remain.  Polar factors come from the QR-based dynamically weighted Halley iteration
(QDWH; Nakatsukasa and Higham, 2013).  The components then go to all tasks.

Vectors that are null or hold null, infinite or not-a-number entries take no part,
nor do those of another length than most, or with entries beyond 2^40 units.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwords.llm.batches import in_slices

EPS = np.finfo(float).eps
ROWS = 4096
LARGEST = 1 << 40


def halley_weights(low: float) -> tuple[float, float, float]:
    """The weights a, b, c that lift singular values from ``low`` on fastest towards 1."""
    d = np.cbrt(4 * (1 - low**2) / low**4)
    a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The unitary polar factor of a symmetric matrix."""
    n = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = max(EPS, 0.9 / (np.linalg.norm(np.linalg.pinv(x, rcond=EPS)) or 1))
    for _ in range(30):
        a, b, c = halley_weights(min(low, 1.0))
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < np.cbrt(EPS) and 1 - low < 10 * EPS:
            break
    return x


def eigenvectors(matrix: np.ndarray, size: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns in no order."""
    n, middle = len(matrix), np.trace(matrix) / max(1, len(matrix))
    size = size or np.linalg.norm(matrix)
    # The mean eigenvalue lies between two others unless all are equal; the median splits more evenly, if it does.
    for shift in (np.median(np.diag(matrix)), middle) if n > 1 else ():
        shifted = matrix - shift * np.eye(n)
        if np.linalg.norm(shifted) <= n * EPS * size:
            break
        above = (polar_factor(shifted) + np.eye(n)) / 2
        rank = round(np.trace(above))
        if 0 < rank < n:
            start = above @ np.random.default_rng(n).standard_normal((n, rank))
            basis = np.linalg.qr(above @ np.linalg.qr(start)[0], mode="complete")[0]
            parts = basis[:, :rank], basis[:, rank:]
            return np.hstack([part @ eigenvectors(symmetric(part.T @ matrix @ part), size) for part in parts])
    return np.eye(n)


def symmetric(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and the unit eigenvectors as columns; directions without variance are left out."""
    vectors = eigenvectors(covariance)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(covariance) * EPS * max(values.max(initial=0), 0)]
    return values[order], vectors[:, order]


@dataclass
class Units:
    """Turns entries into whole units: floor(``scale`` * entry) + ``offset``."""

    dims: int
    scale: float = float(1 << 20)
    offset: int = 0

    def rows(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which vectors take part, and their units as one integer matrix."""
        lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
        fits = lengths == self.dims
        entries = vectors.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, self.dims)
        units = np.floor(self.scale * entries)
        usable = (np.abs(units) < LARGEST).all(axis=1)
        at = np.flatnonzero(fits)[usable]
        return at, units[usable].astype(np.int64) + self.offset


def added(batches: Iterator[pa.RecordBatch], of: Callable[[pa.Array], np.ndarray], dims: int) -> Iterator[pa.RecordBatch]:
    """The sum of a matrix over all vectors of a task, one row per matrix row."""
    total = None
    for batch in in_slices(batches, ROWS):
        part = of(batch.column(0))
        total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "sums"])


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for row, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = sums.values.to_numpy()
            totals[row] = totals[row] + values if row in totals else values
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()))], ["row", "sums"])


def sum_over(vectors: DataFrame, of: Callable[[pa.Array], np.ndarray], dims: int, kind: str = "double") -> np.ndarray:
    """The sum of ``of(vectors)`` over all rows; tasks send one matrix each, and matrix rows are added up in parallel."""
    schema = f"row int, sums array<{kind}>"
    rows = (vectors.mapInArrow(partial(added, of=of, dims=dims), schema).repartition("row").mapInArrow(merged, schema)).collect()
    return np.array([row["sums"] for row in sorted(rows, key=lambda row: row["row"])])


@dataclass
class Whitening:
    """The fitted components, and what fitting found out about the vectors."""

    units: Units
    n: int
    sums: np.ndarray
    components: np.ndarray  # one column each
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float = 0.0  # of the covariance of all whitened vectors

    def whiten(self, units: np.ndarray) -> np.ndarray:
        return (units - self.sums / max(self.n, 1)) @ (self.components / np.sqrt(self.variances))

    def deviations(self, units: np.ndarray) -> list[int | None]:
        """Sums of (n * unit - sum)^2, exact; none where the number has more than 63 bits."""
        apart = self.n * units.astype(float) - self.sums
        if (apart**2).sum(axis=1).max(initial=0) < 2.0**62:
            return ((self.n * units - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.n * units.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [int(value) if value < 1 << 63 else None for value in exact]

    def apply(self, vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        """``id_col``, whitened (one entry per component) and deviation of each vector that takes part."""
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches, ROWS):
                at, units = self.units.rows(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(list(self.whiten(units)), pa.list_(pa.float64())),
                                                  pa.array(self.deviations(units), pa.int64())], [id_col, "whitened", "deviation"])

        id_type = vectors.schema[id_col].dataType.simpleString()
        return vectors.select(id_col, vector_col).mapInArrow(rows, f"`{id_col}` {id_type}, whitened array<double>, deviation long")


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 32, scale: float = float(1 << 20), offset: int = 0) -> Whitening:
    """Find the ``components`` directions of most variance over all vectors.

    Reads the table four times: for the vectors' length, sums, covariance, and the
    covariance of the whitened vectors, whose distance from the identity is reported.
    """
    vectors = vectors.select(vector_col)
    length = (vectors.groupBy(F.size(vector_col).alias("size")).count().where("size > 0")
              .orderBy(F.desc("count"), "size").first())
    units = Units(length["size"] if length else 1, scale, offset)

    def sums(column: pa.Array) -> np.ndarray:
        rows = units.rows(column)[1]
        return np.append(rows.sum(axis=0), len(rows))[None, :]

    found = sum_over(vectors, sums, units.dims, "bigint")
    totals, n = (found[0, :-1].astype(np.int64), int(found[0, -1])) if len(found) else (np.zeros(units.dims, np.int64), 0)
    if not n:
        return Whitening(units, 0, totals, np.zeros((units.dims, 0)), np.zeros(0), np.zeros(0))
    center = totals // n
    rest = (totals - n * center) / n

    def products(column: pa.Array) -> np.ndarray:
        apart = (units.rows(column)[1] - center).astype(float)  # whole numbers, so products add up exactly
        return apart.T @ apart

    covariance = sum_over(vectors, products, units.dims) / n - np.outer(rest, rest)
    variances, directions = principal_components(covariance)
    model = Whitening(units, n, totals, directions[:, :components], variances[:components],
                      variances[:components] / np.trace(covariance) if len(variances) else variances)

    def whitened_products(column: pa.Array) -> np.ndarray:
        white = model.whiten(units.rows(column)[1])
        return np.vstack([white.T @ white, white.sum(axis=0)])

    if len(model.variances):
        *square, mean = sum_over(vectors, whitened_products, units.dims) / n
        model.identity_error = float(np.abs(np.array(square) - np.outer(mean, mean) - np.eye(len(mean))).max())
    return model
