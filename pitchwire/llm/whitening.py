"""Whitening of embeddings: vectors projected on the principal components of
their covariance, each scaled to unit variance.

Entries are taken to a grid of 1/256, so that counts and sums are exact. The
components are found in three steps. Every task keeps the eigenvalues and
eigenvectors of the vectors that it has seen and brings them up to date with each
further vector, by one rank-one update: deflation, then the roots of the secular
equation. The tasks' spectra are merged in groups, again by rank-one updates. The
merged eigenvectors then serve as the basis of a last distributed pass, a
Rayleigh-Ritz step, which takes the components to double precision. What leaves a
task has the size of the covariance, whatever the number of vectors.

Edge cases: a vector that is null or empty, or holds null or non-finite entries,
is left out; a vector shorter than others counts as ending in zeros; vectors that
repeat are fitted once and each returned; a direction without variance has
``whitened`` 0 and shows in ``identity_error`` as 1; an empty table gives no rows;
entries beyond 2**53 / 256 lose their last digits, and a ``deviation`` that a long
can't hold is null. Columns other than the id and the vector are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchwire.llm.corpus import stored

GRID = 256
#: Spectra that one task merges at a time.
MERGED = 16
_EPS = np.finfo(float).eps


class Spectrum:
    """Count, mean, eigenvalues (rising) and eigenvectors of the scatter of some vectors."""

    def __init__(self, size: int):
        self.count, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        apart = vector - self.mean
        self.count += 1
        self.mean += apart / self.count
        if self.count > 1:
            self.update(apart, 1 - 1 / self.count)

    def merge(self, count: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        """Takes in another spectrum, one eigenpair after the other."""
        apart, before = mean - self.mean, self.count
        self.count += count
        self.mean = self.mean + apart * (count / self.count)
        for value, vector in zip(values, vectors.T):
            self.update(vector, value)
        self.update(apart, before * count / self.count)

    def update(self, vector: np.ndarray, weight: float) -> None:
        """Eigenpairs after ``weight * vector vector'`` is added to the scatter."""
        z = self.vectors.T @ vector
        scale = max(self.values[-1], weight * (z @ z))
        if weight <= 0 or scale == 0:
            return
        z *= np.sqrt(weight)
        # Of directions with equal eigenvalues, one can be turned to take the whole update.
        ends = np.flatnonzero(np.diff(self.values) > 8 * _EPS * scale) + 1
        if len(ends) + 1 < len(z):
            for low, high in zip([0, *ends], [*ends, len(z)]):
                length = np.linalg.norm(z[low:high])
                if high - low > 1 and length > 0:
                    mirror = z[low:high].copy()
                    mirror[-1] += np.copysign(length, mirror[-1])
                    mirror /= np.linalg.norm(mirror)
                    self.vectors[:, low:high] -= 2 * np.outer(self.vectors[:, low:high] @ mirror, mirror)
                    z[high - 1], z[low : high - 1] = -np.copysign(length, z[high - 1]), 0
        moved = np.flatnonzero(np.abs(z) > 8 * _EPS * np.sqrt(scale))
        if len(moved):
            values, turn = secular(self.values[moved], z[moved])
            self.values[moved] = values
            self.vectors[:, moved] = self.vectors[:, moved] @ turn
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]


def secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + z z'`` for rising, distinct
    ``poles`` and no zero in ``z``: the roots of ``1 + sum(z**2 / (poles - x))``,
    one above each pole, by Newton's method for all of them at once."""
    squares, total = (z * z)[:, None], z @ z
    gaps = np.append(poles[1:] - poles[:-1], total)
    apart = poles[:, None] - poles
    upper = 1 + (squares / (apart - gaps / 2)).sum(axis=0) < 0  # the root lies in the upper half of its gap
    upper[-1] = False
    # Each root is kept as its distance from the nearest pole, between bounds that hold for any root.
    apart = np.where(upper, np.roll(apart, -1, axis=1), apart)
    side = np.where(upper, -1.0, 1.0)
    low = np.where(upper, np.roll(squares[:, 0], -1) * gaps / (2 * total), squares[:, 0] / (1 + 2 * total / gaps)) / 2
    high = np.append(gaps[:-1] / 2, total) * (1 + 4 * _EPS)
    at = np.sqrt(low * high)
    for _ in range(60):
        terms = squares / (apart - side * at)
        value = 1 + terms.sum(axis=0)
        slope = side * (terms * terms / squares).sum(axis=0)
        near = (value < 0) == (side > 0)  # still between the pole and the root
        low, high = np.where(near, at, low), np.where(near, high, at)
        step = at - at * value / (value + at * slope)
        step = np.where((step > low * (1 - 1e-9)) & (step < high * (1 + 1e-9)), step, np.sqrt(low * high))
        change = np.abs(step / at - 1).max()
        at = step
        if change < 1e-9:  # and squared by the step just made
            break
    shift = side * at
    distance = apart - shift  # pole less root, accurate also next to a pole
    # The update that has exactly these roots; its eigenvectors are orthogonal to rounding.
    ratio = -distance / (poles[:, None] - np.where(np.eye(len(poles), dtype=bool), poles[:, None] - 1, poles))
    exact = np.sqrt(np.abs(ratio.prod(axis=1)))
    vectors = np.copysign(exact, z)[:, None] / distance
    return np.where(upper, np.roll(poles, -1), poles) + shift, vectors / np.linalg.norm(vectors, axis=0)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The batch's vectors as rows, short ones filled with zeros."""
    lists = batch.column("x")
    flat, lengths = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    if (lengths == size).all():
        return flat.reshape(-1, size)
    filled = np.zeros((len(lengths), size), np.int64)
    filled[np.arange(size) < lengths[:, None]] = flat
    return filled


_SPECTRUM = "part long, count long, mean array<double>, values array<double>, vectors array<double>"


def _spectrum_row(part: int, s: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"part": part, "count": s.count, "mean": s.mean.tolist(), "values": s.values.tolist(), "vectors": s.vectors.ravel().tolist()}],
        pa.schema([("part", pa.int64()), ("count", pa.int64()), ("mean", pa.list_(pa.float64())), ("values", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))]),
    )


def merged_spectrum(vectors: DataFrame, size: int, parts: int) -> Spectrum:
    """The spectrum of all ``vectors (x)``, which lie in ``parts`` partitions."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        spectrum = Spectrum(size)
        for batch in batches:
            for vector in _matrix(batch, size).astype(float):
                spectrum.add(vector)
        if spectrum.count:
            yield _spectrum_row(TaskContext.get().partitionId(), spectrum)

    def merge(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        spectrum = Spectrum(size)
        for row in rows:
            spectrum.merge(row["count"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))
        return pa.Table.from_batches([_spectrum_row(rows[0]["part"] // MERGED, spectrum)])

    spectra = vectors.mapInArrow(gather, _SPECTRUM)
    while parts > 1:
        parts = -(-parts // MERGED)
        spectra = spectra.groupBy((F.col("part") / MERGED).cast("long")).applyInArrow(merge, _SPECTRUM)
    row, found = spectra.first(), Spectrum(size)
    found.count, found.mean = row["count"], np.array(row["mean"])
    found.values, found.vectors = np.array(row["values"]), np.array(row["vectors"]).reshape(size, size)
    return found


def _products(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The sum of ``y y'`` over all vectors, ``y`` being the centred vector in ``basis``."""
    size, width = basis.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            y = (_matrix(batch, size) - mean) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "part"])

    cells = vectors.mapInArrow(multiply, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total")).collect()  # one row per matrix cell
    return np.array([r["total"] for r in sorted(cells, key=lambda r: r["cell"])]).reshape(width, width)


def _totals(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """The exact number of vectors and sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [batch.num_rows, *_matrix(batch, size).sum(axis=0).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int64()), pa.array(sums, pa.int64())], ["at", "part"])

    sums = vectors.mapInArrow(add, "at long, part long").groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()  # one row per dimension
    count, *rest = [int(r["total"]) for r in sorted(sums, key=lambda r: r["at"])]
    return count, rest


def whitened(embeddings: DataFrame, vector: str = "embedding", row_id: str = "vec_id", components: int = 4) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n`` (distinct
    vectors), ``deviation`` (sum of squares of ``n * x - sum``), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (how far the
    whitened vectors' covariance is from the identity, at most)."""
    spark = embeddings.sparkSession
    kind = embeddings.schema[row_id].dataType.simpleString()
    schema = f"{row_id} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = embeddings.where(finite & (F.size(vector) > 0)).select(row_id, F.transform(numbers, lambda c: F.floor(c * GRID)).alias("x"))
    # One rank-one update for each vector is much work for few bytes, so they are dealt to many tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fit = stored(rows.select("x").distinct().repartition(parts, "x"), "distinct-vectors")
    size = fit.agg(F.max(F.size("x"))).first()[0]
    if size is None:
        return spark.createDataFrame([], schema)
    n, sums = _totals(fit, size)
    mean = np.array([s / n for s in sums])
    basis = np.linalg.qr(merged_spectrum(fit, size, fit.rdd.getNumPartitions()).vectors)[0]
    values, turn = np.linalg.eigh(_products(fit, mean, basis) / n)
    values, axes = np.maximum(values[::-1], 0), (basis @ turn)[:, ::-1][:, :components]
    trace, width = values.sum(), axes.shape[1]
    flat = values[:width] <= size * _EPS * trace
    scaled = np.where(flat, 0, axes / np.sqrt(np.where(flat, 1, values[:width])))
    error = float(np.abs(_products(fit, mean, scaled) / n - np.eye(width)).max())
    explained = (values[:width] / (trace or 1)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = np.array(sums, object)
        for batch in batches:
            x = _matrix(batch, size)
            if n * np.abs(x).max(initial=0).astype(float) + np.abs(np.array(sums, float)).max() < 2**31 / np.sqrt(size):
                deviation = ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
            else:
                deviation = [d if d < 2**63 else None for d in ((n * x.astype(object) - exact) ** 2).sum(axis=1).tolist()]
            rows, each = batch.num_rows, np.repeat(np.arange(batch.num_rows), width)
            yield pa.RecordBatch.from_arrays([
                batch.column(row_id).take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * width, n)), pa.array(deviation, pa.int64()).take(pa.array(each)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(explained * rows), pa.array(np.full(rows * width, error)),
            ], [row_id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
