"""Whitening of vectors by an eigendecomposition that grows with the data.

Each partition holds the eigenvectors and eigenvalues of the vectors it has read.  A new
vector, centred on the mean so far, is a rank-one update: the secular equation gives the new
eigenvalues, and directions that the vector does not touch are left out of it (deflation).
The partitions' spectra are then combined in the same way, one eigenvector after another.
At last the vectors are projected on the common eigenvectors and the small problem in that
basis is solved (Rayleigh-Ritz), which removes the rounding errors of all updates.

Vectors are whole numbers, so sums are exact, and all vectors are centred before they are
multiplied: a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.tables import checkpointed, load, usual_length

#: Groups in which the partitions' results are combined before the last step.
GROUPS = 64
#: Vectors in one partition while the spectra grow, about a millisecond each.
PARTITION = 2048
#: Parts of a vector, eigenvalues and gaps between them below this share count as zero.
TINY = 1e-13


def secular_roots(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The differences ``values[i] - root[j]`` (row j, column i) for the roots of
    1 + sum(weights / (values - x)) = 0.  One root lies above each of the rising ``values``.

    Each root is searched as a distance from the nearer end of its gap, so that differences
    from close values keep their precision."""
    n, at = len(values), np.arange(len(values))
    gaps = np.append(np.diff(values), weights.sum())
    middle = values + gaps / 2
    late = 1 + (weights / (values - middle[:, None])).sum(1) < 0
    from_above = late & (at < n - 1)
    origin = at + from_above
    away = values - values[origin][:, None]
    low = np.where(from_above, -gaps / 2, np.where(late, gaps / 2, 0))
    high = np.where(from_above, 0, np.where(late, gaps, gaps / 2))
    x, pole = (low + high) / 2, weights[origin]
    for _ in range(60):
        # The pole at the origin is kept as it is; a line stands for the rest of the sum.
        terms = 1 / (away - x[:, None])
        total = 1 + terms @ weights
        slope = (terms * terms) @ weights - pole / x**2
        rest = total + pole / x - slope * x
        low, high = np.where(total < 0, x, low), np.where(total < 0, high, x)
        root = np.sqrt(rest * rest + 4 * slope * pole)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = 2 * pole / np.where(x > 0, rest + root, rest - root)
        going = np.abs(step - x) > 1e-14 * np.abs(x)
        if not going.any():
            break
        x = np.where(going, np.where((step > low) & (step < high), step, (low + high) / 2), x)
    return away - x[:, None]


class Spectrum:
    """Count, mean and the non-zero eigenpairs of the centred scatter of some vectors."""

    def __init__(self, size: int) -> None:
        self.count, self.mean = 0, np.zeros(size)
        self.values, self.basis = np.zeros(0), np.zeros((size, 0))

    def update(self, direction: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``direction`` with itself."""
        length = float(np.linalg.norm(direction))
        if not weight * length:
            return
        z = self.basis.T @ direction
        rest = direction - self.basis @ z
        rest -= self.basis @ (self.basis.T @ rest)
        new = float(np.linalg.norm(rest))
        if new > TINY * length and len(self.values) < len(direction):
            self.basis = np.column_stack([rest / new, self.basis])
            self.values, z = np.append(0, self.values), np.append(new, z)
        least = TINY * max(self.values[-1], weight * length * length)
        for i in np.flatnonzero(np.diff(self.values) <= least).tolist():
            # Equal eigenvalues: turn their plane until the direction touches one axis only.
            if both := float(np.hypot(z[i], z[i + 1])):
                turn = np.array([[z[i + 1], z[i]], [-z[i], z[i + 1]]]) / both
                self.basis[:, i : i + 2] = self.basis[:, i : i + 2] @ turn
                z[i], z[i + 1] = 0, both
        touched = np.flatnonzero(np.abs(z) > TINY * length)
        values, weights = self.values[touched], weight * z[touched] ** 2
        differences = secular_roots(values, weights)
        # The weights for which the computed roots are exact give orthogonal eigenvectors.
        apart = values[:, None] - values
        np.fill_diagonal(apart, 1)
        exact = np.sqrt(np.abs((differences / apart).prod(0))) * np.sign(z[touched])
        vectors = exact / differences
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        self.values[touched] = values - differences.diagonal()
        self.basis[:, touched] = self.basis[:, touched] @ vectors.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def add(self, vector: np.ndarray) -> None:
        away = vector - self.mean
        self.update(away, self.count / (self.count + 1))
        self.count += 1
        self.mean = self.mean + away / self.count

    def merge(self, other: Spectrum) -> None:
        total = self.count + other.count
        for value, direction in zip(other.values, other.basis.T):
            self.update(direction, float(value))
        self.update(other.mean - self.mean, self.count * other.count / total)
        self.mean = self.mean + (other.mean - self.mean) * (other.count / total)
        self.count = total

    def pack(self) -> list[float]:
        return [self.count, *self.mean, *self.values, *self.basis.ravel()]

    @classmethod
    def unpack(cls, numbers: np.ndarray, size: int) -> Spectrum:
        out = cls(size)
        rank = (len(numbers) - 1 - size) // (size + 1)
        out.count, out.mean = int(numbers[0]), np.array(numbers[1 : size + 1])
        out.values, out.basis = np.array(numbers[size + 1 : size + 1 + rank]), np.array(numbers[size + 1 + rank :]).reshape(size, rank)
        return out


class Moments:
    """Count, mean and centred scatter matrix of some vectors."""

    def __init__(self, size: int) -> None:
        self.count, self.mean, self.scatter = 0, np.zeros(size), np.zeros((size, size))

    def add_all(self, vectors: np.ndarray) -> None:
        own = Moments(len(self.mean))
        own.count, own.mean = len(vectors), vectors.mean(0)
        centred = vectors - own.mean
        own.scatter = centred.T @ centred
        self.merge(own)

    def merge(self, other: Moments) -> None:
        total, away = self.count + other.count, other.mean - self.mean
        self.scatter = self.scatter + other.scatter + np.outer(away, away) * (self.count * other.count / total)
        self.mean, self.count = self.mean + away * (other.count / total), total

    def pack(self) -> list[float]:
        return [self.count, *self.mean, *self.scatter.ravel()]

    @classmethod
    def unpack(cls, numbers: np.ndarray, size: int) -> Moments:
        out = cls(size)
        out.count, out.mean, out.scatter = int(numbers[0]), np.array(numbers[1 : size + 1]), np.array(numbers[size + 1 :]).reshape(size, size)
        return out


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def gathered(vectors: DataFrame, kind: type, size: int, read: Callable[[object, np.ndarray], None]):
    """One ``kind`` (Spectrum or Moments) of all ``vectors``.  Every partition fills its own
    with ``read``; these are merged in at most ``GROUPS`` tasks, whose results the driver
    merges.  None comes back where there are no vectors."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = kind(size)
        for batch in batches:
            if batch.num_rows:
                read(own, matrix(batch.column(0)))
        if own.count:
            yield pa.RecordBatch.from_arrays([pa.array([own.pack()], pa.list_(pa.float64()))], names=["state"])

    def merged(states: Iterator[np.ndarray]):
        first, *others = (kind.unpack(np.asarray(s), size) for s in states)
        for other in others:
            first.merge(other)
        return first

    merge = lambda rows: pd.DataFrame({"state": [merged(rows["state"]).pack()]})
    states = vectors.select("vector").mapInArrow(fill, "state array<double>").withColumn("part", F.spark_partition_id() % GROUPS)
    rows = states.groupBy("part").applyInPandas(merge, "state array<double>").collect()
    return merged(r.state for r in rows) if rows else None


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """The whitened coordinates of each row of ``vectors``: vec_id and ``vector``, an array of
    whole numbers; other columns are ignored.

    The transform is fitted to every different vector once; all rows are whitened by it.
    Returns, for each row and ``component`` (from 1, by falling eigenvalue, at most
    ``components``):

    * ``n``: the number of different vectors,
    * ``deviation``: the squared distance from their mean, times n squared, exact,
    * ``whitened``: the coordinate, scaled to variance 1 over the different vectors,
    * ``explained``: the component's share of all variance,
    * ``identity_error``: the largest error of the whitened covariance, measured on the
      different vectors (the same in all rows).

    Null or empty vectors, those with a null component and those that have not the most
    frequent length take no part.  Components without variance are left out, so fewer than
    two different vectors give no rows.  A deviation beyond the range of ``long`` is an error.
    """
    schema = "vec_id long, n long, deviation long, whitened array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    size = usual_length(rows)
    rows = rows.where(F.size("vector") == size)
    different = checkpointed(rows.select("vector").distinct())
    n, *sums = different.agg(F.count("*"), *(F.sum(F.get("vector", F.lit(i))) for i in range(size))).first()
    base = np.array([s // n for s in sums] if n else [], np.int64)
    mean = np.array([s % n / n for s in sums] if n else [])
    centred = lambda x: (x - base).astype(np.float64) - mean

    def add_each(spectrum: Spectrum, x: np.ndarray) -> None:
        for vector in centred(x):
            spectrum.add(vector)

    spectrum = gathered(different.repartition(-(-n // PARTITION) or 1), Spectrum, size, add_each)
    basis = np.linalg.qr(spectrum.basis[:, ::-1], mode="complete")[0] if n else np.zeros((0, 0))
    ritz = gathered(different, Moments, size, lambda moments, x: moments.add_all(centred(x) @ basis))
    values, turn = np.linalg.eigh(ritz.scatter / n) if n else (np.zeros(0), np.zeros((0, 0)))
    kept = [k for k in reversed(range(size)) if values[k] > TINY * values[-1]][:components]
    explained = [float(values[k] / values.sum()) for k in kept]
    project = basis @ turn[:, kept] / np.sqrt(values[kept])
    check = gathered(different, Moments, len(kept), lambda moments, x: moments.add_all(centred(x) @ project)) if kept else None
    error = float(np.abs(check.scatter / n - np.eye(len(kept))).max()) if kept else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.array(sums, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            away = n * x - total
            if (away.astype(np.float64) ** 2).sum(1).max() > 2**62:
                away = away.astype(object)
            whitened = pa.FixedSizeListArray.from_arrays(pa.array((centred(x) @ project).ravel()), len(kept)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.repeat(pa.scalar(n, pa.int64()), len(x)), pa.array((away * away).sum(1), pa.int64()), whitened], names=["vec_id", "n", "deviation", "whitened"]
            )

    if not kept:
        return rows.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    each = rows.mapInArrow(apply, schema).select("vec_id", "n", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return each.select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "whitened", F.get(F.array(*map(F.lit, explained)), F.col("k")).alias("explained"), F.lit(error).alias("identity_error")
    )


def quantized(embedding: Column) -> Column:
    """floor(64 x) + 1,000,000 of each component; null if any is null or not finite."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(embedding, lambda x: F.floor(x.cast("double") * 64) + 1_000_000))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding."""
    return whiten(load(spark, folder, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector")))
