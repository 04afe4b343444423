"""Whitening of embeddings: uncorrelated components of variance one.

Every task follows the spectrum (eigenvalues and eigenvectors) of its vectors'
scatter: each further vector, less the mean so far, changes it by a rank-one
update, whose new eigenvalues are the roots of a secular equation. Spectra of
tasks are joined by updates of the same kind, one for each eigenvector of the
other and one for the distance of the means. The leading eigenvectors of the
whole are then checked against the covariance of all vectors, and directions
in which they are off are added to the basis until nothing is left of them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import read
from ledgerline.session import materialize

EPS = np.finfo(float).eps
SCALE, OFFSET = 1024, 100000
# Entries below it stay exact when scaled.
LARGEST = 2.0 ** 43
# So many spectra are joined in one task.
FAN_IN = 16
TOLERANCE = 1e-12


@functools.lru_cache(maxsize=256)
def _below(size: int) -> np.ndarray:
    return np.tri(size)


def _quadratic(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The root of c x² - a x + b nearest to zero, without cancellation."""
    root = np.sqrt(np.abs(a * a - 4 * b * c))
    with np.errstate(all="ignore"):
        return np.where(a > 0, 2 * b / (a + root), (a - root) / (2 * c))


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - x)), one above each of the ascending ``poles``.

    Given as ``poles - x`` for every root (row) and pole (column), exact also for roots close to a pole, and as x.
    """
    size = len(poles)
    at, ones, below = np.arange(size), np.ones(size), _below(size)
    width = np.diff(poles, append=poles[-1] + weights.sum())
    half, next_weight = width / 2, np.append(weights[1:], 0)
    middle = 1 + (weights / (poles - (poles + half)[:, None])) @ ones
    # Counted from the nearer of the two poles around the root; above the last pole there is one only.
    right = (middle < 0) & (at < size - 1)
    gaps = poles - poles[at + right][:, None]
    near = np.where(right, -width, 0)
    far = near + width
    low = near + np.where(middle < 0, half, 0)
    high = low + half
    # Each guess solves the equation with the two poles around the root and a constant for the others.
    rest = middle + weights / half - next_weight / half
    x = _quadratic(rest * (near + far) + weights + next_weight, rest * near * far + weights * far + next_weight * near, rest)
    for _ in range(60):
        x = np.where((x > low) & (x < high), x, (low + high) / 2)
        apart = gaps - x[:, None]
        terms = weights / apart
        value = 1 + terms @ ones
        terms /= apart
        slope = terms @ ones
        left = (terms * below) @ ones
        low, high = np.where(value < 0, x, low), np.where(value > 0, x, high)
        p, q = near - x, far - x
        step = _quadratic((p + q) * value - p * q * slope, p * q * value, value - p * left - q * (slope - left))
        x = x + step
        if (np.abs(step) <= 1e-6 * np.abs(x)).all():
            break
    x = np.clip(x, low, high)
    return gaps - x[:, None], poles[at + right] + x


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (rows) of the matrix with ``weight`` times the square of ``change`` added."""
    parts = vectors @ change
    power = weight * (parts @ parts)
    if not power > 0:
        return values, vectors
    slack = 8 * EPS * max(values[-1], power)
    # Deflation: directions that the change doesn't touch stay, and of equal eigenvalues only one is changed.
    active = np.flatnonzero(weight * np.abs(parts) * np.sqrt(power / weight) > slack)
    if not len(active):
        return values, vectors
    first, second = parts[active[:-1]], parts[active[1:]]
    if (np.diff(values[active]) * np.abs(first * second) <= slack * (first ** 2 + second ** 2)).any():
        vectors, kept, last = vectors.copy(), [], active[0]
        for at in active[1:]:
            a, b = parts[last], parts[at]
            length = np.hypot(a, b)
            if (values[at] - values[last]) * abs(a * b) <= slack * length ** 2:
                vectors[[last, at]] = np.array([[b, -a], [a, b]]) / length @ vectors[[last, at]]
                parts[last], parts[at] = 0, length
            else:
                kept.append(last)
            last = at
        active = np.array([*kept, last])
    poles = values[active]
    apart, roots = secular_roots(poles, weight * parts[active] ** 2)
    # Parts for which the roots found are exact; they keep the eigenvectors orthogonal.
    size = len(active)
    distance = poles - poles[:, None]
    upper = np.where(_below(size)[:-1] > 0, distance[1:], distance[:-1])
    exact = np.sqrt(np.abs(np.prod(apart[:-1] / upper, axis=0) * apart[-1])) * np.where(parts[active] < 0, -1, 1)
    turn = exact / apart
    turn /= np.sqrt((turn * turn).sum(1))[:, None]
    if size == len(values):
        return roots, turn @ vectors
    values, found, vectors = values.copy(), turn @ vectors[active], vectors.copy()
    values[active], vectors[active] = roots, found
    order = np.argsort(values, kind="stable")
    return values[order], vectors[order]


class Spectrum:
    """Count, exact sums, mean and scatter (as eigenvalues and eigenvectors) of vectors seen so far."""

    def __init__(self, size: int):
        self.count, self.sums, self.mean = 0, np.zeros(size, np.int64), np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, vector: np.ndarray) -> None:
        self.count += 1
        self.sums += vector
        change = vector - self.mean
        self.mean += change / self.count
        self.values, self.vectors = rank_one_update(self.values, self.vectors, change, (self.count - 1) / self.count)

    def join(self, other: Spectrum) -> None:
        """Take in the vectors of ``other``, one update for each of its eigenvectors and one for the means."""
        for value, vector in zip(other.values, other.vectors):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, value)
        count, change = self.count + other.count, other.mean - self.mean
        self.values, self.vectors = rank_one_update(self.values, self.vectors, change, self.count * other.count / count)
        self.count, self.sums, self.mean = count, self.sums + other.sums, self.mean + change * (other.count / count)

    def table(self, place: int) -> pa.Table:
        return pa.table({"place": [place], "count": [self.count], "sums": [self.sums], "mean": [self.mean],
                         "eigenvalues": [self.values], "eigenvectors": [self.vectors.ravel()]})

    @classmethod
    def of(cls, row: dict) -> Spectrum:
        found = cls(len(row["mean"]))
        found.count, found.sums, found.mean = row["count"], np.array(row["sums"]), np.array(row["mean"])
        found.values, found.vectors = np.array(row["eigenvalues"]), np.array(row["eigenvectors"]).reshape(found.vectors.shape)
        return found


SPECTRUM = "place long, count long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def whole_entries(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that hold ``size`` finite entries, and these entries as whole numbers."""
    fits = pc.equal(pc.list_value_length(column), size).fill_null(False)
    entries = pc.list_flatten(column.filter(fits)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    good = (np.abs(entries) < LARGEST).all(1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[good], np.floor(SCALE * entries[good]).astype(np.int64) + OFFSET


def joint_spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all usable vectors in the only column of ``vectors``."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum(size)
        for batch in batches:
            for vector in whole_entries(batch.column(0), size)[1]:
                found.add(vector)
        if found.count:
            yield from found.table(TaskContext.get().partitionId()).to_batches()

    def join(near: pa.Table) -> pa.Table:
        first, *others = near.sort_by("place").to_pylist()
        found = Spectrum.of(first)
        for other in others:
            found.join(Spectrum.of(other))
        return found.table(first["place"] // FAN_IN)

    found = materialize(vectors.mapInArrow(follow, SPECTRUM), "spectra")
    while found.count() > 1:
        found = materialize(found.groupBy(F.floor(F.col("place") / FAN_IN)).applyInArrow(join, SPECTRUM), "spectra")
    row = found.first()
    return row and Spectrum.of(row.asDict())


def _total(vectors: DataFrame, size: int, shape: tuple[int, int], work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum, over all usable vectors, of the small matrices that ``work`` makes of a batch of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += work(whole_entries(batch.column(0), size)[1])
        yield pa.RecordBatch.from_pydict({"total": [total.ravel()]})

    parts = vectors.mapInArrow(add, "total array<double>").select(F.posexplode("total").alias("at", "part"))
    # One row for each entry of the matrix.
    rows = parts.groupBy("at").agg(F.sum("part")).collect()
    total = np.zeros(shape[0] * shape[1])
    for at, value in rows:
        total[at] = value
    return total.reshape(shape)


def leading_components(vectors: DataFrame, spectrum: Spectrum, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors (rows) of the covariance, as exact as doubles allow."""
    size, count, sums = len(spectrum.mean), spectrum.count, spectrum.sums
    basis = spectrum.vectors[::-1][:2 * wanted]
    while True:
        def image(entries: np.ndarray, basis: np.ndarray = basis) -> np.ndarray:
            centred = (count * entries - sums) / count
            return centred.T @ (centred @ basis.T)

        found = _total(vectors, size, (size, len(basis)), image) / count
        inner = basis @ found
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz = turn.T @ basis
        left = found @ turn - ritz.T * values
        if len(basis) == size or np.linalg.norm(left[:, :wanted], axis=0).max() <= TOLERANCE * values[0]:
            break
        basis = np.linalg.qr(np.vstack([ritz, left.T]).T)[0].T
    # A component without variance can't be scaled to variance one.
    kept = np.flatnonzero(values[:wanted] > 8 * size * EPS * max(values[0], 0))
    ritz = ritz[kept]
    return values[kept], ritz * np.sign(ritz[np.arange(len(kept)), np.abs(ritz).argmax(1)])[:, None]


def whiten(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = 8) -> DataFrame:
    """The leading components of every usable vector, each scaled to variance one over all of them.

    Entries are taken as whole numbers, ``floor(1024 * c) + 100000``. Vectors that are missing, or that hold missing
    or non-finite entries, entries of 2^43 or more, or not as many as most vectors do, are left out; repeated rows
    count as often as they stand there. One row for each vector and component: ``n``, the vectors used;
    ``deviation``, the squared distance from the mean times n² (missing where a long can't hold it); ``whitened``;
    ``explained``, the component's share of the variance; and ``identity_error``, how far the covariance of the
    whitened values is from the identity. Components without variance are left out.
    """
    kind = rows.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = rows.select(vector)
    usual = (vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
                    .orderBy(F.desc("count"), F.desc("size")).first())
    spectrum = usual and joint_spectrum(vectors, usual["size"])
    if not spectrum:
        return rows.sparkSession.createDataFrame([], schema)
    size, count, sums = len(spectrum.mean), spectrum.count, spectrum.sums
    values, axes = leading_components(vectors, spectrum, min(components, size))
    scaled = axes.T / np.sqrt(values)
    explained = values / (spectrum.values.sum() / count)

    def square(entries: np.ndarray) -> np.ndarray:
        white = (count * entries - sums) / count @ scaled
        return white.T @ white

    error = float(np.abs(_total(vectors, size, 2 * (len(values),), square) / count - np.eye(len(values))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, entries = whole_entries(batch.column(1), size)
            far = count * entries - sums
            if size * float(np.abs(far).max(initial=0)) ** 2 < 2 ** 62:
                deviation = (far * far).sum(1)
            else:
                deviation = np.array([d if d < 2 ** 63 else None for d in (far.astype(object) ** 2).sum(1)], object)
            times = len(values)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(at, times))), pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(at))),
                pa.array(np.full(times * len(at), count)), pa.array(np.repeat(deviation, times), pa.int64()),
                pa.array((far / count @ scaled).ravel()), pa.array(np.tile(explained, len(at))), pa.array(np.full(times * len(at), error)),
            ], [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(key, vector).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whiten(read(spark, location, "embeddings"))
