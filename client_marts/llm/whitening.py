"""Vectors whitened along the leading principal components of their covariance.

The components come from slicing the spectrum: the signs in the LDLᵀ factors of the shifted covariance count
the eigenvalues above a shift, which isolates each one; Rayleigh quotient iteration then finds it with its
vector, and two more counts certify its number.  Sums and covariances are added up on the executors; only
they, of a size set by the vectors' length, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from client_marts.llm.vectors import finite, matrix, runs, scalar_type

COMPONENTS = 32
#: Shifts that are counted at once, and steps after which an iteration gives up.
SHIFTS, STEPS = 63, 50
ROUNDING = float(np.finfo(np.float64).eps)


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    rest = symmetric.copy()
    beside = np.append(np.diagonal(rest, 1), [])
    for k in range(len(rest) - 2):
        mirror = rest[k + 1 :, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= beside[k]
        if (square := mirror @ mirror) > 0:
            image = rest[k + 1 :, k + 1 :] @ mirror * (2 / square)
            image -= (mirror @ image / square) * mirror
            rest[k + 1 :, k + 1 :] -= np.outer(mirror, image) + np.outer(image, mirror)
    if len(rest) > 1:
        beside[-1] = rest[-1, -2]
    return np.diagonal(rest).copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of LDLᵀ = matrix - shift."""
    tiny = ROUNDING * ROUNDING * (abs(diagonal).max() + abs(beside).max(initial=0)) + np.finfo(np.float64).tiny
    counts, pivot = np.zeros(len(shifts), int), np.full(len(shifts), np.inf)
    for value, side in zip(diagonal, np.append(0.0, beside)):
        pivot = value - shifts - side * side / pivot
        pivot = np.where(abs(pivot) < tiny, -tiny, pivot)
        counts += pivot > 0
    return counts


def _iterated(symmetric: np.ndarray, low: float, high: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenvalue nearest to the middle of an interval, and its vector at right angles to those ``found``."""
    shift, vector, last = (low + high) / 2, start - found.T @ (found @ start), np.inf
    for _ in range(STEPS):
        try:
            vector = np.linalg.solve(symmetric - shift * np.eye(len(symmetric)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue
            shift += ROUNDING * (abs(shift) + abs(symmetric).max())
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        image = symmetric @ vector
        value = float(vector @ image)
        missed = float(np.linalg.norm(image - value * vector))
        inside = low <= value <= high
        if inside and missed >= last / 2:  # no longer better: rounding errors are left
            break
        shift, last = (value, missed) if inside else (shift, np.inf)
    return value, vector


def leading_components(symmetric: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as rows; none that rounding can't tell from 0."""
    diagonal, beside = tridiagonal(symmetric)
    above = lambda *shifts: count_above(diagonal, beside, np.array(shifts))
    top = float((abs(symmetric).sum(axis=1)).max(initial=0)) * (1 + 1e-9)
    error = 8 * len(symmetric) * ROUNDING * top
    rank = int(above(error)[0]) if np.isfinite(top) and top > 0 else 0
    values, vectors = np.empty(0), np.empty((0, len(symmetric)))
    starts = np.random.default_rng(0)
    for number in range(1, min(most, rank) + 1):
        low, high = 0.0, float(values[-1] + error) if len(values) else top
        while True:
            few, many = above(high, low)
            if (few, many) == (number - 1, number) or high - low <= 2 * error:
                value, vector = _iterated(symmetric, low, high, vectors, starts.normal(size=len(symmetric)))
                less, more = above(value + 2 * error, value - 2 * error)
                if less < number <= more or high - low <= 2 * error:
                    break
            shifts = np.linspace(low, high, SHIFTS + 2)
            enough = above(*shifts) >= number
            at = int(np.flatnonzero(enough).max(initial=0))
            low, high = float(shifts[at]), float(shifts[min(at + 1, SHIFTS + 1)])
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


@dataclass
class Fit:
    """What is known of the vectors of one length."""

    count: int
    sums: np.ndarray
    explained: np.ndarray = None
    axes: np.ndarray = None  # one column for each component, divided by its deviation
    identity_error: float = 0.0

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """count * vector - sums: exact for integers."""
        return self.count * vectors - self.sums

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.offsets(vectors) / self.count @ self.axes


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start, length in runs(batch.column("width")):
            piece = batch.slice(start, length)
            width = piece.column("width")[0].as_py()
            yield width, piece, matrix(piece.column("embedding"), width)


def _added(vectors: DataFrame, scalar: str, part: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vectors, how many there are and the sum of ``part`` over all blocks of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for width, _, block in _pieces(batches):
            count, total = sums.get(width, (0, 0))
            sums[width] = count + len(block), total + part(width, block)
        for width, (count, total) in sums.items():
            columns = [np.full(total.size, width, np.int32), np.arange(total.size), np.full(total.size, count), total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["width", "cell", "count", "total"])

    added = vectors.mapInArrow(run, f"width int, cell long, count long, total {scalar}").groupBy("width", "cell").agg(
        F.sum("count").alias("count"), F.sum("total").alias("total")).orderBy("width", "cell").toArrow()
    return {added["width"][a].as_py(): (added["count"][a].as_py(), added["total"].slice(a, n).to_numpy())
            for a, n in runs(added["width"].combine_chunks())}


def _covariances(vectors: DataFrame, centred: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vectors, the mean product of every two columns of ``centred``."""
    def part(width: int, block: np.ndarray) -> np.ndarray:
        values = centred(width, block)
        return values.T @ values

    sums = _added(vectors, "double", part)
    return {width: (total / count).reshape(int(total.size**0.5), -1) for width, (count, total) in sums.items()}


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    ``vectors`` holds vec_id and embedding.  All sums over vectors of integers are exact, however far they lie
    from the origin.  ``component`` numbers the axes from 1 by falling variance, ``explained`` is an axis's share
    of the total variance, and ``whitened`` the centred vector's coordinate in deviations.  ``n`` is the number
    of vectors, ``deviation`` the squared length of n * vector - sum of all vectors: null where that does not
    fit a long.  ``identity_error`` is the largest difference between the whitened coordinates' covariance, as
    measured over all vectors, and the identity.

    Vectors that are null or have a component that is null or not finite are left out.  Vectors of another
    length are whitened among themselves.  Repeated rows count each.  There are at most as many components as
    directions in which the vectors differ, so vectors that are all equal give no rows.
    """
    scalar = scalar_type(vectors, "embedding")
    rows = vectors.select("vec_id", "embedding", F.size("embedding").alias("width")).where(finite(F.col("embedding")))
    rows = rows.where("width > 0")
    fits = {width: Fit(count, sums) for width, (count, sums) in _added(rows, scalar, lambda _, block: block.sum(axis=0)).items()}
    for width, covariance in _covariances(rows, lambda width, block: fits[width].offsets(block) / fits[width].count).items():
        values, axes = leading_components(covariance, components)
        fits[width].explained, fits[width].axes = values / max(np.trace(covariance), ROUNDING), axes.T / np.sqrt(values)
    for width, covariance in _covariances(rows, lambda width, block: fits[width].whitened(block)).items():
        fits[width].identity_error = float(abs(covariance - np.eye(len(covariance))).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, piece, block in _pieces(batches):
            fit = fits[width]
            count, offsets = len(fit.explained), fit.offsets(block)
            about = (offsets.astype(np.float64) ** 2).sum(axis=1)
            deviation = pa.array((offsets**2).sum(axis=1), mask=about > 2.0**62 if scalar == "long" else None)
            each = pa.array(np.repeat(np.arange(len(block)), count))
            same = lambda value: pa.array(np.full(len(each), value))
            yield pa.RecordBatch.from_arrays(
                [piece.column("vec_id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                 same(fit.count), deviation.take(each), pa.array(fit.whitened(block).ravel()),
                 pa.array(np.tile(fit.explained, len(block))), same(fit.identity_error)], names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [vectors.schema["vec_id"].dataType.simpleString(), "int", "long", scalar, "double", "double", "double"]
    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds)))
