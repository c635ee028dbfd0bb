"""Whitening of embeddings: their strongest directions, uncorrelated and of equal spread.

The directions come from Golub-Kahan-Lanczos bidiagonalisation. From one direction in the space of
dimensions, every centred vector gets its product with it, and the vectors weighted by their
products give the next direction. All directions stay orthogonal to all earlier ones, on both
sides, and the singular values of the small bidiagonal matrix that builds up are those of the
whole table, the largest first. A value per vector is never stored: it is the vector's product
with a combination of the directions, which every pass works out again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kredo.sources.sinks import store
from kredo.sources.tables import read_table

STEPS_PER_UNIT = 256
LARGEST = 2.0**53
BLOCK = 512  # sums over a block of the largest entries still fit 64 bits


def quantised(vectors: DataFrame, steps: int = STEPS_PER_UNIT) -> DataFrame:
    """``vec_id`` and whole numbers ``x`` of each usable vector: its entries times ``steps``, rounded down.

    Null vectors and those with null, non-finite or very large entries (2^53 and more after the
    multiplication) are left out, and so are vectors of another length than most.
    """
    scaled = vectors.select("vec_id", F.transform("embedding", lambda c: c.cast("double") * steps).alias("scaled"))
    usable = scaled.where(F.forall("scaled", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))
    usual = (usable.groupBy(F.size("scaled").alias("length")).count()
             .orderBy(F.desc("count"), F.desc("length")).limit(1).select("length").scalar())
    return usable.where(F.size("scaled") == usual).select("vec_id", F.transform("scaled", lambda c: F.floor(c)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(points: DataFrame, terms: Callable[[np.ndarray], np.ndarray], exact: bool = False) -> np.ndarray:
    """Sum over all vectors of what ``terms`` gives for a block of them: a list of numbers of fixed length.

    The numbers are doubles, or with ``exact`` Python's whole numbers.
    """
    kind = pa.decimal128(38) if exact else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = terms(_matrix(batch.column("x").slice(start, BLOCK)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([
                pa.array(range(len(total)), pa.int32()), pa.array(map(Decimal, total) if exact else total, kind)], ["at", "part"])

    parts = points.select("x").mapInArrow(run, f"at int, part {'decimal(38,0)' if exact else 'double'}")
    rows = parts.groupBy("at").agg(F.sum("part").alias("total")).collect()
    return np.array([row["total"] for row in sorted(rows, key=lambda row: row["at"])])


@dataclass(frozen=True)
class Whitening:
    """The strongest directions of a table of vectors, as columns of ``components``, by falling variance."""

    n: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    all_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.all_variance

    def whiten(self, points: np.ndarray) -> np.ndarray:
        return (points - self.totals / self.n) @ self.components / np.sqrt(self.variances)

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n * x - total)^2, exact; None beyond 64 bits."""
        limit = np.sqrt(2.0**63 / points.shape[1]) * 0.999
        rough = np.abs(self.n * points.astype(np.float64) - self.totals).max(axis=1)
        exact = ((self.n * points - self.totals) ** 2).sum(axis=1)
        return [int(value) if fits else None for value, fits in zip(exact, rough < limit)]

    def identity_error(self, points: DataFrame) -> float:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
        k = len(self.variances)

        def terms(block: np.ndarray) -> np.ndarray:
            white = self.whiten(block)
            return np.concatenate([(white.T @ white).ravel(), white.sum(axis=0)])

        sums = _summed(points, terms) / self.n
        products, means = sums[:k * k].reshape(k, k), sums[k * k:]
        return float(np.abs(products - np.outer(means, means) - np.eye(k)).max())


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in basis:
            vector = vector - (other @ vector) * other
    return vector


def bidiagonalise(points: DataFrame, mean: np.ndarray, wanted: int, seed: int = 0,
                  precision: float = 2e-16) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``wanted`` largest singular values of the centred ``points``, their directions, and the sum of all squares.

    Each step is one pass over the points and adds one direction. It ends when what is left over
    cannot change the wanted directions, at the latest with as many steps as there are dimensions.
    """
    size = len(mean)
    draw = np.random.default_rng(seed)
    directions = [_unit(draw.normal(size=size))]
    combinations: list[np.ndarray] = []  # a vector's value in step j is its product with combinations[j]
    returned: list[np.ndarray] = []  # the vectors weighted by their values in step j
    small = np.zeros((size, size))
    squares = carried = 0.0
    while True:
        step = len(directions) - 1
        trial = directions[-1] - (carried * combinations[-1] if combinations else 0)
        sides = np.column_stack([trial, *combinations])

        def terms(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            values = centred @ sides
            return np.concatenate([centred.T @ values[:, 0], values.T @ values[:, 0], [(centred * centred).sum()]])

        sums = _summed(points, terms)
        back, length, overlap, squares = sums[:size], sums[size], sums[size + 1:-1], sums[-1]
        for other, seen, share in zip(combinations, returned, overlap):
            trial, back = trial - share * other, back - share * seen
        length = np.sqrt(max(length - overlap @ overlap, 0.0))
        scale = np.sqrt(squares)
        useful = length > 1e-13 * scale
        combinations.append(trial / length if useful else np.zeros(size))
        returned.append(back / length if useful else np.zeros(size))
        small[step, step] = length if useful else 0.0
        left, values, right = np.linalg.svd(small[:step + 1, :step + 1])
        rest = _orthogonal(returned[-1], directions)
        carried = float(np.linalg.norm(rest))
        fresh = carried <= 1e-13 * scale
        settled = carried * np.abs(left[-1, :wanted]).max() <= precision * values[0]
        if step + 1 == size or settled and not fresh and step + 1 >= wanted:
            return values[:wanted], np.column_stack(directions) @ right[:wanted].T, squares
        if fresh:  # nothing new follows from these directions: go on from another one
            rest, carried = _orthogonal(draw.normal(size=size), directions), 0.0
        directions.append(_unit(rest))
        small[step, step + 1] = carried


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def learn_whitening(points: DataFrame, components: int = 4) -> Whitening | None:
    """Whitening of distinct whole-number vectors ``x``; None if there are no two different ones.

    Directions in which the vectors do not differ cannot be given unit spread and are left out.
    """
    totals = _summed(points, lambda block: np.array([len(block), *block.sum(axis=0).tolist()], object), exact=True)
    if not len(totals) or totals[0] < 2:
        return None
    n, totals = int(totals[0]), np.array([int(total) for total in totals[1:]])
    values, directions, squares = bidiagonalise(points, (totals / n).astype(np.float64), min(components, len(totals)))
    kept = values > 1e-12 * values[0]
    return Whitening(n, totals, directions[:, kept], values[kept] ** 2 / n, squares / n)


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _apply(model: Whitening, identity_error: float):
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("x"))
                rows = np.repeat(np.arange(len(points)), k)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(points))),
                    pa.array(np.full(len(rows), model.n)), pa.array(model.deviations(points), pa.int64()).take(pa.array(rows)),
                    pa.array(model.whiten(points).ravel()), pa.array(np.tile(model.explained, len(points))),
                    pa.array(np.full(len(rows), identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return run


def whiten_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector along the strongest directions of the table, one row per vector and component.

    ``vectors`` has ``vec_id`` and ``embedding``; ``quantised`` says which rows count. Equal
    vectors are learned from once. ``whitened`` has mean 0 and variance 1 over those and no
    correlation between components, which ``identity_error`` measures; ``deviation`` is an exact
    distance from the mean, null beyond 64 bits, and ``explained`` a component's share of all
    variance. Without two different vectors there is no component and so no row.
    """
    points = store(quantised(vectors), "quantised_vectors")
    distinct = store(points.select("x").distinct(), "distinct_points")
    model = learn_whitening(distinct, components)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {WHITENED}"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    return points.mapInArrow(_apply(model, model.identity_error(distinct)), schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored embeddings along their four strongest directions."""
    return whiten_vectors(read_table(spark, sf_dir, "embeddings"))
