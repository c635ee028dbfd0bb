"""Confidence intervals of classification metrics by resampling, in one pass over the scores.

A resample of customers is a weight per customer, drawn from a Poisson distribution with mean 1,
which a hash of the customer and the resample's number gives. So every task can weigh its rows
for all resamples at once, and a customer counts alike wherever its rows lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]
SUMS = ["positives", "negatives", "ordered", "true_positives", "false_positives"]
ROWS_AT_ONCE = 2048
_STEPS = 1 << 16
_UPTO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON = np.searchsorted(_UPTO, (np.arange(_STEPS) + 0.5) / _STEPS).astype(np.float64)


def resample_weights(customers: np.ndarray, resamples: int) -> np.ndarray:
    """A row per customer hash: weight 1, and then the customer's weight in each resample."""
    x = customers.astype(np.uint64)[:, None] + np.arange(resamples, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return np.concatenate([np.ones((len(x), 1)), _POISSON[(x ^ x >> np.uint64(31)) >> np.uint64(48)]], axis=1)


class _Totals:
    """Weighted counts of one model's rows, which come in order of their score."""

    def __init__(self, lowest: float, resamples: int):
        self.lowest, self.last = lowest, None
        self.sums = np.zeros((len(SUMS), resamples + 1))
        self.tied = np.zeros((2, resamples + 1))

    def add(self, scores: np.ndarray, positive: np.ndarray, weights: np.ndarray, threshold: float) -> None:
        new = np.flatnonzero(np.diff(scores, prepend=np.nan) != 0)
        sides = [np.add.reduceat(weights * side[:, None], new) for side in (positive, ~positive)]
        if scores[0] == self.last:
            # Rows with the score of the rows before them: each pair of the two sides counts half.
            self.sums[2] += (self.tied[0] * sides[1][0] - sides[0][0] * self.tied[1]) / 2
            before = self.tied
        else:
            before = 0
        below = self.sums[1] + np.cumsum(sides[1], axis=0) - sides[1]
        self.sums[2] += (sides[0] * (below + sides[1] / 2)).sum(axis=0)
        self.tied = np.array([side[-1] for side in sides]) + (before if len(new) == 1 else 0)
        self.last = scores[-1]
        high = scores >= threshold
        for n, rows in enumerate([positive, ~positive]):
            self.sums[n] += rows @ weights
            self.sums[n + 3] += (rows & high) @ weights


def _sum_up(resamples: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, _Totals] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                models = np.array(part.column("model").to_pylist(), object)
                scores, positive, customers = (part.column(c).to_numpy(zero_copy_only=False) for c in ("score", "positive", "customer"))
                weights = resample_weights(customers.view(np.uint64), resamples)
                for model in dict.fromkeys(models):
                    rows = models == model
                    totals = found.setdefault(model, _Totals(scores[rows][0], resamples))
                    totals.add(scores[rows], positive[rows], weights[rows], threshold)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array([t.lowest for t in found.values()], pa.float64())]
            + [pa.array([t.sums[n].tolist() for t in found.values()], pa.list_(pa.float64())) for n in range(len(SUMS))],
            ["model", "lowest", *SUMS])

    return run


def metric_intervals(scored: DataFrame, customer: str, label: str, threshold: float = 0.5, resamples: int = 1000) -> DataFrame:
    """Metrics of each ``model`` with the 2.5th and 97.5th percentile over resamples of its customers.

    ``scored`` has ``model``, ``score``, the ``customer`` and a boolean ``label``, none null. The
    metrics are those of ``classification_metrics``. Rows are dealt by score; a task counts pairs
    of its own rows, and only one row of sums per task and model is combined. A resample in which
    a metric is undefined does not count for it.
    """
    rows = scored.select("model", "score", F.col(label).alias("positive"), F.xxhash64(customer).alias("customer"))
    schema = ", ".join(["model string", "lowest double", *(f"{c} array<double>" for c in SUMS)])
    parts = rows.repartitionByRange("model", "score").sortWithinPartitions("model", "score").mapInArrow(
        _sum_up(resamples, threshold), schema)
    each = parts.select("model", "lowest", F.posexplode(F.arrays_zip(*SUMS)).alias("resample", "sums")).select(
        "model", "lowest", "resample", "sums.*")
    before = Window.partitionBy("model", "resample").orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1)
    pairs = F.col("ordered") + F.col("positives") * F.coalesce(F.sum("negatives").over(before), F.lit(0.0))
    tp, fp, p, n = (F.col(c) for c in ("true_positives", "false_positives", "positives", "negatives"))
    values = {"accuracy": F.try_divide(tp + n - fp, p + n), "precision": F.try_divide(tp, tp + fp), "recall": F.try_divide(tp, p),
              "f1": F.try_divide(2 * tp, tp + fp + p), "roc_auc": F.try_divide(F.col("ordered"), p * n)}
    totals = each.withColumn("ordered", pairs).groupBy("model", "resample").agg(*[F.sum(c).alias(c) for c in SUMS])
    metrics = totals.select("model", "resample", (p + n).alias("rows"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in values.items()])).alias("m")).select(
        "model", "resample", "rows", "m.*")
    whole = F.col("resample") == 0
    ends = F.percentile(F.when(~whole, F.col("value")), F.array(F.lit(0.025), F.lit(0.975)))
    found = metrics.groupBy("model", "metric").agg(
        F.max(F.when(whole, F.col("rows"))).cast("long").alias("n"), F.max(F.when(whole, F.col("value"))).alias("value"), ends.alias("ends"))
    end = lambda at: F.when(F.col("value").isNotNull(), F.get("ends", F.lit(at)))
    return found.select("model", "metric", "n", "value", end(0).alias("low"), end(1).alias("high"))
