"""Customer segmentation by recency, frequency and monetary value.

Standardised RFM values are clustered with MLlib K-Means (k = 3, fixed
seed). MLlib stops at a tolerance, so a few exact Lloyd steps follow, each a
projection (nearest centre) plus one three-group aggregation, until every
customer sits with its nearest centre and each centre is its members' mean.
Segments are then numbered by increasing mean of
``z_recency - z_frequency - z_monetary``: segment 2 is the least engaged.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kredo.operators.impute import StandardScaler, apply_scale

Z = ["z_recency", "z_frequency", "z_monetary"]


def standardise_rfm(rfm: DataFrame) -> DataFrame:
    """Customers with a Recency, and their RFM values standardised (0 for a constant column)."""
    base = rfm.where(F.col("Recency").isNotNull()).select(
        "CustomerId",
        F.col("Recency").cast("double").alias("z_recency"),
        F.col("Frequency").cast("double").alias("z_frequency"),
        F.col("Monetary").cast("double").alias("z_monetary"),
    )
    fitted = StandardScaler(Z).fit(base)
    return apply_scale(base, fitted)


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    d = [sum((F.col(z) - F.lit(c[i])) ** 2 for i, z in enumerate(Z)) for c in centres]
    best = F.lit(0)
    best_d = d[0]
    for j in range(1, len(d)):
        closer = d[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, d[j]).otherwise(best_d)
    return best


def _order(centres: list[list[float]]) -> list[list[float]]:
    return sorted(centres, key=lambda c: (c[0] - c[1] - c[2], c))


def kmeans_segments(z: DataFrame, k: int = 3, seed: int = 42) -> tuple[DataFrame, list[list[float]]]:
    """Assign each customer a segment 0..k-1; returns the assignment and the centres."""
    vec = VectorAssembler(inputCols=Z, outputCol="_features").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=50).fit(vec)
    centres = _order([list(map(float, c)) for c in model.clusterCenters()])
    moved = True
    while moved:
        assigned = z.withColumn("segment", _nearest(centres))
        rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in Z]).collect()
        means = {r["segment"]: [float(r[c]) for c in Z] for r in rows}
        if len(means) < k:
            raise RuntimeError("a segment became empty; K-Means found fewer than three groups")
        new = [means[j] for j in range(k)]
        moved = not z.where(_nearest(centres) != _nearest(new)).isEmpty()
        centres = new
    centres = _order(centres)
    return z.withColumn("segment", _nearest(centres).cast("int")), centres


def label_least_engaged(segments: DataFrame, k: int = 3) -> DataFrame:
    """is_high_risk = 1 for the segment with the highest mean of z_r - z_f - z_m."""
    score = F.col("z_recency") - F.col("z_frequency") - F.col("z_monetary")
    means = segments.groupBy("segment").agg(F.avg(score).alias("m")).collect()
    worst = max(means, key=lambda r: (r["m"], r["segment"]))["segment"]
    return segments.select("CustomerId", "segment",
                           (F.col("segment") == F.lit(worst)).cast("int").alias("is_high_risk"))
