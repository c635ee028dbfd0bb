"""From risk scores to probabilities: a curve per model that never falls as the score rises."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kredo.functions.search import with_count_upto


def fit_curves(scored: DataFrame, outcome: str) -> DataFrame:
    """The curve of each ``model``: points ``(model, score, probability)`` to be joined by straight lines.

    Of all curves that never fall, each has the least squared difference from the 0/1 ``outcome``.
    Rows are counted per distinct score first.
    """
    counts = scored.groupBy("model", "score").agg(F.avg(F.col(outcome).cast("double")).alias("rate"),
                                                  F.count("*").cast("double").alias("rows")).cache()
    try:
        points = []
        for (model,) in counts.select("model").distinct().orderBy("model").collect():
            fitted = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows").fit(
                counts.where(F.col("model") == model))
            points += [(model, float(score), min(max(float(p), 0.0), 1.0))
                       for score, p in zip(fitted.boundaries, fitted.predictions)]
    finally:
        counts.unpersist()
    return scored.sparkSession.createDataFrame(points, "model string, score double, probability double")


def calibrated(scored: DataFrame, curves: DataFrame, name: str = "probability") -> DataFrame:
    """Rows of models that have a curve, with the probability of their score.

    Below a curve's first point and above its last it stays flat.
    """
    lists = curves.groupBy("model").agg(F.sort_array(F.collect_list(F.struct("score", "probability"))).alias("_curve")).select(
        "model", "_curve", F.col("_curve.score").alias("_scores"))
    longest = lists.agg(F.max(F.size("_curve"))).first()[0] or 0
    found = with_count_upto(scored.join(lists, "model"), "_at", "_scores", "score", longest)
    below = F.get("_curve", F.greatest(F.col("_at") - 1, F.lit(0)))
    above = F.get("_curve", F.least(F.col("_at"), F.size("_curve") - 1))
    part = F.coalesce(F.try_divide(F.col("score") - below.score, above.score - below.score), F.lit(0.0))
    p = below.probability + F.greatest(part, F.lit(0.0)) * (above.probability - below.probability)
    return found.withColumn(name, p).drop("_curve", "_scores", "_at")
