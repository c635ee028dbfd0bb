"""Train/test split, classifiers and their metrics.

The split hashes each customer key with the seed, so a customer's side does
not depend on partitioning, row order or the other customers. Metrics are
aggregations: confusion counts with ``count_if`` and ROC-AUC from counts per
distinct score, whose running totals are computed per score range (prefix
sums over ranges, then within each range), never by sorting all scores in
one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.functions.search import with_count_upto

METRIC_COLUMNS = ["n", "accuracy", "precision", "recall", "f1", "roc_auc"]
MODEL_NAMES = ["logistic_regression", "random_forest", "gradient_boosting"]


def split_side(key: str = "CustomerId", test_fraction: float = 0.2, seed: int = 42):
    """'test' when the first 32 bits of md5(seed:key) fall below the test fraction."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8), 16, 10)
    u = h.cast("double") / F.lit(float(2 ** 32))
    return F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = "CustomerId", test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    return df.withColumn("split", split_side(key, test_fraction, seed))


def classifier(kind: str, label: str, seed: int = 42):
    if kind == "logistic_regression":
        return LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=0.01)
    if kind == "random_forest":
        return RandomForestClassifier(featuresCol="_features", labelCol=label, numTrees=100, maxDepth=6, seed=seed)
    if kind == "gradient_boosting":
        return GBTClassifier(featuresCol="_features", labelCol=label, maxIter=50, maxDepth=4, seed=seed)
    raise ValueError(f"unknown model kind {kind}")


def fit_classifier(train: DataFrame, features: list[str], label: str, kind: str, seed: int = 42,
                   key: str = "CustomerId", part_rows: int = 100_000) -> PipelineModel:
    """Train one classifier; the same rows and seed give the same model.

    Tree learners sample rows by partition, so the rows are first dealt by key into sorted
    partitions of about ``part_rows`` rows, whatever partitions they come in.
    """
    parts = max(4, -(-train.count() // part_rows))
    train = train.repartition(parts, key).sortWithinPartitions(key)
    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    return Pipeline(stages=[assembler, classifier(kind, label, seed)]).fit(
        train.withColumn(label, F.col(label).cast("double")))


def score(model: PipelineModel, df: DataFrame, key: str = "CustomerId", threshold: float = 0.5,
          keep: tuple[str, ...] = ()) -> DataFrame:
    """score = probability of label 1; prediction = score >= threshold; ``keep`` names columns to carry through."""
    out = model.transform(df)
    s = vector_to_array(F.col("probability"))[1]
    return out.select(key, s.alias("score"), (s >= F.lit(threshold)).cast("int").alias("prediction"), *keep)


def roc_auc(scored: DataFrame, score_col: str = "score", label: str = "label", ranges: int = 1024) -> DataFrame:
    """One-row ROC-AUC: chance a label-1 row scores above a label-0 row, ties half.

    Counts per distinct score are reduced first. The negatives below each
    score are a prefix sum: score ranges cut at approximate quantiles of the
    distinct scores (so every range holds about the same number of them), a
    running total over the range totals (a table of ``ranges`` rows), and a
    window within each range.
    """
    s = F.col(score_col)
    per_score = scored.where(s.isNotNull() & F.col(label).isNotNull()).groupBy(s.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = per_score.agg(F.percentile_approx("s", F.array(*[F.lit(p) for p in probs]), 10000)).first()[0]
    bounds = sorted(set(cuts or []))
    cut = F.array(*[F.lit(float(b)) for b in bounds]).cast("array<double>")
    bucketed = with_count_upto(per_score.withColumn("cuts", cut), "r", "cuts", "s", len(bounds), strict=True).drop("cuts")
    range_totals = bucketed.groupBy("r").agg(F.sum("neg").alias("rneg"))
    before = range_totals.withColumn(
        "neg_before_range",
        F.coalesce(F.sum("rneg").over(Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = Window.partitionBy("r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.join(F.broadcast(before.select("r", "neg_before_range")), "r")
              .withColumn("neg_below", F.col("neg_before_range") + F.coalesce(F.sum("neg").over(within), F.lit(0))))
    agg = ranked.agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
                     F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("u") / (F.col("P") * F.col("N"))).alias("roc_auc"))


def classification_metrics(scored: DataFrame, score_col: str = "score", label: str = "label",
                           threshold: float = 0.5) -> DataFrame:
    """n, accuracy, precision, recall, F1 and ROC-AUC; a ratio over zero is null."""
    y = F.col(label)
    p = (F.col(score_col) >= F.lit(threshold))
    base = scored.where(F.col(score_col).isNotNull() & y.isNotNull())
    c = base.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p & (y == 1)).alias("tp"), F.count_if(p & (y == 0)).alias("fp"),
        F.count_if(~p & (y == 0)).alias("tn"), F.count_if(~p & (y == 1)).alias("fn"),
    )
    prec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    f1 = F.try_divide(2.0 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    counts = c.select(
        F.col("n"),
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n")).alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))
    return counts.crossJoin(roc_auc(base, score_col, label))
