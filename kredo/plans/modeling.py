"""Labelling, training, evaluation and scoring jobs.

* The proxy label: customers are segmented by standardised RFM with K-Means
  and the least engaged segment is labelled high risk.
* The supplied label: three classifiers learn ``is_high_risk`` from the
  WoE-preprocessed customer features. Preprocessing is fitted on the train
  customers only and saved with each model; test metrics are appended to a
  stored comparison table, and the best model scores every current customer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.operators import hypothesis, model as mdl, segment
from kredo.operators.aggregate import customer_recency, rfm_metrics as rfm_metrics_of
from kredo.plans.features import (KEY, NEED_TIME, NEED_VALUE_TIME, RFM_CATEGORICAL, RFM_NUMERIC, attach_labels,
                                  resolved_payments, rfm_features)
from kredo.plans.loans import loan_training_set
from kredo.plans.merge import customer_features_upsert
from kredo.plans.preprocess import LABEL, WoePreprocessor, labelled, validated
from kredo.session import is_stored, materialize, new_run_id, table_path
from kredo.sources.labels import load_risk_labels
from kredo.sources.sinks import store
from kredo.sources.transactions import load_payments


# ---- proxy label ----------------------------------------------------------------

def segments_of(payments: DataFrame) -> tuple[DataFrame, list]:
    z = materialize(segment.standardise_rfm(rfm_metrics_of(payments)))
    seg, centres = segment.kmeans_segments(z)
    return seg.select(KEY, "segment", *segment.Z), centres


def rfm_kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three customer segments by standardised recency, frequency and monetary value."""
    seg, centres = segments_of(load_payments(spark, base_dir, needed=NEED_VALUE_TIME))
    store(spark.createDataFrame([(i, *c) for i, c in enumerate(centres)],
                                "segment int, z_recency double, z_frequency double, z_monetary double"),
          "fitted/rfm_segment_centres")
    return seg


def high_risk_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proxy high-risk label: 1 for the least engaged segment."""
    seg, _ = segments_of(load_payments(spark, base_dir, needed=NEED_VALUE_TIME))
    return store(segment.label_least_engaged(seg), "proxy_risk_labels")


def proxy_labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM customer features with the proxy label, stored with the segment centres."""
    payments = resolved_payments(spark, base_dir)
    seg, centres = segments_of(payments)
    store(spark.createDataFrame([(i, *c) for i, c in enumerate(centres)],
                                "segment int, z_recency double, z_frequency double, z_monetary double"),
          "fitted/proxy_segment_centres")
    labels = segment.label_least_engaged(seg).select(KEY, LABEL)
    return store(rfm_features(payments).join(labels, KEY, "inner"), "proxy_labelled_features")


# ---- supplied label: split, train, evaluate --------------------------------------

def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or test side per labelled customer, by a seeded hash of its key."""
    customers = load_payments(spark, base_dir, needed=[KEY]).select(KEY).distinct()
    return mdl.train_test_split(attach_labels(customers, load_risk_labels(spark, base_dir))).select(KEY, "split")


METRICS_SCHEMA = ("model string, n long, accuracy double, precision double, recall double, f1 double, roc_auc double, "
                  "rank int, run_time timestamp_ntz, run_id string, data_folder string")


def prepared(spark: SparkSession, base_dir: str) -> tuple[DataFrame, WoePreprocessor]:
    """Labelled customers as model input with their ``split``, and the preprocessor fitted on the train side."""
    data = materialize(mdl.train_test_split(validated(labelled(spark, base_dir), LABEL)))
    pre = WoePreprocessor().fit(data.where("split = 'train'"))
    return materialize(pre.transform(data, keep=("split",))), pre


def fit_and_score(encoded: DataFrame, pre: WoePreprocessor, kind: str) -> tuple[PipelineModel, DataFrame]:
    """One model trained on the train customers, and the stored scores of the test customers with their label."""
    model = mdl.fit_classifier(encoded.where("split = 'train'"), pre.feature_columns(), LABEL, kind)
    return model, materialize(mdl.score(model, encoded.where("split = 'test'"), keep=(LABEL,)))


def save_model(spark: SparkSession, run: str, kind: str, model: PipelineModel, pre: WoePreprocessor) -> None:
    """Save a model and its preprocessing side by side, for ``load_model``."""
    model.save(table_path(spark, "models", f"run={run}", kind, "model"))
    pre.save(spark, table_path(spark, "models", f"run={run}", kind, "preprocessing"))


def load_model(spark: SparkSession, run: str, kind: str) -> tuple[PipelineModel, WoePreprocessor]:
    return (PipelineModel.load(table_path(spark, "models", f"run={run}", kind, "model")),
            WoePreprocessor.load(spark, table_path(spark, "models", f"run={run}", kind, "preprocessing")))


def append_metrics(metrics: DataFrame, run: str, base_dir: str) -> None:
    """Add a run to the stored metrics table. Its models are saved before, so each listed model can be loaded."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    metrics.select("model", *mdl.METRIC_COLUMNS, "rank", F.lit(now).cast("timestamp_ntz").alias("run_time"),
                   F.lit(run).alias("run_id"), F.lit(base_dir).alias("data_folder")
                   ).write.mode("append").parquet(table_path(metrics.sparkSession, "model_metrics"))


def train(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Train and save one model with its test metrics; scores of the test customers."""
    encoded, pre = prepared(spark, base_dir)
    model, scored = fit_and_score(encoded, pre, kind)
    run = new_run_id()
    save_model(spark, run, kind, model, pre)
    metrics = mdl.classification_metrics(scored, label=LABEL)
    append_metrics(metrics.select(F.lit(kind).alias("model"), "*", F.lit(None).cast("int").alias("rank")), run, base_dir)
    return scored.drop(LABEL)


def train_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression on the train customers; scores of the test customers."""
    return train(spark, base_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest on the train customers; scores of the test customers."""
    return train(spark, base_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gradient-boosted trees on the train customers; scores of the test customers."""
    return train(spark, base_dir, "gradient_boosting")


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of a stand-in score (Recency over its maximum) against the supplied label."""
    recency = customer_recency(load_payments(spark, base_dir, needed=NEED_TIME)).where(F.col("Recency").isNotNull())
    f = materialize(attach_labels(recency, load_risk_labels(spark, base_dir)))
    top = f.select(F.max("Recency")).scalar()
    scored = f.select(F.try_divide(F.col("Recency").cast("double"), top).alias("score"), F.col(LABEL))
    return mdl.classification_metrics(scored, label=LABEL)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the three risk models; their metrics on the test customers, ranked by ROC-AUC."""
    encoded, pre = prepared(spark, base_dir)
    run, rows = new_run_id(), []
    for kind in mdl.MODEL_NAMES:
        model, scored = fit_and_score(encoded, pre, kind)
        save_model(spark, run, kind, model, pre)
        rows.append(mdl.classification_metrics(scored, label=LABEL).select(F.lit(kind).alias("model"), "*"))
    best_first = Window.orderBy(F.desc_nulls_last("roc_auc"), "model")
    ranked = materialize(reduce(DataFrame.unionByName, rows).withColumn("rank", F.row_number().over(best_first).cast("int")))
    append_metrics(ranked, run, base_dir)
    return ranked


def best_model(spark: SparkSession, base_dir: str) -> tuple[str, PipelineModel, WoePreprocessor]:
    """Name, model and preprocessing of the best model in the latest stored comparison on this data folder.

    Without one, the comparison runs first. To learn from newer data, run ``model_comparison`` again.
    """
    path = table_path(spark, "model_metrics")

    def latest():
        if not is_stored(spark, path):
            return None
        metrics = spark.read.schema(METRICS_SCHEMA).parquet(path)
        return metrics.where((F.col("rank") == 1) & (F.col("data_folder") == base_dir)).orderBy(F.desc("run_time")).first()

    if latest() is None:
        model_comparison(spark, base_dir)
    best = latest()
    return best["model"], *load_model(spark, best["run_id"], best["model"])


def scores_of(customers: DataFrame, name: str, model: PipelineModel, pre: WoePreprocessor) -> DataFrame:
    """Score, prediction and model name of each customer; nothing is fitted."""
    return mdl.score(model, pre.transform(customers)).withColumn("model", F.lit(name))


def score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current customer (both deliveries, new ones included) scored by the best saved model."""
    return store(scores_of(customer_features_upsert(spark, base_dir), *best_model(spark, base_dir)), "customer_scores")


def predict_new_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of the next delivery scored by the best saved model, from that delivery alone."""
    new = rfm_features(resolved_payments(spark, base_dir, "transactions_incoming"))
    return scores_of(new, *best_model(spark, base_dir))


def out_of_time_validation(spark: SparkSession, base_dir: str, cutoff: str = "2025-05-01T00:00:00") -> DataFrame:
    """Train the three models on loans issued before ``cutoff`` and measure how they predict default on later ones.

    Preprocessing is fitted on the earlier loans only. Metrics are null where the earlier
    loans lack an outcome or there is no later loan.
    """
    earlier = F.coalesce(F.col("issued_at") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    loans = loan_training_set(spark, base_dir).withColumn("earlier", earlier)
    n = loans.agg(F.count_if("earlier").alias("train"), F.count_if(~F.col("earlier")).alias("test"),
                  F.countDistinct(F.when(F.col("earlier"), F.col("defaulted"))).alias("outcomes")).first()
    sizes = [F.lit(n["train"]).cast("long").alias("n_train"), F.lit(n["test"]).cast("long").alias("n_test")]
    measures = [c for c in mdl.METRIC_COLUMNS if c != "n"]
    if n["outcomes"] < 2 or n["test"] == 0:
        models = spark.createDataFrame([(kind,) for kind in mdl.MODEL_NAMES], "model string")
        return models.select("model", *sizes, *[F.lit(None).cast("double").alias(c) for c in measures])
    pre = WoePreprocessor(label="defaulted").fit(loans.where("earlier"))
    encoded = materialize(pre.transform(loans, keep=("loan_id", "earlier")))
    rows = []
    for kind in mdl.MODEL_NAMES:
        model = mdl.fit_classifier(encoded.where("earlier"), pre.feature_columns(), "defaulted", kind, key="loan_id")
        scored = materialize(mdl.score(model, encoded.where("not earlier"), key="loan_id", keep=("defaulted",)))
        metrics = mdl.classification_metrics(scored, label="defaulted")
        rows.append(metrics.select(F.lit(kind).alias("model"), *sizes, *measures))
    return store(reduce(DataFrame.unionByName, rows), "out_of_time_validation")


def risk_driver_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square (categories) and Welch t (numbers) tests against the supplied label."""
    f = validated(labelled(spark, base_dir), LABEL)
    rows = hypothesis.chi_square_tests(f, RFM_CATEGORICAL, LABEL) + hypothesis.welch_tests(f, RFM_NUMERIC, LABEL)
    return spark.createDataFrame(rows, "feature string, test string, statistic double, df double, p_value double")
