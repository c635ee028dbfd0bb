"""Fitted steps and models give the same results after saving and loading."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kredo.plans import modeling, preprocess

SCHEMA = "CustomerId string, n double, c string"


def test_one_hot_preprocessor_on_unseen_rows(spark, tmp_path):
    fit_rows = spark.createDataFrame([("a", 1.0, "x"), ("b", None, "y"), ("c", 3.0, None), ("d", 4.0, "x")], SCHEMA)
    path = str(tmp_path / "fitted")
    preprocess.OneHotPreprocessor(["n"], ["c"]).fit(fit_rows).save(spark, path)
    new = spark.createDataFrame([("e", None, "y"), ("e", None, "y"), ("f", 2.0, "new"), ("g", 3.0, None)], SCHEMA)
    matrix = preprocess.OneHotPreprocessor.load(spark, path).transform(new)
    rows = sorted(preprocess.with_vectors(matrix, ["n"], "vectors").collect())
    # filled with the median 3; mean 2.75 and variance 1.1875 of the filled column
    scaled = [(x - 2.75) / math.sqrt(1.1875) for x in (3.0, 3.0, 2.0, 3.0)]
    assert [r["n"] for r in rows] == pytest.approx(scaled)
    assert [(r["CustomerId"], r["n_indicators"], r["active"]) for r in rows] == [
        ("e", 2, [1]), ("e", 2, [1]), ("f", 2, []), ("g", 2, [0])]
    assert [r["features"].toArray().tolist()[1:] for r in rows] == [[0, 1], [0, 1], [0, 0], [1, 0]]


def test_indicators_are_numbered_by_column_and_code_point(spark):
    vocabulary = spark.createDataFrame([("b", "é"), ("b", "a"), ("a", "z"), ("b", "Z"), ("a", "10"), ("a", "9")],
                                       "column_name string, value string")
    rows = preprocess.encode.numbered(vocabulary, ["b", "a"]).orderBy("number").collect()
    assert [(r["column_name"], r["value"], r["number"]) for r in rows] == [
        ("b", "Z", 0), ("b", "a", 1), ("b", "é", 2), ("a", "10", 3), ("a", "9", 4), ("a", "z", 5)]


def test_best_saved_model_scores_without_training(spark, sf01, monkeypatch):
    ranked = modeling.model_comparison(spark, sf01).collect()
    assert sorted(r["rank"] for r in ranked) == [1, 2, 3]
    best, = [r for r in ranked if r["rank"] == 1]
    assert best["roc_auc"] == max(r["roc_auc"] for r in ranked)

    def no_training(*_, **__):
        raise AssertionError("scoring must not fit anything")

    monkeypatch.setattr(modeling.mdl, "fit_classifier", no_training)
    new = {r["CustomerId"]: r for r in modeling.predict_new_customers(spark, sf01).collect()}
    assert {r["model"] for r in new.values()} == {best["model"]}
    assert all(0 <= r["score"] <= 1 and r["prediction"] == (r["score"] >= 0.5) for r in new.values())
    scored = modeling.score_customers(spark, sf01)
    assert scored.count() == scored.select("CustomerId").distinct().count() > len(new)
    # a customer's score does not depend on who else is scored
    name, model, pre = modeling.best_model(spark, sf01)
    one = modeling.rfm_features(modeling.load_payments(spark, sf01, "transactions_incoming")).where(
        F.col("CustomerId") == min(new))
    alone, = modeling.scores_of(one, name, model, pre).collect()
    assert alone["score"] == pytest.approx(new[min(new)]["score"], abs=1e-12)


def test_no_earlier_loans_give_no_metrics(spark, sf01):
    rows = modeling.out_of_time_validation(spark, sf01, "2020-01-01T00:00:00").collect()
    assert len(rows) == 3
    assert all(r["n_train"] == 0 and r["n_test"] > 0 and r["roc_auc"] is r["accuracy"] is None for r in rows)


def test_proxy_label_marks_one_segment(spark, odd):
    labels = modeling.high_risk_label(spark, odd).toPandas()
    assert labels.loc[labels.is_high_risk == 1, "segment"].nunique() == 1
    features = modeling.proxy_labelled_features(spark, odd).toPandas()
    assert dict(zip(features.CustomerId, features.is_high_risk)) == dict(zip(labels.CustomerId, labels.is_high_risk))


def test_labels_other_than_0_and_1_stop_the_job(spark):
    rows = spark.createDataFrame([("a", 2)], "CustomerId string, is_high_risk int")
    with pytest.raises(Exception, match="must be 0 or 1"):
        preprocess.validated(rows, "is_high_risk").collect()
