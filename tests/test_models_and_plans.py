"""Model quality, split laws, segmentation laws, and plan shape checks."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from kredo.operators import model as mdl, segment
from kredo.operators.aggregate import rfm_metrics
from kredo.plans import features, modeling, profiles
from kredo.sources.transactions import load_payments


def test_split_depends_only_on_key(spark):
    keys = spark.range(20000).select(F.concat(F.lit("CustomerId_"), F.col("id").cast("string")).alias("CustomerId"))
    a = {r["CustomerId"]: r["split"] for r in mdl.train_test_split(keys).collect()}
    b = {r["CustomerId"]: r["split"] for r in mdl.train_test_split(keys.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "test" for v in a.values()) / n
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)


def test_segments_are_a_stable_nearest_centre_assignment(spark, sf01):
    z = segment.standardise_rfm(rfm_metrics(load_payments(spark, sf01)))
    seg, centres = segment.kmeans_segments(z)
    pdf = seg.toPandas()
    assert sorted(pdf["segment"].unique()) == [0, 1, 2]
    means = pdf.groupby("segment")[segment.Z].mean()
    for s in range(3):
        assert all(math.isclose(means.loc[s, c], centres[s][i], abs_tol=1e-9) for i, c in enumerate(segment.Z))
    d = sum((pdf[c].values[:, None] - means[c].values[None, :]) ** 2 for c in segment.Z)
    assert (d.argmin(axis=1) == pdf["segment"].values).all()
    score = (means["z_recency"] - means["z_frequency"] - means["z_monetary"]).values
    assert list(score) == sorted(score)
    labels = segment.label_least_engaged(seg).toPandas()
    assert set(labels.loc[labels.is_high_risk == 1, "segment"]) == {2}


@pytest.mark.parametrize("kind", mdl.MODEL_NAMES)
def test_models_beat_the_quality_bar(spark, data_root, kind):
    encoded, pre = modeling.prepared(spark, f"{data_root}/sf0.1")
    _, scored = modeling.fit_and_score(encoded, pre, kind)
    m = mdl.classification_metrics(scored, label="is_high_risk").first()
    assert m["n"] >= 200 and m["roc_auc"] >= 0.70
    got = scored.toPandas()
    assert got["score"].between(0, 1).all()
    assert ((got["score"] >= 0.5).astype(int) == got["prediction"]).all()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_and_pushdown(spark, sf01):
    for df in (features.rfm_features(load_payments(spark, sf01)),
               profiles.top_categories(spark, sf01),
               features.customer_recency_as_of(spark, sf01)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flagship_plan_aggregates_customers_once(spark, sf01):
    """One shuffle by payment key (de-duplication), one by customer (the fused
    aggregation); the recency snapshot reuses the first and adds no second
    customer aggregation."""
    df = features.rfm_features(load_payments(spark, sf01))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("\n+- == Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(CustomerId") == 1
    assert "ReusedExchange" in final


def test_recency_scan_reads_only_needed_columns(spark, sf01):
    """Key, batch, customer and time: the scan is pruned to the tie-break prefix."""
    plan = _plan(features.customer_recency(spark, sf01))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<TransactionId:string,BatchId:string,CustomerId:string,TransactionStartTime:string>"}
