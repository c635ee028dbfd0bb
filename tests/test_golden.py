"""Small hand-built cases with known answers, including odd rows (null keys, null
times, all-null groups, ties, credits). The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from kredo.functions.quantiles import exact_quantiles
from kredo.operators import aggregate as agg, encode, impute, model as mdl, profile as prof
from kredo.operators.woe import WoeModel, information_value, woe_fit_table
from kredo.plans.features import basic_features, basic_features_raw, rfm_features
from kredo.sources.tables import TRANSACTION_SCHEMA
from kredo.sources.transactions import clean_payments


def _txn(tid, cust, cat, amount, ts, batch="BatchId_1"):
    return (tid, batch, "AccountId_1", "SubscriptionId_1", cust, "UGX", 256, "ProviderId_1", "ProductId_1",
            cat, "ChannelId_1", None if amount is None else float(amount),
            None if amount is None else abs(float(amount)), ts, 2, 0)


@pytest.fixture(scope="module")
def payments(spark):
    rows = [
        _txn("t1", "c1", "airtime", 1000, "2019-01-07T08:00:00Z"),   # Monday
        _txn("t2", "c1", "utility", -200, "2019-01-13T23:30:00Z"),   # Sunday, a credit, a mode tie
        _txn("t3", "c2", "airtime", 500, "2019-01-15T01:00:00Z"),    # latest overall, single row
        _txn("t4", "c3", None, 300, "2019-01-01T12:00:00Z"),
        _txn("t5", "c3", None, None, "2019-01-02T12:00:00Z"),
        _txn("t6", "c3", None, 900, "2019-01-14T23:00:00Z"),         # datediff would say 2
        _txn("t7", "c4", "tv", None, "2019-01-05T06:00:00Z"),        # all-null amounts
        _txn("t8", None, "airtime", 50, "2019-01-10T10:00:00Z"),     # null key
        _txn("t1", "c1", "airtime", 1000, "2019-01-07T08:00:00Z", "BatchId_9"),  # re-delivery
        _txn("t3", "c2", "airtime", 500, "2019-01-15T01:00:00Z"),    # exact repeat
    ]
    return clean_payments(spark.createDataFrame(rows, TRANSACTION_SCHEMA))


def _by_key(df, key="CustomerId"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_amount_stats_and_latest(payments):
    got = _by_key(basic_features_raw(payments))
    assert set(got) == {"c1", "c2", "c3", "c4"}
    assert got["c1"]["total_amount"] == 800 and got["c1"]["avg_amount"] == 400
    assert got["c1"]["transaction_count"] == 2
    assert math.isclose(got["c1"]["std_amount"], 848.528137, rel_tol=1e-7)
    assert got["c2"]["std_amount"] is None
    assert got["c4"]["total_amount"] == 0 and got["c4"]["avg_amount"] is None
    assert got["c4"]["transaction_count"] == 0
    assert (got["c1"]["trans_hour"], got["c1"]["trans_day"]) == (23, 13)
    assert (got["c3"]["trans_hour"], got["c3"]["trans_day"]) == (23, 14)


def test_basic_features_fill_with_means(payments):
    got = _by_key(basic_features(payments))
    assert got["c4"]["avg_amount"] == 500
    assert math.isclose(got["c2"]["std_amount"], 636.396103, rel_tol=1e-7)


def test_rfm_features(payments):
    got = _by_key(rfm_features(payments))
    c1, c3, c4 = got["c1"], got["c3"], got["c4"]
    assert c1["Value_sum"] == 1200 and math.isclose(c1["Value_std"], 565.685425, rel_tol=1e-7)
    assert c1["TransactionHour_mean"] == 15.5 and c1["TransactionDay_max"] == 6
    assert c1["Frequency"] == 2 and c1["Recency"] == 2 and c1["ProductCategory"] == "airtime"
    assert c3["Frequency"] == 3 and c3["Recency"] == 1 and c3["ProductCategory"] == "MISSING"
    assert math.isclose(c3["TransactionHour_mean"], 15.666667, rel_tol=1e-6)
    assert c4["Value_sum"] == 0 and c4["Recency"] == 10 and c4["ProductCategory"] == "tv"
    assert got["c2"]["Recency"] == 1 and got["c2"]["Value_std"] is None


def test_recency_null_key_sets_snapshot(spark):
    rows = [_txn("a", "k", "x", 1, "2020-01-01T00:00:00Z"), _txn("b", None, "x", 1, "2020-01-11T12:00:00Z")]
    got = _by_key(agg.customer_recency(clean_payments(spark.createDataFrame(rows, TRANSACTION_SCHEMA))))
    assert got == {"k": {"CustomerId": "k", "Recency": 11}}


def test_time_parsing_rejects_bad_text(spark):
    texts = ["2025-02-30T10:00:00Z", "2025-03-01T24:00:00Z", "NaT", "", "01/03/2025 10:00", None,
             "2024-02-29T01:02:03Z", "2025-03-01 10:00:00Z"]
    rows = [_txn(f"t{i}", "c", "x", 1, t) for i, t in enumerate(texts)]
    got = {r["TransactionId"]: r["TransactionStartTime"]
           for r in clean_payments(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert got["t6"] == dt.datetime(2024, 2, 29, 1, 2, 3)
    assert all(v is None for k, v in got.items() if k != "t6")


def test_woe_golden(spark):
    rows = [("a", 1), ("a", 0), ("a", 0), ("a", 0), ("b", 1), ("b", 1), ("c", 0), ("c", 0), (None, 1), (None, 0)]
    df = spark.createDataFrame(rows, "cat string, y int")
    table = {r["category"]: r["woe"] for r in woe_fit_table(df, ["cat"], "y").collect()}
    want = {"a": 0.479573, "b": -1.977163, "c": 1.241713, "MISSING": -0.367725}
    for k, v in want.items():
        assert math.isclose(table[k], v, abs_tol=1e-6)
    model, fitted = WoeModel.fit(df, ["cat"], "y")
    unseen = spark.createDataFrame([("z", 0)], "cat string, y int")
    assert math.isclose(model.transform(unseen).first()["cat_WOE"], 0.055924, abs_tol=1e-6)
    iv = information_value(fitted).first()
    assert math.isclose(iv["iv"], 1.422037, abs_tol=1e-6) and iv["rank"] == 1


def test_median_scale_and_mean_imputation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    mean = impute.MeanImputer(["x"]).fit(df)
    assert mean.stats["fill"]["x"] == 4.0
    med = impute.MedianImputer(["x"]).fit(df)
    assert med.stats["fill"]["x"] == 2.5
    filled = impute.apply_fill(df, med)
    scaled = [r["x"] for r in impute.apply_scale(filled, impute.StandardScaler(["x"]).fit(filled)).collect()]
    want = [-0.838849, -0.528164, -0.217479, 1.957315, -0.372822]
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip(scaled, want))
    const = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "x double")
    out = impute.apply_scale(const, impute.StandardScaler(["x"]).fit(const)).collect()
    assert [r["x"] for r in out] == [0.0, 0.0, 0.0]


def test_onehot_orders_and_unseen(spark):
    df = spark.createDataFrame([("k1", "2"), ("k2", "10"), ("k3", "1")], "k string, x string")
    feats = sorted({r["feature"] for r in encode.onehot_drop_first(df, "k", ["x"]).collect()})
    # code point order: "1" < "10" < "2"; "1" is dropped
    assert feats == ["x_10", "x_2"]
    fit = spark.createDataFrame([("k1", "a"), ("k2", "b")], "k string, x string")
    apply = spark.createDataFrame([("k9", "z")], "k string, x string")
    out, _ = encode.onehot_ignore_unknown(fit, apply, "k", ["x"])
    assert sorted(r["value"] for r in out.collect()) == [0.0, 0.0]


def test_profiles_golden(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (10.0, None)], "a double, b double")
    num = {r["column_name"]: r for r in prof.profile_numeric(df, ["a"]).collect()}
    assert (num["a"]["q25"], num["a"]["q50"], num["a"]["q75"]) == (1.75, 2.5, 4.75)
    assert math.isclose(num["a"]["std"], 4.082483, abs_tol=1e-6)
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in prof.profile_correlation(df, ["a", "b"]).collect()}
    assert math.isclose(corr[("a", "b")], 0.5, abs_tol=1e-9) and corr[("a", "b")] == corr[("b", "a")]
    h = spark.createDataFrame([(0.0,), (30.0,)], "v double")
    bins = {r["bin"]: r["n"] for r in prof.profile_histogram(h, ["v"]).collect()}
    assert len(bins) == 30 and bins[1] == 1 and bins[30] == 1 and sum(bins.values()) == 2
    c = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "a double, b double")
    corr = {(r["col_a"], r["col_b"]): r["r"] for r in prof.profile_correlation(c, ["a", "b"]).collect()}
    assert corr[("a", "b")] is None


def test_metrics_golden(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]
    m = mdl.classification_metrics(spark.createDataFrame(rows, "score double, label int")).first()
    assert math.isclose(m["roc_auc"], 0.833333, abs_tol=1e-6)
    for k in ("accuracy", "precision", "recall", "f1"):
        assert math.isclose(m[k], 0.666667, abs_tol=1e-6)


def test_exact_quantiles_match_numpy(spark):
    import random

    import numpy as np

    rnd = random.Random(7)
    vals = [rnd.choice([None, float(rnd.randint(0, 40)), rnd.random() * 1e6]) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    probs = [j / k for k in range(2, 21) for j in range(1, k)]
    q = exact_quantiles(df, ["x"], probs)
    arr = np.array([v for v in vals if v is not None])
    for p in set(probs):
        assert math.isclose(q[("x", p)], float(np.quantile(arr, p)), rel_tol=1e-12, abs_tol=1e-9)


def test_modes_ties_and_integer_order(spark):
    rows = [_txn("a", "k", "b", 1, "2020-01-01T00:00:00Z"), _txn("b", "k", "a", 1, "2020-01-01T00:00:00Z")]
    rows += [tuple(list(_txn("c", "m", "x", 1, "2020-01-01T00:00:00Z"))[:14] + [10, 0]),
             tuple(list(_txn("d", "m", "x", 1, "2020-01-01T00:00:00Z"))[:14] + [9, 0])]
    got = _by_key(agg.customer_modes(clean_payments(spark.createDataFrame(rows, TRANSACTION_SCHEMA))))
    assert got["k"]["ProductCategory"] == "a"
    assert got["m"]["PricingStrategy"] == "9"
