"""Laws of the jobs whose output is not fixed row by row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kredo.plans import preprocess, profiles
from kredo.sources.tables import read_transactions


def test_approx_quartiles_within_rank_bound(spark, sf01):
    got = {r["column_name"]: r for r in profiles.profile_numeric_approx(spark, sf01).collect()}
    raw = read_transactions(spark, sf01).toPandas()
    for c in profiles.NUMERIC:
        x = np.sort(raw[c].astype(float).dropna().values)
        n = len(x)
        assert got[c]["count"] == n
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[c][name]
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert v in set(x)
            # some rank of v lies within 0.01 n of q n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_eda_profile_sections(spark, odd):
    df = profiles.eda_profile(spark, odd)
    sections = {r["section"] for r in df.select("section").distinct().collect()}
    assert sections == {"shape", "columns", "numeric", "missing", "histogram", "correlation", "top_categories"}
    hist = df.where("section = 'histogram' AND item = 'n'").groupBy("column_name").agg(F.sum("value").alias("n"))
    counts = {r["column_name"]: r["value"] for r in
              df.where("section = 'numeric' AND item = 'count'").collect()}
    for r in hist.collect():
        assert r["n"] == counts[r["column_name"]]


def test_woe_auto_encodes_every_feature(spark, odd):
    out = preprocess.woe_auto(spark, odd)
    feats = [c for c in out.columns if c.endswith("_woe")]
    assert len(feats) == 17
    pdf = out.toPandas()
    assert pdf[feats].notna().all().all()
    assert pdf["CustomerId"].is_unique


def test_risk_driver_ranking_ranks(spark, odd):
    rows = preprocess.risk_driver_ranking(spark, odd).collect()
    assert len(rows) == 17 and sorted(r["rank"] for r in rows) == list(range(1, 18))
    ordered = sorted(rows, key=lambda r: r["rank"])
    assert all(a["iv"] >= b["iv"] for a, b in zip(ordered, ordered[1:]))
    assert {r["kind"] for r in rows} == {"categorical", "numeric"}
