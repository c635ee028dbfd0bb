"""Encoders, segments and driver tests on made-up rows, large vocabularies included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kredo.functions.time import parse_utc_text
from kredo.operators import encode, segment
from kredo.operators.woe import WoeModel


def test_twenty_thousand_categories(spark):
    n = 20_000
    df = spark.range(n).select(F.col("id").cast("string").alias("k"), F.concat(F.lit("c"), "id").alias("x"),
                               (F.col("id") % 2).cast("int").alias("y"))
    one = df.where("k = '7'")
    out, vocabulary = encode.onehot_ignore_unknown(df, one, "k", ["x"])
    assert vocabulary.count() == n and out.count() == n
    assert [r["feature"] for r in out.where("value = 1").collect()] == ["x_c7"]
    model, table = WoeModel.fit(df, ["x"], "y")
    woe = {r["y"]: r["x_WOE"] for r in model.transform(df.select("x", "y")).distinct().collect()}
    assert table.count() == n and woe[0] > 0 and math.isclose(woe[0], -woe[1])


def test_segments_are_stable_and_numbered_by_engagement(spark):
    points = [(f"c{i}", 3.0 * (i % 3) + 0.01 * i, -1.0 * (i % 3), 0.0) for i in range(60)]
    z = spark.createDataFrame(points, "CustomerId string, z_recency double, z_frequency double, z_monetary double")
    out, centres = segment.kmeans_segments(z)
    assert len(centres) == 3
    assert all(r["segment"] == int(r["CustomerId"][1:]) % 3 for r in out.collect())
    flagged = segment.label_least_engaged(out).where("is_high_risk = 1")
    assert {r["segment"] for r in flagged.collect()} == {2}


def test_a_time_followed_by_a_newline_is_no_time(spark):
    df = spark.createDataFrame([("2025-01-01T00:00:00Z",), ("2025-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_utc_text("t")).collect()] == [False, True]
