"""Default probabilities, metric intervals and double payments on made-up rows, against plain versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from kredo.operators.bootstrap import metric_intervals
from kredo.operators.calibration import calibrated, fit_curves
from kredo.operators.double_payments import double_payments
from kredo.operators.model import classification_metrics


def rising_curve(scores: list[float], outcomes: list[int]) -> dict[float, float]:
    """Least-squares values that never fall, by pooling neighbours out of order."""
    pools: list[list] = []
    for score in sorted(set(scores)):
        rows = [y for x, y in zip(scores, outcomes) if x == score]
        pools.append([sum(rows), len(rows), [score]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, n, members = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + members]
    return {score: total / n for total, n, members in pools for score in members}


def test_probabilities_match_pooled_neighbours(spark):
    chance = random.Random(1)
    rows = [(model, score := round(chance.random(), 2), int(chance.random() < score)) for model in "ab" for _ in range(300)]
    table = spark.createDataFrame(rows, "model string, score double, defaulted int")
    curves = fit_curves(table, "defaulted")
    asked = spark.createDataFrame([(m, x / 400) for m in "abc" for x in range(401)], "model string, score double")
    found = {(row["model"], row["score"]): row["probability"] for row in calibrated(asked, curves).collect()}
    assert {model for model, _ in found} == {"a", "b"}
    for model in "ab":
        curve = rising_curve(*zip(*[(score, y) for m, score, y in rows if m == model]))
        expected = np.interp([x / 400 for x in range(401)], list(curve), list(curve.values()))
        assert [found[model, x / 400] for x in range(401)] == pytest.approx(expected.tolist(), abs=1e-9)
    assert calibrated(asked, curves.limit(0)).count() == 0


def test_intervals_match_plain_resampling(spark):
    draw = np.random.default_rng(2)
    customers = np.repeat(np.arange(400), draw.integers(1, 4, 400))
    scores = np.round(np.clip(draw.beta(2, 3, len(customers)), 0, 1), 2)
    outcomes = draw.random(len(customers)) < scores
    rows = [("m", int(c), float(s), bool(y)) for c, s, y in zip(customers, scores, outcomes)]
    table = spark.createDataFrame(rows + [("one", 1, 0.2, True)], "model string, customer long, score double, bad boolean")
    found = {(row["model"], row["metric"]): row for row in metric_intervals(table, "customer", "bad").collect()}
    whole = classification_metrics(table.where("model = 'm'").selectExpr("score", "int(bad) label")).first()
    by_customer = [np.flatnonzero(customers == c) for c in range(400)]
    samples = []
    for _ in range(1000):
        picked = np.concatenate([by_customer[c] for c in draw.integers(0, 400, 400)])
        y, high = outcomes[picked], scores[picked] >= 0.5
        samples.append(((y == high).mean(), y[high].mean(), high[y].mean()))
    for metric, plain in zip(["accuracy", "precision", "recall"], np.transpose(samples)):
        row, (low, high) = found["m", metric], np.percentile(plain, [2.5, 97.5])
        assert max(abs(row["low"] - low), abs(row["high"] - high)) < 0.2 * (high - low)
    for metric in "accuracy", "precision", "recall", "f1", "roc_auc":
        row = found["m", metric]
        assert row["value"] == pytest.approx(whole[metric]) and row["low"] < row["value"] < row["high"] and row["n"] == len(rows)
    assert found["one", "roc_auc"]["low"] is None and found["one", "recall"]["value"] == 0


def test_double_payments_match_a_plain_search(spark):
    chance = random.Random(3)
    start = dt.datetime(2025, 3, 30)
    rows = [(f"p{n}", chance.choice(["a", "b", None]), chance.choice([5.0, -5.0, None]),
             chance.choice([start + dt.timedelta(seconds=chance.randrange(40_000)), None]) if n % 9 else start) for n in range(500)]
    found = {row["TransactionId"]: (row["earlier_id"], row["gap_seconds"]) for row in double_payments(spark.createDataFrame(
        rows, "TransactionId string, CustomerId string, Amount double, TransactionStartTime timestamp_ntz")).collect()}
    expected = {}
    groups: dict[tuple, list] = {}
    for number, customer, amount, time in rows:
        if None not in (customer, amount, time):
            groups.setdefault((customer, amount), []).append((time, number))
    for group in groups.values():
        group.sort()
        for (before, earlier), (time, number) in zip(group, group[1:]):
            if (gap := (time - before).total_seconds()) <= 300:
                expected[number] = earlier, gap
    assert found == expected and len(found) > 30
