"""Whitening against a plain eigenvalue decomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from kredo.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<double>"


def whitened(spark, rows, components=4):
    found = {}
    for row in whiten_vectors(spark.createDataFrame(rows, SCHEMA), components).collect():
        found.setdefault(row["vec_id"], {})[row["component"]] = row
    return found


@pytest.mark.parametrize("spread", [[5, 3, 2, 1, 0.5, 0.1], [1] * 6, [5, 3, 0, 0, 0, 0]])
def test_components_match_a_plain_decomposition(spark, spread):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 6)) * spread + 7
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)] + [(1000, vectors[0].tolist())]
    found = whitened(spark, rows)
    points = np.floor(vectors * 256).astype(int)
    n, totals = len(points), points.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(points.T, bias=True))
    kept = min(4, sum(part > 0 for part in spread))
    expected = ((points - totals / n) @ directions / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :kept]
    got = np.array([[found[row][k]["whitened"] for k in range(1, kept + 1)] for row in range(n)])
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-8
    assert all(len(components) == kept for components in found.values())
    assert found[0][1]["deviation"] == ((n * points[0] - totals) ** 2).sum()
    assert found[0][1]["explained"] == pytest.approx(values[-1] / values.sum())
    assert found[0][1]["identity_error"] < 1e-10 and found[0][1]["n"] == n
    assert found[1000][1]["whitened"] == found[0][1]["whitened"]


def test_odd_vectors(spark):
    odd = [(10, None), (11, [None, 1.0]), (12, [float("nan"), 1.0]), (13, [float("inf"), 1.0]), (14, [1.0]), (15, []), (16, [1e300, 1.0])]
    found = whitened(spark, [(None, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 1.0]), *odd])
    assert set(found) == {None, 2, 3} and all(len(components) == 2 for components in found.values())
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == {}
    assert whitened(spark, odd[:1]) == {} and whitened(spark, []) == {}
    large = whitened(spark, [(1, [2.0**40, 0.0]), (2, [0.0, 0.0])])
    assert large[1][1]["deviation"] is None and large[1][1]["whitened"] ** 2 == pytest.approx(1)
