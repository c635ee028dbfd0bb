"""Profiles of deliveries and streamed scores against a plain computation over all payments."""

from __future__ import annotations

import os

from kredo.plans.delivery_profiles import delivery_profiles
from kredo.plans.modeling import score_customers
from kredo.sources.tables import TRANSACTION_COLUMNS, read_transactions
from kredo.streaming.scores import stream_customer_scores


def test_profiles_are_within_their_bounds(spark, odd, tmp_path):
    found = {(row["delivery"], row["column_name"]): row for row in delivery_profiles(spark, odd, str(tmp_path)).collect()}
    files = sorted(os.listdir(tmp_path / "delivery=transactions"))
    again = {(row["delivery"], row["column_name"]): row for row in delivery_profiles(spark, odd, str(tmp_path)).collect()}
    assert again == found and sorted(os.listdir(tmp_path / "delivery=transactions")) == files
    tables = {name: read_transactions(spark, odd, name).toPandas() for name in ("transactions", "transactions_incoming")}
    assert len(found) == 3 * len(TRANSACTION_COLUMNS)
    for (delivery, column), row in found.items():
        values = [value for name, table in tables.items() if delivery in (name, "all") for value in table[column]]
        present = [value for value in values if value is not None and value == value]
        assert (row["n_rows"], row["n_missing"]) == (len(values), len(values) - len(present))
        assert abs(row["n_distinct"] - len(set(present))) <= 0.05 * len(set(present))
        if isinstance(present[0], str):
            assert row["mean"] is row["q50"] is row["max"] is None
            continue
        present.sort()
        assert (row["min"], row["max"]) == (present[0], present[-1])
        assert abs(row["mean"] - sum(present) / len(present)) < 1e-6 * max(map(abs, present))
        for q, name in (0.25, "q25"), (0.5, "q50"), (0.75, "q75"):
            first, last = present.index(row[name]) + 1, len(present) - present[::-1].index(row[name])
            room = 1 + 0.01 * len(present)
            assert first - room <= q * len(present) <= last + room


def test_streamed_scores_end_in_the_batch_result(spark, odd, tmp_path):
    rounded = lambda df: {row["CustomerId"]: (round(row["score"], 9), row["prediction"], row["model"]) for row in df.collect()}
    streamed = rounded(stream_customer_scores(spark, odd, str(tmp_path)))
    assert streamed == rounded(score_customers(spark, odd))
    assert rounded(stream_customer_scores(spark, odd, str(tmp_path))) == streamed
