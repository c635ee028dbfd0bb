"""Large payment tables are dealt over more tasks, so that none of them needs more memory as they grow."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from kredo.operators.aggregate import by_customer
from kredo.operators.running import features_at
from kredo.plans.features import NEED_RFM, rfm_features
from kredo.plans.merge import feature_state, merged_payments
from kredo.plans.preprocess import FRAUD_CATEGORIES, PAYMENT_CATEGORIES
from kredo.sources import transactions
from kredo.sources.tables import read_transactions


@pytest.fixture
def tasks(spark, odd, monkeypatch) -> int:
    """Number of tasks for the payments when a twelfth of them is all that a task should sort."""
    rows = read_transactions(spark, odd)
    monkeypatch.setattr(transactions, "ROWS_PER_TASK", -(-rows.count() // 12))
    return transactions.task_count(rows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_whole_rows_are_compared_in_small_tasks(spark, odd, tasks):
    plan = _plan(transactions.deduplicate_transactions(spark, odd))
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 1


def test_ingest_writes_in_small_tasks(spark, odd, tasks):
    assert len(transactions.ingest_transactions(spark, odd).inputFiles()) > 8


@pytest.mark.parametrize("needed", [
    ["ProductCategory"],
    ["ProviderId", "ProductCategory", "ChannelId", "PricingStrategy"],
    ["ProductId", "FraudResult"],
    ["CustomerId", "TransactionStartTime", "Value"],
    ["AccountId", "CustomerId"],
])
def test_payments_are_resolved_in_small_tasks(spark, odd, tasks, needed):
    plan = _plan(transactions.load_payments(spark, odd, needed=needed))
    assert f", {tasks}), REPARTITION_BY_NUM" in plan and plan.count("Exchange") == 1


def test_stored_payments_have_small_buckets(spark, odd, tasks, tmp_path):
    table = merged_payments(spark, odd, str(tmp_path))
    assert table._current(spark)["buckets"] == tasks
    table.compact(spark)
    assert table._current(spark)["buckets"] == tasks


def test_one_task_meets_all_payments_of_most_customers(spark, monkeypatch):
    monkeypatch.setattr(transactions, "ROWS_PER_TASK", 100)
    customer = F.when(F.col("id") < 1000, "large").when(F.col("id") >= 1500, F.concat(F.lit("c"), F.col("id") % 100))
    payments = spark.range(2500).select(F.concat(F.lit("p"), "id").alias("TransactionId"), customer.alias("CustomerId"))
    dealt = by_customer(payments, payments)
    met = dealt.select("CustomerId", F.spark_partition_id().alias("task")).distinct().groupBy("CustomerId").count()
    tasks = {row["CustomerId"]: row["count"] for row in met.collect()}
    assert dealt.count() == 2500 and tasks.pop("large") > 8 and tasks.pop(None) > 8
    assert len(tasks) == 100 and set(tasks.values()) == {1}


def test_customer_features_deal_payments_by_customer(spark, odd):
    payments = transactions.load_payments(spark, odd)
    plan = _plan(feature_state(payments, read_transactions(spark, odd)))
    assert "hashpartitioning(CustomerId" in plan and "REPARTITION_BY_NUM" in plan


def test_categories_are_counted_where_a_customers_payments_meet(spark, monkeypatch):
    """Also for a customer with more payments than a task should hold, whose payments are spread."""
    customer = F.when(F.col("id") < 300, "large").when(F.col("id") >= 600, F.concat(F.lit("c"), F.col("id") % 40))
    time = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz")
    payments = spark.range(1000).select(
        customer.alias("CustomerId"), time.alias("TransactionStartTime"), F.lit(2.0).alias("Value"),
        *[(F.col("id") % 3).cast("string").alias(c) for c in ("ProviderId", "ProductCategory", "ChannelId", "CurrencyCode")],
        *[F.lit(1).alias(c) for c in ("PricingStrategy", "CountryCode")])
    whole = rfm_features(payments)
    assert "hashpartitioning(CustomerId" in _plan(whole) and _plan(whole).count("REPARTITION_BY_NUM") == 1
    monkeypatch.setattr(transactions, "ROWS_PER_TASK", 100)
    rows = lambda df: {r["CustomerId"]: [pytest.approx(x, rel=1e-12) if isinstance(x, float) else x for x in r] for r in df.collect()}
    spread = {r["CustomerId"]: r for r in rfm_features(payments).collect()}
    assert {customer: list(r) for customer, r in spread.items()} == rows(whole)
    assert len(spread) == 41 and spread["large"]["Frequency"] == 300 and spread["large"]["ProviderId"] == "0"


def test_payments_are_sorted_only_where_they_arrive(spark, odd):
    plan = _plan(transactions.load_payments(spark, odd))
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]


@pytest.mark.parametrize("needed", [
    PAYMENT_CATEGORIES,
    [*FRAUD_CATEGORIES, "FraudResult"],
    ["AccountId", "CustomerId"],
    NEED_RFM,
])
def test_small_tasks_are_not_merged_again(spark, odd, monkeypatch, needed):
    """Fewer tasks than the session's shuffle partitions: their number must be given, or they grow with the table."""
    monkeypatch.setattr(transactions, "ROWS_PER_TASK", -(-read_transactions(spark, odd).count() // 6))
    payments = transactions.load_payments(spark, odd, needed=needed)
    assert "6), REPARTITION_BY_NUM" in _plan(payments) and payments.rdd.getNumPartitions() == 6


def test_states_over_time_move_in_small_tasks(spark):
    time = F.timestamp_seconds(F.col("id") * 86400).cast("timestamp_ntz")
    payments = spark.range(60).select(
        F.concat(F.lit("c"), F.col("id") % 3).alias("CustomerId"), time.alias("TransactionStartTime"), F.lit(1.0).alias("Value"),
        *[F.lit("a").alias(c) for c in ("ProviderId", "ProductCategory", "ChannelId", "CurrencyCode")],
        *[F.lit(1).alias(c) for c in ("PricingStrategy", "CountryCode")], F.date_trunc("month", time).cast("timestamp_ntz").alias("until"))
    found = features_at(payments, payments.select("CustomerId", "until").distinct(), "until")
    moved = [line for line in _plan(found).split("\n") if "Exchange" in line and "REPARTITION_BY_NUM" in line]
    assert len(moved) == 4
    assert {(r["CustomerId"], r["Frequency"], r["ProviderId"]) for r in found.collect()} >= {("c0", 20, "a"), ("c1", 20, "a"), ("c2", 20, "a")}
