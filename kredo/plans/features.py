"""Customer feature jobs.

Each job reads the stored payments of a data folder, cleans them as the
ingest job does, and computes one customer-level table. The heavy work is
always one fused ``groupBy(CustomerId)`` with partial aggregation; fitted
statistics (column means for imputation) are a second, tiny aggregation over
the customer table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.functions.time import calendar_parts
from kredo.operators import aggregate as agg
from kredo.operators.impute import MeanImputer, apply_fill
from kredo.session import materialize
from kredo.sources.labels import load_risk_labels
from kredo.sources.sinks import store
from kredo.sources.tables import read_ledger
from kredo.sources.transactions import load_payments

KEY = agg.KEY
TIME = agg.TIME

RFM_NUMERIC = [
    "Value_sum", "Value_mean", "Value_std", "Value_max",
    "TransactionHour_mean", "TransactionHour_std", "TransactionHour_max",
    "TransactionDay_mean", "TransactionDay_max", "Frequency", "Recency",
]
RFM_CATEGORICAL = list(agg.MODE_COLUMNS)
RFM_COLUMNS = [KEY] + RFM_NUMERIC + RFM_CATEGORICAL
# Stored columns each family of jobs reads (the scan is pruned to these).
NEED_TIME = [KEY, TIME]
NEED_AMOUNT = [KEY, "Amount"]
NEED_VALUE_TIME = [KEY, TIME, "Value"]
NEED_RFM = [KEY, TIME, "Value", *agg.MODE_COLUMNS]
NEED_BASIC = [KEY, TIME, "Amount"]
NEED_STORE = NEED_RFM + ["Amount"]

BASIC_NUMERIC = [
    "total_amount", "avg_amount", "transaction_count", "std_amount",
    "trans_hour", "trans_day", "trans_month", "trans_year",
]


def resolved_payments(spark: SparkSession, base_dir: str, name: str = "transactions") -> DataFrame:
    """Cleaned payments with the columns of the RFM features, stored."""
    return materialize(load_payments(spark, base_dir, name, NEED_RFM).select(*NEED_RFM))


# ---- operators over cleaned payments -------------------------------------

def rfm_features(payments: DataFrame) -> DataFrame:
    """Recency, frequency, value, hour and weekday statistics, and modal categories.

    Payments are dealt by customer, and one aggregation computes everything; recency
    then compares each customer's last time with the snapshot, a scalar subquery (a
    global max, merged map-side) over all payments, null keys included. ``payments``
    are read several times, so jobs give those of ``resolved_payments``.
    """
    dealt = agg.by_customer(payments.select(*NEED_RFM).where(F.col(KEY).isNotNull()), payments)
    grouped = (
        agg.with_time_features(dealt)
        .groupBy(KEY)
        .agg(*agg.behaviour_aggs(), F.max(TIME).alias("_last"), *agg.mode_aggs())
    )
    return agg.recency_from_last(grouped, "_last", snapshot=agg.snapshot_of(payments)).select(*RFM_COLUMNS)


def basic_features_raw(payments: DataFrame, *more: Column) -> DataFrame:
    """Amount statistics and the calendar parts of the latest payment, before filling.

    ``more`` aggregates join the same pass over the payments and keep their names.
    """
    grouped = (
        payments.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*agg.amount_stat_aggs("Amount"), agg.latest_struct().alias("_latest"), *more)
    )
    return grouped.select("*", *calendar_parts(F.col("_latest.t"), "trans_")).drop("_latest")


def with_basic_gaps_filled(raw: DataFrame) -> DataFrame:
    """Basic features as double, each gap filled by its column's mean."""
    return apply_fill(raw, MeanImputer(BASIC_NUMERIC).fit(raw))


def basic_features(payments: DataFrame) -> DataFrame:
    """Basic features with every gap filled by the column mean, all as double."""
    return with_basic_gaps_filled(materialize(basic_features_raw(payments))).select(KEY, *BASIC_NUMERIC)


def encoded_basic_features(payments: DataFrame, categories: list[str] = RFM_CATEGORICAL) -> DataFrame:
    """Basic features and, in ``indicators``, the names of the category indicators that are 1.

    A customer's category is its most frequent one. Each column's first category by code
    point has no indicator. Without ``categories`` the encoding is left out.
    """
    raw = materialize(basic_features_raw(payments, *agg.mode_aggs(categories)))
    filled = with_basic_gaps_filled(raw)
    if not categories:
        return filled.select(KEY, *BASIC_NUMERIC)
    first = raw.agg(*[F.min(c).alias(c) for c in categories]).first()
    names = [F.when(F.col(c) != F.lit(first[c]), F.concat(F.lit(c + "_"), F.col(c))) for c in categories]
    return filled.select(KEY, *BASIC_NUMERIC, F.array_compact(F.array(*names)).alias("indicators"))


def feature_store(payments: DataFrame) -> DataFrame:
    """Basic and RFM features side by side, one wide row per customer, from one aggregation."""
    grouped = basic_features_raw(agg.with_time_features(payments), *agg.behaviour_aggs(),
                                 F.max(TIME).alias("_last"), *agg.mode_aggs())
    both = materialize(agg.recency_from_last(grouped, "_last", snapshot=agg.snapshot_of(payments)))
    return with_basic_gaps_filled(both).select(KEY, *BASIC_NUMERIC, *RFM_NUMERIC, *RFM_CATEGORICAL)


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers that have a resolved label, with ``is_high_risk`` as last column."""
    return features.join(labels.select(KEY, "is_high_risk"), KEY, "inner")


# ---- jobs: (spark, data folder) -> DataFrame ------------------------------

def calendar_parts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour, day of month, month and year of each payment's time."""
    p = load_payments(spark, base_dir, needed=NEED_TIME)
    return p.select("TransactionId", *calendar_parts(TIME, "trans_"))


def hour_weekday_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour and weekday (Monday 0) of each payment's time."""
    p = agg.with_time_features(load_payments(spark, base_dir, needed=NEED_TIME))
    return p.select("TransactionId", "TransactionHour", "TransactionDay")


def ledger_calendar_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ledger row with the calendar parts of its date (no shuffle)."""
    led = read_ledger(spark, base_dir)
    return led.select("CustomerId", "TransactionDate", "TransactionAmount",
                      *calendar_parts("TransactionDate", "transaction_"))


def ledger_customer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ledger customer: total, mean, count and sample std of amounts.

    Exact repeats count once: an aggregation keyed on the whole row drops
    them, then the customer statistics follow with map-side partial
    aggregation, so a hot customer never lands whole in one task.
    """
    led = read_ledger(spark, base_dir).where(F.col("CustomerId").isNotNull()).dropDuplicates()
    return led.groupBy("CustomerId").agg(
        *agg.amount_stat_aggs(
            "TransactionAmount",
            ("total_transaction_amount", "avg_transaction_amount", "transaction_count",
             "std_transaction_amount"),
        )
    )


def customer_amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: sum, mean, count and sample std of signed amounts."""
    return agg.customer_amount_stats(load_payments(spark, base_dir, needed=NEED_AMOUNT))


def customer_behaviour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: value, hour and weekday statistics, and payment count."""
    return agg.customer_behaviour_stats(load_payments(spark, base_dir, needed=NEED_VALUE_TIME))


def customer_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: most frequent provider, category, channel, pricing, currency, country."""
    return agg.customer_modes(load_payments(spark, base_dir, needed=NEED_RFM))


def customer_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: whole days from the last payment to the day after the latest one."""
    return agg.customer_recency(load_payments(spark, base_dir, needed=NEED_TIME))


def customer_recency_as_of(spark: SparkSession, base_dir: str,
                           snapshot: str = "2025-06-01T00:00:00") -> DataFrame:
    """Per customer: last payment before a fixed snapshot and days from it."""
    return agg.customer_recency_as_of(load_payments(spark, base_dir, needed=NEED_TIME), snapshot)


def latest_transaction_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: the latest payment and the calendar parts of its time."""
    return agg.latest_transaction_per_customer(load_payments(spark, base_dir, needed=NEED_TIME))


def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: recency, frequency and monetary value."""
    return agg.rfm_metrics(load_payments(spark, base_dir, needed=NEED_VALUE_TIME))


def rfm_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main feature job: cleaned payments to one stored row per customer."""
    return store(rfm_features(resolved_payments(spark, base_dir)), "rfm_customer_features")


def basic_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basic feature job: amount statistics and latest calendar parts, gaps filled."""
    return store(basic_features(load_payments(spark, base_dir, needed=NEED_BASIC)), "basic_customer_features")


def basic_features_encoded(spark: SparkSession, base_dir: str, categories: list[str] = RFM_CATEGORICAL) -> DataFrame:
    """The basic feature job with the customers' categories encoded as indicators."""
    payments = load_payments(spark, base_dir, needed=NEED_BASIC + list(categories))
    return store(encoded_basic_features(payments, categories), "basic_features_encoded")


def customer_feature_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basic and RFM features joined per customer, stored for analysts and models."""
    return store(feature_store(load_payments(spark, base_dir, needed=NEED_STORE)), "customer_feature_store")


def labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM features of customers with a resolved label, label last (not stored)."""
    return attach_labels(rfm_features(resolved_payments(spark, base_dir)), load_risk_labels(spark, base_dir))


def labelled_customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """RFM features with the supplied label, stored as the table models learn from."""
    return store(labelled_features(spark, base_dir), "labelled_customer_features")
