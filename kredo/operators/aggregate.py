"""Per-customer aggregates of payments.

Every aggregate here is a list of aggregate expressions, so that a job can
fuse several of them into one ``groupBy(CustomerId).agg(...)``: one scan,
map-side partial aggregation, one shuffle of partial states keyed by
customer. Partial aggregation is what keeps a hot customer (one collection
account holds about a tenth of all payments) from landing in one task: each
input partition reduces it to a single partial row before the shuffle.

Null customer keys are left out of every customer table, but the recency
snapshot is taken over all payments, null keys included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kredo.functions.time import calendar_parts, weekday_monday0, whole_days
from kredo.sources import transactions
from kredo.sources.transactions import task_count

KEY = "CustomerId"
TIME = "TransactionStartTime"

# Category columns whose per-customer mode becomes a feature.
MODE_COLUMNS = [
    "ProviderId",
    "ProductCategory",
    "ChannelId",
    "PricingStrategy",
    "CurrencyCode",
    "CountryCode",
]

# Output names of the basic amount statistics.
BASIC_AMOUNT_NAMES = ("total_amount", "avg_amount", "transaction_count", "std_amount")


def amount_stat_aggs(amount: str, names=BASIC_AMOUNT_NAMES) -> list[Column]:
    """Sum (0 when no value), mean, count and sample std of the non-null values."""
    total, mean, count, std = names
    a = F.col(amount)
    return [
        F.coalesce(F.sum(a), F.lit(0.0)).alias(total),
        F.avg(a).alias(mean),
        F.count(a).alias(count),
        F.stddev_samp(a).alias(std),
    ]


def behaviour_aggs(value: str = "Value", hour: str = "TransactionHour",
                   day: str = "TransactionDay", key_count: str = "Frequency") -> list[Column]:
    """Value, hour-of-day and weekday statistics and the payment count."""
    v, h, d = F.col(value), F.col(hour), F.col(day)
    return [
        F.coalesce(F.sum(v), F.lit(0.0)).alias(f"{value}_sum"),
        F.avg(v).alias(f"{value}_mean"),
        F.stddev_samp(v).alias(f"{value}_std"),
        F.max(v).alias(f"{value}_max"),
        F.avg(h).alias(f"{hour}_mean"),
        F.stddev_samp(h).alias(f"{hour}_std"),
        F.max(h).alias(f"{hour}_max"),
        F.avg(d).alias(f"{day}_mean"),
        F.max(d).alias(f"{day}_max"),
        F.count(F.lit(1)).alias(key_count),
    ]


def mode_aggs(columns=MODE_COLUMNS, missing: str = "MISSING") -> list[Column]:
    """Most frequent non-null value per column, ties to the smallest, as text.

    ``mode(deterministic=True)`` breaks ties by the column's own ordering, so
    integers compare numerically and text by code point (Spark compares UTF-8
    bytes, which orders like code points); the cast to text comes after.
    """
    return [
        F.coalesce(F.mode(F.col(c), True).cast("string"), F.lit(missing)).alias(c)
        for c in columns
    ]


def by_customer(payments: DataFrame, stored: DataFrame, key: str = KEY) -> DataFrame:
    """``payments`` dealt by customer, for aggregates with a mode.

    A mode keeps a table of counts for every customer that a task meets. Where payments lie in any
    order, a large table has about one such customer per payment. Dealt like this, most customers are
    met by one task. The few with more payments than a task should hold are spread over all tasks (no
    customer, the null key, may be one of them). Without such customers, grouping by customer moves
    nothing again. Sizes are taken from ``stored``, the table that the payments come from.
    """
    tasks = task_count(stored)
    counts = stored.groupBy(key).count()
    large = [row[key] for row in counts.where(F.col("count") > transactions.ROWS_PER_TASK).collect()]
    if not large:
        return payments.repartition(tasks, key)
    is_large = F.col(key).isin([k for k in large if k is not None])
    if None in large:
        is_large = F.col(key).isNull() | is_large
    return payments.repartition(tasks, key, F.when(is_large, F.pmod(F.xxhash64(*payments.columns), F.lit(tasks))))


def with_time_features(payments: DataFrame, ts: str = TIME) -> DataFrame:
    """Add TransactionHour and TransactionDay (Monday 0) of the payment time."""
    return payments.withColumns(
        {"TransactionHour": F.hour(ts), "TransactionDay": weekday_monday0(ts)}
    )


def snapshot_of(payments: DataFrame, ts: str = TIME) -> Column:
    """One day after the latest payment time of all payments, as a scalar subquery.

    A global ``max`` is merged map-side: each partition sends one value.
    """
    return payments.select(F.max(ts) + F.expr("INTERVAL 1 DAY")).scalar()


def recency_from_last(grouped: DataFrame, last: str, key: str = KEY, name: str = "Recency",
                      snapshot: Column | None = None) -> DataFrame:
    """Whole days from each group's ``last`` time to the snapshot.

    The snapshot defaults to one day after the latest ``last`` of all groups;
    ``grouped`` then still holds the null-key group, so that every payment
    counts. Null-key rows are removed from the result.
    """
    if snapshot is None:
        snapshot = grouped.select(F.max(last) + F.expr("INTERVAL 1 DAY")).scalar()
    return grouped.where(F.col(key).isNotNull()).withColumn(name, whole_days(snapshot, F.col(last)))


def customer_amount_stats(payments: DataFrame, amount: str = "Amount",
                          names=BASIC_AMOUNT_NAMES, key: str = KEY) -> DataFrame:
    """Sum, mean, count and sample std of a customer's non-null amounts."""
    return payments.where(F.col(key).isNotNull()).groupBy(key).agg(
        *amount_stat_aggs(amount, names)
    )


def customer_behaviour_stats(payments: DataFrame) -> DataFrame:
    """Value, hour and weekday statistics and payment count per customer."""
    return (
        with_time_features(payments)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*behaviour_aggs())
    )


def customer_modes(payments: DataFrame, columns=MODE_COLUMNS) -> DataFrame:
    """Most frequent provider, category, channel, pricing, currency and country."""
    return payments.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*mode_aggs(columns))


def customer_recency(payments: DataFrame) -> DataFrame:
    """Whole days from each customer's last payment to the day after the latest payment."""
    grouped = payments.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(TIME).alias("_last"))
    return recency_from_last(grouped, "_last", snapshot=snapshot_of(payments)).select(KEY, "Recency")


def customer_recency_as_of(payments: DataFrame, snapshot: str = "2025-06-01T00:00:00") -> DataFrame:
    """Last payment before a fixed snapshot and whole days from it to the snapshot.

    A fixed snapshot lets training and scoring share one point in time. The
    filter on the time is a plain predicate, so it reaches the scan of a
    stored processed table.
    """
    snap = F.lit(snapshot).cast("timestamp_ntz")
    return (
        payments.where((F.col(TIME) < snap) & F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max(TIME).alias("last_time"))
        .withColumn("Recency", whole_days(snap, F.col("last_time")))
    )


def latest_struct(ts: str = TIME, tie: str = "TransactionId") -> Column:
    """Ordering key of "latest": a null time counts as latest, then time, then id.

    ``max`` of this struct picks each group's latest row in a single
    partially-aggregated pass; no window has to sort a hot customer's rows in
    one task.
    """
    return F.max(
        F.struct(F.col(ts).isNull().alias("no_time"), F.col(ts).alias("t"),
                 F.col(tie).alias("id"))
    )


def latest_transaction_per_customer(payments: DataFrame) -> DataFrame:
    """Each customer's latest payment and the calendar parts of its time."""
    latest = (
        payments.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(latest_struct().alias("_latest"))
    )
    t = F.col("_latest.t")
    return latest.select(
        KEY,
        F.col("_latest.id").alias("TransactionId"),
        t.alias(TIME),
        *calendar_parts(t, "trans_"),
    )


def rfm_metrics(payments: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    grouped = payments.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.max(TIME).alias("last_time"),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum("Value"), F.lit(0.0)).alias("Monetary"),
    )
    return recency_from_last(grouped, "last_time", snapshot=snapshot_of(payments)).select(
        KEY, "Recency", "Frequency", "Monetary"
    )
