"""Cleaning loaded payments.

A payment can arrive several times: exact repeats of a row, and
re-deliveries that differ only in a later ``BatchId``. The processed
payments table keeps one row per ``TransactionId``, from its first delivery
(smallest batch number), with the time parsed and NaN amounts made null.
Text is kept exactly as stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.functions.columns import id_number, nan_to_null
from kredo.functions.time import parse_utc_text
from kredo.sources.sinks import store
from kredo.sources.tables import TRANSACTION_COLUMNS, read_transactions

log = logging.getLogger("kredo")

TIME_TEXT = "TransactionStartTime"


def batch_number(c: str = "BatchId"):
    return id_number(c, "BatchId_")


def transaction_number(c: str = "TransactionId"):
    return id_number(c, "TransactionId_")


# Rows of one payment and batch number that still differ are ranked by these
# columns, in this order (ascending, nulls last). The columns most jobs read
# come first, so a job that reads only a prefix of the list (plus the key and
# the batch) picks the same rows as a job that reads them all, and its scan
# and shuffle carry only that prefix.
TIE_ORDER = [
    "CustomerId", "TransactionStartTime", "Value", "Amount",
    "ProviderId", "ProductCategory", "ChannelId", "PricingStrategy", "CurrencyCode", "CountryCode",
    "ProductId", "FraudResult", "AccountId", "SubscriptionId",
]


def columns_for(needed: list[str]) -> list[str]:
    """Stored columns a job must read to use ``needed``: key, batch and a TIE_ORDER prefix."""
    last = max([TIE_ORDER.index(c) for c in needed if c in TIE_ORDER], default=-1)
    keep = set(TIE_ORDER[: last + 1]) | set(needed) | {"TransactionId", "BatchId"}
    return [c for c in TRANSACTION_COLUMNS if c in keep]


def parse_payment_columns(rows: DataFrame) -> DataFrame:
    """Row-wise cleaning: parsed time, NaN amounts as null; columns in table order."""
    present = [c for c in TRANSACTION_COLUMNS if c in rows.columns]
    return rows.select(
        *[
            parse_utc_text(c).alias(c)
            if c == TIME_TEXT
            else nan_to_null(c).alias(c)
            if c in ("Amount", "Value")
            else F.col(c)
            for c in present
        ]
    )


def first_delivery(rows: DataFrame, tie_breaks: list[str] | None = None) -> DataFrame:
    """One row per TransactionId: the one with the smallest batch number.

    The choice is a ``row_number() == 1`` filter over a window partitioned by
    the payment key, which Spark plans with a map-side group limit before the
    shuffle, so each key moves at most once per input partition (however many
    copies of a payment arrive). Keys are near-unique, so the shuffle is not
    skewed by hot customers.
    """
    if tie_breaks is None:
        tie_breaks = [c for c in TIE_ORDER if c in rows.columns]
        tie_breaks += [c for c in rows.columns if c not in tie_breaks and c not in ("TransactionId", "BatchId")]
    order = [batch_number().asc_nulls_last(), F.col("BatchId")]
    order += [F.col(c).asc_nulls_last() for c in tie_breaks]
    w = Window.partitionBy("TransactionId").orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# Sorting this many whole payments takes about 250 MB.
ROWS_PER_TASK = 250_000


def small_tasks(spark: SparkSession, rows: int) -> int:
    """Into how many tasks ``rows`` rows go when a task gets about ``ROWS_PER_TASK``, but every core has one.

    Rows dealt over a given number of tasks stay there: Spark merges only tasks whose number it chose itself,
    and merged ones need more memory as a table grows.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def task_count(rows: DataFrame) -> int:
    """Number of small tasks for ``rows``. A stored table is counted from its file footers."""
    return small_tasks(rows.sparkSession, rows.count())


def by_payment(rows: DataFrame) -> DataFrame:
    """``rows`` of a stored table, dealt by payment over small tasks.

    Rows that are dealt first are sorted once, where they arrive, and not also before they are sent.
    """
    return rows.repartition(task_count(rows), "TransactionId")


def clean_payments(raw: DataFrame) -> DataFrame:
    """The processed payments: one row per TransactionId, time parsed, NaN as null."""
    return parse_payment_columns(first_delivery(raw))


def load_payments(spark: SparkSession, base_dir: str, name: str = "transactions",
                  needed: list[str] | None = None) -> DataFrame:
    """Read a payments table and clean it (no write).

    With ``needed``, only the columns the job uses (and the tie-break prefix
    they require) are read, so Parquet column pruning applies to the scan and
    the de-duplication shuffle carries no unused column.
    """
    raw = read_transactions(spark, base_dir, name)
    if needed is not None:
        raw = raw.select(*columns_for(needed))
    return clean_payments(by_payment(raw))


def ingest_metrics(raw: DataFrame, stored: DataFrame) -> dict:
    """Input rows, rows with a present but invalid time, and removed repeats.

    One aggregation over two columns of the input (the scan reads only those)
    and a count of the stored table, answered from Parquet footers.
    """
    text = F.col(TIME_TEXT)
    row = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(text.isNotNull() & parse_utc_text(text).isNull()).alias("rows_with_invalid_time"),
    ).first()
    rows_out = stored.count()
    return {"rows_in": row["rows_in"], "rows_with_invalid_time": row["rows_with_invalid_time"],
            "rows_out": rows_out, "repeats_removed": row["rows_in"] - rows_out}


def ingest_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the loaded payments and store the processed payments table.

    Checks the 16 stored columns and types, keeps one row per TransactionId
    from its first delivery, parses times, turns NaN amounts into null, counts
    invalid times and removed repeats, and writes the table every customer
    feature job reads.
    """
    raw = read_transactions(spark, base_dir)
    stored = store(clean_payments(by_payment(raw)), "processed_payments")
    log.info("ingest_transactions %s", ingest_metrics(raw, stored))
    return stored


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """A processed payments table written by ``ingest_transactions``.

    Jobs that run after the ingest should start here rather than from the raw
    deliveries: the rows are already one per payment, so a feature job reads
    only the columns it aggregates (Parquet column pruning and predicate
    pushdown apply) and skips the de-duplication shuffle.
    """
    return spark.read.parquet(path)


def deduplicate_rows(raw: DataFrame) -> DataFrame:
    """Drop exact repeats, comparing whole rows (null equals null, NaN equals NaN)."""
    return raw.dropDuplicates()


def deduplicate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded payments with exact repeated rows removed."""
    return deduplicate_rows(by_payment(read_transactions(spark, base_dir)))


def parse_times(raw: DataFrame) -> DataFrame:
    """Every stored row's time text, its parsed time, and whether it parsed."""
    t = parse_utc_text(TIME_TEXT)
    return raw.select(
        "TransactionId",
        "BatchId",
        F.col(TIME_TEXT).alias("time_text"),
        t.alias("start_time"),
        t.isNotNull().alias("is_valid"),
    )


def parse_transaction_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed payment times with a validity flag, one row per stored row."""
    return parse_times(read_transactions(spark, base_dir))


def preview_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows by payment number, then batch number.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps its own
    best ``n`` and only those reach the final merge; nothing is fully sorted.
    """
    return raw.orderBy(
        transaction_number().asc_nulls_last(),
        batch_number().asc_nulls_last(),
        "TransactionId",
        "BatchId",
    ).limit(n)


def preview_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten stored payment rows in a stable order."""
    return preview_rows(read_transactions(spark, base_dir), 10)
