"""Monitoring jobs over the processed payments.

* Accounts shared by several customers: features are keyed by customer, so
  an account booked by more than one customer (a collection account, a family
  phone) mixes behaviour; these accounts are listed for review.
* Daily activity per product category: the volume and value of each day's
  payments, the first thing to look at when a delivery arrives.

Both are single partially-aggregated group-bys over the cleaned payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.sources.transactions import load_payments


def shared_accounts(payments: DataFrame) -> DataFrame:
    """Accounts with payments of more than one customer (null keys ignored).

    Distinct (account, customer) pairs are counted first, so a hot account
    with many payments reduces to its few customers before the second
    grouping.
    """
    pairs = (payments.where(F.col("AccountId").isNotNull() & F.col("CustomerId").isNotNull())
             .groupBy("AccountId", "CustomerId").agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("AccountId")
            .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("n").alias("n_payments"))
            .where(F.col("n_customers") > 1))


def daily_category_activity(payments: DataFrame) -> DataFrame:
    """Per calendar day of the payment time and stored category: count, value, fraud."""
    return (payments.where(F.col("TransactionStartTime").isNotNull())
            .groupBy(F.to_date("TransactionStartTime").alias("day"), "ProductCategory")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.coalesce(F.sum("Value"), F.lit(0.0)).alias("total_value"),
                 F.count_if(F.col("FraudResult") == 1).alias("n_fraud")))


def shared_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts booked by more than one customer, with customer and payment counts."""
    return shared_accounts(load_payments(spark, base_dir, needed=["AccountId", "CustomerId"]))


def daily_category_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily payment count, value and confirmed fraud per product category."""
    return daily_category_activity(load_payments(
        spark, base_dir, needed=["TransactionStartTime", "ProductCategory", "Value", "FraudResult"]))
