"""Per-customer recency, frequency and monetary value, maintained from a stream.

Each micro-batch is merged into an append-only processed payment table with
the "smallest batch number wins" rule, so repeats and re-deliveries count
once however far apart they arrive. The customers the batch touched are then
re-aggregated from the resolved payments and their rows appended to a
result table tagged with the batch id; a customer's current value is its
row of the latest batch. A replayed batch (after a restart) merges nothing
new and rewrites identical rows, so nothing is counted twice; the stream's
checkpoint keeps the progress through the input.

Recency is derived when the result is read, from the newest payment time
over all customers (the null key included), so it moves as payments arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.functions.time import whole_days
from kredo.plans.merge import PaymentTable, fresh_state, touched_customers
from kredo.sources.transactions import clean_payments
from kredo.streaming.ingest import delivery_stream

KEY = "CustomerId"


def rfm_state(payments: DataFrame) -> DataFrame:
    """Frequency, monetary value and last payment time per customer (null key kept)."""
    return payments.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum("Value"), F.lit(0.0)).alias("Monetary"),
        F.max("TransactionStartTime").alias("last_time"),
    )


def run_rfm_stream(spark: SparkSession, stream: DataFrame, payments: PaymentTable, result_path: str,
                   checkpoint: str) -> None:
    """Consume everything available, keeping the per-customer result current."""

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        delta = payments.merge(s, clean_payments(batch), load=f"epoch-{epoch_id}")
        touched = touched_customers(s, payments, delta)
        fresh = rfm_state(payments.naming(s, touched))
        # A customer whose last payment moved to another one gets an empty row, which hides the earlier ones.
        left = touched.join(fresh, touched[KEY].eqNullSafe(fresh[KEY]), "left").select(
            touched[KEY], F.coalesce("Frequency", F.lit(0)).alias("Frequency"), "Monetary", "last_time")
        left.withColumn("epoch", F.lit(epoch_id)).write.mode("append").parquet(result_path)

    q = (stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_rfm_result(spark: SparkSession, result_path: str) -> DataFrame:
    """Latest row per customer; Recency against one day after the newest payment of all."""
    rows = spark.read.parquet(result_path)
    w = Window.partitionBy(KEY).orderBy(F.desc("epoch"))
    latest = rows.withColumn("_r", F.row_number().over(w)).where("_r = 1 and Frequency > 0").drop("_r", "epoch")
    snapshot = latest.select(F.max("last_time") + F.expr("INTERVAL 1 DAY")).scalar()
    return latest.where(F.col(KEY).isNotNull()).select(
        KEY, "last_time", whole_days(snapshot, F.col("last_time")).alias("Recency"), "Frequency", "Monetary")


def stream_customer_rfm(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Recency, frequency and monetary value per customer, maintained from a payment stream.

    ``state_dir`` holds the payments, the result and the stream's progress; a run that is
    given the folder of an earlier one goes on where that stopped.
    """
    state_dir = state_dir or fresh_state(spark, "streams/customer_rfm")
    payments = PaymentTable.open(spark, f"{state_dir}/payments")
    run_rfm_stream(spark, delivery_stream(spark, base_dir, "transactions"), payments,
                   f"{state_dir}/result", f"{state_dir}/checkpoint")
    return read_rfm_result(spark, f"{state_dir}/result")
