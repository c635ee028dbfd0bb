"""Streaming ingest of deliveries into the processed payments table.

Each micro-batch is cleaned (first delivery per payment within the batch,
times parsed, NaN as null) and merged into the append-only payment table
with the same "smallest batch number wins" rule as the batch merge. Repeats
are therefore dropped however far apart they arrive, and a micro-batch that
is replayed after a restart adds nothing twice: the stream's checkpoint
records progress, and the merge is idempotent for the rows it already wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.functions.time import parse_utc_text
from kredo.plans.merge import PaymentTable, fresh_state
from kredo.sources.tables import TRANSACTION_SCHEMA
from kredo.sources.transactions import clean_payments

log = logging.getLogger("kredo")


def payment_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Parquet payment files of a folder as a stream, with the fixed 16-column schema."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def delivery_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored payment table of a data folder as a stream, be it a single file or a folder of files."""
    # As a pattern: a stream takes a plain path for a folder, and finds no table that is one file.
    return spark.readStream.schema(TRANSACTION_SCHEMA).parquet(f"{base_dir.rstrip('/')}/{{{name}.parquet}}")


def run_ingest_stream(spark: SparkSession, stream: DataFrame, table: PaymentTable, checkpoint: str,
                      metrics_path: str) -> None:
    """Consume everything available, merging each micro-batch into ``table``."""

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        counts = batch.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("TransactionStartTime").isNotNull()
                       & parse_utc_text("TransactionStartTime").isNull()).alias("rows_with_invalid_time"),
        )
        table.merge(batch.sparkSession, clean_payments(batch), load=f"epoch-{epoch_id}")
        counts.withColumn("epoch", F.lit(epoch_id)).write.mode("append").parquet(metrics_path)

    q = (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_ingest_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Input rows and invalid times of each micro-batch; one that was replayed counts once."""
    return spark.read.parquet(metrics_path).dropDuplicates(["epoch"])


def stream_ingest_transactions(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the next delivery as a stream into a processed payments table.

    ``state_dir`` holds the table, the stream's progress and its metrics; a run that is
    given the folder of an earlier one goes on where that stopped.
    """
    state_dir = state_dir or fresh_state(spark, "streams/ingest")
    table = PaymentTable.open(spark, f"{state_dir}/payments")
    stream = delivery_stream(spark, base_dir, "transactions_incoming")
    run_ingest_stream(spark, stream, table, f"{state_dir}/checkpoint", f"{state_dir}/metrics")
    return table.read(spark)
