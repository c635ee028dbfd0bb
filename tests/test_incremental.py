"""Merges, upserts and streams: idempotent, restart-safe, equal to the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kredo.plans.features import RFM_COLUMNS, rfm_features
from kredo.plans.merge import FeatureTable, PaymentTable, customer_features_upsert, merge_incoming_transactions
from kredo.sources.tables import TRANSACTION_SCHEMA, read_transactions
from kredo.sources.transactions import clean_payments
from kredo.streaming.ingest import payment_stream, read_ingest_metrics, run_ingest_stream, stream_ingest_transactions
from kredo.streaming.rfm import read_rfm_result, run_rfm_stream, stream_customer_rfm
from oracle import assert_same


def _both(spark, d):
    return read_transactions(spark, d).unionByName(read_transactions(spark, d, "transactions_incoming"))


def _customer_rows(spark, d):
    return rfm_features(clean_payments(_both(spark, d))).select(*RFM_COLUMNS).toPandas()


def test_merge_twice_changes_nothing(spark, odd, tmp_path):
    base = clean_payments(read_transactions(spark, odd))
    incoming = clean_payments(read_transactions(spark, odd, "transactions_incoming"))
    table = PaymentTable.open(spark, f"{tmp_path}/payments", lambda: base)
    table.merge(spark, incoming)
    once = table.read(spark).toPandas()
    added = table.merge(spark, incoming)
    assert added.count() == 0
    assert_same(table.read(spark).toPandas(), once)
    assert_same(once, clean_payments(_both(spark, odd)).toPandas())


def test_upsert_equals_recompute_and_is_idempotent(spark, odd, tmp_path):
    want = _customer_rows(spark, odd)
    assert_same(customer_features_upsert(spark, odd, str(tmp_path)).toPandas(), want)
    versions = len(FeatureTable(f"{tmp_path}/features").applied(spark))
    assert_same(customer_features_upsert(spark, odd, str(tmp_path)).toPandas(), want)
    assert len(FeatureTable(f"{tmp_path}/features").applied(spark)) == versions


def test_upsert_stopped_after_the_payment_merge_catches_up(spark, odd, tmp_path):
    payments = PaymentTable.open(spark, f"{tmp_path}/payments", lambda: clean_payments(read_transactions(spark, odd)))
    FeatureTable(f"{tmp_path}/features").update(spark, payments)
    payments.merge(spark, clean_payments(read_transactions(spark, odd, "transactions_incoming")))
    assert_same(customer_features_upsert(spark, odd, str(tmp_path)).toPandas(), _customer_rows(spark, odd))


def test_first_load_stopped_midway_is_written_again(spark, odd, tmp_path):
    base = clean_payments(read_transactions(spark, odd))
    base.limit(20).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/payments/load=base")
    assert_same(merge_incoming_transactions(spark, odd, str(tmp_path)).toPandas(),
                clean_payments(_both(spark, odd)).toPandas())


def _split_input(spark, src_dir: str, table: str, parts: int) -> str:
    """Write a table as several files in stored order, one micro-batch each."""
    out = tempfile.mkdtemp(prefix="kredo-stream-in-")
    rows = spark.read.parquet(f"{src_dir}/{table}.parquet").withColumn("_i", F.monotonically_increasing_id())
    n = rows.count()
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        (rows.orderBy("_i").limit(hi).subtract(rows.orderBy("_i").limit(lo)).orderBy("_i").drop("_i")
         .coalesce(1).write.parquet(os.path.join(out, f"part-{k:03d}")))
    flat = tempfile.mkdtemp(prefix="kredo-stream-flat-")
    for k in range(parts):
        d = os.path.join(out, f"part-{k:03d}")
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(flat, f"{k:03d}-{f}"))
    return flat


def test_stream_ingest_in_batches_with_restart(spark, odd):
    src = _split_input(spark, odd, "transactions_incoming", 4)
    work = tempfile.mkdtemp(prefix="kredo-stream-")
    table = PaymentTable.open(spark, os.path.join(work, "payments"))
    ck, metrics = os.path.join(work, "ck"), os.path.join(work, "metrics")
    # a first run, then a restart on the same checkpoint: nothing is lost or repeated
    run_ingest_stream(spark, payment_stream(spark, src, "*.parquet", files_per_batch=2), table, ck, metrics)
    run_ingest_stream(spark, payment_stream(spark, src, "*.parquet", files_per_batch=1), table, ck, metrics)
    want = clean_payments(read_transactions(spark, odd, "transactions_incoming")).toPandas()
    assert_same(table.read(spark).toPandas(), want)


def test_stream_rfm_counts_repeats_once(spark, odd):
    src = _split_input(spark, odd, "transactions", 3)
    work = tempfile.mkdtemp(prefix="kredo-stream-")
    payments = PaymentTable.open(spark, os.path.join(work, "payments"))
    result, ck = os.path.join(work, "result"), os.path.join(work, "ck")
    run_rfm_stream(spark, payment_stream(spark, src, "*.parquet", files_per_batch=1), payments, result, ck)
    # a second run on the same checkpoint finds nothing new and changes nothing
    run_rfm_stream(spark, payment_stream(spark, src, "*.parquet", files_per_batch=1), payments, result, ck)
    got = read_rfm_result(spark, result).toPandas()
    from kredo.operators.aggregate import rfm_metrics

    batch = clean_payments(read_transactions(spark, odd))
    want = (rfm_metrics(batch).join(batch.groupBy("CustomerId").agg(F.max("TransactionStartTime").alias("last_time")),
                                    "CustomerId")
            .select("CustomerId", "last_time", "Recency", "Frequency", "Monetary").toPandas())
    assert_same(got, want)


@pytest.mark.parametrize("job, name", [(stream_customer_rfm, "transactions"), (stream_ingest_transactions, "transactions_incoming")])
def test_streams_read_a_table_stored_as_a_folder(spark, odd, tmp_path, job, name):
    read_transactions(spark, odd, name).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same(job(spark, str(tmp_path)).toPandas(), job(spark, odd).toPandas())


class Stopped(Exception):
    """Ends a micro-batch early, as a lost process would."""


def test_streams_resume_after_a_stop_inside_a_batch(spark, tmp_path, monkeypatch):
    """The second file moves the only payment of customer a, made up for the test, to customer b."""
    def payment(n, batch, customer, day, value):
        return (f"TransactionId_{n}", f"BatchId_{batch}", "A", "S", customer, "UGX", 256, "P", "I", "tv", "C", value, value,
                f"2025-03-{day:02d}T08:00:00Z", 2, 0)

    source = tmp_path / "in"
    for i, rows in enumerate([[payment(1, 5, "a", 1, 10.0), payment(2, 5, "c", 9, 1.0)], [payment(1, 3, "b", 1, 10.0)]]):
        part = spark.createDataFrame(rows, TRANSACTION_SCHEMA).coalesce(1)
        part.write.parquet(str(tmp_path / f"part{i}"))
        source.mkdir(exist_ok=True)
        file, = (tmp_path / f"part{i}").glob("*.parquet")
        target = source / f"{i}.parquet"
        target.write_bytes(file.read_bytes())
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = lambda: payment_stream(spark, str(source), files_per_batch=1)

    def run_rfm():
        payments = PaymentTable.open(spark, str(tmp_path / "rfm/payments"))
        run_rfm_stream(spark, stream(), payments, str(tmp_path / "rfm/result"), str(tmp_path / "rfm/checkpoint"))

    def run_ingest():
        payments = PaymentTable.open(spark, str(tmp_path / "ingest/payments"))
        run_ingest_stream(spark, stream(), payments, str(tmp_path / "ingest/checkpoint"), str(tmp_path / "ingest/metrics"))

    merge = PaymentTable.merge

    def merge_then_stop(self, spark, delivery, load=None):
        added = merge(self, spark, delivery, load)
        if load == "epoch-1":
            raise Stopped
        return added

    for run in (run_rfm, run_ingest):
        with monkeypatch.context() as patch:
            patch.setattr(PaymentTable, "merge", merge_then_stop)
            with pytest.raises(Exception, match="Stopped"):
                run()
        run()
    rows = {r["CustomerId"]: (r["Frequency"], r["Monetary"], r["Recency"])
            for r in read_rfm_result(spark, str(tmp_path / "rfm/result")).collect()}
    assert rows == {"b": (1, 10.0, 9), "c": (1, 1.0, 1)}
    owners = {r["TransactionId"]: r["CustomerId"] for r in
              PaymentTable.open(spark, str(tmp_path / "ingest/payments")).read(spark).collect()}
    assert owners == {"TransactionId_1": "b", "TransactionId_2": "c"}
    assert sorted(r["rows_in"] for r in read_ingest_metrics(spark, str(tmp_path / "ingest/metrics")).collect()) == [1, 2]


def test_compaction_keeps_what_readers_find(spark, odd, tmp_path):
    table = PaymentTable.open(spark, f"{tmp_path}/payments", lambda: clean_payments(read_transactions(spark, odd)))
    incoming = clean_payments(read_transactions(spark, odd, "transactions_incoming"))
    half = F.crc32(F.col("TransactionId")) % 2
    table.merge(spark, incoming.where(half == 0))
    before = table.read(spark).toPandas()
    table.compact(spark)
    assert table.raw(spark).count() == len(before)
    assert_same(table.read(spark).toPandas(), before)
    again = PaymentTable.open(spark, f"{tmp_path}/payments")
    again.merge(spark, incoming)
    again.compact(spark)
    assert_same(again.read(spark).toPandas(), clean_payments(_both(spark, odd)).toPandas())


def test_merges_and_reads_do_not_shuffle_stored_payments(spark, odd, tmp_path):
    table = PaymentTable.open(spark, f"{tmp_path}/payments", lambda: clean_payments(read_transactions(spark, odd)))
    plan = table.read(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan
