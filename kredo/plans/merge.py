"""Keeping the processed payments and the customer features current.

Customer features follow incrementally: each stored version names the loads it
holds, and the next one applies all others. Only customers those loads touched
are re-aggregated; every other customer keeps its stored state, and Recency is
re-derived for all of them from the stored last payment time and the new snapshot.

The jobs take the folder of their state. With the same folder a later run goes on
from what is stored; without one, each run starts a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.operators import aggregate as agg
from kredo.plans.features import KEY, NEED_RFM, RFM_COLUMNS, TIME
from kredo.session import is_stored, new_run_id, table_path
from kredo.sources.payment_table import PAYMENT_COLUMNS, PaymentTable
from kredo.sources.sinks import store
from kredo.sources.tables import read_transactions
from kredo.sources.transactions import load_payments, task_count


def stored_payments(spark: SparkSession, base_dir: str, state_dir: str) -> PaymentTable:
    """The payments stored below ``state_dir``, which start with those of the data folder."""
    return PaymentTable.open(spark, f"{state_dir}/payments", lambda: load_payments(spark, base_dir),
                             task_count(read_transactions(spark, base_dir)))


def merged_payments(spark: SparkSession, base_dir: str, state_dir: str) -> PaymentTable:
    """The payments stored below ``state_dir`` with the next delivery merged into them."""
    table = stored_payments(spark, base_dir, state_dir)
    table.merge(spark, load_payments(spark, base_dir, "transactions_incoming"))
    return table


def payment_table_compaction(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the next delivery into the stored payments and rewrite them with one row per payment."""
    table = merged_payments(spark, base_dir, state_dir or fresh_state(spark, "compacted_payments"))
    table.compact(spark)
    return table.raw(spark).select(*PAYMENT_COLUMNS)


def fresh_state(spark: SparkSession, name: str) -> str:
    """A new state folder, for a run that was given none."""
    return table_path(spark, name, f"run={new_run_id()}")


def merge_incoming_transactions(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert the next delivery into the stored processed payments table."""
    return merged_payments(spark, base_dir, state_dir or fresh_state(spark, "merged_payments")).read(spark)


# ---- incremental customer features -------------------------------------------------

def feature_state(payments: DataFrame, stored: DataFrame) -> DataFrame:
    """Per customer (null key kept, for the snapshot): statistics, modes and last time.

    ``payments`` are resolved from those of ``stored``.
    """
    dealt = agg.by_customer(payments.select(*NEED_RFM), stored)
    return (agg.with_time_features(dealt).groupBy(KEY)
            .agg(*agg.behaviour_aggs(), F.max(TIME).alias("last_time"), *agg.mode_aggs()))


def features_from_state(state: DataFrame) -> DataFrame:
    """RFM customer features: Recency against one day after the latest payment of all."""
    return agg.recency_from_last(state, "last_time").select(*RFM_COLUMNS)


class FeatureTable:
    """Versioned customer feature state, with a log of the payment loads in each version.

    A version counts once the log names it, so one that was only partly written is never read.
    """

    def __init__(self, path: str):
        self.path = path

    def applied(self, spark: SparkSession) -> list:
        """Log rows, newest first: the folder of a version and a load it was the first to hold."""
        if not is_stored(spark, f"{self.path}/log"):
            return []
        return (spark.read.schema("version int, folder string, load string").parquet(f"{self.path}/log")
                .orderBy(F.desc("version")).collect())

    def state(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{self.applied(spark)[0]['folder']}")

    def update(self, spark: SparkSession, payments: PaymentTable) -> None:
        """Apply every payment load that the newest version lacks, and store the next version."""
        log = self.applied(spark)
        known = {r["load"] for r in log}
        pending = [load for load in payments.loads(spark) if load not in known]
        if log and not pending:
            return
        state = feature_state(payments.read(spark), payments.raw(spark)) if not log else self._updated(
            spark, payments, payments.raw(spark).where(F.col("load").isin(pending)))
        version, folder = (log[0]["version"] + 1 if log else 0), f"state-{new_run_id()}"
        state.write.parquet(f"{self.path}/{folder}")
        spark.createDataFrame([(version, folder, load) for load in pending or ["base"]],
                              "version int, folder string, load string").coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _updated(self, spark: SparkSession, payments: PaymentTable, delta: DataFrame) -> DataFrame:
        """The state with the customers that ``delta`` touched aggregated anew."""
        touched = touched_customers(spark, payments, delta)
        # Customers are chosen after the aggregation, so that one row of each is moved for it and not all payments.
        fresh, old = feature_state(payments.naming(spark, touched), payments.raw(spark)), self.state(spark)
        same = lambda state: state[KEY].eqNullSafe(touched[KEY])
        return old.join(touched, same(old), "left_anti").unionByName(fresh.join(touched, same(fresh), "left_semi"))


def touched_customers(spark: SparkSession, payments: PaymentTable, delta: DataFrame) -> DataFrame:
    """Customers whose payments a delivery changed: its own, and those of every
    stored version of a payment it re-delivered (a re-delivery may move a
    payment to another customer). The null key counts as a customer here,
    because its payments take part in the recency snapshot."""
    ids = delta.select("TransactionId")
    stored = payments.raw(spark).select("TransactionId", KEY).join(ids, "TransactionId", "left_semi").select(KEY)
    return store(delta.select(KEY).unionByName(stored).distinct(), "touched_customers")


def customer_features_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored RFM features brought up to date with the next delivery."""
    state_dir = state_dir or fresh_state(spark, "customer_state")
    features = FeatureTable(f"{state_dir}/features")
    payments = stored_payments(spark, base_dir, state_dir)
    features.update(spark, payments)
    features.update(spark, merged_payments(spark, base_dir, state_dir))
    return features_from_state(features.state(spark))
