"""The stored payments that deliveries are merged into.

The table is append-only and bucketed by ``TransactionId``: every delivery adds only payments that
are new, or whose batch number is smaller than the one stored, and reading resolves each payment
to its first delivery. As its rows lie in buckets, neither merging a delivery nor resolving the
payments shuffles what is stored. Because the rule is "smallest batch number wins", merging a
delivery twice, or again after it stopped midway, ends in the same table.

``compact`` rewrites the table with one row per payment into a folder of its own. A log names the
folder that counts, so readers find the old table or the new one and never a mix of both.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kredo.session import is_stored, new_run_id
from kredo.sources.sinks import store
from kredo.sources.tables import TRANSACTION_SCHEMA
from kredo.sources.transactions import TIE_ORDER, TIME_TEXT, batch_number, first_delivery, task_count

log = logging.getLogger("kredo")

KEY = "TransactionId"
PAYMENT_FIELDS = [T.StructField(f.name, T.TimestampNTZType() if f.name == TIME_TEXT else f.dataType) for f in TRANSACTION_SCHEMA.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_FIELDS]
STORED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAYMENT_FIELDS) + ", row_hash bigint, load string"


class PaymentTable:
    """Processed payments below ``path``, bucketed by payment. One job at a time may write to it."""

    def __init__(self, path: str):
        self.path = path

    @classmethod
    def open(cls, spark: SparkSession, path: str, payments: Callable[[], DataFrame] | None = None,
             buckets: int | None = None) -> PaymentTable:
        """The table at ``path``. If its first load was never completed, that is written now.

        ``payments`` gives the rows of the first load; without it the table starts empty.
        They go into ``buckets`` buckets, by default as many as the session has shuffle partitions.
        """
        table = cls(path)
        if table._current(spark) is None:
            rows = payments() if payments else spark.createDataFrame([], T.StructType(PAYMENT_FIELDS))
            table._rewrite(spark, rows.select(*PAYMENT_COLUMNS, F.xxhash64(*PAYMENT_COLUMNS).alias("row_hash"), F.lit("base").alias("load")),
                           buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        return table

    def _current(self, spark: SparkSession) -> Row | None:
        """The newest log entry: version, folder and number of buckets."""
        if not is_stored(spark, f"{self.path}/log"):
            return None
        return spark.read.schema("version int, folder string, buckets int").parquet(f"{self.path}/log").orderBy(F.desc("version")).first()

    def _rewrite(self, spark: SparkSession, rows: DataFrame, buckets: int) -> None:
        """Store ``rows`` as the table's next version."""
        last = self._current(spark)
        entry = (last["version"] + 1 if last else 0, f"payments_{new_run_id()}", buckets)
        self._append(spark, Row("version", "folder", "buckets")(*entry), rows)
        spark.createDataFrame([entry], "version int, folder string, buckets int").coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _registered(self, spark: SparkSession, entry: Row) -> str:
        """Name under which the session's catalog knows the buckets of a version."""
        name = f"kredo_{entry['folder']}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({STORED_SCHEMA}) USING parquet CLUSTERED BY ({KEY}) INTO {entry['buckets']} BUCKETS "
                  f"LOCATION '{self.path}/{entry['folder']}'")
        return name

    def _append(self, spark: SparkSession, entry: Row, rows: DataFrame) -> None:
        name = self._registered(spark, entry)
        (rows.repartition(entry["buckets"], KEY).write.mode("append").format("parquet").bucketBy(entry["buckets"], KEY)
         .option("path", f"{self.path}/{entry['folder']}").saveAsTable(name))

    def raw(self, spark: SparkSession) -> DataFrame:
        """All stored rows, with the ``load`` that brought them and a hash of the payment's columns."""
        name = self._registered(spark, self._current(spark))
        spark.catalog.refreshTable(name)
        return spark.table(name)

    def loads(self, spark: SparkSession) -> list[str]:
        """Names of the loads that hold rows, one per delivery."""
        return [row["load"] for row in self.raw(spark).select("load").distinct().collect()]

    def read(self, spark: SparkSession) -> DataFrame:
        """The resolved table: one row per TransactionId, its first delivery."""
        return first_delivery(self.raw(spark).drop("load", "row_hash"))

    def merge(self, spark: SparkSession, delivery: DataFrame, load: str | None = None) -> DataFrame:
        """Merge cleaned delivery rows in place; returns the rows that were added.

        Of the stored rows only the key, batch and hash of payments that the delivery names are
        looked at, bucket by bucket. A row with the stored batch number is added only if it is no
        copy; reading chooses between the two.
        """
        rows = store(first_delivery(delivery.select(*PAYMENT_COLUMNS)).withColumn("row_hash", F.xxhash64(*PAYMENT_COLUMNS)), "delivery")
        named = self.raw(spark).select(KEY, "BatchId", "row_hash").join(rows.select(KEY), KEY, "left_semi")
        stored = named.groupBy(KEY).agg(F.min(batch_number()).alias("_stored"), F.collect_set("row_hash").alias("_hashes"))
        batch, first = batch_number(), F.col("_stored")
        new = first.isNull() | (batch < first) | (batch == first) & ~F.array_contains("_hashes", F.col("row_hash"))
        load = load or f"delivery-{new_run_id()}"
        added = rows.join(stored, KEY, "left").where(new).select(*PAYMENT_COLUMNS, "row_hash", F.lit(load).alias("load"))
        self._append(spark, self._current(spark), added)
        log.info("merged delivery %s into %s", load, self.path)
        return self.raw(spark).where(F.col("load") == load).select(*PAYMENT_COLUMNS)

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the table with one row per payment: the one that reading chose before.

        The old folder stays. A run that stops before the log names the new folder changes nothing.
        The buckets stay as they are, so that nothing is shuffled, until they hold twice what a task should sort.
        """
        rows, buckets = self.raw(spark), self._current(spark)["buckets"]
        wanted = task_count(rows)
        self._rewrite(spark, first_delivery(rows, TIE_ORDER), wanted if wanted > 2 * buckets else buckets)
        log.info("compacted %s", self.path)

    def naming(self, spark: SparkSession, customers: DataFrame, key: str = "CustomerId") -> DataFrame:
        """Resolved payments of which any stored version names one of the given customers, null-safe on the key.

        First come the identifiers of these payments, from two columns; only they are resolved.
        A payment that was moved may belong to another customer.
        """
        wanted = customers.select(F.col(key).alias("_wanted"))
        ids = self.raw(spark).select(KEY, key).join(wanted, F.col(key).eqNullSafe(F.col("_wanted")), "left_semi").select(KEY)
        return first_delivery(self.raw(spark).drop("load", "row_hash").join(ids, KEY, "left_semi"))
