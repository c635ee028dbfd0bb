"""Payments that were probably sent twice under two identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.functions.time import seconds_between
from kredo.operators.aggregate import KEY, TIME


def double_payments(payments: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Payments of a customer that follow an equal amount of theirs within ``window_seconds``.

    Time is cut into bands as long as the window, so the payment just before lies in the same
    band or the one before it. Each band is searched by itself and passes on only its last payment:
    a customer with very many equal payments is spread over as many groups as there are bands.
    """
    seconds = seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), TIME)
    usable = payments.where(F.col(KEY).isNotNull() & F.col("Amount").isNotNull() & F.col(TIME).isNotNull()).select(
        "TransactionId", KEY, "Amount", F.col(TIME).alias("t"), F.floor(seconds / window_seconds).alias("band"))
    place = F.struct("t", "TransactionId")
    last = usable.groupBy(KEY, "Amount", (F.col("band") + 1).alias("band")).agg(F.max(place).alias("from_before"))
    group = Window.partitionBy(KEY, "Amount", "band").orderBy("t", "TransactionId")
    placed = usable.withColumn("here", F.lag(place).over(group)).join(last, [KEY, "Amount", "band"], "left")
    earlier = placed.withColumn("earlier", F.coalesce("here", "from_before")).where("earlier is not null")
    return earlier.select("TransactionId", KEY, "Amount", "t", F.col("earlier.TransactionId").alias("earlier_id"),
                          seconds_between("earlier.t", "t").alias("gap_seconds")).where(F.col("gap_seconds") <= window_seconds)
