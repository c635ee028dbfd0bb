"""Supplied high-risk flags, resolved to one validated label per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.sources.tables import read_risk_labels


def validated_labels(labels: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Fail the job if any label is not 0, 1 or null.

    The check is an expression inside the plan (``raise_error``), so it costs
    no extra pass and stops the load at the first bad row.
    """
    bad = F.col(label).isNotNull() & ~F.col(label).isin(0, 1)
    return labels.withColumn(
        label,
        F.when(bad, F.raise_error(F.concat(F.lit("label is not 0, 1 or null: "),
                                           F.col(label).cast("string"))))
        .otherwise(F.col(label)).cast("int"),
    )


def resolve_labels(labels: DataFrame) -> DataFrame:
    """One label per customer: its latest flag, ties to the larger label.

    A single aggregation keyed by customer; ``max`` over (time, label) is
    merged map-side, so a customer with many relabels costs one partial row
    per input partition.
    """
    latest = (
        validated_labels(labels)
        .where(F.col("is_high_risk").isNotNull())
        .groupBy("CustomerId")
        .agg(F.max(F.struct("labelled_at", "is_high_risk")).alias("_l"))
    )
    return latest.select(
        "CustomerId",
        F.col("_l.is_high_risk").alias("is_high_risk"),
        F.col("_l.labelled_at").alias("labelled_at"),
    )


def load_risk_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolved, validated high-risk labels, one row per customer."""
    return resolve_labels(read_risk_labels(spark, base_dir))
