"""Weight of Evidence (WoE) and Information Value (IV).

For a category c of a column, with smoothing s and a 0/1 label:
``bad`` and ``good`` are its label-1 and label-0 counts, B and G their
totals over the column, ``p_bad = (bad + s) / (B + s)``,
``p_good = (good + s) / (G + s)`` and ``woe = ln(p_good / p_bad)``, so a
positive WoE means safer than average. The denominators add s once, not
once per category, so the shares do not sum to 1; that is intended. A null
category is the category 'MISSING'. IV is the sum over categories of
``(p_good - p_bad) * woe``.

Fitting is one ``groupBy(feature, category)`` over all columns at once; the
fitted table has one row per category and is the only state. It is stored, and
applying it joins each column to its part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.functions.quantiles import exact_quantiles
from kredo.operators.impute import FittedColumns
from kredo.sources.sinks import store

MISSING = "MISSING"
WOE_COLUMNS = ["feature", "category", "bad", "good", "woe"]


def category_long(df: DataFrame, columns: list[str], label: str, missing: str = MISSING) -> DataFrame:
    """(feature, category, label) rows: each column's value as text, null as ``missing``."""
    return df.select(
        F.col(label).alias("_y"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"),
                     F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias("category"))
            for c in columns
        ])).alias("s"),
    ).select("s.feature", "s.category", "_y")


def woe_from_counts(counts: DataFrame, smooth: float = 0.5) -> DataFrame:
    """Add p_bad, p_good and woe to (feature, category, bad, good) counts.

    Column totals are partial sums over the counts table, joined back to it.
    """
    totals = counts.groupBy("feature").agg(F.sum("bad").alias("_B"), F.sum("good").alias("_G"))
    s = F.lit(float(smooth))
    out = (
        counts.join(totals, "feature")
        .withColumn("p_bad", (F.col("bad") + s) / (F.col("_B") + s))
        .withColumn("p_good", (F.col("good") + s) / (F.col("_G") + s))
    )
    # ln(0) or a zero share (smoothing 0) gives null rather than an error.
    return out.withColumn("woe", F.ln(F.try_divide(F.col("p_good"), F.col("p_bad")))).drop("_B", "_G")


def label_counts(long: DataFrame, group: list[str]) -> DataFrame:
    """bad (label 1) and good (label 0) counts per group; null labels count in neither."""
    y = F.col("_y")
    return long.where(y.isNotNull()).groupBy(*group).agg(
        F.count_if(y == 1).cast("bigint").alias("bad"),
        F.count_if(y == 0).cast("bigint").alias("good"),
    )


def woe_fit_table(df: DataFrame, columns: list[str], label: str, smooth: float = 0.5) -> DataFrame:
    """The fitted WoE table: feature, category, bad, good, woe (plus p_bad, p_good)."""
    counts = label_counts(category_long(df, columns, label), ["feature", "category"])
    return woe_from_counts(counts, smooth)


def information_value(table: DataFrame, group_name: str = "n_categories") -> DataFrame:
    """IV per feature from a fitted WoE table, ranked (1 = largest, ties by name).

    The rank window runs over one row per feature (a few dozen at most).
    """
    iv = table.groupBy("feature").agg(
        F.sum((F.col("p_good") - F.col("p_bad")) * F.col("woe")).alias("iv"),
        F.count(F.lit(1)).alias(group_name),
    )
    return iv.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("iv"), F.asc("feature"))).cast("int"))


def look_up(df: DataFrame, table: DataFrame, unseen: dict[str, float | None], suffix: str,
            missing: str = MISSING) -> DataFrame:
    """Replace the columns named in ``unseen`` by their WoE in ``table``, or by the value given there."""
    out = df
    for c in unseen:
        known = table.where(F.col("feature") == c).select(
            F.col("category").alias(f"_of_{c}"), F.col("woe").alias(f"_woe_{c}"))
        out = out.join(known, F.coalesce(F.col(c).cast("string"), F.lit(missing)) == F.col(f"_of_{c}"), "left")
    return out.select(*[
        F.coalesce(f"_woe_{c}", F.lit(unseen[c]).cast("double")).alias(c + suffix) if c in unseen else F.col(c)
        for c in df.columns])


class WoeModel:
    """Fitted WoE per column and category, with the unweighted median WoE for unseen categories."""

    def __init__(self, table: DataFrame, medians: dict[str, float | None]):
        self.table, self.medians = table, medians

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str], label: str, smooth: float = 0.5) -> tuple["WoeModel", DataFrame]:
        table = store(woe_fit_table(df, columns, label, smooth), "fitted/woe")
        by_column = table.select(*[F.when(F.col("feature") == c, F.col("woe")).alias(c) for c in columns])
        found = exact_quantiles(by_column, columns, [0.5])
        return cls(table, {c: found[(c, 0.5)] for c in columns}), table

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.parquet(f"{path}/table")
        FittedColumns("woe", {"unseen": self.medians}).save(spark, f"{path}/unseen")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WoeModel":
        medians = FittedColumns.load(spark, f"{path}/unseen").stats.get("unseen", {})
        return cls(spark.read.parquet(f"{path}/table"), medians)

    def transform(self, df: DataFrame, suffix: str = "_WOE", missing: str = MISSING) -> DataFrame:
        """Replace each fitted column by ``<column>_WOE``; other columns pass through in place.

        Each column is looked up in its part of the stored table, whatever its size.
        """
        return look_up(df, self.table, self.medians, suffix, missing)
