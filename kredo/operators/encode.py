"""One-hot indicators in long form, with a fitted vocabulary of any size.

The vocabulary is a stored table with a row for each category of each column. Applying
it joins every row's own categories to the vocabulary of their column, which gives one
``(feature, value)`` pair per indicator: exactly the output. A small vocabulary is
broadcast by its stored size and a large one is shuffled; neither reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kredo.sources.sinks import store


def categories_long(df: DataFrame, columns: list[str], *keep: str) -> DataFrame:
    """``(keep..., column_name, value)``: each column's value as text, one row per column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(*keep, F.explode(pairs).alias("s")).select(*keep, "s.*")


def fit_vocabulary(df: DataFrame, columns: list[str], name: str = "fitted/vocabulary") -> DataFrame:
    """Store and return the distinct ``(column_name, value)`` pairs, null values included."""
    return store(categories_long(df, columns).distinct(), name)


def without_first(vocabulary: DataFrame) -> DataFrame:
    """Drop each column's first category by code point; null comes last."""
    first = vocabulary.groupBy("column_name").agg(F.min("value").alias("first"))
    return vocabulary.join(first, "column_name").where(~F.col("value").eqNullSafe(F.col("first"))).drop("first")


def indicators_long(df: DataFrame, key: str, columns: list[str], vocabulary: DataFrame) -> DataFrame:
    """One ``(key, feature, value)`` row per input row and category of the vocabulary."""
    known = vocabulary.withColumnRenamed("value", "category")
    hit = F.col("value").eqNullSafe(F.col("category")).cast("double")
    feature = F.concat_ws("_", "column_name", F.coalesce("category", F.lit("nan")))
    return categories_long(df, columns, key).join(known, "column_name").select(
        key, feature.alias("feature"), hit.alias("value"))


def onehot_drop_first(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Indicators for every category but the first (code-point order, null last)."""
    return indicators_long(df, key, columns, without_first(fit_vocabulary(df, columns)))


def onehot_ignore_unknown(fit_rows: DataFrame, apply_rows: DataFrame, key: str, columns: list[str],
                          name: str = "fitted/vocabulary") -> tuple[DataFrame, DataFrame]:
    """Indicators for every category of the fit rows, and the vocabulary; unseen values give all zeros."""
    vocabulary = fit_vocabulary(fit_rows, columns, name)
    return indicators_long(apply_rows, key, columns, vocabulary), vocabulary


def numbered(vocabulary: DataFrame, columns: list[str], name: str = "fitted/numbered_vocabulary") -> DataFrame:
    """The vocabulary with a ``number`` from 0: by column in the order of ``columns``, then by code point.

    The categories are sorted into ranges and stored. Each one's number is its place in its
    range after the sizes of the ranges before, so no task holds the whole vocabulary.
    """
    place = F.array_position(F.array(*map(F.lit, columns)), F.col("column_name"))
    ranges = store(vocabulary.where("value is not null").withColumn("place", place)
                   .repartitionByRange("place", "value").withColumn("part", F.spark_partition_id()), name + "_ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    row = F.row_number().over(Window.partitionBy("part").orderBy("place", "value"))
    return store(ranges.join(sizes, "part").select(
        "column_name", "value", (F.col("start") + row - 1).cast("int").alias("number")), name)


def active_numbers(df: DataFrame, columns: list[str], vocabulary: DataFrame, name: str = "active") -> DataFrame:
    """Add the numbers of the indicators that are 1 for each row, ascending; unseen values have none."""
    out = df
    for i, c in enumerate(columns):
        known = vocabulary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_value_{i}"), F.col("number").alias(f"_number_{i}"))
        out = out.join(known, F.col(c).cast("string") == F.col(f"_value_{i}"), "left")
    found = F.array(*[F.col(f"_number_{i}") for i in range(len(columns))]).cast("array<int>")
    return out.select(*df.columns, F.array_sort(F.array_compact(found)).alias(name))
