"""Profiles of single deliveries, kept so that the profile of all of them needs no older payment.

Each delivery leaves one small row per column: counts, sums, and two sketches, one of the distinct
values and one of their order. Rows of several deliveries merge into the profile of all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.functions.columns import nan_to_null
from kredo.operators.profile import numeric_columns
from kredo.plans.merge import fresh_state
from kredo.session import is_stored
from kredo.sources.tables import read_transactions

DELIVERIES = ("transactions", "transactions_incoming")
DISTINCT_BITS = 14  # 2^14 registers: the distinct count is off by about 0.8%
ORDER_SIZE = 800  # ranks are off by less than 0.5% of all values


def _column_profile(df: DataFrame, column: str) -> Column:
    """Everything that is kept of one column, as a struct of aggregates."""
    kind = dict(df.dtypes)[column]
    value = nan_to_null(column) if kind in ("double", "float") else F.col(column)
    number = value.cast("double") + 0.0 if column in numeric_columns(df) else F.lit(None).cast("double")
    key = number.cast("string") if column in numeric_columns(df) else value
    return F.struct(
        F.lit(column).alias("column_name"), F.count("*").alias("n_rows"), F.count(value).alias("n_present"),
        F.hll_sketch_agg(key, DISTINCT_BITS).alias("distinct_sketch"), F.sum(number).alias("total"), F.min(number).alias("min"),
        F.max(number).alias("max"), F.kll_sketch_agg_double(number, ORDER_SIZE).alias("order_sketch"))


def delivery_profile(df: DataFrame) -> DataFrame:
    """One row per column, from one aggregation over all of them."""
    whole = df.agg(F.array(*[_column_profile(df, column) for column in df.columns]).alias("columns"))
    return whole.select(F.explode("columns").alias("column")).select("column.*")


def merged_profile(profiles: DataFrame) -> DataFrame:
    """The profile of several deliveries together, from theirs."""
    return profiles.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_present").alias("n_present"),
        F.hll_union_agg("distinct_sketch").alias("distinct_sketch"), F.sum("total").alias("total"), F.min("min").alias("min"),
        F.max("max").alias("max"), F.kll_merge_agg_double("order_sketch").alias("order_sketch"))


def readable(profiles: DataFrame) -> DataFrame:
    """Sketches as numbers. Text columns and those without a value have no mean, range or quartiles."""
    quartile = lambda q: F.when(F.col("max").isNotNull(), F.kll_sketch_get_quantile_double("order_sketch", F.lit(q)))
    return profiles.select(
        "delivery", "column_name", "n_rows", (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        F.hll_sketch_estimate("distinct_sketch").alias("n_distinct"),
        F.when(F.col("max").isNotNull(), F.col("total") / F.col("n_present")).alias("mean"), "min",
        quartile(0.25).alias("q25"), quartile(0.5).alias("q50"), quartile(0.75).alias("q75"), "max")


def _kept(spark: SparkSession, path: str, profile: Callable[[], DataFrame]) -> DataFrame:
    """The profile stored at ``path``; it is made only if it is not there yet."""
    if not is_stored(spark, path):
        profile().coalesce(1).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def delivery_profiles(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Column profiles of each delivery and of all together.

    ``state_dir`` keeps the profiles: a delivery that has one there is not read again, and the
    overall profile after it comes from the one before it.
    """
    state_dir = state_dir or fresh_state(spark, "delivery_profiles")
    found, overall = [], None
    for name in DELIVERIES:
        own = _kept(spark, f"{state_dir}/delivery={name}", lambda: delivery_profile(read_transactions(spark, base_dir, name)))
        overall = own if overall is None else _kept(
            spark, f"{state_dir}/upto={name}", lambda: merged_profile(overall.unionByName(own)))
        found.append(own.withColumn("delivery", F.lit(name)))
    return readable(reduce(DataFrame.unionByName, [*found, overall.withColumn("delivery", F.lit("all"))]))
