"""Exploratory profile jobs over the loaded payments, repeats included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kredo.operators import profile as prof
from kredo.sources.dictionary import data_dictionary_load
from kredo.sources.sinks import store
from kredo.sources.tables import read_transactions

# Numeric columns of the payments as stored.
NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]


def profile_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the loaded payments."""
    return prof.profile_shape(read_transactions(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: position, type, and count of present values."""
    return prof.profile_columns(read_transactions(spark, base_dir))


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the numeric columns with exact quartiles."""
    return prof.profile_numeric(read_transactions(spark, base_dir), NUMERIC)


def profile_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics with approximate quartiles (rank error under 1%)."""
    return prof.profile_numeric(read_transactions(spark, base_dir), NUMERIC, approx=True)


def profile_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with missing values and their counts."""
    return prof.profile_missing(read_transactions(spark, base_dir))


def profile_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty equal-width bins of each numeric column."""
    return prof.profile_histogram(read_transactions(spark, base_dir), NUMERIC)


def profile_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return prof.profile_correlation(read_transactions(spark, base_dir), NUMERIC)


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most frequent values of every text column."""
    return prof.top_categories(read_transactions(spark, base_dir))


def annotated_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column profile with the data dictionary's definitions."""
    return prof.annotate_columns(prof.profile_columns(read_transactions(spark, base_dir)),
                                 data_dictionary_load(spark, base_dir))


EDA_SCHEMA = "section string, column_name string, other string, item string, value double, text string"


def eda_report(payments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All profiles of a payments table in one long table.

    Each row is one number or text of one profile section: ``section`` names
    the profile, ``column_name`` the profiled column (and ``other`` the second
    column of a correlation or the value of a top category), ``item`` the
    statistic and ``value`` / ``text`` its value.
    """
    def part(df: DataFrame, section: str, column: str | None, other, items: dict) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(
                F.lit(section).alias("section"),
                (F.col(column) if column else F.lit(None)).cast("string").alias("column_name"),
                (other if other is not None else F.lit(None)).cast("string").alias("other"),
                F.lit(k).alias("item"),
                (v.cast("double") if k != "data_type" and k != "definition" else F.lit(None).cast("double")).alias("value"),
                (v.cast("string") if k in ("data_type", "definition") else F.lit(None).cast("string")).alias("text"),
            ) for k, v in items.items()
        ])).alias("s")).select("s.*")

    shape = prof.profile_shape(payments)
    cols = prof.annotate_columns(prof.profile_columns(payments), dictionary)
    numeric = prof.profile_numeric(payments, NUMERIC)
    missing = prof.profile_missing(payments)
    hist = prof.profile_histogram(payments, NUMERIC)
    corr = prof.profile_correlation(payments, NUMERIC)
    top = prof.top_categories(payments)
    parts = [
        part(shape, "shape", None, None, {"n_rows": F.col("n_rows"), "n_columns": F.col("n_columns")}),
        part(cols, "columns", "column_name", None, {
            "position": F.col("position"), "data_type": F.col("data_type"),
            "non_null": F.col("non_null"), "definition": F.col("definition")}),
        part(numeric, "numeric", "column_name", None, {
            k: F.col(k) for k in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")}),
        part(missing, "missing", "column_name", None, {"n_missing": F.col("n_missing")}),
        part(hist, "histogram", "column_name", F.col("bin"), {
            "lower": F.col("lower"), "upper": F.col("upper"), "n": F.col("n")}),
        part(corr, "correlation", "col_a", F.col("col_b"), {"r": F.col("r"), "n_pairs": F.col("n_pairs")}),
        part(top, "top_categories", "column_name", F.col("value"), {"rank": F.col("rank"), "count": F.col("count")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory profile job: every profile of the payments, stored as one table."""
    payments = read_transactions(spark, base_dir)
    return store(eda_report(payments, data_dictionary_load(spark, base_dir)).coalesce(1), "eda_profile")
