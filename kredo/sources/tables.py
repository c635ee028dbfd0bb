"""Typed access to the stored tables.

Every reader checks the columns and types it relies on, so that a changed
export fails loudly at read time instead of producing quietly wrong features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 16 columns of a payment row, in table order, as stored.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.IntegerType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.IntegerType()),
        T.StructField("FraudResult", T.IntegerType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("CustomerId", T.StringType()),
        T.StructField("TransactionDate", T.TimestampNTZType()),
        T.StructField("TransactionAmount", T.DoubleType()),
    ]
)

RISK_LABEL_SCHEMA = T.StructType(
    [
        T.StructField("CustomerId", T.StringType()),
        T.StructField("is_high_risk", T.IntegerType()),
        T.StructField("labelled_at", T.TimestampNTZType()),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("definition", T.StringType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table does not have the columns or types a job needs."""


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Return ``df`` with exactly the expected columns, in order.

    Every expected column must be present with the expected type; extra
    columns are dropped. Types are compared, not inferred or cast, so a text
    amount or an integer time is reported instead of being reinterpreted.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_file(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of a data folder."""
    return spark.read.parquet(table_file(base_dir, name))


def read_transactions(
    spark: SparkSession, base_dir: str, name: str = "transactions"
) -> DataFrame:
    """Payments as loaded: the 16 stored columns, types checked."""
    return check_schema(read_table(spark, base_dir, name), TRANSACTION_SCHEMA, name)


def read_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments as kept by the second system."""
    return check_schema(read_table(spark, base_dir, "ledger"), LEDGER_SCHEMA, "ledger")


def read_risk_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Supplied high-risk flags, possibly several per customer."""
    return check_schema(
        read_table(spark, base_dir, "risk_labels"), RISK_LABEL_SCHEMA, "risk_labels"
    )


def read_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV export files, one row per text line."""
    return check_schema(
        read_table(spark, base_dir, "export_lines"), EXPORT_LINE_SCHEMA, "export_lines"
    )


def read_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data dictionary: one definition per column of the payments."""
    return check_schema(
        read_table(spark, base_dir, "variable_definitions"),
        DICTIONARY_SCHEMA,
        "variable_definitions",
    )
