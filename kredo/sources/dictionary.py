"""The data dictionary of payment columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kredo.sources.tables import read_dictionary


def data_dictionary_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names and definitions exactly as stored (commas and U+FFFD kept)."""
    return read_dictionary(spark, base_dir)
