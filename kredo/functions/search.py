"""Binary search in sorted arrays, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_count_upto(df: DataFrame, name: str, sorted_values: str, x: str | Column, longest: int,
                    strict: bool = False) -> DataFrame:
    """Add ``name``: how many elements of the array column ``sorted_values`` are at most ``x``.

    With ``strict`` only smaller ones count. ``longest`` is the greatest length of the arrays. Each
    step halves what is left, so a lookup among 1,000 elements takes 10 comparisons. A null ``x``
    gives 0.
    """
    x = F.col(x) if isinstance(x, str) else x
    df = df.withColumn(name, F.lit(0))
    step = 1 << max(longest.bit_length() - 1, 0)
    while step and longest:
        at = F.col(name) + (step - 1)
        element = F.get(sorted_values, at)
        inside = element < x if strict else element <= x
        df = df.withColumn(name, F.when(inside, F.col(name) + step).otherwise(F.col(name)))
        step >>= 1
    return df
