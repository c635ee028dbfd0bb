"""Scalar column expressions for cleaning payment rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into SQL NULL so aggregates skip it."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def id_number(c: str | Column, prefix: str) -> Column:
    """The number after ``prefix`` in identifiers such as ``BatchId_123``.

    Compared as a 38-digit decimal so that very long numbers still order
    numerically; text of another form gives NULL.
    """
    digits = F.regexp_extract(col(c), "^" + prefix + "([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def is_missing(c: str | Column, data_type: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = col(c)
    if data_type in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_text(c: str | Column) -> Column:
    """A category value as text; integers in plain decimal."""
    return col(c).cast("string")
