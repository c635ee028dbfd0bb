"""Time parsing and calendar parts.

Payment times arrive as UTC text. They are parsed to TIMESTAMP_NTZ so that
calendar parts are the clock time as written and never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kredo.functions.columns import col

# Exact form of a stored payment time: YYYY-MM-DDTHH:MM:SSZ.
UTC_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_utc_text(c: str | Column) -> Column:
    """Text of the exact form YYYY-MM-DDTHH:MM:SSZ to TIMESTAMP_NTZ.

    Any other text, and impossible calendar times such as 30 February or hour
    24, give NULL; the clock time is kept as written.
    """
    c = col(c)
    return F.when(
        c.rlike(UTC_TEXT_PATTERN), F.substring(c, 1, 19).try_cast("timestamp_ntz")
    )


def calendar_parts(ts: str | Column, prefix: str) -> list[Column]:
    """Hour, day of month, month and year of a timestamp, as ``<prefix>hour`` etc."""
    ts = col(ts)
    return [
        F.hour(ts).alias(prefix + "hour"),
        F.dayofmonth(ts).alias(prefix + "day"),
        F.month(ts).alias(prefix + "month"),
        F.year(ts).alias(prefix + "year"),
    ]


def weekday_monday0(ts: str | Column) -> Column:
    """Day of the week with Monday 0 through Sunday 6."""
    return F.weekday(col(ts))


def whole_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole 24-hour spans from ``earlier`` to a not-earlier ``later``, rounded down.

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval whose DAY
    field is the floored day count of a non-negative span; no time zone and
    no midnight counting is involved.
    """
    return F.extract(F.lit("DAY"), col(later) - col(earlier)).cast("bigint")


def seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole seconds from one TIMESTAMP_NTZ to another, by the clock as written."""
    return (col(later) - col(earlier)).cast("interval second").cast("bigint")
