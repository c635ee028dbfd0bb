"""Customer features at many points in time, from states that merge.

Payments are first grouped by customer and by the next point in time after them. What such a
group leaves is a state: counts, sums, the mean and squared deviations of the values, the last
time, and how often each category occurred. States of one customer merge along time, so every
payment is read once, however many points in time come after it, and the windows that merge them
see a row per customer and point in time rather than payments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kredo.functions.time import whole_days
from kredo.operators.aggregate import KEY, MODE_COLUMNS, TIME, with_time_features
from kredo.sources.transactions import small_tasks

VALUE, HOUR, DAY = "Value", "TransactionHour", "TransactionDay"


def value_states(payments: DataFrame, until: str) -> DataFrame:
    """Numeric state of each customer's payments that lead up to each ``until``."""
    hour, day = F.col(HOUR).cast("long"), F.col(DAY).cast("long")
    return with_time_features(payments).groupBy(KEY, until).agg(
        F.count("*").alias("payments"), F.max(TIME).alias("last_time"),
        F.count(VALUE).alias("values"), F.sum(VALUE).alias("total"), F.avg(VALUE).alias("mean"), F.max(VALUE).alias("largest"),
        (F.var_pop(VALUE) * F.count(VALUE)).alias("squares"),
        F.count(HOUR).alias("times"), F.sum(hour).alias("hours"), F.sum(hour * hour).alias("hour_squares"),
        F.sum(day).alias("days"), F.max(HOUR).alias("latest_hour"), F.max(DAY).alias("latest_day"))


def _category(position: int, column: str, kind: str) -> Column:
    """A category that orders as its column does: numbers by size, text by code point."""
    number, text = (F.lit(None), F.col(column)) if kind == "string" else (F.col(column), F.lit(None))
    return F.struct(F.lit(position).alias("column"), number.cast("long").alias("number"), text.cast("string").alias("text"))


def leading_categories(payments: DataFrame, until: str, tasks: int, columns: list[str] = MODE_COLUMNS) -> DataFrame:
    """Per customer and ``until``, the category of each column that leads among those just added to.

    A category's count only grows, so the most frequent one at any time is the best of the leaders
    up to then. A leader is its negative count and its value: the least one wins, and ties go to
    the smallest value. The counts that a customer has for one ``until`` move together, as one row,
    to one of ``tasks`` tasks.
    """
    kinds = dict(payments.dtypes)
    categories = F.explode(F.array(*[_category(i, column, kinds[column]) for i, column in enumerate(columns)])).alias("category")
    counts = (payments.select(KEY, until, categories).where("category.number is not null or category.text is not null")
              .groupBy(KEY, until, "category").count())
    together = counts.groupBy(KEY, until).agg(F.collect_list(F.struct("category", "count")).alias("counts")).repartition(tasks, KEY)
    upto = Window.partitionBy(KEY, "category").orderBy(until)
    leader = F.struct((-F.sum("count").over(upto)).alias("count"), "category.number", "category.text")
    ranked = together.select(KEY, until, F.inline("counts")).select(KEY, until, F.col("category.column").alias("column"), leader.alias("leader"))
    return ranked.groupBy(KEY, until).agg(*[F.min(F.when(F.col("column") == i, F.col("leader"))).alias(column)
                                            for i, column in enumerate(columns)])


def features_at(payments: DataFrame, points: DataFrame, until: str) -> DataFrame:
    """RFM features of customers at the times of ``points``, from all payments that lead up to them.

    Both tables are stored ones. ``payments`` name in ``until`` the first point in time after each; ``points`` has the distinct
    pairs of customer and ``until`` to answer. Recency is whole days from the last payment to the
    point. A pair without any earlier payment has sums of 0, the category 'MISSING' and else nulls.
    """
    n = payments.count()
    tasks, all_tasks = [small_tasks(payments.sparkSession, rows) for rows in (n, n + points.count())]
    # Payments are narrower than the states and counts made of them, so they are what moves.
    dealt = payments.repartition(tasks, KEY, until)
    asked = points.select(KEY, until).withColumn("asked", F.lit(True))
    rows = (value_states(dealt, until).unionByName(leading_categories(dealt, until, tasks), allowMissingColumns=True)
            .unionByName(asked, allowMissingColumns=True).repartition(all_tasks, KEY))
    upto = Window.partitionBy(KEY).orderBy(until)
    # Deviations are taken from the customer's first mean, so that large equal values leave no rounding error.
    rows = rows.withColumn("base", F.first("mean", ignorenulls=True).over(upto)).withColumn("off", F.col("mean") - F.col("base"))
    total = lambda c: F.sum(c).over(upto)
    count, hours = total("values"), total("times")
    shift = total(F.col("values") * F.col("off"))
    spread = total(F.col("squares") + F.col("values") * F.col("off") * F.col("off")) - shift * shift / count
    hour_spread = total("hour_squares") * hours - total("hours") * total("hours")
    found = rows.select(
        KEY, until, "asked",
        F.coalesce(total("total"), F.lit(0.0)).alias("Value_sum"),
        F.when(count > 0, F.col("base") + shift / count).alias("Value_mean"),
        F.when(count > 1, F.sqrt(F.greatest(spread, F.lit(0.0)) / (count - 1))).alias("Value_std"),
        F.max("largest").over(upto).alias("Value_max"),
        F.when(hours > 0, total("hours") / hours).alias("TransactionHour_mean"),
        F.when(hours > 1, F.sqrt(hour_spread / hours / (hours - 1))).alias("TransactionHour_std"),
        F.max("latest_hour").over(upto).alias("TransactionHour_max"),
        F.when(hours > 0, total("days") / hours).alias("TransactionDay_mean"),
        F.max("latest_day").over(upto).alias("TransactionDay_max"),
        F.coalesce(total("payments"), F.lit(0)).alias("Frequency"),
        whole_days(F.col(until), F.max("last_time").over(upto)).alias("Recency"),
        *[F.min(column).over(upto).alias(column) for column in MODE_COLUMNS])
    mode = lambda c: F.coalesce(F.col(f"{c}.text"), F.col(f"{c}.number").cast("string"), F.lit("MISSING")).alias(c)
    return found.where("asked").select(*[c for c in found.columns if c not in ("asked", *MODE_COLUMNS)], *map(mode, MODE_COLUMNS))
