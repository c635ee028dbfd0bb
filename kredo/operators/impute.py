"""Imputation and scaling with fitted state.

Each fitter runs one Spark aggregation over all of its columns and keeps a
few numbers per column (means, medians, scales, modes) as its fitted state.
Applying the state is a projection with literals: no join and no shuffle, so
it can be applied to any number of rows, including new customers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kredo.functions.quantiles import exact_quantiles


@dataclass
class FittedColumns:
    """Per-column fitted statistics: ``stats[stat][column] = value``."""

    kind: str
    stats: dict[str, dict[str, object]] = field(default_factory=dict)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (self.kind, stat, i, c, None if v is None else str(v))
            for stat, by_col in self.stats.items()
            for i, (c, v) in enumerate(by_col.items())
        ]
        return spark.createDataFrame(rows, "fitter string, stat string, position int, column_name string, value string")

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, value: type = float) -> "FittedColumns":
        """Statistics as saved, each column in its place; ``value`` is their type."""
        rows = spark.read.parquet(path).orderBy("position").collect()
        loaded = cls(rows[0]["fitter"] if rows else "")
        for r in rows:
            loaded.stats.setdefault(r["stat"], {})[r["column_name"]] = None if r["value"] is None else value(r["value"])
        return loaded


def _fill_expr(c: str, value, cast: str | None) -> Column:
    x = F.col(c) if cast is None else F.col(c).cast(cast)
    return F.coalesce(x, F.lit(value))


class MeanImputer:
    """Fill nulls with the column mean over non-null values (0 when none); output double."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> FittedColumns:
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in self.columns]).first()
        means = {c: (0.0 if row[c] is None else float(row[c])) for c in self.columns}
        return FittedColumns("mean_imputer", {"fill": means})


class MedianImputer:
    """Fill nulls with the exact interpolated median (0 when none); output double."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> FittedColumns:
        q = exact_quantiles(df, self.columns, [0.5])
        med = {c: (0.0 if q[(c, 0.5)] is None else float(q[(c, 0.5)])) for c in self.columns}
        return FittedColumns("median_imputer", {"fill": med})


def apply_fill(df: DataFrame, fitted: FittedColumns, cast: str | None = "double") -> DataFrame:
    """Replace nulls by the fitted fill values; other columns pass through."""
    fill = fitted.stats["fill"]
    return df.withColumns({c: _fill_expr(c, v, cast) for c, v in fill.items()})


class StandardScaler:
    """Centre on the mean and divide by the population std (1 when that is 0)."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> FittedColumns:
        aggs = []
        for c in self.columns:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        means, scales = {}, {}
        for c in self.columns:
            m, s = row[f"m_{c}"], row[f"s_{c}"]
            means[c] = 0.0 if m is None else float(m)
            scales[c] = 1.0 if (s is None or s == 0.0) else float(s)
        return FittedColumns("standard_scaler", {"mean": means, "scale": scales})


def apply_scale(df: DataFrame, fitted: FittedColumns) -> DataFrame:
    means, scales = fitted.stats["mean"], fitted.stats["scale"]
    return df.withColumns(
        {c: (F.col(c).cast("double") - F.lit(means[c])) / F.lit(scales[c]) for c in means}
    )


def global_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column, ties to the smallest.

    Counted with a distributed ``groupBy(column, value)``; a window per column
    then ranks only the distinct values, so no task holds raw rows.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
        ).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    top = counted.withColumn("r", F.row_number().over(w)).where("r = 1").collect()
    found = {r["column_name"]: r["value"] for r in top}
    return {c: found.get(c) for c in columns}


class MostFrequentImputer:
    """Fill nulls of text columns with the column's most frequent value."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> FittedColumns:
        return FittedColumns("most_frequent_imputer", {"fill": global_modes(df, self.columns)})


def apply_text_fill(df: DataFrame, fitted: FittedColumns) -> DataFrame:
    fill = fitted.stats["fill"]
    return df.withColumns(
        {c: (F.col(c).cast("string") if v is None else F.coalesce(F.col(c).cast("string"), F.lit(v)))
         for c, v in fill.items()}
    )


def fill_constant(df: DataFrame, columns: list[str], value: str = "MISSING") -> DataFrame:
    """Make null a category of its own: text value, integers as decimal text."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in columns})
