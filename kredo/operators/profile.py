"""Table profiles: shape, columns, numeric summaries, gaps, histograms, correlation.

Every profile returns a long-format table instead of printing. Each one is a
single aggregation over all columns at once (columns are unpivoted with an
``explode`` of structs, not profiled one pass per column); only bounded
per-column statistics (min and max for the histogram, quantile brackets)
ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kredo.functions.columns import is_missing, nan_to_null
from kredo.functions.quantiles import exact_quantiles

HIST_BINS = 30


def _present(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    return nan_to_null(c) if dtype in ("double", "float") else F.col(c)


def numeric_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t in ("int", "bigint", "double", "float", "smallint", "tinyint")
            or t.startswith("decimal")]


def string_columns(df: DataFrame) -> list[str]:
    return [c for c, t in df.dtypes if t == "string"]


def profile_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _unpivot_counts(df: DataFrame, exprs: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregation row of named counts turned into (column_name, value) rows."""
    row = df.agg(*[e.alias(f"c{i}") for i, e in enumerate(exprs.values())])
    return row.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias(value_name))
                for i, c in enumerate(exprs)
            ])
        ).alias("s")
    ).select("s.*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, stored type and present-value count per column; NaN counts as missing."""
    dtypes = df.dtypes
    counts = _unpivot_counts(
        df, {c: F.count_if(~is_missing(c, t)) for c, t in dtypes}, "non_null"
    )
    meta = df.sparkSession.createDataFrame(
        [(c, i + 1, t) for i, (c, t) in enumerate(dtypes)],
        "column_name string, position int, data_type string",
    )
    return meta.join(counts, "column_name").select(
        "column_name", "position", "data_type", "non_null"
    )


def profile_missing(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value (null, or NaN in floating columns)."""
    counts = _unpivot_counts(df, {c: F.count_if(is_missing(c, t)) for c, t in df.dtypes}, "n_missing")
    return counts.where("n_missing > 0")


def _numeric_basics(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, max per column as one aggregation, in long form."""
    aggs = []
    for i, c in enumerate(columns):
        x = _present(df, c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    return df.agg(*aggs)


def profile_numeric(df: DataFrame, columns: list[str] | None = None, approx: bool = False,
                    accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column.

    Quartiles are exact (linear interpolation) by default, computed without
    sorting a column in one task; ``approx=True`` uses ``percentile_approx``
    with rank error at most ``count / accuracy``.
    """
    columns = columns or numeric_columns(df)
    clean = df.select(*[_present(df, c).cast("double").alias(c) for c in columns])
    basics = _numeric_basics(clean, columns)
    if approx:
        qs = [F.percentile_approx(F.col(c), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
              .alias(f"q{i}") for i, c in enumerate(columns)]
        quant = clean.agg(*qs).first()
        qv = {(c, q): (None if quant[f"q{i}"] is None else quant[f"q{i}"][j])
              for i, c in enumerate(columns) for j, q in enumerate((0.25, 0.5, 0.75))}
    else:
        qv = exact_quantiles(clean, columns, [0.25, 0.5, 0.75])
    structs = []
    for i, c in enumerate(columns):
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("std"),
            F.col(f"lo{i}").alias("min"),
            F.lit(qv[(c, 0.25)]).cast("double").alias("q25"),
            F.lit(qv[(c, 0.5)]).cast("double").alias("q50"),
            F.lit(qv[(c, 0.75)]).cast("double").alias("q75"),
            F.col(f"hi{i}").alias("max"),
        ))
    return basics.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile_histogram(df: DataFrame, columns: list[str] | None = None, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins per numeric column, empty bins included.

    The bin edges come from one min/max aggregation (two numbers per column);
    values are then counted with one ``groupBy(column, bin)`` and the counts
    right-joined to the full grid of bins, which has ``bins`` rows per column.
    """
    columns = columns or numeric_columns(df)
    clean = df.select(*[_present(df, c).cast("double").alias(c) for c in columns])
    mm = clean.agg(*[e for i, c in enumerate(columns)
                     for e in (F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"))]).first()
    edges = {}
    for i, c in enumerate(columns):
        lo, hi = mm[f"lo{i}"], mm[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges[c] = (float(lo), float(hi), (float(hi) - float(lo)) / bins)
    if not edges:
        return df.sparkSession.createDataFrame([], "column_name string, bin int, lower double, upper double, n bigint")
    long = clean.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     # least() skips nulls, so a missing value must stay null explicitly.
                     F.when(F.col(c).isNotNull(),
                            F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(w)).cast("int") + 1,
                                    F.lit(bins))).alias("bin"))
            for c, (lo, hi, w) in edges.items()
        ])).alias("s")
    ).select("s.*").where(F.col("bin").isNotNull())
    counted = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.createDataFrame(
        [(c, b, lo + (b - 1) * w, lo + b * w) for c, (lo, hi, w) in edges.items() for b in range(1, bins + 1)],
        "column_name string, bin int, lower double, upper double",
    )
    return grid.join(counted, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def profile_correlation(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r and pair count for every ordered pair of numeric columns.

    Pairwise-complete rows only; r is null for fewer than two pairs or a
    constant column (``try_divide`` instead of a division error). Each
    unordered pair is aggregated once and mirrored.
    """
    columns = columns or numeric_columns(df)
    clean = df.select(*[_present(df, c).cast("double").alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += [
            F.try_divide(F.regr_sxy(F.col(a), F.col(b)),
                         F.sqrt(F.regr_sxx(F.col(a), F.col(b)) * F.regr_syy(F.col(a), F.col(b)))).alias(f"r{k}"),
            F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n{k}"),
        ]
    row = clean.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                F.col(f"r{k}").alias("r"), F.col(f"n{k}").alias("n_pairs")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                    F.col(f"r{k}").alias("r"), F.col(f"n{k}").alias("n_pairs")))
    return row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def top_categories(df: DataFrame, columns: list[str] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of each text column, ties by code point.

    Values are counted with one distributed ``groupBy(column, value)``; the
    rank filter is planned as a window group limit, so each partition keeps
    only its own top ``k`` per column before the final ranking and no task
    ever holds all distinct values of a near-unique column.
    """
    columns = columns or string_columns(df)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                            for c in columns])).alias("s")
    ).select("s.*").where(F.col("value").isNotNull())
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "column_name", "rank", "value", "count"
    )


def annotate_columns(profile: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach each column's dictionary definition (null when it has none)."""
    return profile.join(dictionary.select("column_name", "definition"), "column_name", "left").select(
        "column_name", "position", "data_type", "non_null", "definition"
    )
