"""Monotonic quantile binning of numeric features against a 0/1 label.

For each numeric column: nulls form bin 0. A column with at most 5 distinct
values gets one bin per value (k = 0). Otherwise, for k = 20 down to 2, the
edges are the exact j/k quantiles (j = 1..k-1, duplicates merged), bins are
(-inf, e1], (e1, e2], ..., (e_last, +inf), empty bins are dropped, and the
first k whose bins have strictly increasing or strictly decreasing label-1
rates is chosen (k = 2 if none is).

The work is distributed: values are first reduced to (feature, value) counts,
all candidate edges come from one exact-quantile computation, and every
candidate k is scored in one ``groupBy(feature, k, bin)``. Only per-bin
counts (at most 11 x 19 x 20 rows) reach the driver to choose k.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kredo.functions.quantiles import exact_quantiles
from kredo.functions.search import with_count_upto

BIN_SCHEMA = "feature string, bin int, lower double, upper double, n bigint, events bigint, k int"


def _probs(max_bins: int, min_bins: int) -> list[float]:
    return sorted({float(Fraction(j, k)) for k in range(min_bins, max_bins + 1) for j in range(1, k)})


def _edges(q: dict, c: str, k: int) -> list[float]:
    vals = [q[(c, float(Fraction(j, k)))] for j in range(1, k)]
    return sorted(set(v for v in vals if v is not None))


def _bin_of(x: Column, edges: list[float]) -> Column:
    """1 + number of edges strictly below x: bins are right-closed.

    The edges are one literal array, so the expression stays small.
    """
    if not edges:
        return F.lit(1)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.size(F.filter(arr, lambda e: e < x)) + 1


def _monotonic(rates: list[float]) -> bool:
    inc = all(b > a for a, b in zip(rates, rates[1:]))
    dec = all(b < a for a, b in zip(rates, rates[1:]))
    return inc or dec


class BinningModel:
    """Chosen bins per feature: edges for quantile bins, values for few-valued columns."""

    def __init__(self, rows: list[tuple], edges: dict[str, list[float]], values: dict[str, list[float]]):
        self.rows = rows          # (feature, bin, lower, upper, n, events, k)
        self.edges = edges        # feature -> chosen edges (quantile bins)
        self.values = values      # feature -> sorted distinct values (one bin per value)

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.rows, BIN_SCHEMA)

    def bin_expr(self, feature: str) -> Column:
        """Bin number of a row's value: 0 for null, else the bin it falls in.

        Bins are numbered in value order after empty ones were dropped, so a
        value in a bin that was empty at fit time gets the number of the next
        kept bin's position, which is consistent for the fitted rows.
        """
        x = F.col(feature).cast("double")
        if feature in self.values:
            vals = self.values[feature]
            e = F.lit(None).cast("int")
            for i, v in enumerate(vals):
                e = F.when(x == F.lit(v), F.lit(i + 1)).otherwise(e)
            return F.when(x.isNull(), F.lit(0)).otherwise(e)
        edges = self.edges[feature]
        raw = _bin_of(x, edges)
        # Raw bin index (1 .. len(edges) + 1) to kept-bin number; 0 marks a bin
        # that was empty when fitted (such values join no fitted group).
        kept = {}
        for r in self.rows:
            if r[0] == feature and r[1] > 0:
                raw_idx = (edges.index(r[3]) + 1) if r[3] is not None else len(edges) + 1
                kept[raw_idx] = r[1]
        lookup = F.array(*[F.lit(kept.get(i, 0)) for i in range(1, len(edges) + 2)])
        return F.when(x.isNull(), F.lit(0)).otherwise(F.element_at(lookup, raw))


def fit_monotonic_bins(df: DataFrame, columns: list[str], label: str, max_bins: int = 20,
                       min_bins: int = 2, few_values: int = 5) -> BinningModel:
    """Fit monotonic bins for each numeric column of ``df`` against ``label``."""
    spark = df.sparkSession
    y = F.col(label)
    long = df.select(
        y.alias("_y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                            for c in columns])).alias("s"),
    ).select("s.feature", "s.x", "_y")
    # nan_to_null is unnecessary: customer features are never NaN, and NaN would sort above all values.
    vc = long.groupBy("feature", "x").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_y") == 1).alias("events")
    ).cache()
    try:
        per_feature = {r["feature"]: r for r in vc.groupBy("feature").agg(
            F.count("x").alias("distinct"),
            F.sum(F.when(F.col("x").isNull(), F.col("n"))).alias("null_n"),
            F.sum(F.when(F.col("x").isNull(), F.col("events"))).alias("null_events"),
        ).collect()}
        rows: list[tuple] = []
        values: dict[str, list[float]] = {}
        edges_by: dict[str, list[float]] = {}
        few = [c for c in columns if per_feature.get(c) is not None and per_feature[c]["distinct"] <= few_values]
        many = [c for c in columns if c not in few and per_feature.get(c) is not None]
        for c in columns:
            r = per_feature.get(c)
            if r is not None and r["null_n"]:
                rows.append((c, 0, None, None, int(r["null_n"]), int(r["null_events"] or 0),
                             0 if c in few else None))
        if few:
            for r in vc.where(F.col("feature").isin(few) & F.col("x").isNotNull()).orderBy("feature", "x").collect():
                vals = values.setdefault(r["feature"], [])
                vals.append(r["x"])
                rows.append((r["feature"], len(vals), r["x"], r["x"], int(r["n"]), int(r["events"]), 0))
        if many:
            q = exact_quantiles(df.select(*[F.col(c).cast("double").alias(c) for c in many]), many,
                                _probs(max_bins, min_bins))
            ks = list(range(max_bins, min_bins - 1, -1))
            cand = {(c, k): _edges(q, c, k) for c in many for k in ks}
            # Every candidate edge of a column, across all k: counting values in the
            # fine bins between consecutive edges scores every k in one pass, since
            # each k's bins are unions of consecutive fine bins.
            fine = {c: sorted({e for k in ks for e in cand[(c, k)]}) for c in many}
            edges_of = spark.createDataFrame([(c, fine[c]) for c in many], "feature string, _edges array<double>")
            placed = with_count_upto(vc.where("x is not null").join(F.broadcast(edges_of), "feature"), "_below", "_edges", "x",
                                     max(map(len, fine.values())), strict=True)
            scored = (
                placed.groupBy("feature", (F.col("_below") + 1).alias("fine"))
                .agg(F.sum("n").alias("n"), F.sum("events").alias("events"))
                .collect()
            )
            fine_counts: dict[str, dict[int, tuple[int, int]]] = {}
            for r in scored:
                fine_counts.setdefault(r["feature"], {})[r["fine"]] = (int(r["n"]), int(r["events"]))
            for c in many:
                fc = fine_counts.get(c, {})

                def bins_for(k):
                    edges = cand[(c, k)]
                    acc: dict[int, list[int]] = {}
                    for f_idx, (n, ev) in fc.items():
                        # fine bin f covers (fine[f-2], fine[f-1]]; its k-bin is
                        # 1 + number of k-edges below its upper end.
                        upper = fine[c][f_idx - 1] if f_idx <= len(fine[c]) else math.inf
                        b = 1 + sum(1 for e in edges if e < upper)
                        a = acc.setdefault(b, [0, 0])
                        a[0] += n
                        a[1] += ev
                    return sorted((b, n, ev) for b, (n, ev) in acc.items() if n > 0)

                chosen = min_bins
                for k in ks:
                    if _monotonic([ev / n for _, n, ev in bins_for(k)]):
                        chosen = k
                        break
                edges = cand[(c, chosen)]
                edges_by[c] = edges
                for i, (b, n, ev) in enumerate(bins_for(chosen)):
                    lower = edges[b - 2] if b >= 2 else None
                    upper = edges[b - 1] if b <= len(edges) else None
                    rows.append((c, i + 1, lower, upper, n, ev, chosen))
        # bin 0 rows of quantile-binned features carry the chosen k as well
        ks_of = {r[0]: r[6] for r in rows if r[1] > 0}
        rows = [(r[0], r[1], r[2], r[3], r[4], r[5], ks_of.get(r[0], r[6] if r[6] is not None else 0))
                if r[1] == 0 else r for r in rows]
        return BinningModel(rows, edges_by, values)
    finally:
        vc.unpersist()
