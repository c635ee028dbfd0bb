"""Exact quantiles without sorting a whole column in one task.

A global ``percentile`` aggregate holds every distinct value of a column in
one task, which does not survive a billion-row column. Instead:

1. One pass computes each column's count and approximate quantiles
   (``percentile_approx``, rank error at most ``n / accuracy``); two
   approximate values per target bracket the exact rank with a margin.
   Overlapping brackets of a column are merged into disjoint intervals.
2. A second pass puts every value in a segment: a gap between intervals
   (only counted) or an interval (counted per distinct value). One
   ``groupBy(column, segment, value)`` with partial aggregation produces a
   table whose size is set by the interval widths, not by the data size.
3. Segment totals (a few per target) give each interval's starting rank; a
   window per interval, over that interval's few values, finds the values at
   the ranks around ``q (n - 1)``, which are interpolated linearly.

Should a bracket miss its rank, the column is searched again in wider ones. Only a few numbers per target reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def segment_of(x: Column, bounds: list[float]) -> Column:
    """Number of bounds at or below ``x`` (bounds sorted ascending), as int.

    The bounds are one literal array, so the expression stays small whatever
    their number.
    """
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= x))


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
    slack: float = 1.0,
) -> dict[tuple[str, float], float | None]:
    """Exact, linearly interpolated quantiles of the non-null values of each column.

    For probability q the result is the value at position q (n - 1) of the
    sorted values, counting from 0, interpolated between neighbours. A column
    with no value gives None. NaN must have been made null beforehand.
    """
    uprobs = sorted(set(float(p) for p in probs))
    result: dict[tuple[str, float], float | None] = {(c, q): None for c in columns for q in uprobs}
    if not columns or not uprobs:
        return result
    xs = {c: F.col(c).cast("double") for c in columns}
    counts_row = df.agg(*[F.count(xs[c]).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    counts = {c: int(counts_row[f"n{i}"]) for i, c in enumerate(columns)}
    live = [c for c in columns if counts[c] > 0]
    if not live:
        return result

    # Pass 1: approximate values at the bracket probabilities.
    plan = {}
    aggs = []
    for i, c in enumerate(live):
        n = counts[c]
        margin = slack * (2.0 / ACCURACY + 1.0 / n)
        tg = []
        for q in uprobs:
            pos = q * (n - 1)
            k0, k1 = math.floor(pos), math.ceil(pos)
            tg.append((q, pos, k0, k1, max(0.0, k0 / n - margin), min(1.0, (k1 + 1) / n + margin)))
        plan[c] = tg
        bp = [p for t in tg for p in (t[4], t[5])]
        aggs.append(F.percentile_approx(xs[c], F.array(*[F.lit(p) for p in bp]), ACCURACY).alias(f"a{i}"))
    approx = df.agg(*aggs).first()

    # Merge brackets into disjoint intervals per column.
    intervals: dict[str, list[list[float]]] = {}
    target_interval: dict[tuple[str, float], int] = {}
    for i, c in enumerate(live):
        vals = approx[f"a{i}"]
        raw = []
        for j, (q, pos, k0, k1, pl, ph) in enumerate(plan[c]):
            lo = -math.inf if pl <= 0.0 else float(vals[2 * j])
            hi = math.inf if ph >= 1.0 else float(vals[2 * j + 1])
            raw.append((lo, hi, q))
        raw.sort()
        merged: list[list[float]] = []
        owner = {}
        for lo, hi, q in raw:
            if merged and lo <= math.nextafter(merged[-1][1], math.inf):
                merged[-1][1] = max(merged[-1][1], hi)
            else:
                merged.append([lo, hi])
            owner[q] = len(merged) - 1
        intervals[c] = merged
        for q, idx in owner.items():
            target_interval[(c, q)] = idx

    # Pass 2: segment every value; keep distinct values only inside intervals.
    structs = []
    for ci, c in enumerate(live):
        bounds = []
        for lo, hi in intervals[c]:
            bounds += [lo, math.nextafter(hi, math.inf) if hi != math.inf else math.inf]
        finite = [b for b in bounds if b != math.inf]
        seg = segment_of(xs[c], finite)
        structs.append(F.struct(F.lit(ci).alias("ci"), seg.alias("seg"),
                                F.when(seg % 2 == 1, xs[c]).alias("v"), xs[c].isNotNull().alias("present")))
    long = df.select(F.explode(F.array(*structs)).alias("s")).select("s.*").where("present")
    counted = long.groupBy("ci", "seg", "v").agg(F.count(F.lit(1)).alias("cnt")).cache()
    try:
        totals = counted.groupBy("ci", "seg").agg(F.sum("cnt").alias("t")).collect()
        by_col: dict[int, dict[int, int]] = {}
        for r in totals:
            by_col.setdefault(r["ci"], {})[r["seg"]] = int(r["t"])
        targets = []
        for ci, c in enumerate(live):
            seg_tot = by_col.get(ci, {})
            for tid_q in plan[c]:
                q, pos, k0, k1 = tid_q[0], tid_q[1], tid_q[2], tid_q[3]
                seg = 2 * target_interval[(c, q)] + 1
                base = sum(t for s, t in seg_tot.items() if s < seg)
                targets.append((len(targets), ci, seg, base, k0, k1, c, q, pos))
        meta = df.sparkSession.createDataFrame(
            [(t[0], t[1], t[2], t[3], t[4], t[5]) for t in targets],
            "tid int, ci int, seg int, base long, k0 long, k1 long",
        )
        w = Window.partitionBy("ci", "seg").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = (counted.where(F.col("v").isNotNull())
                  .withColumn("run", F.sum("cnt").over(w)))
        joined = ranked.join(F.broadcast(meta), ["ci", "seg"])
        upto = F.col("base") + F.col("run")
        start = upto - F.col("cnt")
        picked = joined.groupBy("tid").agg(
            F.min(F.when((start <= F.col("k0")) & (upto > F.col("k0")), F.col("v"))).alias("v0"),
            F.min(F.when((start <= F.col("k1")) & (upto > F.col("k1")), F.col("v"))).alias("v1"),
        ).collect()
    finally:
        counted.unpersist()
    found = {r["tid"]: r for r in picked}
    missed = set()
    for tid, ci, seg, base, k0, k1, c, q, pos in targets:
        r = found.get(tid)
        if r is None or r["v0"] is None or r["v1"] is None:
            missed.add(c)
            continue
        v0, v1 = float(r["v0"]), float(r["v1"])
        result[(c, q)] = v0 + (pos - k0) * (v1 - v0)
    if missed:  # a bracket missed its rank: look again in a wider one
        again = exact_quantiles(df, sorted(missed), uprobs, 8 * slack)
        result.update(again)
    return result
