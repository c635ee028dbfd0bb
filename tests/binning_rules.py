"""A pandas statement of the monotonic binning rules, used to check the Spark version."""

from __future__ import annotations

import numpy as np


def _rows_of(x, y, k):
    edges = sorted(set(np.quantile(x, [j / k for j in range(1, k)])))
    idx = np.searchsorted(np.array(edges), x, side="left") + 1  # right-closed bins
    rows = []
    for b in sorted(set(idx)):
        m = idx == b
        rows.append((b, int(m.sum()), int(y[m].sum())))
    return edges, rows


def _monotonic(rates):
    return (all(b > a for a, b in zip(rates, rates[1:]))
            or all(b < a for a, b in zip(rates, rates[1:])))


def brute_bins(pdf, cols, label, max_bins=20, min_bins=2, few=5):
    """(feature, bin, lower, upper, n, events, k) rows, computed column by column."""
    out = []
    for c in cols:
        x = pdf[c].astype(float)
        y = pdf[label]
        nul = x.isna()
        xs, ys = x[~nul].values, y[~nul].values
        vals = sorted(set(xs))
        if len(vals) <= few:
            if nul.any():
                out.append((c, 0, None, None, int(nul.sum()), int(y[nul].sum()), 0))
            for i, v in enumerate(vals):
                m = xs == v
                out.append((c, i + 1, v, v, int(m.sum()), int(ys[m].sum()), 0))
            continue
        chosen = min_bins
        for k in range(max_bins, min_bins - 1, -1):
            _, rows = _rows_of(xs, ys, k)
            if _monotonic([ev / n for _, n, ev in rows]):
                chosen = k
                break
        edges, rows = _rows_of(xs, ys, chosen)
        if nul.any():
            out.append((c, 0, None, None, int(nul.sum()), int(y[nul].sum()), chosen))
        for i, (b, n, ev) in enumerate(rows):
            out.append((c, i + 1, edges[b - 2] if b >= 2 else None,
                        edges[b - 1] if b <= len(edges) else None, n, ev, chosen))
    return out
