"""Plain NumPy versions of the smoothing, binning and box statistics, for comparison."""

from __future__ import annotations

import math

import numpy as np


def _loess_weights(x: np.ndarray, x0: float, span: float):
    n = len(x)
    q = math.floor(n * span + 1e-5)
    if q <= 0:
        return None
    d = np.abs(x - x0)
    h = np.sort(d)[q - 1]
    inside = d < h
    if h <= 0 or len(np.unique(x[inside])) < 3:
        return None
    u = np.where(inside, (x - x0) / h, 0.0)
    w = np.where(inside, (1 - np.abs(u) ** 3) ** 3, 0.0)
    design = np.stack([np.ones(n), u, u * u], axis=1)
    gram = design.T @ (w[:, None] * design)
    # Row weights l with fit = l @ y (the intercept of the local quadratic).
    return np.linalg.solve(gram, (design * w[:, None]).T)[0]


def loess(x, y, span: float, points: int = 80):
    """(x0, fit) at ``points`` evenly spaced values; fit None where undefined."""
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    lo, hi = x.min(), x.max()
    out = []
    for i in range(points):
        x0 = lo + i * (hi - lo) / (points - 1)
        lw = _loess_weights(x, x0, span)
        out.append((x0, None if lw is None else float(lw @ y)))
    return out


def loess_band(x, y, span: float, z: float, points: int = 80):
    """(x0, fit, band_se) with s^2 = RSS / (n - 2 tr L + tr L L')."""
    x = np.asarray(x, float)
    y = np.asarray(y, float)
    n = len(x)
    rows = [_loess_weights(x, xi, span) for xi in x]
    s = None
    if all(r is not None for r in rows):
        big_l = np.stack(rows)
        rss = float(((y - big_l @ y) ** 2).sum())
        delta = n - 2 * np.trace(big_l) + float((big_l * big_l).sum())
        if delta > 0:
            s = math.sqrt(max(rss, 0.0) / delta)
    lo, hi = x.min(), x.max()
    out = []
    for i in range(points):
        x0 = lo + i * (hi - lo) / (points - 1)
        lw = _loess_weights(x, x0, span)
        if lw is None:
            out.append((x0, None, None))
        else:
            se = None if s is None else s * math.sqrt(float(lw @ lw))
            out.append((x0, float(lw @ y), se))
    return out


def fixed_bins(values, width: float) -> dict[int, int]:
    bins = [math.ceil((v - width / 2) / width - 1e-8) for v in values]
    counts = {b: 0 for b in range(min(bins), max(bins) + 1)}
    for b in bins:
        counts[b] += 1
    return counts


def sturges_bins(values) -> list[tuple[float, float, int]]:
    """(lower, upper, count) per bin by the rule stated in the job's docstring."""
    n = len(values)
    lo, hi = min(values), max(values)
    if lo == hi:
        return [(lo, lo, n)]
    k = math.ceil(math.log2(n) + 1)
    raw = (hi - lo) / k
    e = math.floor(math.log10(raw))
    c = raw / 10.0 ** e
    step = 1.0 if c <= 1.4 else 2.0 if c <= 2.8 else 5.0 if c <= 7.0 else 10.0
    w = step * 10.0 ** e
    first, last = math.floor(lo / w), max(math.ceil(hi / w), math.floor(lo / w) + 1)
    counts = {b: 0 for b in range(first, last)}
    for v in values:
        b = math.floor(lo / w + 1e-7) if v == lo else math.ceil(v / w - 1e-7) - 1
        counts[min(max(b, first), last - 1)] += 1
    return [(b * w, (b + 1) * w, c) for b, c in sorted(counts.items())]


def box(values) -> dict:
    v = np.sort(np.asarray(values, float))
    q1, med, q3 = np.percentile(v, [25, 50, 75])
    iqr = q3 - q1
    inner = v[(v >= q1 - 1.5 * iqr) & (v <= q3 + 1.5 * iqr)]
    return {
        "n": len(v),
        "mean_error": float(v.mean()),
        "q1": float(q1),
        "median": float(med),
        "q3": float(q3),
        "whisker_low": float(min(inner.min(), q1)) if len(inner) else float(q1),
        "whisker_high": float(max(inner.max(), q3)) if len(inner) else float(q3),
        "n_outliers": int(len(v) - len(inner)),
    }


def total_distribution(probs, weights, offset: int) -> dict[int, float]:
    """Exact distribution of offset + sum of weights of independent Bernoulli units."""
    dist = {offset: 1.0}
    for p, w in zip(probs, weights):
        nxt: dict[int, float] = {}
        for t, pr in dist.items():
            nxt[t] = nxt.get(t, 0.0) + pr * (1 - p)
            nxt[t + w] = nxt.get(t + w, 0.0) + pr * p
        dist = nxt
    return dist
