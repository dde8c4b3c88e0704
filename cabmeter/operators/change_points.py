"""Lasting shifts in a daily series: the best division of its dates into segments of constant level."""

from __future__ import annotations

import math

import numpy as np

SEGMENT_SCHEMA = "first_date date, last_date date, dates long, rows long, mae double, previous_mae double"
# Costs that differ by less than this share of the series' squared size are equal.
EQUAL = 1e-12


def level_shifts(rows: np.ndarray, errors: np.ndarray, least: int = 7, weight: float = 5.0) -> list[int]:
    """First place of each segment of the best division, by dynamic programming over where the last segment starts.

    A division costs the squared distance of ``errors`` from their segment's mean, weighted by ``rows``, and for each
    segment after the first a price that follows from how much successive errors differ anyway. Segments have at least
    ``least`` places; a shorter series than two of them is one segment. Of equal divisions the one with fewest segments
    wins, then the one with the earliest starts.
    """
    n = len(rows)
    if n < 2 * least:
        return [0] if n else []
    steps = (errors[1:] - errors[:-1]) ** 2 / (1 / rows[1:] + 1 / rows[:-1])
    price = weight * steps.mean() * math.log(n)
    centred = errors - np.average(errors, weights=rows)
    count, total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (rows, rows * centred, rows * centred ** 2))
    equal = EQUAL * float((rows * errors ** 2).sum())
    best: list[tuple[float, list[int]] | None] = [(-price, [])] + [None] * n
    for end in range(least, n + 1):
        starts = np.array([k for k in range(end - least + 1) if best[k] is not None])
        cost = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (count[end] - count[starts])
        cost += price + np.array([best[k][0] for k in starts])
        close = np.flatnonzero(cost <= cost.min() + equal)
        divisions = [(len(best[starts[k]][1]), [*best[starts[k]][1], int(starts[k])], float(cost[k])) for k in close]
        _, division, value = min(divisions)
        best[end] = value, division
    return best[n][1]


def segment_rows(series: list[tuple], least: int = 7) -> list[tuple]:
    """Rows of ``SEGMENT_SCHEMA`` for a series of (date, rows, mae), which may come in any order."""
    series = sorted(series)
    dates, rows, errors = [s[0] for s in series], np.array([float(s[1]) for s in series]), np.array([float(s[2]) for s in series])
    starts = level_shifts(rows, errors, least)
    out, before = [], None
    for start, end in zip(starts, [*starts[1:], len(series)]):
        level = float(np.average(errors[start:end], weights=rows[start:end]))
        out.append((dates[start], dates[end - 1], end - start, int(rows[start:end].sum()), level, before))
        before = level
    return out
