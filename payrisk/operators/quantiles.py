"""Exact order statistics of numeric columns without a global sort.

``exact_quantiles`` returns linearly interpolated quantiles (position
``p * (n - 1)`` of the sorted non-null values, as numpy's default method) and
``order_statistics`` the values at given 0-based ranks. The scan that counts a
column also sketches its distribution, which tells about where each rank lies.
The next scan counts exactly how many values lie below and within these brackets. Only
the few values of a bracket with more than one are then counted in
``buckets`` equal-width buckets, and the bucket that holds the rank is refined
until it has a single value; mostly that takes one or two scans, also for values with a heavy tail.
A sketch that is off costs a scan, never a wrong result. Only counts reach
the driver, whatever the data size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
SKETCH_SIZE = 2048
"""Accuracy of the quantile sketch: a rank is off by about 0.15% of the rows."""
STEPS = 500
"""Steps of the quantiles read from a sketch; a bracket reaches two steps beyond its rank."""

ColumnStats = tuple[int, float | None, float | None, list[float] | None]
"""Non-null count, smallest and largest value, and approximate quantiles in ``STEPS`` even steps."""


@dataclass(frozen=True)
class _Interval:
    """Values from ``lo`` to ``hi`` that hold a wanted rank, with ``below`` values before them."""

    column: str
    lo: float
    hi: float
    below: int


def numeric_value(df: DataFrame, c: str) -> Column:
    """Column ``c`` as double with NaN as null."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def sketched_quantiles(value: Column) -> Column:
    """Aggregate: approximate quantiles of ``value`` in ``STEPS`` even steps; null if there is no value."""
    steps = F.expr(f"array({', '.join(f'{i / STEPS}D' for i in range(STEPS + 1))})")
    return F.when(F.count(value) > 0, F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(value, SKETCH_SIZE), steps))


def column_counts(df: DataFrame, cols: list[str]) -> dict[str, ColumnStats]:
    """Count, range and approximate quantiles of each column in one pass."""
    values = df.select(*[numeric_value(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    aggs = []
    for v in map(F.col, values.columns):
        aggs += [F.count(v), F.min(v), F.max(v), sketched_quantiles(v)]
    row = values.agg(*aggs).first()
    return {c: tuple(row[4 * i : 4 * i + 4]) for i, c in enumerate(cols)}


def _brackets(ranks: list[int], n: int, quantiles: list[float]) -> tuple[tuple[float, float], ...]:
    """Separate, ascending ranges of values in which the ranks should lie."""
    out: list[tuple[float, float]] = []
    for k in sorted(ranks):
        at = k / max(1, n - 1) * STEPS
        lo, hi = quantiles[max(0, math.floor(at) - 2)], quantiles[min(STEPS, math.ceil(at) + 2)]
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return tuple(out)


def _located(df: DataFrame, ranks: dict[str, list[int]], stats: dict[str, ColumnStats]) -> dict[tuple[str, int], _Interval]:
    """The bracket that each rank lies in, by exact counts, or else the column's whole range; in one scan."""
    found = {(c, k): _Interval(c, float(stats[c][1]), float(stats[c][2]), 0) for c, ks in ranks.items() for k in ks}
    brackets = [(c, *bracket) for c, ks in ranks.items() if stats[c][3] for bracket in _brackets(ks, stats[c][0], stats[c][3])]
    if not brackets:
        return found
    values = df.select(*[numeric_value(df, c).alias(f"v{i}") for i, c in enumerate(ranks)])
    value = {c: F.col(f"v{i}") for i, c in enumerate(ranks)}
    counts = values.agg(*[F.count_if(x) for c, lo, hi in brackets for x in (value[c] < F.lit(lo), value[c] <= F.lit(hi))]).first()
    for (c, lo, hi), below, reached in zip(brackets, counts[::2], counts[1::2], strict=True):
        found |= {(c, k): _Interval(c, lo, hi, below) for k in ranks[c] if below <= k < reached}
    return found


def _histogram(df: DataFrame, intervals: list[_Interval], buckets: int) -> dict[_Interval, list]:
    """Count, smallest and largest value of each interval's buckets, ascending, in one scan."""
    columns = list(dict.fromkeys(iv.column for iv in intervals))
    values = df.select(*[numeric_value(df, c).alias(f"v{i}") for i, c in enumerate(columns)])
    entries, some = [], F.lit(False)
    for i, iv in enumerate(intervals):
        v = F.col(f"v{columns.index(iv.column)}")
        inside = (v >= F.lit(iv.lo)) & (v <= F.lit(iv.hi))
        width = iv.hi / buckets - iv.lo / buckets
        bucket = F.least(F.floor((v - F.lit(iv.lo)) / F.lit(width)), F.lit(buckets - 1)) if width else F.when(v > F.lit(iv.lo), 1).otherwise(0)
        entries.append(F.when(inside, F.struct(F.lit(i).alias("i"), bucket.cast("double").alias("cell"), v.alias("v"))))
        some = some | F.coalesce(inside, F.lit(False))
    counts = (
        values.where(some)
        .select(F.explode(F.array(*entries)).alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("s.i", "s.cell")
        .agg(F.count("*").alias("n"), F.min("s.v").alias("lo"), F.max("s.v").alias("hi"))
        .collect()
    )
    out: dict[_Interval, list] = {iv: [] for iv in intervals}
    for row in sorted(counts, key=lambda row: row.cell):
        out[intervals[row.i]].append(row)
    return out


def order_statistics(
    df: DataFrame,
    ranks: dict[str, list[int]],
    stats: dict[str, ColumnStats] | None = None,
    buckets: int = BUCKETS,
) -> dict[tuple[str, int], float]:
    """Value of rank ``k`` (0-based, ascending) among the non-null values of each column."""
    stats = stats or column_counts(df, list(ranks))
    for c, ks in ranks.items():
        for k in ks:
            if not 0 <= k < stats[c][0]:
                raise ValueError(f"rank {k} outside 0..{stats[c][0] - 1} for {c}")
    located = _located(df, ranks, stats)
    answer = {target: iv.lo for target, iv in located.items() if iv.lo == iv.hi}
    open_targets = {target: iv for target, iv in located.items() if iv.lo != iv.hi}
    while open_targets:
        cells = _histogram(df, list(dict.fromkeys(open_targets.values())), buckets)
        still_open: dict[tuple[str, int], _Interval] = {}
        for (c, k), iv in open_targets.items():
            seen = iv.below
            for cell in cells[iv]:
                if seen + cell.n > k:
                    if cell.lo == cell.hi:
                        answer[(c, k)] = float(cell.lo)
                    else:
                        still_open[(c, k)] = _Interval(c, cell.lo, cell.hi, seen)
                    break
                seen += cell.n
            else:
                raise RuntimeError(f"rank {k} of {c} not found; the input changed between passes")
        open_targets = still_open
    return answer


def lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation between ``a`` and ``b``, stable at both ends."""
    d = b - a
    return b - d * (1.0 - t) if t >= 0.5 else a + d * t


def quantile_ranks(n: int, p: float) -> tuple[int, int, float]:
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo, min(lo + 1, n - 1), pos - lo


def exact_quantiles(
    df: DataFrame,
    cols: list[str],
    probs: list[float],
    stats: dict[str, ColumnStats] | None = None,
) -> dict[str, dict[float, float | None]]:
    """``{col: {p: quantile}}`` with linear interpolation; None for an empty column."""
    stats = stats or column_counts(df, cols)
    ranks: dict[str, list[int]] = {}
    for c in cols:
        n = stats[c][0]
        if n:
            ks = set()
            for p in probs:
                lo, hi, _ = quantile_ranks(n, p)
                ks.update((lo, hi))
            ranks[c] = sorted(ks)
    values = order_statistics(df, ranks, stats) if ranks else {}
    out: dict[str, dict[float, float | None]] = {}
    for c in cols:
        n = stats[c][0]
        out[c] = {}
        for p in probs:
            if not n:
                out[c][p] = None
                continue
            lo, hi, t = quantile_ranks(n, p)
            out[c][p] = lerp(values[(c, lo)], values[(c, hi)], t)
    return out
