"""Standardization to zero mean and unit population deviation.

A constant column keeps its value as the mean and 1 as the scale, so it maps to
0 exactly instead of drifting by the rounding error of an average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_standard_scale(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float]]:
    """Mean and scale of each column in one pass; returns ``{col: (mean, scale)}``."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x), F.stddev_pop(x), F.min(x), F.max(x)]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        mean, std, lo, hi = row[4 * i : 4 * i + 4]
        if lo is None:
            out[c] = (None, 1.0)
        elif lo == hi or not std:
            out[c] = (float(lo), 1.0)
        else:
            out[c] = (float(mean), float(std))
    return out


def standard_scale(c: Column, mean: float | None, scale: float) -> Column:
    """``(c - mean) / scale`` with literals from a fitted scale."""
    if mean is None:
        return F.lit(None).cast("double")
    return (c.cast("double") - F.lit(mean)) / F.lit(scale)
