"""Column profiles of a table: counts, moments, quartiles, outliers, histograms.

Every statistic is an aggregation that combines map-side (counts, sums,
central moments) or a histogram-refined order statistic (quartiles), so the
work per pass is one scan of the projected columns and only per-column
results reach the driver. NaN counts as null throughout.

Text-column statistics group the values of each column; a value shared by a
third of the rows is pre-counted per partition before the shuffle.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from payrisk.operators.quantiles import column_counts, exact_quantiles, numeric_value, sketched_quantiles

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)
QUARTILES = [0.25, 0.5, 0.75]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def column_kind(dtype) -> str:
    if isinstance(dtype, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dtype, StringType):
        return "categorical"
    return "other"


def present(df: DataFrame, c: str) -> Column:
    """The column with NaN as null (floating columns only)."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (FloatType, DoubleType)):
        return F.when(~F.isnan(F.col(c)), F.col(c))
    return F.col(c)


def schema_rows(df: DataFrame) -> DataFrame:
    """position, column_name, data_type and kind of every column."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), column_kind(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, kind string")


def long_counts(df: DataFrame, cols: list[str], name: str = "non_null_count") -> DataFrame:
    """One aggregation pass turned into (column_name, count) rows."""
    row = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(present(df, c)).alias(name)) for c in cols])
    return df.agg(row.alias("r"), F.count("*").alias("row_count")).select(F.inline("r"), "row_count")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: type, non-null count, and the table's row and column counts."""
    counts = long_counts(df, df.columns)
    return (
        schema_rows(df)
        .join(counts, "column_name")
        .select(
            "position",
            "column_name",
            "data_type",
            F.col("non_null_count").cast("bigint"),
            F.col("row_count").cast("bigint"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        .orderBy("position")
    )


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one null: count, half-even percentage and rank."""
    counts = long_counts(df, df.columns).join(schema_rows(df).select("column_name", "position"), "column_name")
    missing = counts.select(
        "column_name", "position", (F.col("row_count") - F.col("non_null_count")).alias("missing_count"), "row_count"
    ).where(F.col("missing_count") > 0)
    order = Window.orderBy(F.desc("missing_count"), F.asc("position"))
    return missing.select(
        "column_name",
        F.col("missing_count").cast("bigint"),
        F.bround(F.col("missing_count") * 100.0 / F.col("row_count"), 2).alias("missing_pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, count) of every distinct non-null value.

    Each column is read and counted on its own, so a task holds the values of one column at a time.
    """
    counts = []
    for c in cols:
        values = df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value")).agg(F.count("*").alias("count"))
        counts.append(values.select(F.lit(c).alias("column_name"), "value", "count"))
    return reduce(DataFrame.unionAll, counts)


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, distinct, most frequent value (smallest on a tie) and its frequency."""
    counts = value_counts(df, cols)
    per = counts.groupBy("column_name").agg(
        F.sum("count").alias("count"),
        F.count("*").alias("distinct"),
        F.min_by(F.col("value"), F.struct(-F.col("count"), F.col("value"))).alias("top"),
        F.max("count").alias("freq"),
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "position int, column_name string")
    return (
        names.join(per, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
            "top",
            F.col("freq").cast("bigint").alias("freq"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def top_values(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each column; ties to the smaller value.

    The rank filter becomes a per-partition group limit before the shuffle, so
    a column with as many values as rows sends only ``k`` per partition on.
    """
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return (
        value_counts(df, cols)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"))
    )


def approx_distinct(df: DataFrame, cols: list[str], rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct counts, within ``rsd`` relative standard deviation."""
    row = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.approx_count_distinct(F.col(c), rsd).cast("double").alias("approx_distinct"))
            for c in cols
        ]
    )
    return df.agg(row.alias("r")).select(F.inline("r"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly one distinct non-null value, and that value as text.

    Two extremes decide it: min equals max. Both combine map-side.
    """
    aggs = []
    for c in df.columns:
        v = present(df, c)
        aggs += [F.min(v).cast("string"), F.max(v).cast("string"), F.count(v)]
    row = df.agg(*aggs).first()
    out = []
    for i, c in enumerate(df.columns):
        lo, hi, n = row[3 * i], row[3 * i + 1], row[3 * i + 2]
        if n and lo == hi:
            out.append((c, lo))
    return df.sparkSession.createDataFrame(out, "column_name string, value string")


def class_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Count, half-even percentage and rank (ties to the smaller class) per class."""
    counts = df.where(present(df, label_col).isNotNull()).groupBy(label_col).agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    order = Window.orderBy(F.desc("count"), F.asc(label_col))
    return counts.select(
        F.col(label_col),
        F.col("count").cast("bigint").alias("count"),
        F.bround(F.col("count") * 100.0 / total, 2).alias("pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def moments(df: DataFrame, cols: list[str], quantiles: bool = False) -> dict[str, dict]:
    """count, mean, sample std, min, max, population skewness and, if asked for, approximate quantiles in one pass."""
    aggs = []
    for c in cols:
        v = numeric_value(df, c)
        aggs += [F.count(v), F.avg(v), F.stddev_samp(v), F.min(v), F.max(v), F.skewness(v), sketched_quantiles(v) if quantiles else F.lit(None)]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        n, mean, std, lo, hi, g, sketch = row[7 * i : 7 * i + 7]
        out[c] = {"count": int(n), "mean": mean, "std": std if n >= 2 else None, "min": lo, "max": hi, "g": g, "quantiles": sketch}
    return out


def corrected_skew(n: int, g: float | None, lo, hi) -> float | None:
    """Bias-corrected sample skewness G1 from the population skewness g1."""
    if n < 3:
        return None
    if lo == hi:
        return 0.0
    if g is None or math.isnan(g):
        return None
    return g * math.sqrt(n * (n - 1)) / (n - 2)


def describe_numeric(df: DataFrame, cols: list[str]) -> list[dict]:
    """count, mean, std, min, quartiles and max of each numeric column."""
    m = moments(df, cols, quantiles=True)
    stats = {c: (m[c]["count"], m[c]["min"], m[c]["max"], m[c]["quantiles"]) for c in cols}
    q = exact_quantiles(df, cols, QUARTILES, stats)
    rows = []
    for c in cols:
        s = m[c]
        rows.append(
            {
                "column_name": c,
                "count": s["count"],
                "mean": s["mean"],
                "std": s["std"],
                "min": None if s["min"] is None else float(s["min"]),
                "q25": q[c][0.25],
                "q50": q[c][0.5],
                "q75": q[c][0.75],
                "max": None if s["max"] is None else float(s["max"]),
                "skew": corrected_skew(s["count"], s["g"], s["min"], s["max"]),
            }
        )
    return rows


def fences(q25: float, q75: float, k: float = 1.5) -> tuple[float, float]:
    iqr = q75 - q25
    return q25 - k * iqr, q75 + k * iqr


def outlier_counts(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> dict[str, int]:
    """Values strictly outside each column's (lower, upper) fences, one pass."""
    if not bounds:
        return {}
    aggs = []
    for c, (lo, hi) in bounds.items():
        v = numeric_value(df, c)
        aggs.append(F.count(F.when((v < F.lit(lo)) | (v > F.lit(hi)), v)))
    row = df.agg(*aggs).first()
    return {c: int(row[i]) for i, c in enumerate(bounds)}


def boxplot_rows(df: DataFrame, cols: list[str]) -> list[dict]:
    """Quartiles, whiskers and points beyond them; two passes after the quartiles."""
    stats = column_counts(df, cols)
    present_cols = [c for c in cols if stats[c][0]]
    q = exact_quantiles(df, present_cols, QUARTILES, stats)
    bounds = {c: fences(q[c][0.25], q[c][0.75]) for c in present_cols}
    aggs = []
    for c in present_cols:
        v = numeric_value(df, c)
        lo, hi = bounds[c]
        aggs += [F.min(F.when(v >= F.lit(lo), v)), F.max(F.when(v <= F.lit(hi), v))]
    row = df.agg(*aggs).first() if aggs else []
    whiskers = {}
    for i, c in enumerate(present_cols):
        least, greatest = row[2 * i], row[2 * i + 1]
        lw = q[c][0.25] if least is None else min(q[c][0.25], float(least))
        uw = q[c][0.75] if greatest is None else max(q[c][0.75], float(greatest))
        whiskers[c] = (lw, uw)
    aggs = []
    for c in present_cols:
        v = numeric_value(df, c)
        lw, uw = whiskers[c]
        aggs.append(F.count(F.when((v < F.lit(lw)) | (v > F.lit(uw)), v)))
    row = df.agg(*aggs).first() if aggs else []
    return [
        {
            "column_name": c,
            "q25": q[c][0.25],
            "q50": q[c][0.5],
            "q75": q[c][0.75],
            "lower_whisker": whiskers[c][0],
            "upper_whisker": whiskers[c][1],
            "n_beyond": int(row[i]),
        }
        for i, c in enumerate(present_cols)
    ]


def auto_bins(n: int, lo: float, hi: float, q25: float, q75: float) -> tuple[float, float, int]:
    """(first edge, last edge, bin count) of the automatic equal-width rule.

    The width is the smaller of the Sturges width and the larger of the
    Freedman-Diaconis and square-root widths; a constant column gets one bin
    of width 1 around its value.
    """
    if lo == hi:
        return lo - 0.5, hi + 0.5, 1
    r = hi - lo
    fd = 2.0 * (q75 - q25) / n ** (1.0 / 3.0)
    sqrt_w = r / (2.0 * math.sqrt(n))
    sturges = r / (math.log2(n) + 1.0)
    width = min(max(fd, sqrt_w), sturges)
    return lo, hi, int(math.ceil(r / width))


def bin_index(v: Column, first: float, last: float, k: int) -> Column:
    """Bin of ``v`` among ``k`` equal bins; the last bin is closed.

    The index from the scaled offset is corrected against the edges
    ``first + i * (last - first) / k`` so that every value lands in the bin
    whose edges enclose it.
    """
    step = (last - first) / k
    raw = F.floor((v - F.lit(first)) * F.lit(k / (last - first))).cast("int")
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(k - 1))
    lower_edge = F.lit(first) + idx.cast("double") * F.lit(step)
    idx = F.when(v < lower_edge, idx - 1).otherwise(idx)
    upper_edge = F.lit(first) + (idx + 1).cast("double") * F.lit(step)
    return F.when((v >= upper_edge) & (idx != k - 1), idx + 1).otherwise(idx)


def histogram(df: DataFrame, cols: list[str]) -> tuple[DataFrame, dict[str, tuple[float, float, int]]]:
    """Per (column, bin): edges and count, empty bins included; and the bin plan."""
    spark = df.sparkSession
    stats = column_counts(df, cols)
    present_cols = [c for c in cols if stats[c][0]]
    q = exact_quantiles(df, present_cols, [0.25, 0.75], stats)
    plan = {c: auto_bins(stats[c][0], stats[c][1], stats[c][2], q[c][0.25], q[c][0.75]) for c in present_cols}
    if not plan:
        empty = "column_name string, bin int, lower double, upper double, count bigint"
        return spark.createDataFrame([], empty), plan
    cells = []
    for c, (first, last, k) in plan.items():
        v = numeric_value(df, c)
        cells.append(F.when(v.isNotNull(), F.struct(F.lit(c).alias("column_name"), bin_index(v, first, last, k).alias("bin"))))
    counts = (
        df.select(F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("s"))
        .groupBy("s.column_name", "s.bin")
        .agg(F.count("*").alias("count"))
    )
    grid = spark.createDataFrame(
        [(c, first, last, k) for c, (first, last, k) in plan.items()], "column_name string, first double, last double, k int"
    ).select("column_name", "first", "last", "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    step = (F.col("last") - F.col("first")) / F.col("k")
    out = grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int"),
        (F.col("first") + F.col("bin") * step).alias("lower"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("last")).otherwise(F.col("first") + (F.col("bin") + 1) * step).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return out, plan


def kde_curve(df: DataFrame, cols: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points per column.

    Bandwidth is Scott's rule, ``s * n ** (-1/5)``; the curve is scaled by
    ``n * w``, ``w`` the column's histogram bin width, to sit on the
    histogram's counts. Rows are first reduced to distinct (column, value,
    weight) pairs, which combine map-side; each Arrow batch of pairs then adds
    its weighted kernels at every point with numpy, and the per-batch partial
    sums are added up by a final grouped aggregation.
    """
    import numpy as np
    import pandas as pd

    spark = df.sparkSession
    m = moments(df, cols)
    _, plan = histogram(df, cols)
    setup = {}
    for c in cols:
        s = m[c]
        if s["count"] >= 2 and s["min"] < s["max"]:
            first, last, k = plan[c]
            h = s["std"] * s["count"] ** (-0.2)
            setup[c] = (float(s["min"]), float(s["max"]), h, s["count"], (last - first) / k)
    if not setup:
        return spark.createDataFrame([], "column_name string, point int, x double, density double")
    cells = [
        F.when(numeric_value(df, c).isNotNull(), F.struct(F.lit(c).alias("column_name"), numeric_value(df, c).alias("v")))
        for c in setup
    ]
    weighted = (
        df.select(F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("s"))
        .groupBy("s.column_name", "s.v")
        .agg(F.count("*").cast("double").alias("w"))
    )
    grid = {c: np.linspace(lo, hi, points) for c, (lo, hi, _, _, _) in setup.items()}
    bandwidth = {c: h for c, (_, _, h, _, _) in setup.items()}

    def partial_sums(batches):
        for pdf in batches:
            parts = []
            for c, g in pdf.groupby("column_name"):
                x = grid[c]
                h = bandwidth[c]
                total = np.zeros(points)
                v = g["v"].to_numpy()
                w = g["w"].to_numpy()
                for start in range(0, len(v), 2048):
                    z = (x[None, :] - v[start : start + 2048, None]) / h
                    total += (w[start : start + 2048, None] * np.exp(-0.5 * z * z)).sum(axis=0)
                parts.append(pd.DataFrame({"column_name": c, "point": np.arange(points, dtype="int32"), "s": total}))
            if parts:
                yield pd.concat(parts, ignore_index=True)

    sums = weighted.mapInPandas(partial_sums, "column_name string, point int, s double").groupBy("column_name", "point").agg(
        F.sum("s").alias("s")
    )
    params = spark.createDataFrame(
        [(c, lo, hi, h, float(n), w) for c, (lo, hi, h, n, w) in setup.items()],
        "column_name string, lo double, hi double, h double, n double, w double",
    )
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    x = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(x)
    scale = F.col("n") * F.col("w") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    return sums.join(F.broadcast(params), "column_name").select(
        "column_name", F.col("point").cast("int"), x.alias("x"), (scale * F.col("s")).alias("density")
    )


def correlations(df: DataFrame, cols: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson r of every unordered pair over rows where both are present.

    Population covariance and variances are stable streaming aggregates that
    combine map-side; r is formed from them on the driver, null when fewer
    than two rows hold both values or either side is constant on them.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for a, b in pairs:
        va, vb = numeric_value(df, a), numeric_value(df, b)
        both = va.isNotNull() & vb.isNotNull()
        xa, xb = F.when(both, va), F.when(both, vb)
        aggs += [F.covar_pop(xa, xb), F.var_pop(xa), F.var_pop(xb), F.count(xa), F.min(xa), F.max(xa), F.min(xb), F.max(xb)]
    row = df.agg(*aggs).first()
    out = {}
    for i, (a, b) in enumerate(pairs):
        cov, var_a, var_b, n, amin, amax, bmin, bmax = row[8 * i : 8 * i + 8]
        if n < 2 or amin == amax or bmin == bmax or not var_a or not var_b:
            out[(a, b)] = None
        else:
            r = float(cov) / math.sqrt(float(var_a) * float(var_b))
            out[(a, b)] = max(-1.0, min(1.0, r))
        out[(b, a)] = out[(a, b)]
    return out
