"""K-means segmentation of customers.

Two modes:

* ``lloyd_fixed_centres``: Lloyd updates from given starting centres. Each
  step assigns rows to the nearest centre (squared Euclidean distance, lowest id
  on a tie) with column expressions, then moves each centre to its members'
  mean with one grouped aggregation; an empty cluster keeps its centre. Only the
  k centres travel to the driver, so the cost per step is one pass over the
  customers. The result is reproducible across engines and partitionings.
* ``kmeans_restarts``: k-means from several weighted random starts, all updated
  in the same scans, keeping the one with the lowest within-cluster squared error.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import dist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(cols: list[str], centre: list[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centre(cols: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre; the lowest index wins a tie."""
    d = [squared_distance(cols, c) for c in centres]
    k = len(centres)
    expr = None
    for i in range(k - 1):
        cond = None
        for j in range(i + 1, k):
            term = d[i] <= d[j]
            cond = term if cond is None else cond & term
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(k - 1)
    return (expr.otherwise(last) if expr is not None else last).cast("int")


@dataclass
class FixedCentreResult:
    assigned: DataFrame
    centres: list[list[float]]


def lloyd_fixed_centres(
    points: DataFrame,
    cols: list[str],
    start: list[list[float]],
    iterations: int = 10,
    cluster_col: str = "Cluster",
) -> FixedCentreResult:
    """Run ``iterations`` Lloyd updates, then assign to the final centres.

    ``points`` is read once per update; pass a checkpointed or cached frame.
    """
    centres = [list(map(float, c)) for c in start]
    for _ in range(iterations):
        rows = (
            points.select(nearest_centre(cols, centres).alias("_c"), *cols)
            .groupBy("_c")
            .agg(*[F.avg(c).alias(c) for c in cols])
            .collect()
        )
        moved = [list(c) for c in centres]
        for r in rows:
            moved[r["_c"]] = [float(r[c]) for c in cols]
        centres = moved
    assigned = points.withColumn(cluster_col, nearest_centre(cols, centres))
    return FixedCentreResult(assigned, centres)


def segment_costs(assigned: DataFrame, cols: list[str], centres: list[list[float]], cluster_col: str = "Cluster") -> DataFrame:
    """Size and within-cluster squared error of each cluster, empty ones included."""
    spark = assigned.sparkSession
    own = None
    for i, c in enumerate(centres):
        term = F.when(F.col(cluster_col) == i, squared_distance(cols, c))
        own = term if own is None else F.coalesce(own, term)
    per = assigned.groupBy(cluster_col).agg(F.count("*").alias("customers"), F.sum(own).alias("cost"))
    ids = spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(centres)],
        f"{cluster_col} int, " + ", ".join(f"centre_{c} double" for c in cols),
    )
    return ids.join(per, cluster_col, "left").select(
        F.col(cluster_col),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        *[F.col(f"centre_{c}") for c in cols],
    )


def _nearest(cols: list[str], centres: list[list[float]]) -> Column:
    """Struct of the squared distance ``d`` to the nearest centre and its index ``i``; the lowest index wins a tie."""
    near = [F.struct(squared_distance(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return F.array_min(F.array(*near))


def weighted_seeds(points: DataFrame, cols: list[str], k: int, seeds: list[int]) -> list[list[list[float]]]:
    """For each seed ``k`` starting centres, drawn by k-means++: a row's chance is its squared distance to those drawn before.

    A row's exponential key, divided by its weight, is smallest with just that
    chance, so one minimum for each seed draws the next centre of all of them
    in one scan. Keys come from a hash of the whole row: they do not depend on
    how rows are partitioned. A seed gets fewer centres where there are fewer than ``k`` distinct points.
    """
    starts: list[list[list[float]]] = [[] for _ in seeds]
    for step in range(k):
        draws = []
        for seed, centres in zip(seeds, starts, strict=True):
            uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(step), *points.columns), 11) + 0.5) / F.lit(2.0**53)
            weight = _nearest(cols, centres)["d"] if centres else F.lit(1.0)
            draws.append(F.min_by(F.array(*cols), F.when(weight > 0, -F.ln(uniform) / weight)))
        for centres, drawn in zip(starts, points.agg(*draws).first(), strict=True):
            if drawn is not None:
                centres.append(list(drawn))
    return starts


def _cluster_sums(fits: dict[int, list[list[float]]]):
    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fit and cluster of a batch: rows, their squared distances and coordinates, summed."""
        for batch in batches:
            x = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns], axis=1)
            out = []
            for fit, centres in fits.items():
                distances = np.stack([((x - c) ** 2).sum(axis=1) for c in np.array(centres)], axis=1)
                nearest = distances.argmin(axis=1)
                for i in np.unique(nearest):
                    own = nearest == i
                    out.append({"fit": fit, "i": int(i), "n": int(own.sum()), "cost": distances[own, i].sum(), "total": x[own].sum(axis=0)})
            yield pa.RecordBatch.from_pylist(out, pa.schema({"fit": pa.int32(), "i": pa.int32(), "n": pa.int64(), "cost": pa.float64(), "total": pa.list_(pa.float64())}))

    return sums


def kmeans_restarts(
    points: DataFrame,
    cols: list[str],
    k: int = 3,
    seeds: list[int] | None = None,
    max_iter: int = 300,
    cluster_col: str = "Cluster",
    tolerance: float = 1e-4,
) -> tuple[DataFrame, float]:
    """The cheapest of several k-means fits, one for each seed.

    Every scan of ``points`` moves the centres of all fits that have not
    settled yet; a fit has settled when no centre moves by more than
    ``tolerance``. Returns the points with ``cluster_col`` and the summed
    squared distance to their centres. Clusters are numbered by the ascending
    first coordinate of their centres. Rows with a missing coordinate belong to
    no cluster. ``points`` is read once per update; pass a stored frame.
    """
    seeds = list(range(42, 52)) if seeds is None else seeds
    whole = points.dropna(subset=cols)
    moving = dict(enumerate(weighted_seeds(whole, cols, k, seeds)))
    if not moving[0]:
        return points.withColumn(cluster_col, F.lit(None).cast("int")), 0.0
    settled: list[tuple[float, list[list[float]]]] = []
    for step in range(max_iter + 1):
        parts = whole.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(_cluster_sums(moving), "fit int, i int, n long, cost double, total array<double>")
        means = [F.sum(F.col("total")[at]) / F.sum("n") for at in range(len(cols))]
        sums = parts.groupBy("fit", "i").agg(F.sum("cost").alias("cost"), F.array(*means).alias("mean"))
        costs = dict.fromkeys(moving, 0.0)
        moved = {fit: list(centres) for fit, centres in moving.items()}
        for row in sums.collect():
            costs[row.fit] += row.cost
            moved[row.fit][row.i] = list(row.mean)
        for fit, centres in list(moving.items()):
            if step == max_iter or all(dist(a, b) <= tolerance for a, b in zip(centres, moved[fit], strict=True)):
                settled.append((costs[fit], sorted(centres)))
                del moved[fit]
        moving = moved
        if not moving:
            break
    cost, centres = min(settled)
    known = F.lit(True)
    for c in cols:
        known = known & F.col(c).isNotNull() & ~F.isnan(c)
    return points.withColumn(cluster_col, F.when(known, nearest_centre(cols, centres))), cost
