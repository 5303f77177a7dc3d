"""Near-duplicate embeddings by tiled comparison along principal components.

Vectors are turned to unit length and rotated so that the dimensions with most
variance come first; a rotation keeps every cosine. Two tiles of vectors are
compared a few dimensions at a time: what the remaining dimensions can add is at
most the product of the two vectors' remaining lengths, so a pair is dropped as
soon as that bound leaves it below the threshold. The pairs that are left
are decided by the cosine of the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import partitions, stored, whole_groups
from payrisk.llm.components import connected_components, linked_labels

TILE = 1024
SAMPLE = 4096
"""Vectors that the rotation is fitted on. Any rotation gives the same result; a good one drops pairs sooner."""
ROUNDING = 1e-9


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.stack(column.to_numpy()).astype(np.float64)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the orthogonal axes by falling variance, from a bounded sample."""
    sample: dict[int, list] = {}
    for row in vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").collect():
        sample.setdefault(len(row[0]), []).append(row[0])
    axes = {}
    for size, rows in sample.items():
        x = np.array(rows, np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        axes[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def similar_pairs(x: np.ndarray, y: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of all pairs whose cosine is at least ``threshold``."""
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    p, q = x @ axes, y @ axes
    rest = lambda v: np.sqrt(np.maximum(np.cumsum((v * v)[:, ::-1], axis=1)[:, ::-1], 0))
    after_p, after_q = (np.pad(rest(v), ((0, 0), (0, 1))) for v in (p, q))
    size = p.shape[1]
    steps = sorted({min(size, n) for n in (8, 16, 32, size)})
    found = [(np.zeros(0, np.int64),) * 2]
    for top in range(0, len(p), 128):
        rows = slice(top, top + 128)
        sums = p[rows, : steps[0]] @ q[:, : steps[0]].T
        i, j = np.nonzero(sums + after_p[rows, steps[0], None] * after_q[:, steps[0]] >= threshold - ROUNDING)
        sums = sums[i, j]
        i += top
        for begin, end in zip(steps[:-1], steps[1:], strict=True):
            sums += np.einsum("nd,nd->n", p[i, begin:end], q[j, begin:end])
            left = sums + after_p[i, end] * after_q[j, end] >= threshold - ROUNDING
            i, j, sums = i[left], j[left], sums[left]
        exact = np.einsum("nd,nd->n", x[i], y[j]) >= threshold
        found.append((i[exact], j[exact]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _compare(axes: dict[int, np.ndarray], threshold: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each linked vector of a tile pair: the rows it links with there, and the smallest node it reaches."""
        for table, cuts in whole_groups(batches, ["label", "size", "low", "high"]):
            columns = {c: table.column(c).to_numpy() for c in ("node", "copies", "tile", "low", "high", "size")}
            out = [np.zeros((3, 0), np.int64)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                own = {c: v[begin:end] for c, v in columns.items()}
                x = _matrix(table.column("vector").slice(begin, end - begin))
                a, b = (np.flatnonzero(own["tile"] == own[side][0]) for side in ("low", "high"))
                size = int(own["size"][0])
                i, j = similar_pairs(x[a], x[b], axes.get(size, np.eye(size)), threshold)
                i, j = a[i], b[j]
                if own["low"][0] == own["high"][0]:
                    i, j = i[i != j], j[i != j]
                links = np.bincount(i, own["copies"][j], len(x))
                if own["low"][0] != own["high"][0]:
                    links += np.bincount(j, own["copies"][i], len(x))
                label = linked_labels(len(x), i, j)
                linked = np.flatnonzero(links)
                out.append(np.stack([own["node"][linked], own["node"][label[linked]], links[linked].astype(np.int64)]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], ["a", "b", "links"])

    return compare


def embedding_groups(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links and groups of near-duplicate vectors that share a label.

    Returns for every row the id column, ``n_links`` (other rows whose cosine is
    at least ``threshold``), ``component_id`` (smallest id reachable over links,
    its own included) and ``kept`` (whether it is that smallest). Vectors of
    different lengths, null labels, and vectors that are null, empty or zero or
    hold a null, NaN or infinite component link with nothing. Equal vectors are compared
    once. Ids are bigint; rows with a null or repeated id link like any other, and a group
    without any id has a null ``component_id``. An empty table gives no rows.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col(label_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.when(usable, vector).alias("vector")), "vectors")
    valid = rows.where("vector is not null")
    distinct = valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # Vectors are the nodes, by number: unlike ids, numbers are never null.
    distinct = stored(distinct.select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("node")), "distinct_vectors")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tiled = distinct.join(distinct.groupBy("label", "size").count(), ["label", "size"]).withColumn("tile", F.pmod(F.hash("node"), tiles))
    tiled = tiled.withColumn("other", F.explode(F.when(tiles == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), tiles - 1))))
    keys = ["label", "size", "low", "high"]
    found = (
        tiled.select("label", "size", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "vector")
        .repartition(partitions(vectors), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_compare(principal_axes(distinct), threshold), "a long, b long, links long")
    )
    found = stored(found, "vector_links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "node", "left").join(connected_components(found.select("a", "b")), "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    groups = groups.join(groups.groupBy("component").agg(F.min("id").alias("component_id")), "component")
    groups = groups.select("label", "vector", "component_id", F.lit(True).alias("compared"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return (
        rows.join(groups, ["label", "vector"], "left")
        .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("compared"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
