"""Connected components: of a small graph inside a task, and of a graph held as a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import stored


def linked_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 and the links a[i]-b[i]: the smallest node that each node reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (shorter := new[new]).tobytes() != new.tobytes():
            new = shorter
        if (new == label).all():
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), bigint, that is not its component's smallest.

    Each step links every neighbour above a node, then every one below it, to
    the smallest node in reach, until each component is a star around its
    smallest node. Each step is a map-side minimum, stored, and a join in which
    Spark can split a node that has very many links.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stored(stars, "components"), None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = stars.union(stars.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "lowest")
        upper = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = stored(upper.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        lower = upper.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(lower.union(lowest).distinct(), "components")
