"""Tamper-evident manifest of a table: a hash tree over the rows of each source, and one over the sources.

Level by level, every three neighbouring nodes are hashed into one. A window of
bounded size gives each node its siblings by fixed offsets, masked by its slot
and by the length of its run, and the first child of a run hashes the parent.
The siblings on a row's way up are its proof: with them the root can be worked
out again from the row alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.llm.common import running_totals, stored

RUN = 3
BLOCK = RUN**6
"""Nodes that one window covers at most. Runs never reach from one block into the next."""
SIBLINGS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each behind its length in bytes; ``-`` stands for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def root_of(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the siblings on its way."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def tree_levels(nodes: DataFrame) -> list[DataFrame]:
    """Levels of hash trees, leaves first, up to the root of the largest.

    ``nodes`` (tree, at, size, hash) has the leaves: place in the tree, from 0,
    and the tree's number of leaves. Each level adds ``before`` and ``after``, the joined
    digests of a node's siblings.
    """
    slot, block = F.col("at") % RUN, F.expr(f"at div {BLOCK}")
    run = F.least(F.lit(RUN), F.col("size") - F.col("at") + slot)
    order = Window.partitionBy("tree", block).orderBy("at")
    before = [F.when(slot >= i, F.lag("hash", i).over(order)) for i in range(RUN - 1, 0, -1)]
    after = [F.when(slot + i < run, F.lead("hash", i).over(order)) for i in range(1, RUN)]
    levels, largest = [], nodes.agg(F.max("size")).first()[0] or 1
    while True:
        levels.append(stored(nodes.select("*", F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after")), "tree_level"))
        if largest == 1:
            return levels
        first = levels[-1].where((F.col("size") > 1) & (slot == 0))
        nodes = first.select("tree", F.expr(f"at div {RUN}").alias("at"), F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size"), F.sha2(F.concat("hash", "after"), 256).alias("hash"))
        largest = -(-largest // RUN)


def tree_paths(levels: list[DataFrame]) -> DataFrame:
    """(tree, at, root, siblings) of every leaf: the siblings on its way up, nearest first."""
    none, way = F.array().cast(SIBLINGS), levels[-1].select("tree", "at", F.col("hash").alias("root"), F.array().cast(SIBLINGS).alias("siblings"))
    for level in reversed(levels[:-1]):
        own = level.withColumn("up", F.expr(f"at div {RUN}")).join(way.withColumnRenamed("at", "up"), ["tree", "up"], "left")
        siblings = F.when(F.col("size") > 1, F.concat(F.array(F.struct("before", "after")), "siblings")).otherwise(none)
        way = own.select("tree", "at", F.when(F.col("size") > 1, F.col("root")).otherwise(F.col("hash")).alias("root"), siblings.alias("siblings"))
    return way


def dataset_manifest(docs: DataFrame, leaf: Column, keep: list[str], id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The ``keep`` columns of every row with its place in the table's hash tree.

    Adds ``leaf`` (from the given column), ``subroot`` (its source's root),
    ``root`` (the table's) and ``siblings``, with which ``root_of`` leads from the
    leaf to the root. ``keep`` must not name these. Rows of a source are ordered by id, null first, then by
    leaf, so repeated rows and ids always give the same root; null is the first
    source. An empty table gives no rows.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"), leaf.alias("leaf"), F.lit(1).alias("one"))
    rows = stored(running_totals(rows, ["source", "id", "leaf"], "one", "place"), "leaves")
    sources = rows.groupBy("source").agg(F.min("place").alias("begin"), F.count("*").alias("size")).withColumn("one", F.lit(1))
    sources = stored(running_totals(sources, ["source"], "one", "tree").drop("one"), "trees").withColumnRenamed("source", "of")
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).select("row", "leaf", "tree", (F.col("place") - F.col("begin")).alias("at"), "size")
    rows = stored(rows, "placed_leaves")
    levels = tree_levels(rows.select("tree", "at", "size", F.col("leaf").alias("hash")))
    roots = reduce(DataFrame.unionAll, [level.where("size = 1").select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(sources.count()).alias("size"), "hash") for level in levels])
    top = tree_paths(tree_levels(stored(roots, "subroots")))
    top = stored(top.select(F.col("at").alias("tree"), F.col("root").alias("top"), F.col("siblings").alias("higher")), "source_paths")
    found = rows.join(tree_paths(levels), ["tree", "at"]).join(top, "tree")
    return found.select("row.*", "leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("siblings", "higher").alias("siblings"))
