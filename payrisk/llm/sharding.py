"""Shards in Hilbert-curve order, for files that prune on several columns.

Each metadata column is cut into levels that hold about equally many rows. The
Hilbert curve visits the grid of levels cell by cell, each next to the last, so
a run of the curve spans a narrow range in every column. Shards are such runs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import running_totals, stored

BITS = 5


def hilbert_index(levels: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``levels`` (one column per dimension, ``bits`` bits each)."""
    x = levels.astype(np.int64).T.copy()
    # Undo the turns and mirrorings of the cells within cells, coarsest first.
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            mirrored = (x[i] >> bit) & 1 == 1
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            x[i] ^= swapped
    # Gray code across the dimensions, then back to a plain number.
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | (row >> bit) & 1
    return index


def ranked(rows: DataFrame, column: str) -> DataFrame:
    """Replace each string in ``column`` by the number of rows that hold a smaller one; null stays null."""
    values = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("_n"))
    ranks = running_totals(values, [column], "_n", "_rank").select(column, F.col("_rank").cast("double"))
    return rows.join(ranks, column, "left").drop(column).withColumnRenamed("_rank", column)


def hilbert_shards(docs: DataFrame, columns: list[str], shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to a shard, a run of the Hilbert curve over ``columns``.

    Returns the id column, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``curve`` (place on the curve), ``shard`` and ``slot`` (place in the shard,
    from 0). Shards hold equally many rows, give or take one. Rows of one cell
    are ordered by text checksum, so equal texts lie together, then by id. Null texts count as
    empty; null metadata is the lowest level. An empty table gives no rows.
    """
    types = dict(docs.dtypes)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    strings = [f"_{i}" for i, name in enumerate(columns) if types[name] == "string"]
    dims = [F.col(name).cast("string" if types[name] == "string" else "double").alias(f"_{i}") for i, name in enumerate(columns)]
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *dims), "metadata")
    if strings:
        rows = stored(reduce(ranked, strings, rows), "ranked_metadata")
    steps = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = rows.agg(*[F.percentile_approx(f"_{i}", steps).alias(f"_{i}") for i in range(len(columns))]).first()

    @F.arrow_udf("long")
    def on_curve(*values: pa.Array) -> pa.Array:
        levels = [np.searchsorted(cut or [], value.fill_null(-np.inf).to_numpy(zero_copy_only=False)) for cut, value in zip(cuts, values, strict=True)]
        return pa.array(hilbert_index(np.stack(levels, axis=1)))

    placed = rows.select("id", "size", "text_crc32", on_curve(*[F.col(f"_{i}") for i in range(len(columns))]).alias("curve"), F.lit(1).alias("_one"))
    placed = running_totals(placed, ["curve", "text_crc32", "id"], "_one", "_place")
    total = rows.count()
    shard = F.expr(f"_place * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select(F.col("id").alias(id_col), "size", "text_crc32", "curve", "shard", (F.col("_place") - first).alias("slot"))


def write_shards(docs: DataFrame, columns: list[str], path: str, shards: int = 16, text_col: str = "text") -> None:
    """Write ``docs`` to a new folder ``path``, one folder for each shard, its rows in curve order.

    Every row is written once, whatever its id; columns called ``shard`` or ``slot`` are replaced.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")
    fields = [f"field_{i}" for i in range(len(columns))]
    known = rows.select("number", F.col("doc")[text_col].alias("text"), *[F.col("doc")[name].alias(field) for name, field in zip(columns, fields, strict=True)])
    places = hilbert_shards(known, fields, shards, "number", "text").select("number", "shard", "slot")
    placed = rows.join(places, "number").select(*[F.col("doc")[name].alias(name) for name in docs.columns if name not in ("shard", "slot")], "shard", "slot")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
