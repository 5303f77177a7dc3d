"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint holds the majority bits of the document's hashed word shingles.
Fingerprints within the radius are found without a miss: each bit position is
assigned a non-zero code of ``radius + 1`` bits, and each non-zero code ``v``
gives one table, keyed by the positions whose code has an odd number of bits in
common with ``v``. However ``radius`` or fewer differing positions lie, some
``v`` is orthogonal to all of their codes, so the two share that table's key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import partitions, stored, whole_groups
from payrisk.llm.components import connected_components, linked_labels

SEED = 42
TILE = 2048


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words.

    Upper-case A-Z count as lower-case. A text of fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(begins.tolist(), ends[last:].tolist(), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), ">u8", len(words) - last)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks; two numbers that differ in ``radius`` bits or fewer agree under one of them."""
    codes = 2 ** (radius + 1) - 1
    odd = lambda v, bit: (v & (1 + bit % codes)).bit_count() % 2
    masks = [sum(1 << bit for bit in range(64) if odd(v, bit)) for v in range(1, codes + 1)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _links(radius: int):
    """Link each fingerprint of a group of tiles with the smallest node that it reaches there."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["mask", "key", "low", "high"]):
            prints = table.column("fingerprint").to_numpy().view(np.uint64)
            nodes = table.column("node").to_numpy()
            found: list[np.ndarray] = []
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                own = prints[begin:end]
                near = [np.nonzero(np.bitwise_count(own[i : i + 512, None] ^ own) <= radius) for i in range(0, len(own), 512)]
                a = np.concatenate([x[0] + 512 * i for i, x in enumerate(near)])
                b = np.concatenate([x[1] for x in near])
                if len(a) > len(own):
                    label = linked_labels(len(own), a, b)
                    linked = np.flatnonzero(label != np.arange(len(own)))
                    found.append(nodes[begin:end][np.stack([linked, label[linked]])])
            pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return link


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links that join the same ``node`` s as all pairs within ``radius`` bits do.

    ``prints`` (node, fingerprint) holds each fingerprint once. Large buckets
    are cut into tiles and compared tile by tile, so every pair of a bucket is
    seen but no task holds more than two tiles; a tile pair returns at most one
    link for each of its rows.
    """
    masks = covering_masks(radius)
    keyed = prints.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("mask", "bits"))
    keyed = keyed.select("mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "node", "fingerprint")
    shared = keyed.groupBy("mask", "key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tiled = keyed.join(shared, ["mask", "key"]).withColumn("tile", F.pmod(F.hash("fingerprint"), tiles))
    tiled = tiled.withColumn("other", F.explode(F.when(tiles == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), tiles - 1))))
    keys = ["mask", "key", "low", "high"]
    return (
        tiled.select("mask", "key", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "node", "fingerprint")
        .repartition(partitions(prints), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_links(radius), "a long, b long")
    )


def simhash_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns the id column, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``: the smallest id reachable over links between fingerprints
    that differ in at most ``radius`` bits, its own included. Ids are bigint; rows
    with a null or repeated id link like any other, and a group without any id has
    a null ``component_id``. Null and empty texts have fingerprint 0 and link too;
    repeated texts share a fingerprint. An empty table gives no rows.
    """

    @F.arrow_udf("long")
    def prints_of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle) for text in texts.to_pylist()], pa.int64())

    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), prints_of(F.col(text_col).cast("binary")).alias("fingerprint")), "fingerprints")
    # The fingerprints themselves are the nodes: unlike ids, they are never null.
    prints = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("id")).withColumn("node", F.col("fingerprint")), "distinct_fingerprints")
    groups = connected_components(fingerprint_links(prints, radius))
    groups = prints.join(groups, "node", "left").select("fingerprint", "id", F.coalesce("component", "node").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = groups.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
