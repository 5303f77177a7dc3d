"""Exact de-duplication with an extendible-hash index on shared files.

Texts are equal when identical without white space. Every task first merges
the equal texts of each batch it reads and writes one index entry for each
distinct text, with the text itself, to the shared folder. Texts with very many
entries are merged in several tasks first. A directory over the
leading bits of the texts' hash splits into buckets: it doubles, which splits
the overfull ones, until buckets are small or hold a single hash. Each bucket,
a range of hashes, goes to one owner task, which chains the entries of a hash
and compares their bytes, so a hash collision joins nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from math import ceil, log2

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import partitions, stored

SPACES = b" \t\n\x0b\x0c\r"
ENTRIES = "row long, id long, points long, sha256 string, entry long, hash long, content binary, rows long, best_row long, best_id long, best_points long"
OWNED = "entry long, keep_row long, keep_id long, group_size long"
MERGED = "entry long, first long, hash long, content binary, rows long, best_row long, best_id long, best_points long"
COPIES = 1000
"""Entries of one hash that go to its owner as they are; more are merged in several tasks first."""
DEEPEST = 6
"""How often the directory doubles beyond the depth at which even buckets would do."""


def _better(a: tuple, b: tuple) -> bool:
    """Whether text ``a`` (code points, id, row) stays before ``b``: longer, then smaller id, null ids last."""
    rank = lambda x: (-x[0], x[1] is None, x[1] or 0, x[2])
    return rank(a) < rank(b)


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text; the first of equal ones in a batch carries the text and the batch's best."""
    row = TaskContext.get().partitionId() << 33
    schema = pa.schema({"row": pa.int64(), "id": pa.int64(), "points": pa.int64(), "sha256": pa.string(), "entry": pa.int64(), "hash": pa.int64(), "content": pa.binary(), "rows": pa.int64(), "best_row": pa.int64(), "best_id": pa.int64(), "best_points": pa.int64()})
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        points = pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
        groups: dict[bytes, dict] = {}
        out = []
        for key, n, raw in zip(ids, points, texts.cast(pa.binary()).to_pylist(), strict=True):
            content = (raw or b"").translate(None, SPACES)
            mine = {"row": row, "id": key, "points": n}
            if (first := groups.get(content)) is None:
                digest = hashlib.sha256(content)
                first = groups[content] = mine | {"sha256": digest.hexdigest(), "entry": row, "hash": int.from_bytes(digest.digest()[:8], "big", signed=True), "content": content, "rows": 0, "best_row": row, "best_id": key, "best_points": n}
                out.append(first)
            else:
                out.append(mine | {"sha256": first["sha256"], "entry": first["entry"]})
            first["rows"] += 1
            if _better((n, key, row), (first["best_points"], first["best_id"], first["best_row"])):
                first |= {"best_row": row, "best_id": key, "best_points": n}
            row += 1
        yield pa.RecordBatch.from_pylist(out, schema)


def _equal_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Chain the entries of equal texts. Rows come sorted by hash; only one hash's distinct texts are held."""
    current, chain = None, {}
    for batch in batches:
        done = []
        for x in batch.to_pylist():
            if x["hash"] != current:
                done += chain.values()
                current, chain = x["hash"], {}
            best = (x["best_points"], x["best_id"], x["best_row"])
            same = chain.setdefault(x["content"], {"hash": current, "content": x["content"], "best": best, "rows": 0, "entries": []})
            same["rows"] += x["rows"]
            same["entries"].append(x["entry"])
            if _better(best, same["best"]):
                same["best"] = best
        yield done
    yield list(chain.values())


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each entry, which row stays of all equal texts, and how many there are."""
    schema = pa.schema({"entry": pa.int64(), "keep_row": pa.int64(), "keep_id": pa.int64(), "group_size": pa.int64()})
    for texts in _equal_texts(batches):
        out = [{"entry": entry, "keep_row": x["best"][2], "keep_id": x["best"][1], "group_size": x["rows"]} for x in texts for entry in x["entries"]]
        yield pa.RecordBatch.from_pylist(out, schema)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each entry the first one with an equal text in this task, which alone carries the text and what is known of its copies."""
    schema = pa.schema({"entry": pa.int64(), "first": pa.int64(), "hash": pa.int64(), "content": pa.binary(), "rows": pa.int64(), "best_row": pa.int64(), "best_id": pa.int64(), "best_points": pa.int64()})
    for texts in _equal_texts(batches):
        out = []
        for x in texts:
            first, (points, key, row) = x["entries"][0], x["best"]
            out.append({"entry": first, "first": first, "hash": x["hash"], "content": x["content"], "rows": x["rows"], "best_row": row, "best_id": key, "best_points": points})
            out += [{"entry": entry, "first": first} for entry in x["entries"][1:]]
        yield pa.RecordBatch.from_pylist(out, schema)


def merge_copies(index: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Merge the entries of hashes that have over ``COPIES`` of them, each in several tasks, before one task owns them.

    Returns the index with about one entry left for every ``COPIES``, and (entry, first) for the
    merged ones, or None where no hash has so many.
    """
    repeated = stored(index.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") > COPIES), "repeated_texts")
    if repeated.isEmpty():
        return index, None
    merged = (
        index.join(repeated, "hash")
        .withColumn("part", F.pmod(F.xxhash64("entry"), F.ceil(F.col("n") / COPIES)))
        .repartition(partitions(index), "hash", "part")
        .sortWithinPartitions("hash", "entry")
        .select(*index.columns)
        .mapInArrow(_merge, MERGED)
    )
    merged = stored(merged, "merged_texts")
    left = index.join(repeated, "hash", "left_anti").select(*index.columns)
    return left.union(merged.where("content is not null").select(*index.columns)), merged.where("content is null").select("entry", "first")


def _slot(depth: int) -> F.Column:
    """Place in a directory of 2**depth slots: the hash's leading bits."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def directory(entries: DataFrame, buckets: int) -> tuple[int, list[tuple[int, int]]]:
    """The directory's depth, and (slot, bucket) for each of its slots.

    Starts with about ``buckets`` even buckets and doubles while one holds over
    twice its share of the bytes and more than one hash. Like Spark's own
    partition table it has a few numbers for each bucket, whatever the input.
    """
    depth = max(0, ceil(log2(max(1, buckets))))
    sized = [F.sum(F.length("content") + 100), F.min("hash") != F.max("hash")]
    sizes = {(depth, row[0]): row[1:] for row in entries.groupBy(_slot(depth)).agg(*sized).collect()}
    most = 2 * sum(x[0] for x in sizes.values()) / 2**depth
    for deeper in range(depth + 1, depth + 1 + DEEPEST):
        over = [at for at, (n, splits) in sizes.items() if n > most and splits and at[0] == deeper - 1]
        if not over:
            break
        depth = deeper
        halves = entries.where(_slot(deeper - 1).isin([slot for _, slot in over])).groupBy(_slot(deeper)).agg(*sized).collect()
        sizes = {at: x for at, x in sizes.items() if at not in over} | {(deeper, row[0]): row[1:] for row in halves}
    slots = []
    for bucket, (local, slot) in enumerate(sorted(sizes, key=lambda at: at[1] << (64 - at[0]))):
        slots += [((slot << (depth - local)) + i, bucket) for i in range(1 << (depth - local))]
    return depth, slots


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays of each group of equal texts; one row for every input row.

    Returns the id column, ``keep_id`` (id of the row that stays), ``group_size``,
    ``kept`` and ``text_sha256`` (of the UTF-8 text without white space). The
    text with the most code points stays, then the smallest id (null ids last),
    then the row read first. Null counts as empty; empty texts are equal.
    Ids are bigint; other columns are ignored. An empty table gives no rows.
    """
    entries = stored(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(_entries, ENTRIES), "hash_index")
    index = entries.where("content is not null").select("entry", "hash", "content", "rows", "best_row", "best_id", "best_points")
    firsts, copies = merge_copies(index)
    spark = docs.sparkSession
    depth, slots = directory(firsts, 4 * partitions(docs))
    # At most 4 * 2**DEEPEST slots for each shuffle partition, whatever the input: small enough to broadcast.
    buckets = spark.createDataFrame(slots, "slot long, bucket long")
    owned = (
        firsts.withColumn("slot", _slot(depth))
        .join(F.broadcast(buckets), "slot")
        .repartition(partitions(docs), "bucket")
        .sortWithinPartitions("hash", "entry")
        .drop("slot", "bucket")
        .mapInArrow(_chain, OWNED)
    )
    if copies is not None:
        owned = stored(owned, "owned_texts")
        owned = owned.union(copies.join(owned.withColumnRenamed("entry", "first"), "first").select(*owned.columns))
    return (
        entries.select("row", "id", "sha256", "entry")
        .join(owned, "entry")
        .select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha256").alias("text_sha256"))
    )
