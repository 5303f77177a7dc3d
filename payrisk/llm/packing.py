"""Packing of tokenised documents into sequences by a grouping genetic algorithm.

Pieces that fill a sequence stand alone. The others are dealt to blocks of
bounded size, and each block evolves on several islands. A packing inherits
whole well-filled sequences from a second parent; sequences that held the same
pieces are dissolved, and what they leave over goes, longest first, to wherever
it fits best. Between epochs every island passes its best packing to the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import partitions, stored
from payrisk.llm.tokens import BpeTokenizer

BLOCK, ISLANDS, EPOCHS, CHILDREN, PARENTS = 2048, 3, 2, 24, 4


def token_pieces(docs: DataFrame, tokenizer: BpeTokenizer, length: int = 1024, end_id: int = 2, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document, closed by ``end_id``, in pieces of at most ``length``.

    Only longer documents are cut; all pieces but the first are then full.
    Returns the id column, ``piece``, ``start``, ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers) and, if wanted, the ``ids``. Null
    texts count as empty and give one piece. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    types = {id_col: ("long", pa.int64()), "piece": ("int", pa.int32()), "start": ("long", pa.int64()), "length": ("long", pa.int64()), "ids_crc32": ("long", pa.int64())}
    types |= {"ids": ("array<int>", pa.list_(pa.int32()))} if with_ids else {}

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        # Few texts at a time, as their ids take more memory than they do.
        for batch in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            out: dict[str, list] = {name: [] for name in types}
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                first = len(ids) % length or length
                for piece, end in enumerate(range(first, len(ids) + 1, length)):
                    part = ids[max(0, end - length) if piece else 0 : end]
                    row = (key, piece, end - len(part), len(part), zlib.crc32(part.tobytes()), part.view(np.int32))
                    for column, value in zip(out.values(), row, strict=False):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[name], kind) for name, (_, kind) in types.items()], list(types))

    schema = ", ".join(f"`{name}` {kind}" for name, (kind, _) in types.items())
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, bins: np.ndarray, items: np.ndarray, capacity: int) -> None:
    """Place ``items``, in order, each in the fullest bin that still takes it; opens bins as needed. Changes ``bins``."""
    placed = bins >= 0
    used = np.bincount(bins[placed], sizes[placed]).astype(int)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for number in np.flatnonzero(used):
        room[free := capacity - int(used[number])].append(int(number))
        rooms |= 1 << free
    opened = len(used)
    for item, size in zip(items.tolist(), sizes[items].tolist(), strict=True):
        if fits := rooms >> size:
            free = size + (fits & -fits).bit_length() - 1
            number = room[free].pop()
            if not room[free]:
                rooms ^= 1 << free
        else:
            free, number, opened = capacity, opened, opened + 1
        bins[item] = number
        room[free - size].append(number)
        rooms |= 1 << (free - size)


def _worth(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer bins first, then fuller ones."""
    used = np.bincount(bins, sizes)
    return -np.count_nonzero(used), float((used**2).sum())


def crossover(sizes: np.ndarray, a: np.ndarray, b: np.ndarray, capacity: int, draw: np.random.Generator) -> np.ndarray:
    """Packing ``a`` with some of the fullest bins of ``b`` put in whole."""
    used = np.bincount(b, sizes)
    fullest = np.argsort(-used, kind="stable")[: max(1, np.count_nonzero(used) // 2)]
    chosen = np.zeros(len(used), bool)
    chosen[draw.choice(fullest, max(1, len(fullest) // 4), replace=False)] = True
    injected = chosen[b]
    own = np.bincount(a, sizes)
    dissolved = np.isin(np.arange(len(own)), a[injected]) | (own <= np.partition(own[own > 0], 0)[0])
    child = np.where(dissolved[a], -1, a)
    child[injected] = len(own) + b[injected]
    child[child >= 0] = np.unique(child[child >= 0], return_inverse=True)[1]
    displaced = np.flatnonzero(child < 0)
    best_fit(sizes, child, displaced[np.argsort(-sizes[displaced], kind="stable")], capacity)
    return child


def evolve(sizes: np.ndarray, packings: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after some generations; ``packings`` join the first parents. Ends early at the least possible count."""
    draw = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // capacity)
    parents = [*packings]
    for spread in range(PARENTS):
        if parents and max(_worth(sizes, p)[0] for p in parents) == -least:
            break
        bins = np.full(len(sizes), -1)
        best_fit(sizes, bins, np.argsort(-sizes * draw.uniform(1 - 0.1 * spread, 1, len(sizes)), kind="stable"), capacity)
        parents.append(bins)
    parents.sort(key=lambda p: _worth(sizes, p), reverse=True)
    for _ in range(CHILDREN):
        if _worth(sizes, parents[0])[0] == -least or len(parents) < 2:
            break
        a, b = draw.choice(len(parents), 2, replace=False)
        parents.append(crossover(sizes, parents[a], parents[b], capacity, draw))
        parents = sorted(parents, key=lambda p: _worth(sizes, p), reverse=True)[:PARENTS]
    return parents[0]


def _islands(capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best packing of every island, with the rank of its worth and each piece's place."""
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"])
                packings = [np.array(x) for x in (row["own"], row["guest"]) if x is not None]
                bins = evolve(sizes, packings, capacity, row["block"] * ISLANDS + row["island"])
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(sizes[order])
                first = np.concatenate([[True], bins[order][1:] != bins[order][:-1]])
                offset = np.empty(len(sizes), np.int64)
                offset[order] = ends - sizes[order] - np.maximum.accumulate(np.where(first, ends - sizes[order], 0))
                count, fullness = _worth(sizes, bins)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((row["block"], pa.int64()), (row["island"], pa.int32()), (-count, pa.int64()), (fullness, pa.float64()), (bins, pa.list_(pa.int32())), (offset, pa.list_(pa.int64())))],
                    ["block", "island", "count", "fullness", "bins", "offsets"],
                )

    return run


ISLAND = "block long, island int, count long, fullness double, bins array<int>, offsets array<long>"


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Pack ``pieces`` into as few sequences of at most ``capacity`` as the search finds.

    Adds ``sequence_id`` and ``offset`` (place in the sequence, without gaps)
    and keeps every row and column; lengths are 1 to ``capacity``. An empty
    table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = stored(pieces.select(F.struct("*").alias("item"), F.col(length_col).alias("size"), F.monotonically_increasing_id().alias("row")), "pieces")
    full = rows.where(F.col("size") == capacity).select("item.*", (2 * F.col("row") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = rows.where(F.col("size") < capacity)
    blocks = -(-rest.count() // BLOCK) or 1
    dealt = rest.groupBy(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("size", "row")).alias("items"))
    dealt = stored(dealt, "blocks")
    sizes = dealt.select("block", F.col("items.size").alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    none = F.lit(None).cast("array<int>")
    state = sizes.select("*", none.alias("own"), none.alias("guest"))
    for epoch in range(EPOCHS):
        best = stored(state.repartition(partitions(pieces), "block", "island").mapInArrow(_islands(capacity), ISLAND), "islands")
        if epoch < EPOCHS - 1:
            guests = best.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("bins").alias("guest"))
            state = sizes.join(best.select("block", "island", F.col("bins").alias("own")), ["block", "island"]).join(guests, ["block", "island"])
    worth = F.struct(-F.col("count"), "fullness", "island")
    chosen = best.groupBy("block").agg(F.max_by(F.struct("bins", "offsets"), worth).alias("best"))
    placed = dealt.join(chosen, "block").select("block", F.inline(F.arrays_zip(F.col("items.row").alias("row"), F.col("best.bins").alias("bin"), F.col("best.offsets").alias("offset"))))
    placed = placed.select("row", (2 * (F.shiftleft("block", 20) + F.col("bin"))).alias("sequence_id"), "offset")
    return full.unionByName(rest.join(placed, "row").select("item.*", "sequence_id", "offset"))
