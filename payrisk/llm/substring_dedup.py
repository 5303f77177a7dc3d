"""Removal of repeated passages by Rabin-Karp hashes of word windows.

Every window of consecutive words has a rolling hash. Windows are first counted
in runs: a window's anchor is the least hash of the half-length word groups in
it, and neighbouring windows with the same anchor form a run. Equal windows have
equal anchors, so only runs whose anchor stands in several documents can hold
repeated windows, and only where such runs differ are their windows counted one by one. Repeated
windows merge into the longest intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import stored

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Rabin-Karp hashes of any stretches of a text's words, modulo 2**64."""

    def __init__(self, text: bytes | None) -> None:
        words = (text or b"").split()
        self.n = len(words)
        factors = lambda base: np.array([1] + [base] * self.n, np.uint64)
        values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(factors(BASE))[:-1])])
        self.inverse = np.cumprod(factors(INVERSE))

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the words from each of ``begins`` to before each of ``ends``."""
        return _mixed((self.sums[ends] - self.sums[begins]) * self.inverse[begins])

    def windows(self, size: int) -> np.ndarray:
        begins = np.arange(max(0, self.n - size + 1))
        return self.hashes(begins, begins + size)


def window_runs(rolling: Rolling, size: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows that share an anchor.

    ``anchor`` is its hash and ``run`` one of all the run's words and the anchor's
    place; ``start`` is the first window, ``windows`` their number.
    """
    half = (size + 1) // 2
    groups = rolling.windows(half)
    if rolling.n < size:
        return {"anchor": np.zeros(0, np.int64), "run": np.zeros(0, np.int64), "start": np.zeros(0, np.int32), "windows": np.zeros(0, np.int32)}
    at = np.arange(rolling.n - size + 1)
    for begin in range(0, len(at), 1 << 16):
        own = slice(begin, begin + (1 << 16))
        at[own] += sliding_window_view(groups[begin : begin + (1 << 16) + size - half], size - half + 1).argmin(axis=1)
    starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    ends = np.concatenate([starts[1:], [len(at)]])
    place = _mixed(((at[starts] - starts) * (1 << 32) + ends - starts).astype(np.uint64))
    run = _mixed(rolling.hashes(starts, ends + size - 1) ^ place)
    return {"anchor": groups[at[starts]].view(np.int64), "run": run.view(np.int64), "start": starts.astype(np.int32), "windows": (ends - starts).astype(np.int32)}


def _runs(size: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column(2)):
                runs = window_runs(Rolling(text.as_py()), size)
                if len(runs["start"]):
                    keys = [pa.repeat(batch.column(i)[at], len(runs["start"])) for i in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, runs.values())], ["id", "digest", *runs])

    return find


def _windows(size: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, text, runs in zip(*map(lambda c: c.to_pylist(), batch.columns), strict=True):
                hashes = Rolling(text).windows(size).view(np.int64)
                lengths = [run["windows"] for run in runs]
                at = np.concatenate([np.arange(run["start"], run["start"] + run["windows"], dtype=np.int32) for run in runs])
                anchors = np.repeat([run["anchor"] for run in runs], lengths)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(at), pa.int64()), pa.array([digest] * len(at), pa.int64()), pa.array(anchors), pa.array(hashes[at]), pa.array(at)], ["id", "digest", "anchor", "hash", "start"])

    return find


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """(id, digest, begin, end): stretches of windows of ``docs`` (id, digest, text as binary) that a document with a smaller id holds too."""
    runs = stored(docs.mapInArrow(_runs(size), "id long, digest long, anchor long, run long, start int, windows int"), "window_runs")
    anchors = runs.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"), (F.min("run") < F.max("run")).alias("several"))
    # Sums are stored before they are joined: Spark then sees both sides' shuffles and splits a passage that very many documents hold.
    anchors = stored(anchors.where("low < high").select("anchor", "several"), "anchors")
    shared = stored(runs.join(anchors, "anchor"), "shared_runs")
    firsts = stored(shared.groupBy("anchor", "run").agg(F.min("id").alias("first")), "first_runs")
    runs = stored(shared.join(firsts, ["anchor", "run"]).select("*", (F.col("id") > F.col("first")).alias("later")).where("later or several"), "runs_by_first")
    single = F.struct("anchor", "start", "windows")
    opened = runs.where("not later").groupBy("id", "digest").agg(F.collect_list(single).alias("runs"))
    windows = stored(docs.join(opened, ["id", "digest"]).mapInArrow(_windows(size), "id long, digest long, anchor long, hash long, start int"), "windows")
    firsts = windows.groupBy("anchor", "hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    later = windows.join(stored(firsts.drop("high"), "first_windows"), ["anchor", "hash"]).where("id > low")
    whole = runs.where("later").select("id", "digest", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + size - 1).alias("end"))
    return whole.union(later.select("id", "digest", "start", F.col("start") + size))


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "removed": pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()})), "kept_text": pa.string()})
    for batch in batches:
        rows = []
        for key, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            words = (text.as_py() or b"").split()
            merged: list[dict] = []
            for span in sorted(spans or [], key=lambda x: x["begin"]):
                if merged and span["begin"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(dict(span))
            for span in reversed(merged):
                del words[span["begin"] : span["end"]]
            removed = sum(span["end"] - span["begin"] for span in merged)
            rows.append({"id": key, "n_words": len(words) + removed, "n_removed": removed, "removed": merged, "kept_text": b" ".join(words).decode()})
        yield pa.RecordBatch.from_pylist(rows, schema)


def remove_repeated_passages(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that a window repeated from a document with a smaller id covers.

    Words are compared unchanged, windows as they stand in the input. Returns
    for every row the id column, ``n_words``, ``n_removed``, the ``removed``
    word intervals (begin, end) and ``kept_text``, the other words joined by one
    space. Null texts have no words; texts shorter than ``size`` words stay
    whole, as do rows with a null id. Ids are bigint; rows
    that share one have no smaller id among them, so they take nothing from each other. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).cast("binary").alias("text"))
    spans = repeated_windows(texts.where("id is not null"), size)
    spans = spans.groupBy("id", "digest").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    kept = texts.join(spans, ["id", "digest"], "left").select("id", "text", "spans").mapInArrow(_kept, "id long, n_words long, n_removed long, removed array<struct<begin: int, end: int>>, kept_text string")
    return kept.withColumnRenamed("id", id_col)
