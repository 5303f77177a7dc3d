"""Exact and near-duplicate operators against brute force."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from payrisk.llm import exact_dedup
from payrisk.llm.components import connected_components
from payrisk.llm.embedding_dedup import embedding_groups
from payrisk.llm.exact_dedup import exact_duplicates
from payrisk.llm.line_dedup import remove_repeated_lines
from payrisk.llm.simhash_dedup import covering_masks, simhash_groups
from payrisk.llm.substring_dedup import remove_repeated_passages
from tests.llm.graphs import components

SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return [word for word in SPACE.split(text or "") if word]


def test_exact_duplicates_match_brute_force(odd_docs, texts):
    groups: dict[str, list[int]] = {}
    for key, text in texts.items():
        groups.setdefault(SPACE.sub("", text or ""), []).append(key)
    expected = {}
    for content, keys in groups.items():
        keep = min(keys, key=lambda k: (-len(texts[k] or ""), k))
        expected |= {k: (keep, len(keys), k == keep, hashlib.sha256(content.encode()).hexdigest()) for k in keys}
    assert {row[0]: tuple(row[1:]) for row in exact_duplicates(odd_docs).collect()} == expected


def test_exact_duplicates_split_overfull_buckets(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "partitions", lambda df: 1)
    long = [(i, f"{i} " * 20_000) for i in range(0, 40)]
    docs = spark.createDataFrame(long + [(i, f"text {i % 300}") for i in range(100, 1000)], "doc_id long, text string").repartition(7)
    entries = spark.createDataFrame([(i << 56, b"x" * (1 if i % 8 else 90_000)) for i in range(64)], "hash long, content binary")
    depth, slots = exact_dedup.directory(entries, 8)
    assert depth > 3 and [slot for slot, _ in slots] == list(range(2 ** (depth - 2))) and len({bucket for _, bucket in slots}) > 2
    assert exact_duplicates(docs).where("kept").count() == 340


def test_copies_of_a_very_frequent_text_are_merged_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES", 3)
    rows = [(i, "same  text" if i in (77, 130) else "same text" if i % 2 else f"text {i % 40}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    index = spark.createDataFrame([(i, 5, b"ab"[i % 2 :], 1, i, i, 2) for i in range(60)], "entry long, hash long, content binary, rows long, best_row long, best_id long, best_points long")
    left, copies = exact_dedup.merge_copies(index)
    assert 2 <= left.count() < 30 and left.count() + copies.count() == 60 and left.agg(F.sum("rows")).first()[0] == 60
    found = {row.doc_id: (row.keep_id, row.group_size) for row in exact_duplicates(docs).collect()}
    groups = {}
    for key, text in rows:
        groups.setdefault(text.replace(" ", ""), []).append((-len(text), key))
    assert found == {key: (min(group)[1], len(group)) for group in groups.values() for _, key in group}


def test_colliding_hashes_are_told_apart_by_their_bytes():
    row = lambda entry, content: {"entry": entry, "hash": 1, "content": content, "rows": 1, "best_row": entry, "best_id": entry, "best_points": 1}
    batch = pa.RecordBatch.from_pylist([row(1, b"a"), row(2, b"b"), row(3, b"a")])
    found = {x["entry"]: (x["keep_id"], x["group_size"]) for out in exact_dedup._chain([batch]) for x in out.to_pylist()}
    assert found == {1: (1, 2), 2: (2, 1), 3: (1, 2)}


def test_repeated_rows_and_null_ids_keep_one_row(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "ab "), (None, None), (2, "")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.doc_id or 0, row.keep_id, row.group_size, row.kept) for row in found) == [(0, 1, 3, False), (0, 2, 2, False), (1, 1, 3, False), (1, 1, 3, True), (2, 2, 2, True)]


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_brute_force(odd_docs, texts):
    prints = {key: plain_fingerprint(text) for key, text in texts.items()}
    group = components(prints, ((a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3))
    found = simhash_groups(odd_docs).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert len(set(group.values())) < len(prints) - 20


def test_simhash_groups_of_null_ids(spark):
    # Made-up texts, each a few words longer than the last, whose fingerprints differ in few bits.
    words = [f"word{i}" for i in range(1000)]
    texts = [" ".join(words[:n]) for n in range(868, 1001, 12)] + ["alone"]
    prints = dict(enumerate(map(plain_fingerprint, texts)))
    group = components(prints, ((a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3))
    ids = [None if i % 2 or i == 0 else i for i in prints]
    least = {g: min((ids[i] for i in prints if group[i] == g and ids[i] is not None), default=None) for g in group.values()}
    found = simhash_groups(spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter((ids[i], f"{prints[i]:016x}", least[group[i]]) for i in prints)
    assert len(set(prints.values())) > len(set(group.values()))


def test_every_close_pair_shares_a_table():
    masks = [mask % 2**64 for mask in covering_masks(3)]
    assert all(any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks) for a, b, c in combinations(range(64), 3))


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    nodes = {x for link in links for x in link}
    expected = {node: group for node, group in components(nodes, links).items() if node != group}
    assert {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == expected


@pytest.mark.parametrize("tile", [1024, 40])
def test_embedding_groups_match_brute_force(spark, odd_dir, monkeypatch, tile):
    monkeypatch.setattr("payrisk.llm.embedding_dedup.TILE", tile)
    vectors = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet"))
    made_up = [(-1, None, 1), (-2, [0.0] * 64, 1), (-3, [float("nan")] * 64, 1), (-4, [None] * 64, 1), (-5, [1.0, 2.0], 1), (-6, [2.0, 4.0], 1), (-7, [2.0, 4.0], None), (-8, [1.0, 2.0], 1), (-9, [], 1), (-10, [float("inf"), 1.0], 1)]
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(9, 64))
    made_up += [(1000 + i, (centres[i % 9] + draw.normal(size=64) * 0.27).tolist(), i % 2) for i in range(200)]
    vectors = vectors.union(spark.createDataFrame(made_up, vectors.schema))
    rows = vectors.collect()
    usable = {}
    for row in rows:
        x = np.array([np.nan if v is None else v for v in row.embedding or []], np.float64)
        if row.label is not None and len(x) and np.isfinite(x).all() and x.any():
            usable[row.vec_id] = (row.label, x / np.linalg.norm(x))
    links = [(a, b) for a, b in combinations(usable, 2) if usable[a][0] == usable[b][0] and len(usable[a][1]) == len(usable[b][1]) and usable[a][1] @ usable[b][1] >= 0.93]
    group = components([row.vec_id for row in rows], links)
    count = dict.fromkeys(group, 0)
    for link in links:
        for node in link:
            count[node] += 1
    found = {row.vec_id: tuple(row[1:]) for row in embedding_groups(vectors).collect()}
    assert len(links) > 100 and found == {k: (count[k], group[k], group[k] == k) for k in group}


def test_repeated_lines_match_brute_force(odd_docs, texts):
    seen, expected = set(), {}
    for key in sorted(texts):
        lines = (texts[key] or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        covered = set()
        for at in zip(filled, filled[1:], filled[2:], strict=False):
            window = tuple(lines[i].strip(" \t\r") for i in at)
            if window in seen:
                covered |= set(range(at[0], at[2] + 1))
            seen.add(window)
        expected[key] = (None if texts[key] is None else "\n".join(line for i, line in enumerate(lines) if i not in covered), len(covered))
    found = remove_repeated_lines(odd_docs).collect()
    assert {row.doc_id: (row.text, row.lines_removed) for row in found} == expected
    assert sum(n > 0 for _, n in expected.values()) > 5


def test_repeated_lines_keep_other_columns_and_odd_rows(spark):
    rows = [(1, "a\nb\nc\nd", 7, "x"), (2, "a\n\nb\nc\ne", 8, "y"), (2, "a\n\nb\nc\ne", 8, "y"), (None, "a\nb\nc", 9, "z"), (3, "a\nb", 1, "w"), (4, "q\nq\nq\nq", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, covered string")
    found = sorted(map(tuple, remove_repeated_lines(docs).collect()), key=str)
    assert found == sorted([(1, "a\nb\nc\nd", 7, "x", 0), (2, "e", 8, "y", 4), (2, "e", 8, "y", 4), (None, "a\nb\nc", 9, "z", 0), (3, "a\nb", 1, "w", 0), (4, "q", 0, None, 3)], key=str)


@pytest.mark.parametrize("size", [50, 7])
def test_repeated_passages_match_brute_force(odd_docs, texts, size):
    first: dict[tuple, int] = {}
    words = {key: words_of(text) for key, text in texts.items()}
    for key in sorted(words):
        for i in range(len(words[key]) - size + 1):
            first.setdefault(tuple(words[key][i : i + size]), key)
    expected = {}
    for key, own in words.items():
        removed = np.zeros(len(own), bool)
        for i in range(len(own) - size + 1):
            if first[tuple(own[i : i + size])] < key:
                removed[i : i + size] = True
        expected[key] = (len(own), int(removed.sum()), " ".join(word for word, gone in zip(own, removed, strict=True) if not gone))
    found = remove_repeated_passages(odd_docs, size).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in found} == expected
    assert all(sum(span.end - span.begin for span in row.removed) == row.n_removed for row in found)


def test_repeated_passages_of_rows_that_share_an_id(spark):
    passage = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(passage)), (2, " ".join(["x", *passage])), (2, " ".join([*passage[:8], "y", "z"])), (2, "short"), (None, " ".join(passage))]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 5).collect()
    assert Counter((row.doc_id, row.kept_text) for row in found) == Counter([(1, " ".join(passage)), (2, "x"), (2, "y z"), (2, "short"), (None, " ".join(passage))])


def test_embeddings_with_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0], 1), (5, [1.0, 0.01], 1), (5, [1.0, 0.02], 1), (None, [0.0, 1.0], 1), (None, [0.0, 1.0], 1), (7, None, 1), (None, None, 1)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    expected = [(None, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True), (None, 1, None, True), (None, 1, None, True), (7, 0, 7, True), (None, 0, None, True)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for operator in (exact_duplicates, simhash_groups, remove_repeated_lines, remove_repeated_passages):
        assert operator(docs).count() == 0
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert connected_components(docs.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))).count() == 0
