"""Language identification, chat windows, packing, mixing, sharding and the pipeline."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from payrisk.llm import queries
from payrisk.llm.chat_format import Windows, chat_windows, escape, parse_turns, read_windows, unescape
from payrisk.llm.common import running_totals
from payrisk.llm.language_id import identify_language, learn_profiles
from payrisk.llm.mixing import mix_sources
from payrisk.llm.packing import pack, token_pieces
from payrisk.llm.sharding import hilbert_index, hilbert_shards, write_shards

PIECES = ["<s>", "</s>", "\\", "<", "[", "INST]", "[/INST]", "s>", "/s>", "\n", "n", "a b", "<<SYS>>", "SYS>>"]
"""Made-up fragments that join to control strings."""


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer()


def test_held_out_languages_are_recognised(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    found = queries.language_of_documents(spark, mid_dir).join(docs, "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 150 and right / total > 0.97


def test_very_long_white_space_is_tokenised_alike(vocabulary):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = " a" + " " * 100_005 + "b" + "\n" * 100_000 + " x  z" + "\t" * 100_001
    assert vocabulary.encode(text) == plain.encode(text, add_special_tokens=False).ids
    # Uncut, this much white space before a word exhausts the pattern matcher's stack.
    assert len(vocabulary.encode(" " * 1_500_000 + "x")) > 1


def test_added_tokens_in_texts_have_their_own_id(vocabulary):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    end = "<|endoftext|>"
    # Made-up texts that hold the name of the vocabulary's added token.
    for text in (f"a {end} b", end, end * 2, f"a  {end}  b\n", f"<|endof{end}text|>", end.upper(), f"x{' ' * 100_005}{end}{' ' * 100_005}y"):
        assert vocabulary.encode(text) == plain.encode(text, add_special_tokens=False).ids
    assert vocabulary.encode(f"a {end} b") == [64, 220, 50256, 275]


def test_language_of_odd_texts(spark, odd_docs):
    found = identify_language(odd_docs.withColumn("score", F.lit("old")).withColumn("found", F.lit(1)), learn_profiles(odd_docs))
    rows = {row.doc_id: row for row in found.collect()}
    assert {rows[i].lang_pred for i in (-1, -2, -3, -10)} == {"und"} and rows[-4].lang_pred != "und"
    assert all(0 <= row.score <= 1 and row.found == 1 for row in rows.values()) and len(rows) == odd_docs.count()
    nothing = learn_profiles(odd_docs.where("false"))
    assert identify_language(odd_docs, nothing).where("lang_pred <> 'und'").count() == 0


def test_chat_windows_read_back_whole():
    draw = random.Random(1)
    text = lambda most: "".join(draw.choices(PIECES, k=draw.randint(0, most)))
    for _ in range(3000):
        turns = [(text(4) if draw.random() < 0.3 else draw.choice(["system", "user", "assistant"]), text(12)) for _ in range(draw.randint(1, 9))]
        cut = Windows(1, draw.choice([10, 40, 100]), draw.choice([0, 5, 30]))
        rows = [row for role, content in turns for row in cut.add(role, content, len)] + [cut.close()]
        ((_, back),) = [(key, list(group)) for key, group in read_windows(rows)]
        assert [turn[:2] for turn in back] == turns
        assert [turn[2] for turn in back] == [content if role == "assistant" else "" for role, content in turns]
        for row in rows:
            alone = len(parse_turns(row["text"])) - row["repeated"] == 1 and row["repeated"] <= 1
            assert row["tokens"] == len(row["text"]) and (row["tokens"] <= cut.budget or alone)


def test_escaping_leaves_no_control_string():
    for parts in product(PIECES, repeat=3):
        text = "".join(parts)
        assert unescape(escape(text)) == text and "</s>" not in escape(text) and "[/INST]" not in escape(text)


def test_chat_windows_of_odd_conversations(spark, vocabulary):
    # Made-up turns: a long talk, nulls in every column and a repeated row.
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i} " * 30) for i in range(40)] + [(2, 0, None, None), (2, None, "user", "x"), (None, 0, "user", "y"), (3, 1, "user", "z"), (3, 1, "user", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = sorted((row.asDict(recursive=True) for row in chat_windows(turns, vocabulary, 300, 100).collect()), key=lambda row: (row["conv_id"] or 0, row["window"]))
    back = {key: [turn[:2] for turn in group] for key, group in read_windows(windows)}
    assert back[1] == [(role, text) for key, _, role, text in rows if key == 1]
    assert back[2] == [("user", "x"), ("", "")] and back[None] == [("user", "y")] and back[3] == [("user", "z")] * 2
    assert max(row["tokens"] for row in windows) <= 300 and sum(row["conv_id"] == 1 for row in windows) > 5
    assert chat_windows(turns.where("false"), vocabulary).count() == 0


def test_packed_sequences_hold_every_token_once(spark, odd_docs, texts, vocabulary):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack(token_pieces(odd_docs, vocabulary, with_ids=True)).collect()
    found: dict[int, list] = defaultdict(list)
    places = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        assert row.start == len(found[row.doc_id]) and row.length == len(row.ids) and row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        found[row.doc_id] += row.ids
        places[row.sequence_id].append((row.offset, row.length))
    assert found == {key: [*plain.encode(text or "", add_special_tokens=False).ids, 2] for key, text in texts.items()}
    pieces = Counter(row.doc_id for row in rows)
    assert all(pieces[key] == -(-len(ids) // 1024) for key, ids in found.items())
    for parts in places.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024
    least = -(-sum(map(len, found.values())) // 1024)
    assert len(places) <= least * 1.01 + 1


def test_packing_keeps_columns_and_repeated_rows(spark):
    pieces = spark.createDataFrame([(5, "a", 1), (5, "a", 1), (10, "b", None), (4, None, 3)], "length long, block string, row int")
    rows = pack(pieces, 10).collect()
    assert sorted(map(str, (row[:3] for row in rows))) == sorted(map(str, [(5, "a", 1), (5, "a", 1), (10, "b", None), (4, None, 3)]))
    assert len({row.sequence_id for row in rows}) == 3 and pack(pieces.where("false"), 10).count() == 0


def test_mix_meets_its_targets(spark, odd_docs):
    rows = odd_docs.select("doc_id", "text", "source").collect()
    size = {row.doc_id: len((row.text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ")) - (row.text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ").count("") for row in rows}
    sources = defaultdict(int)
    for row in rows:
        sources[row.source] += size[row.doc_id]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    capped: set = set()
    while True:
        free = [s for s in order if s not in capped]
        each = (1.5 * sum(sources.values()) - sum(2 * sources[s] for s in capped)) / sum(weight[s] for s in free)
        more = {s for s in free if each * weight[s] > 2 * sources[s]}
        if not more:
            break
        capped |= more
    found = mix_sources(odd_docs).collect()
    of = {row.doc_id: row.source for row in rows}
    taken, most = defaultdict(int), defaultdict(int)
    for row in found:
        source = of[row.doc_id]
        assert row.size == size[row.doc_id] and row.source_size == sources[source] and row.taken in (0, row.size, 2 * row.size)
        assert row.target == pytest.approx(2 * sources[source] if source in capped else each * weight[source])
        taken[source] += row.taken
        most[source] = max(most[source], row.size)
    targets = {of[row.doc_id]: row.target for row in found}
    assert all(abs(taken[s] - targets[s]) <= most[s] / 2 + 1 for s in sources) and len(found) == len(rows)
    assert sorted(found) == sorted(mix_sources(odd_docs.repartition(3)).collect())
    assert mix_sources(odd_docs.where("false")).count() == 0


def test_better_documents_come_first(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'one two' as text", "if(id < 2000, 'a', 'b') as source")
    weights = docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 3.0, 1.0) as weight")
    more = mix_sources(docs, weights=weights, pattern=(1,), share=1.3).where("copies = 2").groupBy(F.col("doc_id") % 2).count().collect()
    assert len(more) == 2 and dict(map(tuple, more))[0] > 1.3 * dict(map(tuple, more))[1]


def test_running_totals(spark):
    rows = running_totals(spark.range(1000).selectExpr("id", "id % 7 as value").repartition(5), ["id"], "value", "total").collect()
    assert {row.id: row.total for row in rows} == {i: sum(j % 7 for j in range(i)) for i in range(1000)}


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 3), (4, 2)):
        grid = np.array(list(product(range(2**bits), repeat=dims)))
        index = hilbert_index(grid, bits)
        assert sorted(index) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_equally_many_rows_and_prune(spark, odd_docs, tmp_path):
    shards = hilbert_shards(odd_docs, ["source", "lang", "n_chars"])
    rows = shards.collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    sizes = {len(x) for x in slots.values()}
    assert len(rows) == odd_docs.count() and sorted(slots) == list(range(16)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    write_shards(odd_docs, ["source", "lang", "n_chars"], str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == len(rows)
    per_source = written.groupBy("source").agg(F.countDistinct("shard").alias("n")).agg(F.avg("n")).first()[0]
    assert per_source < 12
    assert hilbert_shards(odd_docs.where("false"), ["source", "n_chars"]).count() == 0


def test_shards_prune_on_strings_that_begin_alike(spark):
    docs = spark.range(1600).selectExpr("id as doc_id", "'text ' || id as text", "if(id < 10, null, 'common_crawl_' || chr(97 + id % 16)) as source")
    shards = hilbert_shards(docs, ["source"]).join(docs, "doc_id").groupBy("source").agg(F.countDistinct("shard").alias("n")).collect()
    assert len(shards) == 17 and max(row.n for row in shards) <= 2


def test_pipeline_keeps_texts_when_no_language_is_named(spark, odd_dir):
    texts = ["plain words", "слова", "12 !", "", None]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = lambda rows: {row.doc_id: row.lang for row in corpus_pipeline.keep_identified(spark, rows, odd_dir).collect()}
    assert kept(docs) == {0: None, 1: None}
    # Once English is known, a text that shares no letter with it is in no known language.
    assert kept(docs.withColumn("lang", F.when(F.col("doc_id") == 0, "en"))) == {0: "en"}
    assert kept(docs.union(spark.createDataFrame([(9, "more plain words", "en")], docs.schema))) == {0: "en", 9: "en"}


def test_pipeline_keeps_rows_with_null_and_repeated_ids(spark, odd_docs, odd_dir):
    # Made-up rows: two null ids with texts of their own, one row three times, one id with two texts.
    text = lambda name: " ".join(f"{name}{i}" for i in range(50))
    made_up = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("c")), (1, text("c")), (2, text("d")), (2, text("e")), (None, text("e"))]
    docs = spark.createDataFrame([(key, text, "en", "s", len(text)) for key, text in made_up], "doc_id long, text string, lang string, source string, n_chars long")
    once = corpus_pipeline.keep_one_of_similar(spark, docs, odd_dir)
    expected = [(None, text("a")), (None, text("b")), (1, text("c")), (2, text("d")), (2, text("e"))]
    assert sorted(map(str, once.select("doc_id", "text").collect())) == sorted(str(Row(doc_id=key, text=text)) for key, text in expected)
    # One source gets 1.5 times its words: every document once or twice, whichever ids they bear.
    for rows in (once, docs):
        before = Counter(row.text for row in rows.collect())
        after = Counter(row.text for row in corpus_pipeline.mix(spark, rows, odd_dir).collect())
        assert all(n <= after[key] <= 2 * n for key, n in before.items()) and abs(after.total() - 1.5 * before.total()) <= 0.5


def test_written_shards_hold_every_row_once(spark, tmp_path):
    # Made-up rows: null and repeated ids, and a column that is called like one of the layout's.
    rows = [(None, "a", 5), (1, "b", 6), (1, "c", 7), (1, "c", 7)]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string, slot int"), ["text"], str(tmp_path / "shards"), 2)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, written.select("doc_id", "text", "shard", "slot").collect())) == sorted(map(str, (Row(doc_id=key, text=text, shard=i // 2, slot=i % 2) for i, (key, text, _) in enumerate(rows))))


def test_pipeline_keeps_columns_with_any_name(spark, odd_dir):
    text = " ".join(f"word{i}" for i in range(40))
    names = ["score", "lang_pred", "copies", "_row", "row", "doc", "size", "key"]
    docs = spark.createDataFrame([(1, text, "en", "s", 9, *range(8)), (2, "other " + text[::-1], None, "s", 9, *range(8))], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} int" for name in names))
    for stage in (corpus_pipeline.keep_identified, corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_similar, corpus_pipeline.mix):
        columns = docs.columns
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == columns and {tuple(row) for row in docs.select(names).collect()} == {tuple(range(8))}, stage.__name__


def test_pipeline_stages_pass_documents_on(spark, odd_docs):
    docs, columns = odd_docs, odd_docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        docs = stage(spark, docs, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).cache()
        assert docs.count(), name
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(docs.columns)
    assert all(len(row.ids) == row.length and zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 for row in docs.collect())
