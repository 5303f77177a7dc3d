"""Jobs of (spark, data_dir) that run each training-data operator over a whole table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.chat_format import chat_windows, read_windows
from payrisk.llm.common import partitions
from payrisk.llm.divergence import source_divergence
from payrisk.llm.embedding_dedup import embedding_groups
from payrisk.llm.exact_dedup import exact_duplicates
from payrisk.llm.language_id import identify_language, learn_profiles
from payrisk.llm.line_dedup import remove_repeated_lines
from payrisk.llm.manifest import dataset_manifest, root_of, row_digest
from payrisk.llm.mixing import mix_sources
from payrisk.llm.packing import pack, token_pieces
from payrisk.llm.sharding import hilbert_shards
from payrisk.llm.simhash_dedup import simhash_groups
from payrisk.llm.substring_dedup import remove_repeated_passages
from payrisk.llm.tokens import BpeTokenizer
from payrisk.llm.toxicity import learn_toxicity, score_toxicity
from payrisk.session import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer(folder: str | None = None) -> BpeTokenizer:
    """The 50,257-token byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return BpeTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, by id, is held out of the training."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    profiles = learn_profiles(docs.where("not held_out"))
    return identify_language(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of each stays."""
    return exact_duplicates(documents(spark, data_dir))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label whose cosine is 0.93 or more."""
    return embedding_groups(spark.read.parquet(table_path(data_dir, "embeddings")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    return simhash_groups(documents(spark, data_dir))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat three consecutive lines from earlier in the corpus."""
    return remove_repeated_lines(documents(spark, data_dir))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write conversations as training windows, read them back and digest what each holds.

    Per conversation: turns, SHA-256 of its roles and texts, code points and SHA-256 of
    what the loss covers, and code points of all its windows.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conversation, turns in read_windows(rows):
            whole, learned, count, points, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for role, text, target, opened in turns:
                whole.update(f"{role}\n{text}\n".encode())
                learned.update(target.encode())
                count, points, size = count + 1, points + len(target), size + opened
            yield pa.RecordBatch.from_pylist([dict(zip(names, (conversation, count, whole.hexdigest(), points, learned.hexdigest(), size), strict=True))])

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    windows = chat_windows(turns, tokenizer()).repartition(partitions(turns), "conv_id").sortWithinPartitions("conv_id", "window")
    return windows.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every tokenised piece of the documents in training sequences of 1,024 tokens."""
    pieces = token_pieces(documents(spark, data_dir), tokenizer())
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages that an earlier document holds."""
    kept = remove_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "removed")


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight 2 for documents labelled good and 0.5 for bad ones; unlabelled documents have no row."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", (F.col("quality") * 1.5 + 0.5).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources takes; documents labelled good tend to come first."""
    mixed = mix_sources(documents(spark, data_dir), weights=quality_weights(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equally many documents, in Hilbert-curve order of source, language and length."""
    shards = hilbert_shards(documents(spark, data_dir), ["source", "lang", "n_chars"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def verified_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash tree over all documents, tried on texts that lost their line breaks.

    Every other document, by a checksum of its id, is tampered with in that way
    and no other. ``verified`` tells whether the row still leads to the root.
    """
    docs = documents(spark, data_dir)
    leaf = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    docs = docs.withColumn("tampered", F.when(changed, leaf(F.replace("text", F.lit("\n"), F.lit("")))))
    found = dataset_manifest(docs, leaf(F.col("text")), ["doc_id", "tampered"])
    proof = F.array_join(F.transform("siblings", lambda run: F.concat(run["before"], run["after"])), "")
    folded = root_of(F.coalesce("tampered", "leaf"), F.col("siblings")).alias("folded_root")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded).withColumn("verified", F.col("folded_root") == F.col("root"))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words mark each source."""
    return source_divergence(documents(spark, data_dir))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the documents, by id, is held out of the training."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = learn_toxicity(docs.where("not held_out"), spark.read.parquet(table_path(data_dir, "labels")))
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
