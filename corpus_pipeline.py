"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one reads;
``run`` stores every stage's result in the shared folder before it goes on.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import queries
from payrisk.llm.common import stored
from payrisk.llm.language_id import identify_language, learn_profiles
from payrisk.llm.line_dedup import remove_repeated_lines
from payrisk.llm.mixing import mix_sources
from payrisk.llm.packing import pack, token_pieces
from payrisk.llm.simhash_dedup import simhash_groups


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): every document, whole, behind a number that tells it apart where ids are null or repeated.

    Stored, as numbers given again may differ.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered", compression="zstd")


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in the language where it is missing.

    Where no document names its language, none is known: all texts with a letter stay.
    """

    @F.arrow_udf("boolean")
    def has_letter(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], pa.bool_())

    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(has_letter("text"))
    found = identify_language(docs.select(F.struct("*").alias("doc"), "text"), profiles).where("score > 0")
    lang = F.coalesce("doc.lang", "lang_pred").alias("lang")
    return found.select(*[lang if name == "lang" else F.col("doc")[name].alias(name) for name in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat a passage of earlier lines."""
    shorter = remove_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, null last."""
    rows = numbered(docs)
    groups = simhash_groups(rows.select("row", "doc.text"), id_col="row").join(rows.select("row", "doc.doc_id"), "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and select documents so that the sources reach their target weights."""
    rows = numbered(docs)
    known = rows.select("row", "doc.doc_id", "doc.text", "doc.source")
    copies = mix_sources(known, weights=queries.quality_weights(spark, data_dir), row_col="row").where("copies > 0").select("row", "copies")
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece and its place in training sequences of 1,024 tokens."""
    return pack(token_pieces(docs, queries.tokenizer(), with_ids=True))


STAGES = [
    ("language identification", keep_identified),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("source mixing", mix),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of all documents in ``data_dir``."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
