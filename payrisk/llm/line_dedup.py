"""Removal of repeated lines by overlapping three-line windows.

Three consecutive lines that stand earlier in the corpus too, by document id
and position, are a later occurrence; every line that one covers is removed.
A line's content is never lost: its window's earlier occurrence holds it, and
where that was itself removed, an occurrence earlier still does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import stored


def line_windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(window, id, digest, first, last): each three consecutive lines, blank ones passed over.

    ``window`` is a 128-bit hash of the trimmed lines; ``first`` and ``last`` are line numbers.
    """
    trimmed = lambda line: F.trim(line, F.lit(" \t\r"))
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.split(text_col, "\n").alias("lines"))
    hashed = F.transform("lines", lambda line, at: F.struct(at.alias("at"), F.when(trimmed(line) != "", F.md5(trimmed(line))).alias("line")))
    hashed = lines.select("id", "digest", F.filter(hashed, lambda x: x["line"].isNotNull()).alias("a"))
    n = F.greatest(F.size("a") - 2, F.lit(0))
    windows = hashed.select("id", "digest", F.inline(F.arrays_zip(F.slice("a", F.lit(1), n).alias("a"), F.slice("a", F.lit(2), n).alias("b"), F.slice("a", F.lit(3), n).alias("c"))))
    return windows.select(F.unhex(F.md5(F.concat("a.line", "b.line", "c.line"))).alias("window"), "id", "digest", F.col("a.at").alias("first"), F.col("c.at").alias("last"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove the lines that later occurrences of repeated three-line windows cover.

    Returns all rows and columns, with the shorter text and ``lines_removed``
    (replaced if it exists). Blank lines between covered lines go with them; a
    text of which every line is covered becomes empty. Texts with fewer than
    three lines, null texts and rows with a null id stay as they are. Rows that
    repeat an id and its text are one document. An empty table stays empty.
    """
    windows = line_windows(docs.where(F.col(id_col).isNotNull() & F.contains(F.col(text_col), F.lit("\n"))), id_col, text_col)
    place = F.struct("id", "digest", "first")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    # Stored before the join: Spark then sees both sides' shuffles and splits a passage that very many documents hold.
    repeated = stored(repeated.select("window", "earliest"), "repeated_windows")
    later = windows.join(repeated, "window").where(place > F.col("earliest"))
    covered = later.groupBy("id", "digest").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("covered"))
    others = [name for name in docs.columns if name != "lines_removed"]
    rows = docs.select(F.struct(*others).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    joined = rows.join(covered, ["id", "digest"], "left").withColumn("lines", F.when(F.col("covered").isNotNull(), F.split(F.col("row")[text_col], "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    shorter = F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n")
    text = F.when(F.col("covered").isNull(), F.col("row")[text_col]).otherwise(shorter).alias(text_col)
    columns = [text if name == text_col else F.col("row")[name].alias(name) for name in others]
    return joined.select(*columns, F.greatest(F.size("covered"), F.lit(0)).alias("lines_removed"))
