"""Mixing sources to target weights by weighted random sampling.

Every document draws an exponential key, divided by its quality weight, so that
better documents tend to come first in their source's order. A source gives whole
epochs first; the rest of its target is the start of that order, found by prefix
sums of document sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import WORD, running_totals, stored

PATTERN = (3, 1, 2)


def source_targets(sizes: DataFrame, pattern: tuple[int, ...] = PATTERN, share: float = 1.5, most: int = 2) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size).

    Sources in code-point order, null last, weigh ``pattern`` over and over and
    divide ``share`` times the total by weight. No target exceeds ``most``
    times its source's size; what is over goes to the others by weight.
    """
    ordered = running_totals(sizes.select("*", F.col("source").isNull().alias("_last"), F.lit(1).alias("_one")), ["_last", "source"], "_one", "_place").drop("_last", "_one")
    weight = F.element_at(F.array(*map(F.lit, pattern)), (F.col("_place") % len(pattern) + 1).cast("int"))
    ordered = stored(ordered.withColumn("_weight", weight), "source_weights")
    cap = most * F.col("source_size")
    budget = share * (ordered.agg(F.sum("source_size")).first()[0] or 0)
    each, capped = 0.0, -1
    while True:
        above = each * F.col("_weight") >= cap
        held, number, free = ordered.agg(F.sum(F.when(above, cap).otherwise(0)), F.count_if(above), F.sum(F.when(above, 0).otherwise(F.col("_weight")))).first()
        if number == capped or not free:
            return ordered.withColumn("target", F.least(each * F.col("_weight"), cap).cast("double")).drop("_place", "_weight")
        each, capped = (budget - held) / free, number


def mix_sources(
    docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: DataFrame | None = None, pattern: tuple[int, ...] = PATTERN, share: float = 1.5, most: int = 2, row_col: str | None = None
) -> DataFrame:
    """How much the mix takes of every document.

    Returns for every row the id column, ``size`` (words), ``source_size``,
    ``target`` (its source's, in words), ``copies`` (times that the mix holds it)
    and ``taken`` (words, copies counted). A source ends within half a document of its target. Documents with
    a quality weight (positive; null or other counts as 1) twice as high are twice as likely to
    come next in the order; ``weights`` (id column, weight) has them, the greatest
    counts where it repeats an id. ``row_col``, a bigint that tells apart rows with null or
    repeated ids, is returned too. The same rows give the same mix. Null texts have no
    words and null sources are one source. An empty table gives no rows.
    """
    own = [row_col] if row_col else []
    drawn = F.coalesce(F.col(id_col), F.col(row_col)) if row_col else F.col(id_col)
    even = (F.pmod(F.xxhash64(drawn, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"), (-F.ln(even)).alias("key"), *own), "sizes")
    if weights is not None:
        weights = weights.groupBy(F.col(id_col).alias("id")).agg(F.max("weight").alias("weight"))
        weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
        rows = rows.join(weights, "id", "left").withColumn("key", F.col("key") / weight).drop("weight")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(stored(sizes, "source_sizes"), pattern, share, most), "targets")
    placed = running_totals(rows.withColumn("_last", F.col("source").isNull()), ["_last", "source", "key", "id", *own], "size", "before")
    begins = running_totals(targets.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "source_size", "begin").drop("_last").withColumnRenamed("source", "of")
    placed = placed.join(begins, F.col("source").eqNullSafe(F.col("of")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    part = (F.col("before") - F.col("begin") + F.col("size") / 2 <= rest) & (rest > 0)
    placed = placed.withColumn("copies", (epochs + part.cast("int")).cast("int"))
    return placed.select(F.col("id").alias(id_col), *own, "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
