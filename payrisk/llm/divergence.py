"""How far the sources of each language differ in the words they use.

Copies of a text are collapsed first: a language's distinct texts are tokenised
once and count for every copy in every source. Two sources are then compared on
the terms that both hold. What all other terms add follows from how many terms a
source holds with each frequency, so no term is looked at for sources without it.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.llm.common import partitions, stored

LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
"""For each byte of a text: letters A-Z lower-cased and all of non-ASCII characters kept, a space for the others."""
HELD = 500_000
"""Counts that a task holds before it passes them on."""
UNIT = 1_000_000_000


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: documents that hold the term, and occurrences, copies counted."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (docs, uses) in found.items():
            terms = pa.array(uses.keys(), pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(uses)), pa.repeat(source, len(uses)), terms, pa.array([docs[term] for term in uses], pa.int64()), pa.array(uses.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "docs", "uses"])
        found.clear()

    for batch in batches:
        for lang, text, copies in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            terms = Counter(text.as_py().translate(LETTERS).split())
            for copy in copies:
                docs, uses = found[lang, copy["source"]]
                if copy["n"] == 1:
                    docs.update(terms.keys())
                    uses.update(terms)
                else:
                    docs.update(dict.fromkeys(terms, copy["n"]))
                    uses.update({term: n * copy["n"] for term, n in terms.items()})
            if sum(len(uses) for _, uses in found.values()) > HELD:
                yield from rows()
    yield from rows()


def term_counts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lang, source, term, docs, uses) of ``docs`` (lang, source, text), and the (lang, source) that occur."""
    texts = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = stored(texts.groupBy("lang", "digest", "source").agg(F.count("*").alias("n")), "text_copies")
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    distinct = texts.groupBy("lang", "digest").agg(F.any_value("text").alias("text")).join(sources, ["lang", "digest"])
    counts = distinct.select("lang", F.col("text").cast("binary"), "copies").mapInArrow(_count_terms, "lang string, source string, term string, docs long, uses long")
    return counts, copies.select("lang", "source").distinct()


def share(uses: Column | str, all_uses: Column | str, terms: Column | str) -> Column:
    """A term's share of all uses in billionths, with one use added to each term; at least 1."""
    uses, total = F.lit(uses) if isinstance(uses, int) else F.col(uses), F.col(all_uses) + F.col(terms)
    return F.lit(1).cast("long") + F.call_function("div", (uses + 1).cast("decimal(19,0)") * F.lit(UNIT), total)


def distance(p: Column, q: Column) -> Column:
    """Squared difference of two shares over the second, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sources a and b: what the terms that both hold add to their distance, beyond what either alone would.

    A row has all sources of one term. Each is compared with the next in its row, then with the one after
    that, and so on; what is held grows with the rows and with the pairs of sources, not with their product.
    """
    far = lambda p, q: (p - q) ** 2 // q
    for batch in batches:
        held = batch.column(0)
        size = held.value_lengths().to_numpy()
        number, p, least = (column.to_numpy() for column in held.flatten().flatten())
        numbers, own = np.unique(number, return_inverse=True)
        left = np.repeat(np.cumsum(size), size) - np.arange(len(number))
        sums = np.zeros((len(numbers), len(numbers)), np.int64)
        for step in range(1, max(size, default=0)):
            i = np.flatnonzero(left > step)
            for a, b in ((i, i + step), (i + step, i)):
                more = far(p[a], p[b]) - far(p[a], least[b]) - far(least[a], p[b]) + far(least[a], least[b])
                np.add.at(sums, (own[a], own[b]), more)
        a, b = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[a]), pa.array(numbers[b]), pa.array(sums[a, b])], ["a", "b", "value"])


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b, value): the distance of each source from every other one of its language, over all its kept terms.

    ``groups`` has each source's ``number``, the language's ``terms`` and the share
    ``least`` of a term that the source lacks; ``terms`` has the share ``p`` of each term that it holds.
    """
    a = groups.select("lang", F.col("number").alias("a"), F.col("terms").alias("all"), F.col("least").alias("least_a"))
    b = groups.select("lang", F.col("number").alias("b"), F.col("least").alias("least_b"))
    neither = distance(F.col("least_a"), F.col("least_b"))
    lacking = a.join(b, "lang").where("a <> b").select("a", "b", F.coalesce(F.col("all") * neither, F.lit(0)).alias("value"))
    shares = terms.groupBy("lang", "number", "p", "least").agg(F.count("*").alias("n"))
    first = shares.select("lang", F.col("number").alias("a"), "p", "n", F.col("least").alias("least_a")).join(b, "lang").where("a <> b")
    first = first.select("a", "b", (F.col("n") * (distance(F.col("p"), F.col("least_b")) - neither)).alias("value"))
    second = shares.select("lang", F.col("number").alias("b"), "p", "n", F.col("least").alias("least_b")).join(a, "lang").where("a <> b")
    second = second.select("a", "b", (F.col("n") * (distance(F.col("least_a"), F.col("p")) - neither)).alias("value"))
    held = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p", "least")).alias("held")).where(F.size("held") > 1)
    both = held.select("held").mapInArrow(_shared_terms, "a long, b long, value long")
    return lacking.unionAll(first).unionAll(second).unionAll(both).groupBy("a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, fewest: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Distance between the sources of each language, and the terms that mark each source.

    Terms are runs of letters (any non-ASCII character counts as one) that at least ``fewest`` documents of the
    language hold. Part ``pair`` ranks, for each language and source, its other
    sources by distance; part ``term`` the ``top`` terms that the source uses more than
    the language does. Columns: lang, source, part, item, value, rank. Null
    columns count as empty, repeated rows as further documents, other columns
    not at all. A source without terms still has its pairs. An empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(new) for name, new in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts, groups = term_counts(rows)
    term = Window.partitionBy("lang", "term")
    # One shuffle by term serves the sums per source and those over all sources.
    counts = counts.repartition(partitions(docs), "lang", "term").groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
    counts = counts.select("*", F.sum("docs").over(term).alias("all_docs"), F.sum("uses").over(term).alias("lang_uses"), (F.min("source").over(term) == F.col("source")).alias("first"))
    kept = stored(counts.where(F.col("all_docs") >= fewest).drop("docs", "all_docs"), "kept_terms")
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("uses").alias("all_lang_uses"))
    own = kept.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses"))
    groups = groups.join(own, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["all_uses"]).withColumn("number", F.monotonically_increasing_id())
    groups = stored(groups.withColumn("least", share(0, "all_uses", "terms")), "sources")
    terms = kept.join(groups, ["lang", "source"]).withColumn("p", share("uses", "all_uses", "terms"))

    usual = share("lang_uses", "all_lang_uses", "terms")
    marks = terms.withColumn("q", usual).where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    names = groups.select(F.col("number").alias("b"), F.col("source").alias("item"))
    pairs = source_distances(terms.select("lang", "term", "number", "p", "least"), groups).join(names, "b").join(groups.withColumnRenamed("number", "a"), "a")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionAll(marks.withColumn("rank", rank).where(F.col("rank") <= top))
