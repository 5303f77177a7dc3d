"""Language identification by rank-ordered n-gram profiles.

A language's profile lists its most frequent letter n-grams by rank. A
document's own list is compared with each profile: every n-gram adds the
distance between its two ranks, or the list's full length if the profile lacks
it. The language with the least sum is the prediction.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
SPACE, BITS = 32, 21
"""An n-gram is a number: its code points, of 21 bits each, one after the other."""


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter (2), a mark on one (1) or neither (0)."""
    kinds = {"L": 2, "M": 1}
    return np.fromiter((kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of the whole text, regardless of case, and how often each stands in it.

    Words are runs of letters between single spaces; no n-gram reaches into a second word.
    """
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    kinds = _letters()[points]
    if not (kinds == 2).any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.where(kinds > 0, points, SPACE)
    letter = points != SPACE
    pairs = points[:-1] << BITS | points[1:]
    triples = pairs[:-1] << BITS | points[2:]
    return np.unique(np.concatenate([points[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, ties by their number; ``grams`` are sorted."""
    return grams[np.argsort(-counts, kind="stable")[:length]]


@dataclass
class Profiles:
    """The ranks of the languages' n-grams: a row for each n-gram, a column for each language, -1 where it has none."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    length: int

    @classmethod
    def of(cls, lists: dict[str, np.ndarray], length: int) -> Profiles:
        """From each language's n-grams by rank."""
        grams = np.unique(np.concatenate([np.zeros(1, np.int64), *lists.values()]))
        ranks = np.full((len(grams), len(lists)), -1)
        for column, lang in enumerate(sorted(lists)):
            ranks[np.searchsorted(grams, lists[lang]), column] = np.arange(len(lists[lang]))
        return cls(sorted(lists), grams, ranks, length)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 if the ranks agree, 0 if no n-gram is shared."""
        own = ranked(*gram_counts(text), self.length)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        far = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(far.argmin())
        return self.languages[best], 1 - float(far[best]) / (self.length * len(own))


def learn_profiles(
    docs: DataFrame, length: int = 400, per_language: int = 2000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> Profiles:
    """Profiles of the languages in ``lang_col``; rows without one teach nothing.

    Learns from about ``per_language`` documents of each language, drawn by a
    hash of their id, which bounds the cost at any corpus size. What reaches
    the driver is the profiles, with a few candidates for their last ranks.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {row[0]: row[1] for row in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return Profiles.of({}, length)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < F.element_at(share, F.col(lang_col)) * 1_000_000

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                grams, counts = gram_counts(text.as_py())
                seen.setdefault(lang, Counter()).update(dict(zip(grams.tolist(), counts.tolist(), strict=True)))
            for lang, counts in seen.items():
                columns = [pa.repeat(lang, len(counts)), pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counts = labelled.where(drawn).select(lang_col, text_col).mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("gram"), F.lit(16))).orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(part)).where(F.col("place") <= length)
    found: dict[str, list] = {}
    for row in top.collect():
        found.setdefault(row.lang, []).append((row.gram, row.n))
    return Profiles.of({lang: ranked(*np.array(sorted(rows)).T, length) for lang, rows in found.items()}, length)


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, read from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0; so is every
    text when no language was learned. Columns that already bear these names
    are replaced.
    """

    @F.arrow_udf("lang_pred string, score double")
    def nearest(texts: pa.Array) -> pa.Array:
        found = [profiles.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.string(), pa.float64()))], ["lang_pred", "score"])

    others = [name for name in docs.columns if name not in ("lang_pred", "score")]
    found = docs.select(F.struct(*others).alias("row"), nearest(F.col(text_col)).alias("found"))
    return found.select("row.*", "found.*")
