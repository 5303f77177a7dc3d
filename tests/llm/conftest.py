from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    """The small documents table with nulls, and made-up rows for the cases it lacks."""
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [(-1, None), (-2, ""), (-3, " \t\n\x0b\x0c\r"), (-4, long), (-5, long + " end"), (-6, "x"), (-7, "x"), (-8, "A b c\nd\n\n"), (-9, "a b c d e"), (-10, "12 345 !")]
    made_up = spark.createDataFrame([(i, text, None, None, None) for i, text in rows], docs.schema)
    return docs.union(made_up).repartition(5).cache()


@pytest.fixture(scope="session")
def texts(odd_docs) -> dict[int, str | None]:
    return {row.doc_id: row.text for row in odd_docs.select("doc_id", "text").collect()}
