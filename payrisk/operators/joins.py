"""Joins of transactions with one row for each key, where few keys may hold most transactions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.running import partitions


def hot_keys(lookup: DataFrame, key: str, weight: str, tasks: int) -> dict:
    """Keys that hold more than one task's even share of all ``weight``, with the number of tasks each should fill.

    There are fewer of them than tasks, however many keys the table has.
    """
    total = lookup.agg(F.sum(weight)).first()[0]
    if not total:
        return {}
    hot = lookup.where((F.col(weight) * tasks > total) & F.col(key).isNotNull()).select(key, weight).collect()
    return {row[0]: ceil(row[1] * tasks / total) for row in hot}


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, weight: str, row_id: str) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, one row for each ``key``; no task gets all rows of a hot or null key.

    ``weight`` is a column of ``lookup`` that tells about how many rows each key
    has; it also is in the result. Rows of a hot key are dealt by a hash of
    ``row_id`` to as many parts as the key would fill tasks, and the key's row of
    ``lookup`` is repeated for each part. Store ``lookup`` before: it is read up to three times.
    """
    tasks = partitions(rows)
    hot = hot_keys(lookup, key, weight, tasks)
    parts = F.lit(1)
    if hot:
        known = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])
        parts = F.coalesce(F.try_element_at(known, F.col(key)), parts)
    part = F.pmod(F.xxhash64(row_id), F.when(F.col(key).isNull(), tasks).otherwise(parts)).cast("int")
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)) if hot else F.lit(0))
    return rows.withColumn("_part", part).join(repeated, [key, "_part"], "left").drop("_part")
