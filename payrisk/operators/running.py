"""Stored intermediate tables, and running totals that no single task has to compute."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from payrisk.session import run_dir


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Cuts the lineage with files that outlive any executor, so later steps
    neither repeat the work nor see other row numbers than earlier ones.
    ``compression`` names a Parquet codec, by default the session's.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(df: DataFrame) -> int:
    """Shuffle partitions that the session is set to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, by ``key`` to so many tasks that none gets much over ``ROWS_PER_TASK``.

    For a ``key`` that few rows share. What is then grouped by ``key`` and other columns stays in its task.
    """
    needed = ceil(rows / ROWS_PER_TASK)
    return df.repartition(needed, key) if needed > partitions(df) else df.repartition(key)


def running_totals(df: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are dealt to ranges of the order, summed per range, and summed row by
    row only within their range, so no task sorts or holds all rows. ``order``
    should end with a column that tells rows apart. The ranges are stored
    before they are numbered, as a repeated range shuffle may cut elsewhere.
    """
    ranged = df.repartitionByRange(partitions(df), *order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "running_totals")
    sums = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn(total, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(F.broadcast(sums), "_range")
        .withColumn(total, F.col(total) + F.col("_before"))
        .drop("_range", "_before")
    )
