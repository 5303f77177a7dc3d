"""Inputs shared by the jobs."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators.running import ROWS_PER_TASK, stored
from payrisk.session import session_like, table_path
from payrisk.sources.transactions import clean_transactions, read_raw

FIT_CUTOFF = "2023-04-01 00:00:00"


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, table_path(data_dir, "transactions"))


def sized_session(spark: SparkSession, data_dir: str) -> SparkSession:
    """``spark``, or for a large feed one like it that deals transactions to more tasks.

    None then joins, sorts or groups much over ``ROWS_PER_TASK`` of them, which would take its memory or spill to disk.
    """
    needed = ceil(raw_transactions(spark, data_dir).count() / ROWS_PER_TASK)
    setting = "spark.sql.shuffle.partitions"
    return session_like(spark, {setting: str(needed)}) if needed > int(spark.conf.get(setting)) else spark


RFM_INPUTS = ["TransactionId", "CustomerId", "Amount", "TransactionStartTime"]


def clean(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean transactions of the feed in ``data_dir`` (lazy), optionally only some columns."""
    return clean_transactions(raw_transactions(spark, data_dir), columns)


def clean_once(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Clean transactions, stored: for jobs that read them several times."""
    return stored(clean(spark, data_dir, columns), "clean")


def before_cutoff(df: DataFrame, cutoff: str = FIT_CUTOFF, time_col: str = "TransactionStartTime") -> DataFrame:
    """Rows whose event time is before ``cutoff`` (UTC wall clock)."""
    from pyspark.sql import functions as F

    return df.where(F.col(time_col) < F.lit(cutoff).cast("timestamp_ntz"))
