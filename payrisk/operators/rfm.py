"""Recency, frequency and monetary value per customer.

Recency counts whole 24-hour periods from a customer's latest event to the
snapshot, the latest event time of all clean transactions plus one day.
Frequency counts a customer's transactions and Monetary sums their non-null
amounts (0 when none). Rows with a null customer count for the snapshot only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]


def snapshot_value(clean: DataFrame, time_col: str = "TransactionStartTime") -> Column:
    """The snapshot as a scalar subquery: max event time plus 24 hours."""
    return clean.select((F.max(time_col) + F.expr("INTERVAL 1 DAY")).alias("snapshot")).scalar()


def snapshot(clean: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """One row holding the snapshot time."""
    return clean.agg((F.max(time_col) + F.expr("INTERVAL 1 DAY")).alias("snapshot"))


def whole_days(later: Column, earlier: Column) -> Column:
    """Complete 24-hour periods between two ``timestamp_ntz`` values."""
    return F.extract(F.lit("DAY"), later - earlier).cast("bigint")


def rfm(
    clean: DataFrame,
    customer_col: str = "CustomerId",
    id_col: str = "TransactionId",
    time_col: str = "TransactionStartTime",
    amount_col: str = "Amount",
) -> DataFrame:
    """One row per non-null customer: Recency, Frequency and Monetary.

    The grouping uses partial aggregation, so a customer holding a large share
    of all rows is summed map-side before the shuffle.
    """
    snap = snapshot_value(clean, time_col)
    per_customer = (
        clean.where(F.col(customer_col).isNotNull())
        .groupBy(customer_col)
        .agg(
            F.max(time_col).alias("_last"),
            F.count(id_col).alias("Frequency"),
            F.sum(amount_col).alias("_monetary"),
        )
    )
    return per_customer.select(
        F.col(customer_col),
        whole_days(snap, F.col("_last")).alias("Recency"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        F.coalesce(F.col("_monetary"), F.lit(0.0)).alias("Monetary"),
    )
