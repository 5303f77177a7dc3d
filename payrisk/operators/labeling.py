"""Proxy risk label from customer segments.

Customers are segmented on standardized RFM; the segment with the highest mean
unscaled Recency (the least engaged) is high risk. Each customer gets
``is_high_risk`` 1 or 0, and transactions inherit their customer's label by a
left join that keeps every transaction (a null customer gets a null label).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.clustering import kmeans_restarts, lloyd_fixed_centres
from payrisk.operators.joins import join_spread
from payrisk.operators.rfm import RFM_COLUMNS, rfm
from payrisk.operators.scaling import fit_standard_scale, standard_scale

Z_COLUMNS = [f"{c}_z" for c in RFM_COLUMNS]
START_CENTRES = [[-1.0, 1.0, 1.0], [0.0, 0.0, 0.0], [1.0, -1.0, -1.0]]


def standardize_rfm(rfm_df: DataFrame) -> DataFrame:
    """Add ``Recency_z``, ``Frequency_z`` and ``Monetary_z`` (population scale)."""
    scale = fit_standard_scale(rfm_df, RFM_COLUMNS)
    return rfm_df.withColumns({f"{c}_z": standard_scale(F.col(c), *scale[c]) for c in RFM_COLUMNS})


def cluster_profiles(segments: DataFrame, cluster_col: str = "Cluster") -> DataFrame:
    """Size and mean unscaled R, F and M of each non-empty cluster."""
    return segments.groupBy(cluster_col).agg(
        F.count("*").alias("customers"),
        F.avg("Recency").alias("mean_recency"),
        F.avg("Frequency").alias("mean_frequency"),
        F.avg("Monetary").alias("mean_monetary"),
    )


def high_risk_cluster(profiles: DataFrame, cluster_col: str = "Cluster") -> DataFrame:
    """The cluster with the largest mean Recency, lowest id on a tie."""
    return profiles.orderBy(F.desc("mean_recency"), F.asc(cluster_col)).limit(1).select(cluster_col, "mean_recency")


def label_customers(segments: DataFrame, cluster_col: str = "Cluster") -> DataFrame:
    """Add ``is_high_risk``: 1 for members of the high-risk cluster, else 0."""
    chosen = high_risk_cluster(cluster_profiles(segments, cluster_col), cluster_col).select(cluster_col).scalar()
    return segments.withColumn("is_high_risk", (F.col(cluster_col) == chosen).cast("int"))


@dataclass
class Segmentation:
    customers: DataFrame
    centres: list[list[float]]


def segment_fixed_centres(clean: DataFrame, iterations: int = 10, start: list[list[float]] | None = None) -> Segmentation:
    """RFM, standardization and fixed-centre Lloyd updates.

    The customer table is checkpointed once, since the scale and every update
    read it again.
    """
    z = standardize_rfm(rfm(clean).checkpoint(eager=True))
    result = lloyd_fixed_centres(z, Z_COLUMNS, START_CENTRES if start is None else start, iterations)
    return Segmentation(result.assigned, result.centres)


def segment_restarts(clean: DataFrame, seeds: list[int] | None = None) -> tuple[DataFrame, float]:
    """RFM segments from the best of several random k-means starts."""
    z = standardize_rfm(rfm(clean).checkpoint(eager=True))
    return kmeans_restarts(z, Z_COLUMNS, k=3, seeds=seeds)


def proxy_labels_fixed_centres(clean: DataFrame) -> DataFrame:
    """Customer table with RFM, ``Cluster`` and ``is_high_risk`` (fixed centres)."""
    return label_customers(segment_fixed_centres(clean).customers)


def attach_label(clean: DataFrame, labels: DataFrame, customer_col: str = "CustomerId") -> DataFrame:
    """Copy each customer's label onto their transactions; keeps every row.

    ``labels`` is a stored customer table with ``Frequency``, which tells whose
    transactions have to be spread over tasks.
    """
    return join_spread(clean, labels.select(customer_col, "is_high_risk", "Frequency"), customer_col, "Frequency", "TransactionId").drop("Frequency")
