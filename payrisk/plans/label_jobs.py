"""Ingestion, RFM and proxy-label jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.operators import labeling, rfm as rfm_ops
from payrisk.operators.clustering import segment_costs
from payrisk.operators.profiling import class_distribution
from payrisk.operators.running import stored
from payrisk.plans.common import RFM_INPUTS, before_cutoff, clean, clean_once, raw_transactions
from payrisk.session import run_dir, table_path
from payrisk.sources import transactions as tx


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated transactions; unparsed event times are quarantined."""
    out = run_dir(spark, "ingest_transactions")
    return tx.ingest(spark, table_path(data_dir, "transactions"), f"{out}/clean", f"{out}/quarantine")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original event-time text and its parsed UTC time, one row per TransactionId."""
    raw = raw_transactions(spark, data_dir).select("TransactionId", "TransactionStartTime")
    return tx.with_event_time(raw.dropDuplicates(["TransactionId"]))


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean event time plus one day."""
    parsed = tx.clean_rows(raw_transactions(spark, data_dir))
    return rfm_ops.snapshot(parsed)


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, Frequency and Monetary per customer."""
    return rfm_ops.rfm(clean(spark, data_dir, RFM_INPUTS))


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized RFM per customer."""
    z = labeling.standardize_rfm(rfm_ops.rfm(clean(spark, data_dir, RFM_INPUTS)).checkpoint(eager=True))
    return z.select("CustomerId", *labeling.Z_COLUMNS)


def rfm_segments_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-centre cluster of every customer."""
    return labeling.segment_fixed_centres(clean(spark, data_dir, RFM_INPUTS)).customers.select("CustomerId", "Cluster")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every customer from the best of ten random k-means starts."""
    seg, _ = labeling.segment_restarts(clean(spark, data_dir, RFM_INPUTS))
    return seg.select("CustomerId", *labeling.Z_COLUMNS, "Cluster")


def segment_cost_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, squared error and centre of each fixed-centre cluster."""
    seg = labeling.segment_fixed_centres(clean(spark, data_dir, RFM_INPUTS))
    costs = segment_costs(seg.customers, labeling.Z_COLUMNS, seg.centres)
    return costs.select(
        "Cluster",
        "customers",
        "cost",
        F.col("centre_Recency_z").alias("centre_recency_z"),
        F.col("centre_Frequency_z").alias("centre_frequency_z"),
        F.col("centre_Monetary_z").alias("centre_monetary_z"),
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean unscaled RFM of each fixed-centre cluster."""
    return labeling.cluster_profiles(labeling.segment_fixed_centres(clean(spark, data_dir, RFM_INPUTS)).customers)


def high_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-centre cluster with the highest mean Recency."""
    return labeling.high_risk_cluster(cluster_profiles(spark, data_dir))


def proxy_label_fixed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer label from fixed-centre clustering."""
    return labeling.proxy_labels_fixed_centres(clean(spark, data_dir, RFM_INPUTS)).select("CustomerId", "Cluster", "is_high_risk")


def proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer label from the best of ten random k-means starts."""
    seg, _ = labeling.segment_restarts(clean(spark, data_dir, RFM_INPUTS))
    return labeling.label_customers(seg).select("CustomerId", "Cluster", "is_high_risk")


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transaction with its customer's fixed-centre label."""
    c = clean_once(spark, data_dir, RFM_INPUTS)
    labels = stored(labeling.proxy_labels_fixed_centres(c).select("CustomerId", "is_high_risk", "Frequency"), "labels")
    return labeling.attach_label(c, labels).select("TransactionId", "CustomerId", "is_high_risk")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of labelled transactions per class."""
    return class_distribution(attach_label(spark, data_dir), "is_high_risk").select(
        F.col("is_high_risk").cast("int").alias("is_high_risk"), "count", "pct", "rank"
    )


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, fraud cases and fraud share per fixed-centre customer segment.

    Shows how the engagement-based proxy label lines up with observed fraud;
    transactions without a customer form their own row with a null segment.
    """
    c = clean_once(spark, data_dir, RFM_INPUTS + ["FraudResult"])
    segments = labeling.proxy_labels_fixed_centres(c).select("CustomerId", "Cluster", "is_high_risk")
    rows = c.select("CustomerId", "FraudResult").join(segments, "CustomerId", "left")
    return rows.groupBy("Cluster", "is_high_risk").agg(
        F.count("*").alias("transactions"),
        F.sum("FraudResult").alias("fraud_cases"),
        F.avg(F.col("FraudResult").cast("double")).alias("fraud_rate"),
    )


LABEL_SNAPSHOTS = ("2023-02-01", "2023-03-01", "2023-04-01", "2023-05-01")


def label_changes(clean_df: DataFrame, snapshots: tuple[str, ...] = LABEL_SNAPSHOTS) -> DataFrame:
    """Customers labelled, newly seen and switching between the labels at each of the ascending ``snapshots``.

    Each snapshot's labels are worked out anew from the transactions before it.
    """
    labels = None
    for day in snapshots:
        found = labeling.proxy_labels_fixed_centres(before_cutoff(clean_df, day))
        found = found.select(F.lit(day).cast("date").alias("snapshot"), "CustomerId", "is_high_risk")
        labels = found if labels is None else labels.unionAll(found)
    before = F.lag("is_high_risk").over(Window.partitionBy("CustomerId").orderBy("snapshot"))
    counts = stored(labels, "labels").withColumn("before", before).groupBy("snapshot").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("before").isNull()).alias("new_customers"),
        F.count_if(F.col("is_high_risk") == 1).alias("high_risk"),
        F.count_if((F.col("before") == 0) & (F.col("is_high_risk") == 1)).alias("became_high_risk"),
        F.count_if((F.col("before") == 1) & (F.col("is_high_risk") == 0)).alias("became_low_risk"),
    )
    days = clean_df.sparkSession.createDataFrame([(day,) for day in snapshots], "snapshot string")
    return days.select(F.col("snapshot").cast("date")).join(counts, "snapshot", "left").fillna(0)


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the proxy risk label changes from month to month."""
    return label_changes(clean_once(spark, data_dir, RFM_INPUTS))


def active_customers(clean_df: DataFrame, day: str, days: int = 30) -> DataFrame:
    """Customers with a transaction in the ``days`` from ``day`` on, each with ``active`` 1."""
    begin, time = F.lit(day).cast("timestamp_ntz"), F.col("TransactionStartTime")
    return clean_df.where((time >= begin) & (time < begin + F.make_dt_interval(F.lit(days)))).select("CustomerId", F.lit(1).alias("active")).distinct()


def outcomes(clean_df: DataFrame, snapshots: tuple[str, ...], days: int = 30) -> DataFrame:
    """Of the customers labelled high or low risk at each snapshot, how many had no transaction in the ``days`` after it.

    Labels are worked out from the transactions before the snapshot only.
    """
    found = []
    for day in snapshots:
        labels = labeling.proxy_labels_fixed_centres(before_cutoff(clean_df, day)).select("CustomerId", "is_high_risk")
        labels = labels.join(active_customers(clean_df, day, days), "CustomerId", "left")
        counts = labels.groupBy("is_high_risk").agg(F.count("*").alias("customers"), F.count_if(F.col("active").isNull()).alias("inactive_customers"))
        found.append(counts.select(F.lit(day).cast("date").alias("snapshot"), "*", (F.col("inactive_customers") / F.col("customers")).alias("inactive_share")))
    return reduce(DataFrame.unionAll, found)


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers labelled high risk go on to be inactive more often than the others."""
    return outcomes(clean_once(spark, data_dir, RFM_INPUTS), LABEL_SNAPSHOTS[:3])
