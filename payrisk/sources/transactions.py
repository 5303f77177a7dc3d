"""The raw transaction feed and its clean, de-duplicated form.

The raw feed has one row per delivered record: re-deliveries repeat a
``TransactionId`` with identical values, event times are free text and
``Amount`` may be NaN. The clean table keeps one row per ``TransactionId``
whose event time parses, with ``TransactionStartTime`` as a UTC
``timestamp_ntz`` and NaN amounts as null. Rows whose time does not parse go to
a quarantine table with the raw row and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from payrisk.functions.timestamps import nan_to_null, parse_event_time
from payrisk.operators.running import dealt_by

RAW_SCHEMA = StructType(
    [
        StructField("TransactionId", StringType()),
        StructField("BatchId", StringType()),
        StructField("AccountId", StringType()),
        StructField("SubscriptionId", StringType()),
        StructField("CustomerId", StringType()),
        StructField("CurrencyCode", StringType()),
        StructField("CountryCode", LongType()),
        StructField("ProviderId", StringType()),
        StructField("ProductId", StringType()),
        StructField("ProductCategory", StringType()),
        StructField("ChannelId", StringType()),
        StructField("Amount", DoubleType()),
        StructField("Value", LongType()),
        StructField("TransactionStartTime", StringType()),
        StructField("PricingStrategy", LongType()),
        StructField("FraudResult", LongType()),
        StructField("ReceivedAt", TimestampType()),
    ]
)

CLEAN_SCHEMA = StructType(
    [
        StructField(f.name, TimestampNTZType() if f.name == "TransactionStartTime" else f.dataType)
        for f in RAW_SCHEMA.fields
    ]
)

COLUMNS = [f.name for f in RAW_SCHEMA.fields]
NUMERIC_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, (LongType, DoubleType))]
STRING_COLUMNS = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, StringType)]

UNPARSED_TIME = "unparsed_event_time"


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw feed from Parquet with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def with_event_time(raw: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed UTC event time of each raw row as ``name``."""
    return raw.withColumn(name, parse_event_time(F.col("TransactionStartTime")))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Typed rows with a parsed event time, not yet de-duplicated.

    Works on any projection of the feed that keeps TransactionStartTime.
    """
    parsed = with_event_time(raw, "_event_time").where(F.col("_event_time").isNotNull())
    return parsed.select(
        *[
            F.col("_event_time").alias(c)
            if c == "TransactionStartTime"
            else nan_to_null(F.col(c)).alias(c)
            if c == "Amount"
            else F.col(c)
            for c in raw.columns
        ]
    )


def clean_transactions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``TransactionId`` with a parsed event time.

    Copies of a ``TransactionId`` are identical in every column, so removing
    repeated whole rows keeps exactly one row per id. Rows are dealt by id
    first, as few are copies: a task then compares a bounded number of rows,
    however large the feed is, and a customer holding a large share of the
    rows does not concentrate in one task.

    ``columns`` narrows the table first (TransactionId and the event time are
    always kept), so the scan reads only those columns; removing repeated rows
    of a narrower projection still leaves one row per id.
    """
    if columns is not None:
        keep = ["TransactionId", "TransactionStartTime"] + [c for c in columns if c not in ("TransactionId", "TransactionStartTime")]
        raw = raw.select(*[c for c in COLUMNS if c in keep])
    return dealt_by(clean_rows(raw), "TransactionId", raw.count()).distinct()


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose event time does not parse, with a reason."""
    return (
        with_event_time(raw, "_event_time")
        .where(F.col("_event_time").isNull())
        .drop("_event_time")
        .withColumn("reason", F.lit(UNPARSED_TIME))
    )


def ingest(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean table and the quarantine table to new folders.

    The same input gives the same tables. Returns the clean
    table as read back from ``clean_path``.
    """
    raw = read_raw(spark, source)
    clean_transactions(raw).write.parquet(clean_path)
    quarantined_rows(raw).write.parquet(quarantine_path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
