"""Structured Streaming jobs: transaction ingestion, running customer
statistics, transaction enrichment, request scoring and CSV file parsing.

Transactions and requests are told apart by id in streaming state, kept by
RocksDB on the executors' disks. A micro-batch looks up only the ids that it
brings, so its cost does not grow with what came before. ``foreachBatch`` writes a micro-batch's rows into a
``batch_id=<n>`` partition with dynamic partition overwrite. A batch replayed
after a failure rewrites exactly its own partitions, so a stop and restart
from the checkpoint neither loses nor repeats rows. Lateness never drops a
row: no watermark bounds these keys.

Running customer statistics are a streaming aggregation over the same
de-duplication. Each batch writes the customers that it changed; readers take a
customer's latest row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrisk.operators import features as fx
from payrisk.operators.scorecards import Scorecard, decision
from payrisk.sources import export_csv, transactions as tx
from payrisk.sources.requests import checked, earliest

BATCH = "batch_id"

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A count of all stored rows costs a lookup for each row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A micro-batch saves what it changed, not the files of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id`` partition of ``path``, replacing only it."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def stored(spark: SparkSession, path: str) -> DataFrame:
    """A batch-partitioned output without its batch column."""
    return spark.read.parquet(path).drop(BATCH)


def latest(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The row that the latest batch wrote for each ``key``."""
    rows = spark.read.parquet(path)
    newest = F.max_by(F.struct(*[name for name in rows.columns if name not in (key, BATCH)]), BATCH)
    return rows.groupBy(key).agg(newest.alias("row")).select(key, "row.*")


def run(source: DataFrame, checkpoint: str, batch: Callable[[DataFrame, int], None], available_now: bool = True, mode: str = "append") -> StreamingQuery:
    """Start the stream with its state in RocksDB, whatever the session keeps other streams' state in."""
    conf = source.sparkSession.conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        conf.set(name, value)
    try:
        writer = source.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def transaction_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw transaction files arriving in ``source_dir`` as a stream."""
    return spark.readStream.schema(tx.RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def write_clean(source: DataFrame, out_dir: str, table: str, rows_of: Callable[[DataFrame], DataFrame], available_now: bool) -> StreamingQuery:
    """Write ``rows_of`` the clean transactions to ``out_dir/table``, once per TransactionId; quarantine unparsed rows."""
    clean = tx.clean_rows(source).dropDuplicates(["TransactionId"])
    both = clean.select(F.struct("*").alias("clean")).unionByName(tx.quarantined_rows(source).select(F.struct("*").alias("unparsed")), allowMissingColumns=True)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        write_partition(rows_of(df.where("clean is not null").select("clean.*")), f"{out_dir}/{table}", batch_id)
        write_partition(df.where("unparsed is not null").select("unparsed.*"), f"{out_dir}/quarantine", batch_id)
        df.unpersist()

    return run(both, f"{out_dir}/checkpoint", batch, available_now)


def ingest(source: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the stream into ``out_dir/table`` by TransactionId; quarantine unparsed rows."""
    return write_clean(source, out_dir, "table", lambda rows: rows, available_now)


def customer_stats(source: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running per-customer statistics over de-duplicated clean transactions; read them with ``latest``."""
    deduped = tx.clean_rows(source).dropDuplicates(["TransactionId"])
    stats = fx.customer_stats(deduped)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_partition(df, f"{out_dir}/stats", batch_id)

    return run(stats, f"{out_dir}/checkpoint", batch, available_now, "update")


def transaction_features(source: DataFrame, stats: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Date parts and fitted customer statistics of each clean transaction, once per id."""

    def enriched(rows: DataFrame) -> DataFrame:
        return fx.attach_customer_stats(rows.withColumns(fx.date_parts()), stats).select("TransactionId", *fx.DATE_PARTS, *fx.STAT_COLUMNS)

    return write_clean(source, out_dir, "features", enriched, available_now)


def score_transactions(source: DataFrame, score: Callable[[DataFrame], DataFrame], out_dir: str, available_now: bool = True) -> StreamingQuery:
    """What ``score`` returns for the clean transactions of the stream, once per TransactionId."""
    return write_clean(source, out_dir, "scores", score, available_now)


def request_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema("request_id bigint, received_at timestamp, body string")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def score_requests(source: DataFrame, card: Scorecard, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Validate and score the first arrival of each request_id; rejects get a reason.

    The state passes each id on once, with any of its rows. Which of a micro-batch's
    rows arrived first is then settled among the new ids only.
    """
    new = source.select("request_id").dropDuplicates(["request_id"])
    both = source.select(F.struct("*").alias("request")).unionByName(new.select(F.col("request_id").alias("new_id")), allowMissingColumns=True)

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        ids = df.where("new_id is not null").select(F.col("new_id").alias("request_id"))
        first = earliest(df.where("request is not null").select("request.*")).join(ids, "request_id", "left_semi")
        c = checked(first, card.feature_names).persist()
        inputs = {n: F.col("values")[i] for i, n in enumerate(card.feature_names)}
        valid = c.where("reason is null")
        p = card.probability(inputs)
        responses = valid.select("request_id", "received_at", p.alias("risk_probability")).withColumn(
            "prediction", decision(F.col("risk_probability"))
        )
        write_partition(responses, f"{out_dir}/responses", batch_id)
        rejects = c.where("reason is not null").select("request_id", "received_at", "reason", "body")
        write_partition(rejects, f"{out_dir}/rejects", batch_id)
        c.unpersist()
        df.unpersist()

    return run(both, f"{out_dir}/checkpoint", batch, available_now)


def csv_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of the CSV files arriving in ``folder``; large files are read by many tasks."""
    return export_csv.read_files(spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder)


def parse_csv_files(files: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Accepted and rejected lines of each arriving file; each file is read once."""

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = export_csv.parse_lines(export_csv.file_lines(df)).persist()
        write_partition(export_csv.accepted(parsed), f"{out_dir}/accepted", batch_id)
        write_partition(export_csv.rejected(parsed), f"{out_dir}/rejects", batch_id)
        parsed.unpersist()

    return run(files, f"{out_dir}/checkpoint", batch, available_now)
