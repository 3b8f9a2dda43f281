"""Streaming jobs over the transactions topic, the bronze folder and credit-event reports.

Each job reads its source as a stream, commits consumed offsets to a durable
checkpoint, processes everything available and stops (``availableNow``), so
it can be rerun on a schedule: a restart on the same checkpoint resumes
after the last committed batch and never repeats or loses rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerrisk.config import materialize, run_dir
from ledgerrisk.functions import is_finite
from ledgerrisk.operators.cleaning import silver_from_valid, split_invalid
from ledgerrisk.operators.profile import as_date, gold_account_risk, trailing_window
from ledgerrisk.plans.events import consolidated_events
from ledgerrisk.plans.refinery import upsert_silver
from ledgerrisk.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PAYLOAD_COLUMNS, SILVER_COLUMNS, TOPIC_SCHEMA
from ledgerrisk.sources.layers import overwrite_layer, read_if_present
from ledgerrisk.sources.tables import table_path
from ledgerrisk.sources.topic import decode_transactions
from ledgerrisk.streaming.common import (
    latest_per_key,
    prepare,
    read_stream,
    rows_in_batches,
    run_until_done,
    write_batch_folder,
)

DEFAULT_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("event_date", T.DateType()),
    T.StructField("reported_at", T.TimestampType()), T.StructField("source_system", T.StringType()),
])


def _paths(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_dir(spark, job)


def topic_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_stream(spark, table_path(source_dir, "txn_messages"), TOPIC_SCHEMA)


def ingest_stream(records: DataFrame, bronze_path: str, checkpoint: str) -> None:
    """Decode streamed topic records and append them to bronze; each micro-batch stamps its rows."""
    decoded = decode_transactions(records.select("value"), keep=[])
    landed = decoded.withColumn("ingested_at", F.current_timestamp()).select(*BRONZE_COLUMNS)
    run_until_done(landed.writeStream.format("parquet").option("path", bronze_path).outputMode("append"), checkpoint)


def bronze_stream_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land each topic record in bronze exactly once across stops and restarts on one checkpoint."""
    prepare(spark)
    base = _paths(spark, "bronze_stream", root)
    ingest_stream(topic_stream(spark, source_dir), f"{base}/bronze", f"{base}/_checkpoint")
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{base}/bronze").select(*BRONZE_COLUMNS)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])


def quarantine_reason(decoded: DataFrame) -> DataFrame:
    reason = (F.when(F.col("value").isNull(), F.lit("tombstone"))
              .when(F.col("is_corrupt"), F.lit("corrupt"))
              .when(F.col("transaction_id").isNull() | F.col("account_id").isNull(), F.lit("missing_id")))
    return decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())


def corrupt_message_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine, as they arrive, topic records that cannot become transactions, with the reason."""
    prepare(spark)
    base = _paths(spark, "topic_quarantine", root)
    records = topic_stream(spark, source_dir)
    decoded = decode_transactions(records.select("partition", "offset", F.col("timestamp").alias("_topic_time"),
                                                 "value", F.col("value").alias("_raw")), value="_raw",
                                  keep=["partition", "offset", "_topic_time", "value"])
    out = quarantine_reason(decoded).select("partition", "offset", F.col("_topic_time").alias("timestamp"),
                                            "value", "reason")
    run_until_done(out.writeStream.format("parquet").option("path", f"{base}/quarantine").outputMode("append"),
                   f"{base}/_checkpoint")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{base}/quarantine")


COUNTED_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("amount", T.DoubleType()),
                               T.StructField("digest", T.BinaryType()), T.StructField("batch_id", T.LongType()),
                               T.StructField("day", T.StringType())])


def _payload_digests(payloads: DataFrame) -> DataFrame:
    """Account, amount, a digest of all payload fields, and the day that the event time names.

    Adding 0.0 gives both zeros one digest, as they are equal amounts.
    """
    fields = F.struct(*(F.col(c) + 0.0 if c == "amount" else F.col(c) for c in PAYLOAD_COLUMNS))
    day = F.regexp_extract(F.coalesce("timestamp", F.lit("")), r"^\d{4}-\d{2}-\d{2}", 0)
    return payloads.select("account_id", "amount", F.unhex(F.sha2(F.to_json(fields), 256)).alias("digest"),
                           F.when(day == "", F.lit("none")).otherwise(day).alias("day"))


def count_new_payloads(spark: SparkSession, payloads: DataFrame, index: str, batch_id: int) -> None:
    """Add to ``index`` the payloads of a micro-batch that no earlier batch holds.

    The index is partitioned by batch and event day.  A retry repeats its
    payload's day, so only the batch's own days are read.  A batch that is
    replayed ignores and replaces what it wrote before.
    """
    batch = _payload_digests(payloads).dropDuplicates(["digest"])
    earlier = read_if_present(spark, index, COUNTED_SCHEMA)
    if earlier is not None:
        batch = materialize(batch)
        days = F.broadcast(batch.select("day").distinct())  # one row per calendar day
        known = earlier.where(F.col("batch_id") < batch_id).join(days, "day", "left_semi")
        batch = batch.join(known.select("day", "digest"), ["day", "digest"], "left_anti")
    overwrite_layer(batch.select("account_id", "amount", "digest", F.lit(batch_id).cast("long").alias("batch_id"), "day"),
                    index, ["batch_id", "day"])


def streaming_account_totals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Running net amount per account from the topic; producer retries count once.

    Payloads that were counted are known by their digests in a stored index,
    so the stream itself keeps no state.  Each micro-batch adds its new
    payloads to the index, and the totals are the sums over it.
    """
    prepare(spark)
    base = _paths(spark, "stream_totals", root)
    decoded = decode_transactions(topic_stream(spark, source_dir).select("value"), keep=[])
    payloads = decoded.where(F.col("account_id").isNotNull() & is_finite("amount"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        count_new_payloads(spark, batch, f"{base}/payloads", batch_id)

    run_until_done(payloads.writeStream.foreachBatch(sink), f"{base}/_checkpoint")
    return (rows_in_batches(spark, f"{base}/payloads", COUNTED_SCHEMA).groupBy("account_id")
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("payloads")))


SILVER_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("merchant_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()), T.StructField("timestamp", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("event_date", T.DateType()), T.StructField("event_hour", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
])


def _clean_batch(spark: SparkSession, batch: DataFrame, base: str, batch_id: int) -> list:
    valid, rejected = split_invalid(batch.select(*BRONZE_COLUMNS))
    write_batch_folder(rejected, f"{base}/quarantine", batch_id)
    return upsert_silver(spark, f"{base}/silver", f"{base}/_staging/batch_id={batch_id}", silver_from_valid(valid))


def silver_stream_clean(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver maintained from the bronze folder as a file stream; replays dedup, rejects quarantined."""
    prepare(spark)
    base = _paths(spark, "silver_stream", root)
    stream = read_stream(spark, table_path(source_dir, "bronze_txn"), BRONZE_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        _clean_batch(spark, batch, base, batch_id)

    run_until_done(stream.writeStream.foreachBatch(sink), f"{base}/_checkpoint")
    return rows_in_batches(spark, f"{base}/silver", SILVER_SCHEMA).select(*SILVER_COLUMNS)


GOLD_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("spend_30d", T.DoubleType()),
    T.StructField("txn_count_30d", T.LongType()), T.StructField("avg_amount_30d", T.DoubleType()),
    T.StructField("spend_volatility_30d", T.DoubleType()), T.StructField("merchant_diversity_30d", T.LongType()),
    T.StructField("recency_days", T.IntegerType()), T.StructField("low_activity_flag_30d", T.IntegerType()),
    T.StructField("high_value_txn_ratio_30d", T.DoubleType()), T.StructField("process_date", T.DateType()),
])


def stream_account_window_30d(spark: SparkSession, source_dir: str, as_of="2026-06-30", root: str | None = None) -> DataFrame:
    """Gold at ``as_of`` kept current from the topic stream, late events included.

    Each micro-batch lands its valid, new payloads in an event-date
    partitioned silver (stamped with the topic time), then recomputes the
    gold partition from silver's window partitions only.  A late event
    simply lands in its own date and is counted by the next refresh.
    """
    prepare(spark)
    base = _paths(spark, "stream_gold", root)
    records = topic_stream(spark, source_dir)
    decoded = decode_transactions(records.select("value", F.col("timestamp").alias("ingested_at")),
                                  keep=["ingested_at"])
    landed = decoded.select(*BRONZE_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Judged on the batch itself: when a batch is replayed after a failure, silver may already
        # hold its rows while gold does not.
        valid, _ = split_invalid(batch.select(*BRONZE_COLUMNS))
        touched = not trailing_window(silver_from_valid(valid), as_of).isEmpty()
        _clean_batch(spark, batch, base, batch_id)
        if touched:
            silver = rows_in_batches(spark, f"{base}/silver", SILVER_SCHEMA)
            gold = gold_account_risk(silver, as_of)
            gold.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "process_date").parquet(f"{base}/gold")

    run_until_done(landed.writeStream.foreachBatch(sink), f"{base}/_checkpoint")
    return rows_in_batches(spark, f"{base}/gold", GOLD_SCHEMA).where(F.col("process_date") == F.lit(as_date(as_of)))


EVENT_DEDUP_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("event_date", T.DateType()), T.StructField("first_event_id", T.LongType()),
    T.StructField("first_source", T.StringType()), T.StructField("first_reported_at", T.TimestampType()),
    T.StructField("reports", T.LongType()),
])


def default_event_stream_dedup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """One event per (account, type, date) as reports stream in; the earliest report wins."""
    prepare(spark)
    base = _paths(spark, "event_dedup", root)
    stream = read_stream(spark, table_path(source_dir, "default_events"), DEFAULT_EVENTS_SCHEMA)
    agg = consolidated_events(stream)
    updates = f"{base}/updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, updates, batch_id)

    run_until_done(agg.writeStream.outputMode("update").foreachBatch(sink), f"{base}/_checkpoint")
    return latest_per_key(spark, updates, ["account_id", "event_type", "event_date"], EVENT_DEDUP_SCHEMA)

