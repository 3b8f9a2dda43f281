"""Topic to bronze, and audits of the raw bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerrisk.functions import parse_event_time, utc_weekend
from ledgerrisk.operators.cleaning import dedup_payloads
from ledgerrisk.plans.common import bronze, output_dir, silver, start, write_layer
from ledgerrisk.schemas import BRONZE_COLUMNS, PAYLOAD_COLUMNS
from ledgerrisk.sources.tables import read_table
from ledgerrisk.sources.topic import decode_transactions, stamp_ingestion


def topic_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed copy of the transactions topic (Kafka source columns)."""
    start(spark)
    return read_table(spark, source_dir, "txn_messages")


def decode_transaction_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every topic record decoded into the six typed fields, keyed by partition and offset."""
    decoded = decode_transactions(topic_records(spark, source_dir).select("partition", "offset", "value"),
                                  keep=["partition", "offset"])
    return decoded.select("partition", "offset", *PAYLOAD_COLUMNS, "is_corrupt")


def land_records(records: DataFrame, at=None) -> DataFrame:
    """Decode topic records and stamp them with one ingestion time for the run."""
    decoded = decode_transactions(records.select("value"), keep=[])
    return stamp_ingestion(decoded, at).select(*BRONZE_COLUMNS)


def bronze_batch_load(spark: SparkSession, source_dir: str, bronze_dir: str | None = None, at=None) -> DataFrame:
    """Bounded read of the whole topic, decoded, stamped once and appended to the bronze folder.

    Nothing is filtered or deduplicated: running twice appends the records
    twice under two stamps, which silver's deduplication removes.  Returns
    the rows this run appended.
    """
    path = output_dir(spark, "bronze", bronze_dir)
    if at is None:
        at = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    landed = land_records(topic_records(spark, source_dir), at)
    stored = write_layer(landed, path, mode="append")
    return stored.where(F.col("ingested_at") == F.lit(at).cast("timestamp"))


def bronze_replay_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct payload of bronze, valid or not, with its first stamp and its copies."""
    deduped = dedup_payloads(bronze(spark, source_dir), count_as="copies")
    return deduped.select(*BRONZE_COLUMNS, "copies")


def transaction_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Producer ids that carry two or more distinct payloads; ids are never unique keys."""
    rows = bronze(spark, source_dir).where(F.col("transaction_id").isNotNull())
    payloads = rows.groupBy(*PAYLOAD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (payloads.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_distinct("account_id").alias("accounts"),
        F.sum("_copies").alias("rows"))
        .where(F.col("payloads") >= 2))


def bronze_landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing run: rows, distinct payloads, and how many were first seen in that run.

    Rows collapse to (payload, run) counts first; each payload's first run is
    then found within the payload's few runs, so no group grows with a run.
    """
    rows = bronze(spark, source_dir)
    per_run = rows.groupBy(*PAYLOAD_COLUMNS, "ingested_at").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min("ingested_at").over(Window.partitionBy(*PAYLOAD_COLUMNS))
    marked = per_run.withColumn("_is_first", F.col("ingested_at") == first)
    return (marked.groupBy("ingested_at").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_payloads"),
        F.count_if("_is_first").alias("first_seen_payloads"))
        .withColumn("replayed_payloads", F.col("distinct_payloads") - F.col("first_seen_payloads")))


def late_arrival_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing run, how many whole days its new transactions took to arrive, with running shares.

    A transaction counts in the run that first landed it; an event time after
    its landing (a clock running ahead) counts as -1 day.
    """
    late = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    days = F.when(late < 0, -1).otherwise(F.timestamp_diff("DAY", "event_time", "ingested_at")).cast("int")
    counts = (silver(spark, source_dir).groupBy("ingested_at", days.alias("lag_days"))
              .agg(F.count(F.lit(1)).alias("transactions")))
    run = Window.partitionBy("ingested_at")
    so_far = run.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cumulative_share",
                             F.sum("transactions").over(so_far) / F.sum("transactions").over(run))


def transaction_time_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct event-time text parsed into a UTC instant, date, hour and weekend flag."""
    texts = bronze(spark, source_dir).select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    t = parse_event_time("timestamp")
    return texts.select("timestamp", t.alias("event_time"), F.to_date(t).alias("event_date"),
                        F.hour(t).alias("event_hour"), utc_weekend(t).alias("is_weekend"))
