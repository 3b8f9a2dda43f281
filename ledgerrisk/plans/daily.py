"""Daily runs from the topic through silver and gold to the training table, at one day's cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.config import materialize, small_tasks
from ledgerrisk.operators.checks import WatchedGate
from ledgerrisk.operators.cleaning import silver_from_valid, split_invalid
from ledgerrisk.operators.features import add_features, feature_table, training_table
from ledgerrisk.operators.profile import account_snapshots, as_date, gold_account_risk, window_dates
from ledgerrisk.plans.common import bronze, output_dir, write_layer
from ledgerrisk.plans.landing import land_records, topic_records
from ledgerrisk.plans.refinery import merge_into_silver
from ledgerrisk.plans.snapshots import check_dates_ready, readiness, registered_dates
from ledgerrisk.schemas import BRONZE_SCHEMA, FEATURE_COLUMNS, SILVER_COLUMNS, TRAINING_COLUMNS
from ledgerrisk.sources.layers import read_if_present


def stored_silver(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The silver layer under ``root``; built from the whole raw layer when there is none yet."""
    history = bronze(spark, source_dir)
    valid, rejected = split_invalid(history)
    first = silver_from_valid(valid)
    silver = read_if_present(spark, f"{root}/silver", first.schema)
    if silver is None:
        write_layer(rejected, f"{root}/quarantine")
        with small_tasks(spark):
            first = materialize(first)
        silver = write_layer(first, f"{root}/silver", ["event_date"])
    return silver.select(*SILVER_COLUMNS)


def land_batch(spark: SparkSession, source_dir: str, root: str, records: DataFrame) -> DataFrame:
    """Append topic records to the landed part of bronze, stamped a day after everything landed before."""
    path = f"{root}/bronze_landing"
    stamps = bronze(spark, source_dir).select("ingested_at")
    earlier = read_if_present(spark, path, BRONZE_SCHEMA)
    if earlier is not None:
        stamps = stamps.unionByName(earlier.select("ingested_at"))
    # Kept as text: a timestamp taken to Python and back would pass through the host's time zone.
    following = F.coalesce(F.max("ingested_at") + F.expr("INTERVAL 1 DAY"), F.current_timestamp())
    at = stamps.agg(following.cast("string").alias("t")).first()["t"]
    landed = write_layer(land_records(records, at), path, mode="append")
    return landed.where(F.col("ingested_at") == F.lit(at).cast("timestamp"))


def merge_batch(root: str, silver: DataFrame, batch: DataFrame, note_dates: str | None = None) -> None:
    """Merge a landed batch into stored silver, rewriting only the event dates that gain transactions.

    Those dates are first appended to the table ``note_dates``, if given, so
    that a run stopped before it used them leaves them to the next one.
    """
    merged, rejected = merge_into_silver(silver, batch)
    write_layer(rejected, f"{root}/quarantine", mode="append")
    merged = materialize(merged)
    if note_dates:
        write_layer(merged.select("event_date").distinct(), note_dates, mode="append")
    write_layer(merged, f"{root}/silver", ["event_date"])


def daily_risk_refresh(spark: SparkSession, source_dir: str, as_of="2026-06-30", out_dir: str | None = None) -> DataFrame:
    """Land new topic records, refresh silver and the gold partition, gate features, write training rows.

    The batch is stamped after every stored row and merged into stored
    silver, of which only the event dates that gain rows are rewritten; the
    first run in a folder builds silver from the whole raw layer.  Each stage
    reads the layer the previous stage wrote.  The run stops before features
    if gold has no rows for ``as_of``, and writes nothing past gold if the
    feature gate fails.
    """
    root = output_dir(spark, "daily", out_dir)
    silver = stored_silver(spark, source_dir, root)
    merge_batch(root, silver, land_batch(spark, source_dir, root, topic_records(spark, source_dir)))
    silver = stored_silver(spark, source_dir, root)
    gate = WatchedGate(add_features)
    gold_all = write_layer(gold_account_risk(silver, as_of), f"{root}/gold", ["process_date"], watch=gate)
    gold = gold_all.where(F.col("process_date") == F.lit(as_date(as_of)))
    dates = spark.createDataFrame([(as_date(as_of),)], "process_date date")
    check_dates_ready(readiness(gold, dates))
    gate.require()
    stored_feats = write_layer(feature_table(gold).select(*FEATURE_COLUMNS), f"{root}/features")
    return write_layer(training_table(stored_feats).select(*TRAINING_COLUMNS), f"{root}/training")


def incremental_gold_refresh(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land new topic records, merge them into silver, and rebuild the gold dates they change.

    Gold holds one partition per registered process date.  A date is rebuilt
    when its window holds a transaction that is new to silver, so late events
    restate past dates while retries and rejected records change nothing.
    Returns all gold rows of the rebuilt dates; landing the same records
    again returns none.  The first run in a folder builds silver and gold
    from the whole raw layer before it lands anything.
    """
    root = output_dir(spark, "gold_refresh", out_dir)
    gold_path, pending_path = f"{root}/gold", f"{root}/pending_dates"
    dates = registered_dates(spark, source_dir)
    silver = stored_silver(spark, source_dir, root)
    if read_if_present(spark, gold_path, "account_id long") is None:
        write_layer(account_snapshots(silver, dates), gold_path, ["process_date"])

    batch = land_batch(spark, source_dir, root, topic_records(spark, source_dir))
    merge_batch(root, silver, batch, note_dates=pending_path)
    pending = spark.read.schema("event_date date").parquet(pending_path)
    affected = materialize(window_dates(dates).join(pending, "event_date", "left_semi").select("process_date").distinct())
    # Constants let the scan of silver skip the partitions that no affected window reaches.
    span = affected.agg(F.date_sub(F.min("process_date"), 30).alias("first"), F.max("process_date").alias("last")).first()
    near = stored_silver(spark, source_dir, root).where(F.col("event_date").between(span["first"], span["last"]))
    gold = write_layer(account_snapshots(near, affected), gold_path, ["process_date"])
    write_layer(spark.createDataFrame([], pending.schema), pending_path)
    return gold.join(F.broadcast(affected), "process_date", "left_semi").select(*gold.columns)
