"""Credit events reported by servicing systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.operators.labels import normalise_event_type
from ledgerrisk.plans.snapshots import default_events


def account_default_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One consolidated credit history per account across all reporting systems."""
    ev = default_events(spark, source_dir).withColumn("_type", normalise_event_type())
    dated = F.col("event_date").isNotNull()
    pair = F.when(dated, F.struct("_type", "event_date"))
    return ev.groupBy("account_id").agg(
        F.min("event_date").alias("first_event_date"),
        F.min(F.when(F.col("_type") == "DPD90", F.col("event_date"))).alias("first_dpd90_date"),
        F.min(F.when(F.col("_type") == "CHARGE_OFF", F.col("event_date"))).alias("first_charge_off_date"),
        F.count_distinct(pair).alias("events"),
        F.count(F.lit(1)).alias("reports"),
    )


def consolidated_events(events: DataFrame) -> DataFrame:
    """One row per (account, event type, date): the earliest report (ties to the lowest id) and the count."""
    ev = events.where(F.col("event_date").isNotNull()).withColumn("event_type", normalise_event_type())
    first = F.min_by(F.struct("event_id", "source_system", "reported_at"), F.struct("reported_at", "event_id"))
    return (ev.groupBy("account_id", "event_type", "event_date")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("reports"))
            .select("account_id", "event_type", "event_date", F.col("_f.event_id").alias("first_event_id"),
                    F.col("_f.source_system").alias("first_source"), F.col("_f.reported_at").alias("first_reported_at"),
                    "reports"))
