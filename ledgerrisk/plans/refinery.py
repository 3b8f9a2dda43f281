"""Bronze to silver: the silver layer, its quarantine, reconciliation and incremental merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.config import materialize, small_tasks
from ledgerrisk.functions import is_finite
from ledgerrisk.operators.cleaning import dedup_payloads, silver_from_valid, split_invalid, with_validation
from ledgerrisk.operators.profile import account_totals
from ledgerrisk.plans.common import bronze, output_dir, write_layer
from ledgerrisk.plans.landing import land_records, topic_records
from ledgerrisk.schemas import PAYLOAD_COLUMNS, SILVER_COLUMNS
from ledgerrisk.sources.layers import read_if_present


def silver_transactions(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated, deduplicated silver, written partitioned by event date, rejects quarantined.

    Returns the stored silver rows.
    """
    root = output_dir(spark, "silver", out_dir)
    valid, rejected = split_invalid(bronze(spark, source_dir))
    write_layer(rejected, f"{root}/quarantine")
    return write_layer(silver_from_valid(valid), f"{root}/silver", ["event_date"])


def silver_rejects(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze rows silver rejects, repeats included, each with the first reason that applies."""
    root = output_dir(spark, "silver", out_dir)
    _, rejected = split_invalid(bronze(spark, source_dir))
    return write_layer(rejected, f"{root}/quarantine")


def layer_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows = rejected + duplicates dropped + silver rows, as four counted stages.

    One pass: rows are grouped by payload (valid payloads by their decimal
    amount, as silver groups them), and one aggregate over those groups
    yields all four counts.
    """
    checked = with_validation(bronze(spark, source_dir))
    ok = F.col("reject_reason").isNull()
    groups = checked.groupBy(
        ok.alias("_ok"), "transaction_id", "account_id",
        F.when(ok, F.col("_money")).alias("_money"), F.when(~ok, F.col("amount")).alias("_raw"),
        "merchant_id", "transaction_type", "timestamp",
    ).agg(F.count(F.lit(1)).alias("_copies"))
    stats = groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("bronze_rows"),
        F.coalesce(F.sum(F.when(~F.col("_ok"), F.col("_copies"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_copies") - 1)), F.lit(0)).alias("duplicates_dropped"),
        F.count_if(F.col("_ok")).alias("silver_rows"),
    )
    stages = ["bronze_rows", "rejected", "duplicates_dropped", "silver_rows"]
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows")) for s in stages])))


def account_lifetime_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount per account over all distinct payloads with a finite amount; refunds count."""
    payloads = dedup_payloads(bronze(spark, source_dir))
    kept = payloads.where(F.col("account_id").isNotNull() & is_finite("amount"))
    return account_totals(kept)


def merge_into_silver(existing: DataFrame, batch_bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a newly landed bronze batch into silver by payload.

    Returns (full rows of the event-date partitions that gain rows, the
    batch's rejects).  A payload already in silver keeps its earlier stamp
    and appears once; retries within the batch collapse.  Equal payloads
    share their event date, so existing silver is only read for the batch's
    dates (the semi-join lets Spark prune the other partitions).  Dates are at
    most one per calendar day and go to every task, so that silver is not
    shuffled by day, with whole days of rows in one task.
    """
    valid, rejected = split_invalid(batch_bronze)
    with small_tasks(existing.sparkSession):
        fresh = materialize(silver_from_valid(valid))
        batch_dates = F.broadcast(fresh.select("event_date").distinct())
        nearby = existing.join(batch_dates, "event_date", "left_semi")
        key = PAYLOAD_COLUMNS
        fresh_new = materialize(fresh.join(nearby.select(*key), [fresh[c].eqNullSafe(nearby[c]) for c in key], "left_anti"))
    gaining = F.broadcast(fresh_new.select("event_date").distinct())
    kept = existing.join(gaining, "event_date", "left_semi")
    merged = kept.select(*SILVER_COLUMNS).unionByName(fresh_new.select(*SILVER_COLUMNS))
    return merged, rejected


def silver_incremental_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every topic record, landed as a new bronze batch, into silver built from bronze.

    The batch's stamp is later than every bronze stamp.  Only event-date
    partitions that gain rows are rewritten (dynamic partition overwrite);
    the batch's rejects go to the quarantine.  Returns the full merged silver.
    """
    root = output_dir(spark, "silver_merge", out_dir)
    silver_path = f"{root}/silver"
    base_valid, base_rejected = split_invalid(bronze(spark, source_dir))
    write_layer(base_rejected, f"{root}/quarantine")
    existing = write_layer(silver_from_valid(base_valid), silver_path, ["event_date"])
    last = bronze(spark, source_dir).agg(F.max("ingested_at").alias("t")).first()["t"]
    stamp = spark.range(1).select((F.lit(last).cast("timestamp") + F.expr("INTERVAL 1 DAY")).alias("t")).first()["t"]
    batch = land_records(topic_records(spark, source_dir), stamp)
    merged, rejected = merge_into_silver(existing, batch)
    write_layer(materialize(merged), silver_path, ["event_date"])
    write_layer(rejected, f"{root}/quarantine", mode="append")
    return spark.read.schema(existing.schema).parquet(silver_path).select(*SILVER_COLUMNS)


def upsert_silver(spark: SparkSession, silver_path: str, staging_path: str, fresh: DataFrame) -> list:
    """Merge new silver rows into a stored silver layer by payload; returns the event dates rewritten.

    A date is rewritten only when it gains a payload, or a payload gains an
    earlier stamp.  Existing rows are read only for the new rows' dates
    (partition pruning), merged keeping the earliest stamp per payload,
    staged, and swapped in with a dynamic partition overwrite.  Rerunning
    the same batch finds nothing new and rewrites nothing.
    """
    fresh = dedup_payloads(fresh.select(*SILVER_COLUMNS)).select(*SILVER_COLUMNS)
    batch_dates = [r["event_date"] for r in fresh.select("event_date").distinct().collect()]
    if not batch_dates:
        return []
    existing = read_if_present(spark, silver_path, fresh.schema)
    if existing is None:
        changed = fresh
        gaining = batch_dates
        merged = fresh
    else:
        nearby = existing.where(F.col("event_date").isin(batch_dates))
        key = PAYLOAD_COLUMNS
        probe = nearby.select(*[F.col(c).alias(f"_e_{c}") for c in key], F.col("ingested_at").alias("_e_at"))
        cond = [fresh[c].eqNullSafe(probe[f"_e_{c}"]) for c in key]
        changed = (fresh.join(probe, cond, "left")
                   .where(F.col("_e_at").isNull() | (F.col("ingested_at") < F.col("_e_at"))))
        gaining = [r["event_date"] for r in changed.select("event_date").distinct().collect()]
        if not gaining:
            return []
        both = nearby.where(F.col("event_date").isin(gaining)).unionByName(
            fresh.where(F.col("event_date").isin(gaining)))
        merged = dedup_payloads(both).select(*SILVER_COLUMNS)
    staged = write_layer(merged, staging_path, ["event_date"])
    write_layer(staged, silver_path, ["event_date"])
    return gaining
