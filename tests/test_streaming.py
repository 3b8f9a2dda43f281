"""Streaming jobs: restarts on one checkpoint neither lose nor repeat rows, and results equal batch."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import compare
from ledgerrisk.functions import is_finite
from ledgerrisk.operators.cleaning import dedup_payloads
from ledgerrisk.plans.common import silver
from ledgerrisk.plans.landing import decode_transaction_messages
from ledgerrisk.plans.refinery import silver_rejects
from ledgerrisk.schemas import PAYLOAD_COLUMNS
from ledgerrisk.streaming.jobs import (
    bronze_stream_load,
    corrupt_message_quarantine,
    count_new_payloads,
    silver_stream_clean,
    streaming_account_totals,
)


def test_bronze_stream_restart_adds_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    first = bronze_stream_load(spark, sf001, root).count()
    again = bronze_stream_load(spark, sf001, root)
    assert again.count() == first == spark.read.parquet(f"{sf001}/txn_messages.parquet").count()
    assert again.where(F.col("ingested_at").isNull()).count() == 0


def _land_files(df, folder, tag):
    """Write ``df`` elsewhere, then move its Parquet files into ``folder``, as a new topic segment arrives."""
    staging = tempfile.mkdtemp(prefix="segment-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    for name in os.listdir(f"{staging}/out"):
        if name.endswith(".parquet"):
            shutil.copy(f"{staging}/out/{name}", f"{folder}/{tag}-{name}")


def test_bronze_stream_restart_takes_only_new_records(spark, sf001):
    src = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    landed = tempfile.mkdtemp(prefix="src-")
    os.makedirs(f"{landed}/txn_messages.parquet")
    _land_files(src.where(F.col("partition") == 0), f"{landed}/txn_messages.parquet", "a")
    root = tempfile.mkdtemp(prefix="stream-")
    n0 = bronze_stream_load(spark, landed, root).count()
    _land_files(src.where(F.col("partition") != 0), f"{landed}/txn_messages.parquet", "b")
    n1 = bronze_stream_load(spark, landed, root).count()
    assert n0 == src.where(F.col("partition") == 0).count()
    assert n1 == src.count()


def test_stream_totals_equal_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    got = streaming_account_totals(spark, sf001, root)
    decoded = decode_transaction_messages(spark, sf001)
    payloads = decoded.where(F.col("account_id").isNotNull() & is_finite("amount")).select(*PAYLOAD_COLUMNS).distinct()
    want = payloads.groupBy("account_id").agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("payloads"))
    assert compare(got.toArrow(), want.toArrow(), rel=1e-9) == []
    again = streaming_account_totals(spark, sf001, root)
    assert compare(again.toArrow(), want.toArrow(), rel=1e-9) == []


def test_silver_stream_equals_batch_silver(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    got = silver_stream_clean(spark, sf001, root)
    assert compare(got.toArrow(), silver(spark, sf001).toArrow()) == []
    quarantined = spark.read.parquet(f"{root}/quarantine").drop("batch_id")
    assert compare(quarantined.toArrow(), silver_rejects(spark, sf001).toArrow()) == []
    again = silver_stream_clean(spark, sf001, root)
    assert again.count() == got.count()


def test_quarantine_reasons(spark, sf001):
    root = tempfile.mkdtemp(prefix="stream-")
    got = {(r["partition"], r["offset"]): r["reason"] for r in corrupt_message_quarantine(spark, sf001, root).collect()}
    decoded = decode_transaction_messages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/txn_messages.parquet").select("partition", "offset", "value"), ["partition", "offset"])
    want = {}
    for r in decoded.collect():
        if r["value"] is None:
            want[(r["partition"], r["offset"])] = "tombstone"
        elif r["is_corrupt"]:
            want[(r["partition"], r["offset"])] = "corrupt"
        elif r["transaction_id"] is None or r["account_id"] is None:
            want[(r["partition"], r["offset"])] = "missing_id"
    assert got == want


def test_dedup_collapses_payloads(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_txn.parquet")
    assert dedup_payloads(bronze).count() == bronze.select(*PAYLOAD_COLUMNS).distinct().count()


def test_retries_count_once_over_batches_and_replays(spark, scratch_dir):
    """A payload counts in the first batch that holds it, also when a batch runs again after a failure."""
    def batch(*rows):
        return spark.createDataFrame([(t, 7, amount, None, "UPI", time) for t, amount, time in rows],
                                     "transaction_id long, account_id long, amount double, merchant_id string, transaction_type string, timestamp string")

    first = batch((1, 5.0, "2026-04-01T00:00:00Z"), (1, 5.0, "2026-04-01T00:00:00Z"), (2, 0.0, None), (3, 1.0, "N/A"))
    second = batch((1, 5.0, "2026-04-01T00:00:00Z"), (2, -0.0, None), (3, 1.0, "N/A"), (1, 5.0, "2026-04-02T00:00:00Z"), (4, 2.0, ""))
    for rows, number in ((first, 0), (second, 1), (second, 1), (first, 2)):
        count_new_payloads(spark, rows, scratch_dir, number)
    got = spark.read.parquet(scratch_dir).groupBy("batch_id").agg(F.count("*"), F.sum("amount")).collect()
    assert sorted(map(tuple, got)) == [(0, 3, 6.0), (1, 2, 7.0)]
