"""Silver and gold on a small hand-computed table of transactions (all rows made up for the test)."""

import datetime as dt
import random
import re
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compare import compare
from ledgerrisk.config import materialize, small_tasks
from ledgerrisk.operators.cleaning import silver_transactions, split_invalid
from ledgerrisk.operators.features import feature_table, training_table
from ledgerrisk.operators.profile import (
    _changes, _high_value_by_state, _window_spans, account_snapshots, gold_account_risk, high_value_counts, trailing_window, with_dormant_accounts,
)
from ledgerrisk.plans.refinery import merge_into_silver
from ledgerrisk.schemas import BRONZE_SCHEMA

AS_OF = "2024-03-31"
STAMP = dt.datetime(2024, 4, 1, 2, 0)

ROWS = [
    (1, 1001, 100.0, "M1", "2024-03-01T00:00:00+00:00"),
    (2, 1001, 100.0, "M1", "2024-03-16T10:00:00+00:00"),
    (3, 1001, 400.0, "M2", "2024-03-31T23:59:59+00:00"),
    (4, 1001, 999.0, "M3", "2024-02-29T23:59:59+00:00"),
    (5, 1002, 45000.0, None, "2024-03-20T09:00:00+00:00"),
    (6, 1003, 40000.0, "M1", "2024-03-11T12:00:00+00:00"),
    (7, 1003, -50.0, "M1", "2024-03-28T12:00:00+00:00"),
    (8, 1003, 0.0, "M2", "2024-03-29T12:00:00+00:00"),
    (9, 1004, 36000.0, "M1", "2024-02-01T08:00:00+00:00"),
    (10, 1005, 10.00, "M1", "2024-03-05T08:00:00+00:00"),
    (11, 1005, 10.01, "M2", "2024-03-06T08:00:00+00:00"),
    (12, 1006, 70.0, "M1", "2024-04-02T08:00:00+00:00"),
    (13, None, 80.0, "M1", "2024-03-15T08:00:00+00:00"),
    (14, 1007, 90.0, "M1", "junk"),
]


@pytest.fixture()
def bronze(spark):
    return spark.createDataFrame([(*r[:4], "CARD", r[4], STAMP) for r in ROWS], BRONZE_SCHEMA)


def test_rejects_and_weekend(spark, bronze):
    valid, rejected = split_invalid(bronze)
    reasons = {r["transaction_id"]: r["reject_reason"] for r in rejected.collect()}
    assert reasons == {7: "non_positive_amount", 8: "non_positive_amount", 13: "missing_id", 14: "bad_time"}
    silver = silver_transactions(bronze)
    weekend = {r["transaction_id"] for r in silver.where("is_weekend").collect()}
    assert weekend == {2, 3}


def test_gold_profile(spark, bronze):
    gold = {r["account_id"]: r for r in gold_account_risk(silver_transactions(bronze), AS_OF).collect()}
    assert sorted(gold) == [1001, 1002, 1003, 1005]
    a = gold[1001]
    assert (a["spend_30d"], a["txn_count_30d"], a["avg_amount_30d"]) == (600.0, 3, 200.0)
    assert a["spend_volatility_30d"] == pytest.approx(173.2051, abs=1e-4)
    assert (a["merchant_diversity_30d"], a["recency_days"], a["low_activity_flag_30d"]) == (2, 0, 0)
    assert a["high_value_txn_ratio_30d"] == pytest.approx(1 / 3)
    b = gold[1002]
    assert (b["txn_count_30d"], b["merchant_diversity_30d"], b["recency_days"], b["low_activity_flag_30d"]) == (1, 0, 11, 1)
    assert b["spend_volatility_30d"] is None and b["high_value_txn_ratio_30d"] == 0.0
    assert (gold[1003]["spend_30d"], gold[1003]["recency_days"]) == (40000.0, 20)
    e = gold[1005]
    assert e["spend_30d"] == pytest.approx(20.01) and e["recency_days"] == 25
    assert e["spend_volatility_30d"] == pytest.approx(0.0071, abs=1e-4)
    assert all(g["process_date"] == dt.date(2024, 3, 31) for g in gold.values())


def test_features_and_stress(spark, bronze):
    training = training_table(feature_table(gold_account_risk(silver_transactions(bronze), AS_OF)))
    t = {r["account_id"]: r for r in training.collect()}
    assert t[1005]["spend_per_txn_30d"] == 10.01
    assert {a: r["behavioral_stress_flag"] for a, r in t.items()} == {1001: 0, 1002: 1, 1003: 0, 1005: 0}
    assert all(r["recency_days_is_inactive_30d"] == 0 for r in t.values())


def test_dormant_accounts(spark, bronze):
    silver = silver_transactions(bronze)
    prof = {r["account_id"]: r for r in with_dormant_accounts(gold_account_risk(silver, AS_OF), silver, AS_OF).collect()}
    d = prof[1004]
    assert (d["txn_count_30d"], d["recency_days"], d["low_activity_flag_30d"], d["spend_30d"]) == (0, 59, 1, 0.0)
    assert d["avg_amount_30d"] is None and 1006 not in prof
    t = {r["account_id"]: r for r in training_table(feature_table(
        with_dormant_accounts(gold_account_risk(silver, AS_OF), silver, AS_OF))).collect()}
    assert (t[1004]["recency_days_is_inactive_30d"], t[1004]["behavioral_stress_flag"]) == (1, 0)


def test_replays_keep_first_stamp(spark, bronze):
    later = bronze.withColumn("ingested_at", F.lit(dt.datetime(2024, 4, 2, 2, 0)))
    reused = spark.createDataFrame([(1, 1001, 555.0, "M1", "CARD", "2024-03-01T00:00:00+00:00", STAMP)], BRONZE_SCHEMA)
    silver = silver_transactions(bronze.unionByName(later).unionByName(reused))
    assert silver.count() == 10 + 1
    assert silver.where(F.col("ingested_at") != F.lit(STAMP)).count() == 0


def test_window_bounds(spark, bronze):
    rows = trailing_window(silver_transactions(bronze), AS_OF).select("transaction_id").collect()
    ids = {r[0] for r in rows}
    assert 1 in ids and 3 in ids and 4 not in ids and 12 not in ids


def test_high_value_counts_at_the_threshold(spark):
    """Amounts just below, at and above twice the mean, against exact fractions."""
    draw = random.Random(5)
    amounts = {key: [Decimal(draw.randint(1, 10 ** draw.randint(1, 9))) / 100 for _ in range(60)] for key in range(40)}
    amounts |= {100: [Decimal("1.00")] * 2 + [Decimal("4.00")], 101: [Decimal("0.01")] * 3 + [Decimal("0.03")], 102: [Decimal("7.77")]}
    rows = spark.createDataFrame([(k, a) for k, found in amounts.items() for a in found], "account_id long, amount decimal(18,2)")
    stats = rows.groupBy("account_id").agg(F.sum("amount").alias("_spend"), F.count("*").alias("_n"))
    got = {r["account_id"]: r["_high"] for r in high_value_counts(rows, stats, ["account_id"]).collect()}
    want = {k: sum(a * len(found) >= 2 * sum(found) for a in found) for k, found in amounts.items()}
    assert got == {k: n for k, n in want.items() if n}


def test_snapshots_equal_a_profile_of_each_date(spark):
    """Amounts at, just below and above twice the mean of windows that overlap, for made-up accounts."""
    draw = random.Random(8)
    first = dt.date(2024, 1, 1)
    rows = [(n, n % 7, draw.choice([1.0, 2.0, 4.0, round(draw.uniform(0.01, 90), 2)]), draw.choice(["A", "B", None]), "CARD",
             f"{first + dt.timedelta(draw.randint(0, 120))}T10:00:00Z", STAMP) for n in range(400)]
    silver = silver_transactions(spark.createDataFrame(rows, BRONZE_SCHEMA))
    dates = [first + dt.timedelta(d) for d in (0, 29, 30, 31, 32, 75, 119, 160)]
    got = account_snapshots(silver, spark.createDataFrame([(d,) for d in dates], "process_date date"))
    want = reduce(DataFrame.unionByName, (gold_account_risk(silver, d, share=False) for d in dates))
    assert compare(got.toArrow(), want.select(*got.columns).toArrow()) == []


def _joins(node) -> list[tuple[str, str]]:
    """The joins of an executed plan, each with its left keys."""
    return re.findall(r"(SortMergeJoin|ShuffledHashJoin|BroadcastHashJoin) \[(.*?)\], \[", node._jdf.queryExecution().executedPlan().toString())


def test_a_hot_account_is_not_counted_in_one_task(spark, bronze):
    """Transactions meet their windows' limits by account and date of entry, never by account alone."""
    silver = silver_transactions(bronze)
    dates = spark.createDataFrame([(dt.date(2024, 3, 31),), (dt.date(2024, 4, 2),)], "process_date date")
    joins = [keys for kind, keys in _joins(account_snapshots(silver, dates)) if kind != "BroadcastHashJoin" or "account_id" in keys]
    assert joins and all("number" in keys or "enters" in keys for keys in joins)


def test_changes_are_added_up_by_process_date(spark, bronze):
    """No task holds an account's totals or visits day by day: a window's days enter and leave together."""
    dates = spark.createDataFrame([(1, dt.date(2024, 3, 31)), (2, dt.date(2024, 4, 30))], "number int, process_date date")
    changes = _changes(silver_transactions(bronze), _window_spans(dates, 30))
    changes.collect()
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", changes._jdf.queryExecution().executedPlan().toString())
    assert any("enters" in k for k in keys)
    assert not any("account_id" in k and "event_date" in k and "amount" not in k for k in keys)


def test_merging_never_gathers_a_day_in_one_task(spark, bronze, scratch_dir):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as for tables too large for Spark to send to every task by itself
    silver_transactions(bronze).write.partitionBy("event_date").parquet(scratch_dir + "/silver")
    stored = spark.read.schema(silver_transactions(bronze).schema).parquet(scratch_dir + "/silver")
    merged, _ = merge_into_silver(stored, bronze.withColumn("transaction_id", F.col("transaction_id") + 100))
    assert merged.count() == 20
    by_day = [kind for kind, keys in _joins(merged) if keys.startswith("event_date")]
    spark.conf.set(size, before)
    assert by_day and set(by_day) == {"BroadcastHashJoin"}


def test_limits_are_kept_as_plain_numbers_and_met_by_date_of_entry(spark, bronze):
    """Lists of pairs would take three times the memory of a task that sends them on."""
    rows = silver_transactions(bronze)
    spans = _window_spans(spark.createDataFrame([(1, dt.date(2024, 3, 31)), (2, dt.date(2024, 4, 30))], "number int, process_date date"), 30)
    states = spark.createDataFrame([(1001, 1, Decimal(60000), 3), (1005, 1, Decimal(2001), 2)], "account_id long, number int, cents decimal(38,0), n long")
    high = _high_value_by_state(rows, states, F.broadcast(spans), 30)
    assert [tuple(r) for r in high.collect()] == [(1001, 1, 1)]
    assert all("number" in keys or "enters" in keys for kind, keys in _joins(high) if "account_id" in keys)
    assert "collect_list(struct" not in high._jdf.queryExecution().optimizedPlan().toString()


def test_many_rows_are_dealt_over_small_tasks(spark):
    """A session with one shuffle partition still groups a large table in several tasks, and keeps its settings."""
    before = {k: spark.conf.get(k, None) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        with small_tasks(spark):
            groups = materialize(spark.range(2_000_000).groupBy(F.xxhash64("id")).count())
        assert groups.rdd.getNumPartitions() > 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before["spark.sql.shuffle.partitions"])
    assert {k: spark.conf.get(k, None) for k in before} == before


def test_a_large_batch_is_merged_in_small_tasks(spark, bronze):
    """One shuffle partition in the session does not bring all transactions into one task (rows made up for the test)."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    existing = materialize(silver_transactions(bronze).coalesce(1))
    batch = spark.range(300_000).select(
        F.col("id").alias("transaction_id"), (F.col("id") % 5000).alias("account_id"), F.lit(5.0).alias("amount"), F.sha1(F.col("id").cast("string")).alias("merchant_id"),
        F.lit("CARD").alias("transaction_type"), F.lit("2024-03-20T09:00:00+00:00").alias("timestamp"), F.lit(STAMP).alias("ingested_at"))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        merged, _ = merge_into_silver(existing, batch)
        assert merged.rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert merged.count() == 300_001  # the day's one stored transaction stays
