"""Silver to gold, features and the training table for one process date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.operators.checks import FEATURE_RULES, WatchedGate, column_report, gold_contract_report, quality_report
from ledgerrisk.operators.cleaning import silver_transactions as build_silver
from ledgerrisk.operators.features import add_features, feature_table, stress_rule, training_table
from ledgerrisk.operators.labels import stratified_flag, stratified_split
from ledgerrisk.operators.profile import (
    as_date,
    gold_account_risk,
    high_value_transactions as flag_high_value,
    trailing_window,
    window_bounds,
    with_dormant_accounts,
)
from ledgerrisk.functions import half_up_ticket
from ledgerrisk.operators.checks import check_default_rate
from ledgerrisk.plans.common import bronze, output_dir, silver, window_silver, write_layer
from ledgerrisk.schemas import FEATURE_COLUMNS, GOLD_COLUMNS, LAYER_CONTRACTS, TRAINING_COLUMNS

AS_OF = "2026-05-31"


def gold_account_risk_30d(spark: SparkSession, source_dir: str, as_of=AS_OF, days: int = 30,
                          out_dir: str | None = None, watch: WatchedGate | None = None) -> DataFrame:
    """Gold at ``as_of``, written partitioned by process_date; only that date's partition is replaced."""
    path = output_dir(spark, "gold", out_dir)
    gold = gold_account_risk(window_silver(spark, source_dir, as_of, days), as_of, days)
    stored = write_layer(gold, path, ["process_date"], watch=watch)
    return stored.where(F.col("process_date") == F.lit(as_date(as_of)))


def _features_from_gold(gold: DataFrame) -> DataFrame:
    return feature_table(gold).select(*FEATURE_COLUMNS)


def account_features_gated(spark: SparkSession, source_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Features from the stored gold partition, written only when every gate rule passes.

    The rules are judged while gold is written.
    """
    root = output_dir(spark, "features", out_dir)
    gate = WatchedGate(add_features)
    gold = gold_account_risk_30d(spark, source_dir, as_of, out_dir=f"{root}/gold", watch=gate)
    gate.require()
    return write_layer(_features_from_gold(gold), f"{root}/features")


def feature_quality_report(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Every gate rule with its violations, observed value and outcome; never stops the run."""
    gold = gold_account_risk(window_silver(spark, source_dir, as_of), as_of)
    return quality_report(_features_from_gold(gold), FEATURE_RULES)


def pd_training_dataset(spark: SparkSession, source_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Gated features plus the rule-based stress flag, written as the training table."""
    root = output_dir(spark, "training", out_dir)
    feats = account_features_gated(spark, source_dir, as_of, out_dir=root)
    return write_layer(training_table(feats).select(*TRAINING_COLUMNS), f"{root}/training")


def stressed_accounts_on_date(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Which accounts look stressed on ``as_of``: training rows whose stress flag is 1."""
    return pd_training_dataset(spark, source_dir, as_of).where(F.col("behavioral_stress_flag") == 1)


def simulated_default_flag(spark: SparkSession, source_dir: str, as_of=AS_OF, seed: int = 42,
                           stressed_rate: float = 0.15, base_rate: float = 0.02) -> DataFrame:
    """Training rows with a reproducible keyed default draw at a higher rate for stressed accounts."""
    training = pd_training_dataset(spark, source_dir, as_of)
    return stratified_flag(training, "behavioral_stress_flag", {1: stressed_rate}, base_rate, "account_id", seed)


def stratified_holdout_split(spark: SparkSession, source_dir: str, as_of=AS_OF, test: float = 0.3,
                             seed: int = 42) -> DataFrame:
    """70/30 split by keyed draw inside each default class."""
    labelled = simulated_default_flag(spark, source_dir, as_of)
    split = stratified_split(labelled, "observed_default_flag", "account_id", test, seed)
    return split.select("account_id", "observed_default_flag", "is_test")


def default_rate_band_check(spark: SparkSession, source_dir: str, as_of=AS_OF, low: float = 0.005,
                            high: float = 0.25) -> DataFrame:
    """The simulated target's default rate against a realistic band."""
    return check_default_rate(simulated_default_flag(spark, source_dir, as_of), "observed_default_flag", low, high)


def stress_rule_90d(spark: SparkSession, source_dir: str, as_of=AS_OF, days: int = 90, inactive_days: int = 30) -> DataFrame:
    """Stress flags over a 90-day window that keeps dormant accounts, so the inactivity rule can fire."""
    first, after = window_bounds(as_of, days)
    recent = F.col("event_time") >= F.lit(first)
    history = silver(spark, source_dir).where((F.col("event_time") < F.lit(after)) & F.col("account_id").isNotNull())
    totals = history.groupBy("account_id").agg(
        F.count_if(recent).alias("txn_count_90d"), F.sum(F.when(recent, F.col("amount"))).alias("_spend"),
        F.max("event_time").alias("_last"))
    n = F.col("txn_count_90d")
    spend = F.coalesce(F.col("_spend").cast("double"), F.lit(0.0))
    out = totals.select(
        "account_id", n.alias("txn_count_90d"), spend.alias("spend_90d"),
        F.datediff(F.lit(as_date(as_of)), F.to_date("_last")).alias("recency_days"))
    out = out.withColumn("spend_per_txn_90d", half_up_ticket("spend_90d", "txn_count_90d"))
    out = out.withColumn("inactive_30d", F.when(F.col("recency_days") > inactive_days, 1).otherwise(0))
    out = out.withColumn("behavioral_stress_flag", stress_rule("spend_per_txn_90d", "txn_count_90d", "inactive_30d"))
    return out.select("account_id", "txn_count_90d", "spend_90d", "spend_per_txn_90d", "recency_days",
                      "inactive_30d", "behavioral_stress_flag")


def dormant_account_profile(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Gold plus accounts silent in the window, with zero activity and their true recency."""
    s = silver(spark, source_dir)
    return with_dormant_accounts(gold_account_risk(s, as_of), s, as_of)


def high_value_transactions(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Each window row flagged when its amount is at least twice its account's window mean."""
    return flag_high_value(window_silver(spark, source_dir, as_of), as_of)


# The daily run for a process date reads what landed by this hour (UTC) of the next day.
RUN_CUTOFF_HOUR = 3


def run_cutoff(as_of) -> dt.datetime:
    """03:00 UTC on the day after the process date."""
    return dt.datetime.combine(as_date(as_of) + dt.timedelta(days=1), dt.time(RUN_CUTOFF_HOUR, 0), dt.timezone.utc)


def point_in_time_profile(spark: SparkSession, source_dir: str, as_of="2026-04-30", cutoff=None) -> DataFrame:
    """Gold as knowable on the run day: silver and gold over rows landed by the cutoff only."""
    cut = cutoff if cutoff is not None else run_cutoff(as_of)
    landed = bronze(spark, source_dir).where(F.col("ingested_at") <= F.lit(cut).cast("timestamp"))
    return gold_account_risk(build_silver(landed), as_of)


def gold_contract_check(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """One row per account, window respected, no negative money."""
    return gold_contract_report(gold_account_risk(window_silver(spark, source_dir, as_of), as_of))


def column_contract_check(spark: SparkSession, source_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Required columns of the gold, features and labelled training layers, looked up in what the jobs wrote."""
    root = output_dir(spark, "column_contract", out_dir)
    training = pd_training_dataset(spark, source_dir, as_of, out_dir=root)
    write_layer(stratified_flag(training), f"{root}/labelled")
    return column_report(spark, {"gold": f"{root}/gold", "features": f"{root}/features", "training": f"{root}/labelled"}, LAYER_CONTRACTS)


def stress_flag_transitions(spark: SparkSession, source_dir: str, from_date="2026-04-30", to_date=AS_OF) -> DataFrame:
    """Accounts moving between stress states ('0', '1', 'absent') from one process date to the next."""
    def states(as_of, name):
        gold = gold_account_risk(window_silver(spark, source_dir, as_of), as_of)
        t = training_table(_features_from_gold(gold))
        return t.select("account_id", F.col("behavioral_stress_flag").cast("string").alias(name))

    moves = states(from_date, "from_state").join(states(to_date, "to_state"), "account_id", "full")
    return (moves.select(F.coalesce("from_state", F.lit("absent")).alias("from_state"),
                         F.coalesce("to_state", F.lit("absent")).alias("to_state"))
            .groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("accounts")))


def approx_merchant_diversity(spark: SparkSession, source_dir: str, as_of=AS_OF, rsd: float = 0.04) -> DataFrame:
    """Approximate distinct merchants per window account (HyperLogLog++, relative error ``rsd``)."""
    rows = trailing_window(window_silver(spark, source_dir, as_of), as_of).where(F.col("amount") > 0)
    return rows.groupBy("account_id").agg(
        F.approx_count_distinct("merchant_id", rsd).cast("long").alias("merchant_diversity_approx"))
