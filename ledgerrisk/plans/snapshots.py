"""Gold snapshots over every registered process date, with their labels and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerrisk.config import materialize
from ledgerrisk.operators.checks import date_readiness, stored_layer
from ledgerrisk.operators.features import feature_table, training_table
from ledgerrisk.operators.labels import horizon_label, process_dates
from ledgerrisk.operators.model import score_with_models
from ledgerrisk.operators.profile import account_snapshots, as_date, pair_with_snapshots, positive_amounts
from ledgerrisk.plans.accounts import RUN_CUTOFF_HOUR
from ledgerrisk.plans.common import output_dir, silver, start, write_layer
from ledgerrisk.schemas import GOLD_COLUMNS
from ledgerrisk.sources.tables import read_table

OBSERVED_THROUGH = "2026-06-30"
HORIZON = 180
KEYS = ["account_id", "process_date"]
PANEL_COLUMNS = [*KEYS, "spend_30d", "txn_count_30d", "spend_per_txn_30d", "recency_days_is_inactive_30d",
                 "behavioral_stress_flag", "default_within_180d"]
SCORE_COLUMNS = [*KEYS, "model_id", "pd"]


class DatesNotReadyError(RuntimeError):
    """A requested process date has no gold rows yet."""


def registered_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valid registered process dates, each once."""
    start(spark)
    return process_dates(read_table(spark, source_dir, "process_calendar"))


def snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_snapshots(silver(spark, source_dir), registered_dates(spark, source_dir))


def snapshot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounts that have a snapshot on each registered date, without their profiles."""
    rows = positive_amounts(silver(spark, source_dir)).where(F.col("account_id").isNotNull())
    active = rows.select("account_id", "event_date").distinct()
    return pair_with_snapshots(active, registered_dates(spark, source_dir)).select(*KEYS).distinct()


def gold_snapshot_backfill(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold for every registered process date in one pass, written as one partition per date."""
    path = output_dir(spark, "gold_snapshots", out_dir)
    return write_layer(snapshots(spark, source_dir), path, ["process_date"])


def readiness(gold: DataFrame, dates: DataFrame) -> DataFrame:
    """Per required date: gold row count (0 when none) and whether downstream runs may start."""
    counts = gold.groupBy("process_date").agg(F.count(F.lit(1)).alias("gold_rows"))
    return (dates.join(counts, "process_date", "left")
            .select("process_date", F.coalesce("gold_rows", F.lit(0)).cast("long").alias("gold_rows"))
            .withColumn("ready", F.col("gold_rows") > 0))


def check_dates_ready(report: DataFrame, required=None) -> None:
    """Raise when a required date (all dates in the report by default) has no gold rows."""
    if required is None:
        missing = [str(r["process_date"]) for r in report.where(~F.col("ready")).select("process_date").collect()]
    else:
        # A date that was never registered is not in the report, and not ready either.
        dates = sorted({as_date(d) for d in required})
        ready = report.where(F.col("ready") & F.col("process_date").isin(dates)).select("process_date").collect()
        missing = [str(d) for d in dates if d not in {r["process_date"] for r in ready}]
    if missing:
        raise DatesNotReadyError(f"gold is not ready for {', '.join(missing)}")


def process_date_readiness(spark: SparkSession, source_dir: str, require=None, gold_dir: str | None = None) -> DataFrame:
    """Stored gold rows for every registered date; raises if a date in ``require`` is not ready.

    Reads the gold layer in ``gold_dir``, or one that it backfills first.
    """
    gold = stored_layer(spark, gold_dir) if gold_dir else gold_snapshot_backfill(spark, source_dir)
    report = readiness(gold, registered_dates(spark, source_dir))
    if require:
        check_dates_ready(report, require)
    return report


def stored_layer_readiness(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores gold, training and score layers by process date and judges each date by what the files hold.

    Training and scores are built from the stored gold rows, as the daily
    runs do.
    """
    root = output_dir(spark, "risk_layers", out_dir)
    dates = registered_dates(spark, source_dir)
    gold = gold_snapshot_backfill(spark, source_dir, f"{root}/gold")
    write_layer(with_labels(gold, default_events(spark, source_dir)).select(*PANEL_COLUMNS), f"{root}/training", ["process_date"])
    scores = score_with_models(snapshot_training(gold), read_table(spark, source_dir, "model_coefficients"), KEYS)
    write_layer(scores.select(*SCORE_COLUMNS), f"{root}/scores", ["process_date"])
    return judge_layers(spark, root, dates)


def judge_layers(spark: SparkSession, root: str, dates: DataFrame) -> DataFrame:
    """One row per layer under ``root`` and process date: rows, missing columns, repeated keys and readiness."""
    layers = {"gold": ([*GOLD_COLUMNS, "process_date"], ["account_id"]), "training": (PANEL_COLUMNS, ["account_id"]),
              "scores": (SCORE_COLUMNS, ["account_id", "model_id"])}
    reports = [date_readiness(stored_layer(spark, f"{root}/{name}"), dates, required, keys).select(F.lit(name).alias("layer"), "*")
               for name, (required, keys) in layers.items()]
    return reduce(DataFrame.unionByName, reports)


def late_event_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per process date: window rows, and those (and their accounts) landed after that date's run."""
    dates = registered_dates(spark, source_dir)
    rows = positive_amounts(silver(spark, source_dir)).select("account_id", "event_date", "ingested_at")
    paired = pair_with_snapshots(rows, dates)
    cut = F.to_timestamp(F.date_add("process_date", 1)) + F.make_dt_interval(hours=F.lit(RUN_CUTOFF_HOUR))
    late = F.col("ingested_at") > cut
    agg = paired.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("window_rows"), F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("account_id"))).alias("late_accounts"))
    return (dates.join(agg, "process_date", "left")
            .select("process_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                      for c in ["window_rows", "late_rows", "late_accounts"]]))


def snapshot_training(snaps: DataFrame) -> DataFrame:
    """Features and stress flag of each snapshot row, keyed by account and process date."""
    return training_table(feature_table(snaps, keys=["process_date"]), keys=["process_date"])


def default_events(spark: SparkSession, source_dir: str) -> DataFrame:
    start(spark)
    return read_table(spark, source_dir, "default_events")


def default_horizon_label(spark: SparkSession, source_dir: str, horizon: int = HORIZON,
                          observed_through=OBSERVED_THROUGH) -> DataFrame:
    """Did the account have a credit event within ``horizon`` days after each snapshot date?"""
    return horizon_label(snapshot_keys(spark, source_dir), default_events(spark, source_dir), horizon, observed_through)


def labelled_panel(spark: SparkSession, source_dir: str, horizon: int = HORIZON,
                   observed_through=OBSERVED_THROUGH, complete_only: bool = False) -> DataFrame:
    """Features, stress flag and observed label of each snapshot.

    With ``complete_only``, only process dates whose whole horizon had been
    observed by ``observed_through`` are profiled.
    """
    dates = registered_dates(spark, source_dir)
    if complete_only:
        dates = dates.where(F.date_add("process_date", horizon) <= F.lit(as_date(observed_through)))
    snaps = materialize(account_snapshots(silver(spark, source_dir), dates))
    return with_labels(snaps, default_events(spark, source_dir), horizon, observed_through)


def with_labels(snaps: DataFrame, events: DataFrame, horizon: int = HORIZON, observed_through=OBSERVED_THROUGH) -> DataFrame:
    """Features and stress flag of the snapshots whose label is known."""
    panel = snapshot_training(snaps).join(horizon_label(snaps, events, horizon, observed_through), KEYS)
    return panel.where(F.col("default_within_180d").isNotNull())


def horizon_training_dataset(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot features and stress flag with the observed 180-day label, written by process date."""
    path = output_dir(spark, "horizon_training", out_dir)
    return write_layer(labelled_panel(spark, source_dir).select(*PANEL_COLUMNS), path, ["process_date"])


def stress_share_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per process date: snapshot accounts, stressed accounts, their share and low-activity accounts."""
    snaps = materialize(snapshots(spark, source_dir))
    flagged = snapshot_training(snaps).select(*KEYS, "behavioral_stress_flag")
    joined = snaps.select(*KEYS, "low_activity_flag_30d").join(flagged, KEYS)
    return joined.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("behavioral_stress_flag") == 1).alias("stressed"),
        F.count_if(F.col("low_activity_flag_30d") == 1).alias("low_activity"),
    ).select("process_date", "accounts", "stressed", (F.col("stressed") / F.col("accounts")).alias("stressed_share"),
             "low_activity")


def stress_segment_default_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed 180-day default rate of stressed and unstressed accounts per snapshot date."""
    panel = labelled_panel(spark, source_dir)
    return (panel.groupBy("process_date", "behavioral_stress_flag").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("default_within_180d") == 1).alias("defaults"))
        .withColumn("default_rate", F.col("defaults") / F.col("accounts")))


def snapshot_pd_scoring(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every snapshot scored by every published model, written partitioned by process date."""
    path = output_dir(spark, "snapshot_scores", out_dir)
    start(spark)
    models = read_table(spark, source_dir, "model_coefficients")
    scored = score_with_models(snapshot_training(snapshots(spark, source_dir)), models, KEYS)
    return write_layer(scored.select(*SCORE_COLUMNS), path, ["process_date"])

