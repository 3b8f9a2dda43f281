"""Monitoring of delivered PD score files: discrimination, calibration, ranges and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerrisk.operators.checks import check_risk_ordering, check_unique_key, pd_score_validation as validate_scores, score_distribution
from ledgerrisk.operators.metrics import (
    RUN,
    SCORE_KEY,
    approx_quantile_edges,
    assign_buckets,
    auc_ks,
    binned_auc_ks as binned,
    cumulative_capture,
    dedup_scores,
    quantile_edges,
    scored_set,
    valid_scores,
    with_all_runs,
)
from ledgerrisk.operators.labels import horizon_label
from ledgerrisk.plans.common import start
from ledgerrisk.plans.snapshots import HORIZON, OBSERVED_THROUGH, default_events
from ledgerrisk.sources.tables import read_table

LABEL = "observed_default_flag"
OUTCOME = "default_within_180d"


def pd_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    start(spark)
    return read_table(spark, source_dir, "pd_scores")


def _runs(scores: DataFrame) -> DataFrame:
    return scores.select(*RUN).distinct()


def score_roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC-AUC per delivered run, ties one half; NULL when a class is empty."""
    scores = pd_scores(spark, source_dir)
    m = auc_ks(scored_set(scores), RUN, "pd", LABEL)
    out = with_all_runs(m, _runs(scores), RUN)
    return out.select(*RUN, F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"), "roc_auc")


def score_ks_statistic(spark: SparkSession, source_dir: str) -> DataFrame:
    """KS separation per delivered run over distinct scores."""
    scores = pd_scores(spark, source_dir)
    m = auc_ks(scored_set(scores), RUN, "pd", LABEL)
    return with_all_runs(m, _runs(scores), RUN).select(*RUN, "ks")


def cumulative_capture_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of defaulters and non-defaulters at or above each distinct PD, per run."""
    return cumulative_capture(scored_set(pd_scores(spark, source_dir)), RUN, "pd", LABEL)


def _edges(valid: DataFrame) -> DataFrame:
    return quantile_edges(valid, RUN, "pd")


def score_bucket_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact decile edges of PD per run, duplicates dropped."""
    return _edges(valid_scores(pd_scores(spark, source_dir))).select(*RUN, "edge_index", "edge")


def score_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid score in its right-closed decile bucket."""
    valid = valid_scores(pd_scores(spark, source_dir))
    return assign_buckets(valid, _edges(valid), RUN, "pd").select("score_id", *RUN, "pd", "bucket")


def decile_default_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean PD against the observed default rate in each bucket of each run."""
    valid = valid_scores(pd_scores(spark, source_dir))
    bucketed = assign_buckets(valid, _edges(valid), RUN, "pd").where(F.col(LABEL).isNotNull())
    return (bucketed.groupBy(*RUN, "bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("defaults"), F.avg("pd").alias("mean_pd"))
        .withColumn("default_rate", F.col("defaults") / F.col("rows")))


def approx_score_buckets(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile edges per run from a bounded quantile sketch."""
    return approx_quantile_edges(valid_scores(pd_scores(spark, source_dir)), RUN, "pd", accuracy)


def binned_auc_ks(spark: SparkSession, source_dir: str, bins: int = 100) -> DataFrame:
    """ROC-AUC and KS from ``bins`` equal-width score bins, for runs too large to rank exactly."""
    return binned(scored_set(pd_scores(spark, source_dir)), RUN, "pd", LABEL, bins)


def score_monitoring_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: scored rows, defaults, default rate, mean PD, ROC-AUC and KS."""
    scores = pd_scores(spark, source_dir)
    scored = scored_set(scores)
    volume = scored.groupBy(*RUN).agg(F.count(F.lit(1)).alias("scored_rows"),
                                      F.count_if(F.col(LABEL) == 1).alias("defaults"), F.avg("pd").alias("mean_pd"))
    m = auc_ks(scored, RUN, "pd", LABEL).select(*RUN, "roc_auc", "ks")
    out = with_all_runs(volume.join(m, RUN, "left"), _runs(scores), RUN)
    n = F.coalesce("scored_rows", F.lit(0)).cast("long")
    d = F.coalesce("defaults", F.lit(0)).cast("long")
    return out.select(*RUN, n.alias("scored_rows"), d.alias("defaults"),
                      F.when(n > 0, d / n).alias("default_rate"), "mean_pd", "roc_auc", "ks")


def risk_ordering_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean PD of stressed accounts must not fall below that of unstressed ones, per run."""
    return check_risk_ordering(dedup_scores(pd_scores(spark, source_dir)), RUN, "pd")


def score_distribution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range, mean and variance of valid PD per run, with the count of unusable scores."""
    return score_distribution(dedup_scores(pd_scores(spark, source_dir)), RUN, "pd").select(
        *RUN, "scored_rows", "valid_rows", "min_pd", "max_pd", "mean_pd", "var_pd", "invalid_rows")


def pd_score_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, non-finite and out-of-range PD counts in each delivered file, repeats included."""
    return validate_scores(pd_scores(spark, source_dir), RUN, "pd")


def pd_score_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score keys delivered more than once, with the number of distinct PD values among the copies."""
    scores = pd_scores(spark, source_dir)
    # NULL and NaN each count as one distinct value; a tag keeps them apart from numbers.
    tag = (F.when(F.col("pd").isNull(), F.lit("null")).when(F.isnan("pd"), F.lit("nan"))
           .otherwise(F.col("pd").cast("string")))
    return check_unique_key(scores, SCORE_KEY, F.count_distinct(tag).alias("distinct_pd"))


# State of an account that has no valid score on a date.
UNSCORED = -1


def account_risk_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts moving between score deciles from one score date to the model's next one.

    An account without a valid score on one of the two dates is in state -1
    there.  Each score is sent to the pair of dates it starts and the pair it
    ends, so the two states of an account meet in one aggregation.
    """
    scores = pd_scores(spark, source_dir)
    valid = valid_scores(scores)
    by_date = Window.partitionBy("model_id").orderBy("score_date")
    dates = _runs(scores).select(*RUN, F.lag("score_date").over(by_date).alias("_before"),
                                 F.lead("score_date").over(by_date).alias("_after"))
    nowhere = F.lit(None).cast("int")
    states = F.array(
        F.struct(F.col("score_date").alias("from_date"), F.col("_after").alias("to_date"),
                 F.col("bucket").alias("_from"), nowhere.alias("_to")),
        F.struct(F.col("_before").alias("from_date"), F.col("score_date").alias("to_date"),
                 nowhere.alias("_from"), F.col("bucket").alias("_to")))
    moves = (assign_buckets(valid, _edges(valid), RUN, "pd").join(dates, RUN)
             .select("model_id", "account_id", F.inline(states))
             .where(F.col("from_date").isNotNull() & F.col("to_date").isNotNull())
             .groupBy("model_id", "from_date", "to_date", "account_id")
             .agg(F.coalesce(F.max("_from"), F.lit(UNSCORED)).alias("from_bucket"),
                  F.coalesce(F.max("_to"), F.lit(UNSCORED)).alias("to_bucket")))
    return (moves.groupBy("model_id", "from_date", "to_date", "from_bucket", "to_bucket")
            .agg(F.count(F.lit(1)).alias("accounts")))


# Share given to an empty bucket in the stability index, so its log term stays finite.
PSI_FLOOR = 1e-4


def score_population_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population stability index of PD between each score run and the model's previous run.

    The previous run's exact decile edges define the buckets; both runs'
    valid scores are bucketed on them and PSI = sum((a - e) x ln(a / e)) over
    buckets, with a and e the current and previous shares (an empty bucket
    counts as a share of 1e-4).  One row per run that has an earlier run.
    """
    valid = valid_scores(pd_scores(spark, source_dir)).select(*RUN, "pd")
    edges = _edges(valid)
    runs = valid.select(*RUN).distinct()
    prev = runs.withColumn("previous_date", F.lag("score_date").over(Window.partitionBy("model_id").orderBy("score_date")))
    pairs = prev.where(F.col("previous_date").isNotNull())
    # Each run's scores bucketed on its predecessor's edges, and the predecessor's own scores likewise.
    current = assign_buckets(
        valid.join(pairs, RUN).withColumnRenamed("score_date", "_run_date").withColumnRenamed("previous_date", "score_date"),
        edges, RUN, "pd").withColumnRenamed("score_date", "previous_date").withColumnRenamed("_run_date", "score_date")
    earlier = assign_buckets(valid, edges, RUN, "pd").withColumnRenamed("score_date", "previous_date")
    cur_share = current.groupBy("model_id", "score_date", "previous_date", "bucket").agg(F.count(F.lit(1)).alias("_c"))
    cur_share = cur_share.withColumn("a", F.col("_c") / F.sum("_c").over(Window.partitionBy("model_id", "score_date")))
    old_share = earlier.groupBy("model_id", "previous_date", "bucket").agg(F.count(F.lit(1)).alias("_e"))
    old_share = old_share.withColumn("e", F.col("_e") / F.sum("_e").over(Window.partitionBy("model_id", "previous_date")))
    old_for_run = pairs.join(old_share, ["model_id", "previous_date"])
    both = old_for_run.join(cur_share.select("model_id", "score_date", "previous_date", "bucket", "a"),
                            ["model_id", "score_date", "previous_date", "bucket"], "full")
    a = F.greatest(F.coalesce("a", F.lit(0.0)), F.lit(PSI_FLOOR))
    e = F.greatest(F.coalesce("e", F.lit(0.0)), F.lit(PSI_FLOOR))
    return (both.groupBy("model_id", "score_date", "previous_date")
            .agg(F.sum((a - e) * F.log(a / e)).alias("psi"), F.count(F.lit(1)).alias("buckets")))


def score_outcome_refresh(spark: SparkSession, source_dir: str, horizon: int = HORIZON,
                          observed_through=OBSERVED_THROUGH) -> DataFrame:
    """Each delivered score with its default outcome rebuilt from credit events, beside the delivered one.

    A key delivered more than once counts once (lowest ``score_id``).
    ``agrees`` is NULL where either outcome is unknown.
    """
    scores = dedup_scores(pd_scores(spark, source_dir)).withColumnRenamed("score_date", "process_date")
    outcomes = horizon_label(scores, default_events(spark, source_dir), horizon, observed_through, out=OUTCOME)
    return scores.join(outcomes, ["account_id", "process_date"]).select(
        "account_id", F.col("process_date").alias("score_date"), "model_id", "pd", OUTCOME,
        F.col(LABEL).alias("delivered_flag"), (F.col(OUTCOME) == F.col(LABEL)).alias("agrees"))
