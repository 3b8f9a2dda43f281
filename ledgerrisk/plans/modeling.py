"""Fitting, validating and applying the explainable PD model."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerrisk.config import materialize
from ledgerrisk.functions import keyed_uniform
from ledgerrisk.operators.checks import QualityGateError, check_model_sanity, pd_score_validation
from ledgerrisk.operators.labels import SEED, stratified_split
from ledgerrisk.operators.metrics import auc_ks
from ledgerrisk.operators.model import EmptyClassError, explain_scores, fit_logistic, fit_logistic_groups, score_pd, score_with_models
from ledgerrisk.plans.accounts import AS_OF, pd_training_dataset, simulated_default_flag
from ledgerrisk.operators.profile import as_date
from ledgerrisk.plans.common import output_dir, start, write_layer
from ledgerrisk.plans.snapshots import check_dates_ready, labelled_panel, readiness
from ledgerrisk.schemas import MODEL_FEATURES
from ledgerrisk.sources.tables import read_table

TARGET = "observed_default_flag"
HORIZON_TARGET = "default_within_180d"


def _none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def pd_model_fit_full(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Coefficients and intercept of the model fitted on all training rows."""
    fit = fit_logistic(simulated_default_flag(spark, source_dir, as_of), MODEL_FEATURES, TARGET)
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(list(fit.items()), schema)


def _split_rows(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    labelled = simulated_default_flag(spark, source_dir, as_of)
    return stratified_split(labelled, TARGET, "account_id")


def _holdout(spark: SparkSession, source_dir: str, as_of):
    rows = _split_rows(spark, source_dir, as_of)
    full = fit_logistic(rows, MODEL_FEATURES, TARGET)
    train = fit_logistic(rows.where(~F.col("is_test")), MODEL_FEATURES, TARGET)
    scored = score_pd(rows.where(F.col("is_test")), train, out="y_score")
    return full, train, scored


def pd_model_train_evaluate(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Full and 70% fits, with held-out positives, negatives, ROC-AUC and KS of the 70% fit."""
    full, train, scored = _holdout(spark, source_dir, as_of)
    m = auc_ks(scored.withColumn("_run", F.lit(1)), ["_run"], "y_score", TARGET).first()
    rows = [("full", t, v) for t, v in full.items()] + [("train", t, v) for t, v in train.items()]
    if m is None:
        counts = (0.0, 0.0, None, None)
    else:
        counts = (float(m["positives"]), float(m["negatives"]), _none_if_nan(m["roc_auc"]), _none_if_nan(m["ks"]))
    rows += [("test", t, v) for t, v in zip(["positives", "negatives", "roc_auc", "ks"], counts)]
    schema = T.StructType([T.StructField("fit", T.StringType()), T.StructField("term", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def holdout_scores(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Each test account's outcome and its PD under the fit on the training part only."""
    _, _, scored = _holdout(spark, source_dir, as_of)
    return scored.select("account_id", F.col(TARGET).cast("int").alias("y_true"), "y_score")


def pd_model_horizon_fit(spark: SparkSession, source_dir: str, train_until="2025-09-30") -> DataFrame:
    """Fit on real 180-day labels up to ``train_until``; validate on later snapshots (out of time)."""
    panel = labelled_panel(spark, source_dir)
    cut = F.lit(pd.Timestamp(train_until).date())
    fit = fit_logistic(panel.where(F.col("process_date") <= cut), MODEL_FEATURES, HORIZON_TARGET)
    oot = score_pd(panel.where(F.col("process_date") > cut).dropna(subset=MODEL_FEATURES + [HORIZON_TARGET]),
                   fit, out="_pd")
    m = auc_ks(oot.withColumn("_run", F.lit(1)), ["_run"], "_pd", HORIZON_TARGET).first()
    n_oot = oot.count()
    rows = list(fit.items()) + [
        ("oot_rows", float(n_oot)),
        ("oot_roc_auc", None if m is None else _none_if_nan(m["roc_auc"])),
        ("oot_ks", None if m is None else _none_if_nan(m["ks"])),
    ]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def coefficient_stability_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """One fit per snapshot date, all dates solved together; NULL terms where a class is empty."""
    fits = fit_logistic_groups(labelled_panel(spark, source_dir), MODEL_FEATURES, HORIZON_TARGET, ["process_date"])
    terms = F.array(*(F.struct(F.lit(t).alias("term"), F.col(t).alias("coefficient")) for t in ["intercept", *MODEL_FEATURES]))
    return fits.select("process_date", F.inline(terms), "rows", "defaults")


def pd_scoring_batch(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """Every training row scored by every published model."""
    start(spark)
    models = read_table(spark, source_dir, "model_coefficients")
    return score_with_models(pd_training_dataset(spark, source_dir, as_of), models, ["account_id"])


def pd_score_explanation(spark: SparkSession, source_dir: str, as_of=AS_OF) -> DataFrame:
    """What every feature adds to or takes from each account's score, under each published model."""
    start(spark)
    models = read_table(spark, source_dir, "model_coefficients")
    return explain_scores(pd_training_dataset(spark, source_dir, as_of), models, ["account_id"])


def _holdout_quality(panel: DataFrame, share: float = 0.3) -> DataFrame:
    """ROC-AUC and KS on held-out accounts of a fit on the others; NULL where they cannot be had.

    All snapshots of an account fall on one side, so no account is scored by
    a model that has seen it.
    """
    held_out = keyed_uniform(SEED, "split", F.col("account_id")) < share
    run = panel.sparkSession.range(1).select(F.lit(1).alias("_run"))
    try:
        fit = fit_logistic(panel.where(~held_out), MODEL_FEATURES, HORIZON_TARGET)
    except EmptyClassError:
        return run.select(F.lit(None).cast("double").alias("roc_auc"), F.lit(None).cast("double").alias("ks"))
    scored = score_pd(panel.where(held_out).dropna(subset=MODEL_FEATURES), fit)
    quality = auc_ks(scored.withColumn("_run", F.lit(1)), ["_run"], "pd", HORIZON_TARGET)
    return run.join(quality, "_run", "left").select("roc_auc", "ks")


def portfolio_pd_refresh(spark: SparkSession, source_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Retrain the PD model on observed defaults and publish a PD for every account active on ``as_of``.

    Training uses the snapshots whose 180-day outcome was complete by
    ``as_of``, so later transactions and credit events change nothing.  The
    run fails, publishing nothing, if gold has no rows for ``as_of``, the
    feature gate fails, a class is empty or a PD is unusable.  Beside the
    scores it writes the coefficients, their signs and the held-out ROC-AUC
    and KS; these are reported and stop nothing.
    """
    root = output_dir(spark, "portfolio_pd", out_dir)
    day = F.lit(as_date(as_of))
    active = pd_training_dataset(spark, source_dir, as_of, out_dir=f"{root}/inputs")
    dates = spark.createDataFrame([(as_date(as_of),)], "process_date date")
    check_dates_ready(readiness(active.select(day.alias("process_date")), dates))

    panel = materialize(labelled_panel(spark, source_dir, observed_through=as_of, complete_only=True)
                        .select("account_id", "process_date", *MODEL_FEATURES, HORIZON_TARGET))
    fit = fit_logistic(panel, MODEL_FEATURES, HORIZON_TARGET)
    scores = materialize(score_pd(active, fit).select("account_id", day.alias("process_date"), "pd"))
    unusable = pd_score_validation(scores, ["process_date"]).where(~F.col("passed")).first()
    if unusable is not None:
        raise QualityGateError(f"unusable scores, nothing published: {unusable.asDict()}")

    terms = spark.createDataFrame([(str(as_date(as_of)), t, v) for t, v in fit.items()],
                                  "model_id string, feature string, coefficient double")
    write_layer(terms, f"{root}/coefficients")
    write_layer(check_model_sanity(terms), f"{root}/coefficient_signs")
    write_layer(_holdout_quality(panel), f"{root}/holdout_quality")
    stored = write_layer(scores, f"{root}/scores", ["process_date"])
    return stored.where(F.col("process_date") == day)


def model_sanity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative intercept and expected coefficient signs of each published model."""
    start(spark)
    return check_model_sanity(read_table(spark, source_dir, "model_coefficients"))
