"""Incremental gold and the monthly PD refresh against full rebuilds and a plain solver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare
from ledgerrisk.operators.checks import QualityGateError
from ledgerrisk.operators.profile import account_snapshots
from ledgerrisk.plans import accounts, daily, modeling, refinery, snapshots
from ledgerrisk.plans.common import silver
from ledgerrisk.schemas import MODEL_FEATURES, PAYLOAD_COLUMNS
from test_model import newton


def test_incremental_gold_equals_a_full_backfill(spark, sf001, scratch_dir):
    got = daily.incremental_gold_refresh(spark, sf001, scratch_dir)
    merged = refinery.silver_incremental_merge(spark, sf001)
    dates = snapshots.registered_dates(spark, sf001)
    want = account_snapshots(merged, dates)
    columns = want.columns
    payload = ["event_date", *PAYLOAD_COLUMNS]
    added = merged.select(payload).subtract(silver(spark, sf001).select(payload))
    new = {r[0] for r in added.select("event_date").distinct().collect()}
    affected = [r[0] for r in dates.collect() if any(0 <= (r[0] - d).days <= 30 for d in new)]
    assert affected
    assert compare(got.select(columns).toArrow(), want.where(F.col("process_date").isin(affected)).toArrow()) == []
    stored = spark.read.parquet(f"{scratch_dir}/gold").select(columns)
    assert compare(stored.toArrow(), want.toArrow()) == []
    assert daily.incremental_gold_refresh(spark, sf001, scratch_dir).count() == 0
    assert compare(spark.read.parquet(f"{scratch_dir}/gold").select(columns).toArrow(), want.toArrow()) == []


def test_gold_dates_survive_a_stop_after_the_silver_merge(spark, sf001, scratch_dir, monkeypatch):
    whole = daily.incremental_gold_refresh(spark, sf001, f"{scratch_dir}/clean").toArrow()
    build = daily.account_snapshots
    calls = []

    def stop_at_second(*args):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped on purpose by the test")
        return build(*args)

    with monkeypatch.context() as patch:
        patch.setattr(daily, "account_snapshots", stop_at_second)
        with pytest.raises(RuntimeError, match="stopped on purpose"):
            daily.incremental_gold_refresh(spark, sf001, f"{scratch_dir}/stopped")
    assert compare(daily.incremental_gold_refresh(spark, sf001, f"{scratch_dir}/stopped").toArrow(), whole) == []


def test_second_daily_run_changes_nothing(spark, sf001, scratch_dir):
    first = daily.daily_risk_refresh(spark, sf001, out_dir=scratch_dir).toArrow()
    assert compare(daily.daily_risk_refresh(spark, sf001, out_dir=scratch_dir).toArrow(), first) == []


def test_portfolio_scores_match_newton(spark, sf01, scratch_dir):
    got = modeling.portfolio_pd_refresh(spark, sf01, out_dir=scratch_dir).toPandas().set_index("account_id")["pd"]
    panel = snapshots.horizon_training_dataset(spark, sf01).where("process_date + interval 180 days <= date'2026-05-31'").toPandas()
    x = panel[MODEL_FEATURES].to_numpy(float)
    used = np.ptp(x, axis=0) > 0
    theta = newton(x[:, used], panel["default_within_180d"].to_numpy(float))
    active = accounts.pd_training_dataset(spark, sf01).toPandas().set_index("account_id")
    want = 1 / (1 + np.exp(-(theta[0] + active[MODEL_FEATURES].to_numpy(float)[:, used] @ theta[1:])))
    assert len(got) == len(active)
    assert np.allclose(got.loc[active.index], want, rtol=1e-4, atol=1e-6)
    quality = spark.read.parquet(f"{scratch_dir}/holdout_quality").first()
    assert 0 <= quality["roc_auc"] <= 1 and 0 <= quality["ks"] <= 1


def test_unusable_scores_are_not_published(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(modeling, "score_pd", lambda df, coefficients: df.withColumn("pd", F.lit(float("nan"))))
    with pytest.raises(QualityGateError):
        modeling.portfolio_pd_refresh(spark, sf001, out_dir=scratch_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch_dir}/scores")
