"""Jobs whose result SQL cannot state, checked against brute-force or batch equivalents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import compare
from ledgerrisk.operators.checks import QualityGateError
from ledgerrisk.operators.cleaning import silver_transactions as build_silver
from ledgerrisk.operators.profile import gold_account_risk
from ledgerrisk.plans import accounts, daily, landing, modeling, refinery, scoring
from ledgerrisk.plans.common import bronze, silver
from ledgerrisk.schemas import BRONZE_COLUMNS, MODEL_FEATURES
from ledgerrisk.streaming import jobs as streaming
from test_model import newton


def _training(spark, d):
    return accounts.simulated_default_flag(spark, d).toPandas()


def test_full_fit_matches_newton(spark, sf01):
    pdf = _training(spark, sf01)
    got = {r["term"]: r["coefficient"] for r in modeling.pd_model_fit_full(spark, sf01).collect()}
    x = pdf[MODEL_FEATURES].to_numpy(float)
    used = [j for j in range(4) if np.ptp(x[:, j]) > 0]
    want = newton(x[:, used], pdf["observed_default_flag"].to_numpy(float))
    assert got["intercept"] == pytest.approx(want[0], rel=1e-4, abs=1e-6)
    for i, j in enumerate(used):
        assert got[MODEL_FEATURES[j]] == pytest.approx(want[i + 1], rel=1e-4, abs=1e-6)
    for j in set(range(4)) - set(used):
        assert got[MODEL_FEATURES[j]] == 0.0


def test_holdout_scores_use_the_train_fit(spark, sf01):
    split = accounts.stratified_holdout_split(spark, sf01).toPandas().set_index("account_id")
    pdf = _training(spark, sf01).set_index("account_id").join(split[["is_test"]])
    train = pdf[~pdf["is_test"]]
    x = train[MODEL_FEATURES].to_numpy(float)
    used = [j for j in range(4) if np.ptp(x[:, j]) > 0]
    theta = newton(x[:, used], train["observed_default_flag"].to_numpy(float))
    test = pdf[pdf["is_test"]]
    z = theta[0] + test[MODEL_FEATURES].to_numpy(float)[:, used] @ theta[1:]
    want = 1 / (1 + np.exp(-z))
    got = modeling.holdout_scores(spark, sf01).toPandas().set_index("account_id").loc[test.index]
    assert np.allclose(got["y_score"].to_numpy(), want, rtol=1e-4)
    assert (got["y_true"].to_numpy() == test["observed_default_flag"].to_numpy()).all()
    evaluated = {(r["fit"], r["term"]): r["value"] for r in modeling.pd_model_train_evaluate(spark, sf01).collect()}
    assert evaluated[("test", "positives")] == test["observed_default_flag"].sum()


def test_split_keeps_class_shares(spark, sf01):
    split = accounts.stratified_holdout_split(spark, sf01).toPandas()
    for _, part in split.groupby("observed_default_flag"):
        assert part["is_test"].sum() == int(np.floor(0.3 * len(part) + 0.5))


def test_approx_merchant_diversity_within_bounds(spark, sf01):
    exact = accounts.gold_account_risk_30d(spark, sf01).select("account_id", "merchant_diversity_30d").toPandas()
    approx = accounts.approx_merchant_diversity(spark, sf01).toPandas()
    j = exact.merge(approx, on="account_id")
    assert len(j) == len(exact) == len(approx)
    e, a = j["merchant_diversity_30d"], j["merchant_diversity_approx"]
    ok = np.where(e < 10, (a - e).abs() <= 1, (a - e).abs() <= 0.1 * e)
    assert ok.mean() >= 0.95 and (a >= 0).all() and ((a == 0) == (e == 0)).all()


def test_approx_edges_rank_error(spark, sf01):
    valid = scoring.valid_scores(scoring.pd_scores(spark, sf01)).toPandas()
    got = scoring.approx_score_buckets(spark, sf01).toPandas()
    for (m, d), g in got.groupby(["model_id", "score_date"]):
        v = np.sort(valid[(valid.model_id == m) & (valid.score_date == d)]["pd"].to_numpy())
        n = len(v)
        for _, r in g.iterrows():
            lo = np.searchsorted(v, r["edge"], "left") + 1
            hi = np.searchsorted(v, r["edge"], "right")
            target = r["quantile"] * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1
        assert list(g.sort_values("quantile")["edge"]) == sorted(g["edge"])


def test_batch_load_appends_every_record_per_run(spark, sf001, scratch_dir):
    first = landing.bronze_batch_load(spark, sf001, f"{scratch_dir}/bronze")
    second = landing.bronze_batch_load(spark, sf001, f"{scratch_dir}/bronze")
    n = spark.read.parquet(f"{sf001}/txn_messages.parquet").count()
    assert first.count() == second.count() == n
    assert first.select("ingested_at").distinct().count() == 1
    assert spark.read.parquet(f"{scratch_dir}/bronze").count() == 2 * n


def _landed_batch(spark, d):
    last = bronze(spark, d).agg(F.max("ingested_at")).first()[0]
    stamp = spark.range(1).select((F.lit(last) + F.expr("INTERVAL 1 DAY")).alias("t")).first()["t"]
    return landing.land_records(landing.topic_records(spark, d), stamp)


def test_incremental_merge_equals_silver_over_both(spark, sf01):
    merged = refinery.silver_incremental_merge(spark, sf01).drop("ingested_at")
    want = build_silver(bronze(spark, sf01).unionByName(_landed_batch(spark, sf01))).drop("ingested_at")
    assert compare(merged.toArrow(), want.toArrow()) == []


def test_daily_refresh_equals_training_over_landed_bronze(spark, sf01):
    got = daily.daily_risk_refresh(spark, sf01)
    s = build_silver(bronze(spark, sf01).unionByName(_landed_batch(spark, sf01)))
    from ledgerrisk.operators.features import feature_table, training_table
    want = training_table(feature_table(gold_account_risk(s, "2026-06-30")))
    assert compare(got.toArrow(), want.toArrow()) == []


def test_stream_gold_equals_batch_gold_over_topic(spark, sf01, scratch_dir):
    got = streaming.stream_account_window_30d(spark, sf01, root=scratch_dir)
    records = landing.topic_records(spark, sf01)
    decoded = landing.decode_transactions(records.select("value", F.col("timestamp").alias("ingested_at")),
                                          keep=["ingested_at"]).select(*BRONZE_COLUMNS)
    want = gold_account_risk(build_silver(decoded), "2026-06-30")
    assert compare(got.toArrow(), want.toArrow()) == []


def test_gold_laws(spark, sf01):
    g = accounts.gold_account_risk_30d(spark, sf01).toPandas()
    assert (g["high_value_txn_ratio_30d"] < 0.5).all()
    assert (g.loc[g["txn_count_30d"] <= 2, "high_value_txn_ratio_30d"] == 0).all()
    assert g["account_id"].is_unique


def test_failed_gate_writes_nothing(spark, scratch_dir, monkeypatch):
    # A made-up gold table with a negative count, which the gate must stop.
    bad = spark.sql("SELECT 1L account_id, 10D spend_30d, -1L txn_count_30d, 3 recency_days, DATE'2026-05-31' process_date")
    monkeypatch.setattr(accounts, "window_silver", lambda *args: None)
    monkeypatch.setattr(accounts, "gold_account_risk", lambda *args: bad)
    with pytest.raises(QualityGateError):
        accounts.account_features_gated(spark, "unused", out_dir=scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/features")


def test_results_survive_repartitioning(spark, sf001):
    s = silver(spark, sf001)
    a = gold_account_risk(s, "2026-05-31").toArrow()
    b = gold_account_risk(s.repartition(7, "transaction_id"), "2026-05-31").toArrow()
    assert compare(a, b) == []
