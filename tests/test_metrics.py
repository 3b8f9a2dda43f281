"""AUC, KS, capture shares, quantile buckets and score checks on small hand-computed inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerrisk.functions import keyed_uniform
from ledgerrisk.operators.checks import pd_score_validation
from ledgerrisk.operators.metrics import assign_buckets, auc_ks, binned_auc_ks, cumulative_capture, quantile_edges

RUN = ["model_id", "score_date"]
DAY = dt.date(2025, 6, 30)


def scored(spark, pairs):
    return spark.createDataFrame([("m", DAY, float(s), int(y)) for y, s in pairs],
                                 "model_id string, score_date date, pd double, observed_default_flag int")


def test_auc_and_ks_with_ties(spark):
    df = scored(spark, [(1, .9), (1, .5), (1, .5), (0, .5), (0, .5), (0, .1)])
    m = auc_ks(df, RUN).first()
    assert m["roc_auc"] == pytest.approx(7 / 9)
    assert m["ks"] == pytest.approx(1 / 3)
    assert (m["positives"], m["negatives"]) == (3, 3)


def test_metrics_do_not_depend_on_partitioning(spark):
    df = scored(spark, [(1, .9), (1, .5), (1, .5), (0, .5), (0, .5), (0, .1)])
    a = auc_ks(df.repartition(5), RUN).first()
    b = auc_ks(df.coalesce(1), RUN).first()
    assert (a["roc_auc"], a["ks"]) == (b["roc_auc"], b["ks"])


def test_one_class_gives_null(spark):
    m = auc_ks(scored(spark, [(1, .9), (1, .2)]), RUN).first()
    assert m["roc_auc"] is None and m["ks"] is None


def test_capture_shares_reach_one(spark):
    df = scored(spark, [(1, .9), (1, .5), (1, .5), (0, .5), (0, .5), (0, .1)])
    rows = sorted(cumulative_capture(df, RUN).collect(), key=lambda r: -r["pd"])
    assert [r["cum_default_share"] for r in rows] == pytest.approx([1 / 3, 1.0, 1.0])
    assert [r["cum_non_default_share"] for r in rows] == pytest.approx([0.0, 2 / 3, 1.0])


def test_binned_auc_matches_exact_when_bins_separate_scores(spark):
    df = scored(spark, [(1, .95), (1, .55), (1, .55), (0, .55), (0, .55), (0, .15)])
    exact = auc_ks(df, RUN).first()
    binned = binned_auc_ks(df, RUN, bins=10).first()
    assert binned["roc_auc"] == pytest.approx(exact["roc_auc"]) and binned["ks"] == pytest.approx(exact["ks"])


def test_decile_edges_and_buckets(spark):
    scores = [.1, .1, .1, .1, .2, .2, .3, .4, .8, .9]
    df = spark.createDataFrame([(i, "m", DAY, s) for i, s in enumerate(scores)],
                               "score_id long, model_id string, score_date date, pd double")
    edges = quantile_edges(df, RUN)
    got = [r["edge"] for r in edges.orderBy("edge_index").collect()]
    assert got == pytest.approx([.1, .16, .2, .24, .33, .48, .81, .9])
    buckets = [r["bucket"] for r in assign_buckets(df, edges, RUN).orderBy("score_id").collect()]
    assert buckets == [0, 0, 0, 0, 1, 1, 3, 4, 5, 6]


def test_score_checks_count_like_the_definition(spark):
    values = [0.0, 0.5, 1.0, None, float("nan"), float("inf"), float("-inf"), -0.1, 1.2]
    df = spark.createDataFrame([("m", DAY, v) for v in values], "model_id string, score_date date, pd double")
    r = pd_score_validation(df, RUN).first()
    assert (r["missing_pd"], r["non_finite_pd"], r["below_zero_pd"], r["above_one_pd"]) == (2, 4, 2, 2)
    assert r["passed"] is False


def test_keyed_draws(spark):
    df = spark.createDataFrame([(a,) for a in range(1001, 1006)], "account_id long")
    got = [r[0] for r in df.select(keyed_uniform(42, "default", F.col("account_id"))).orderBy(F.col("account_id")).collect()]
    want = [0.051542, 0.178783, 0.471534, 0.629359, 0.499217]
    assert got == pytest.approx(want, abs=1e-6)
