"""The penalised logistic fit against a plain NumPy Newton solution of the same objective."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerrisk.operators import model
from ledgerrisk.operators.model import EmptyClassError, fit_logistic, fit_logistic_groups, sigmoid

FEATURES = ["x1", "x2", "x3", "x4"]


def newton(x, y, c=1.0, iters=100):
    n, k = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(k + 1)
    pen = np.r_[0.0, np.full(k, 1.0 / c)]
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(a @ theta)))
        g = a.T @ (p - y) + pen * theta
        h = (a * (p * (1 - p))[:, None]).T @ a + np.diag(pen)
        step = np.linalg.solve(h, g)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    n = 600
    x1 = rng.gamma(2.0, 5000.0, n).round(2)
    x2 = rng.integers(1, 40, n).astype(float)
    x3 = np.zeros(n)
    x4 = (rng.random(n) < 0.3).astype(float)
    z = -3 + 0.00004 * x1 - 0.05 * x2 + 1.5 * x4
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(float)
    g = rng.integers(0, 3, n)
    rows = [(int(g[i]), float(x1[i]), float(x2[i]), float(x3[i]), float(x4[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "g int, x1 double, x2 double, x3 double, x4 double, y int")
    return df, np.c_[x1, x2, x3, x4], y, g


def test_fit_matches_newton(spark, data):
    df, x, y, _ = data
    fit = fit_logistic(df, FEATURES, "y")
    want = newton(x[:, [0, 1, 3]], y)
    assert fit["intercept"] == pytest.approx(want[0], rel=1e-6)
    assert [fit["x1"], fit["x2"], fit["x4"]] == pytest.approx(list(want[1:]), rel=1e-6)
    assert fit["x3"] == 0.0


def test_grouped_fits_equal_separate_fits(spark, data):
    df, x, y, g = data
    one_class = df.limit(20).select(F.lit(3).alias("g"), *FEATURES, F.lit(0).alias("y"))
    rows = df.union(one_class).withColumn("g", F.nullif("g", F.lit(2)))
    grouped = {2 if r.g is None else r.g: r for r in fit_logistic_groups(rows, FEATURES, "y", ["g"]).collect()}
    assert sorted(grouped) == [0, 1, 2, 3]
    assert grouped[3].intercept is None and (grouped[3]["rows"], grouped[3].defaults) == (20, 0)
    for k in range(3):
        want = newton(x[g == k][:, [0, 1, 3]], y[g == k])
        got = grouped[k]
        assert [got["intercept"], got["x1"], got["x2"], got["x4"]] == pytest.approx(list(want), rel=1e-6)
        assert got.x3 == 0.0 and got["rows"] == (g == k).sum() and got.defaults == y[g == k].sum()


def test_many_small_groups(spark):
    """Every group has the same eight rows, so every fit is the same."""
    rows = [(x, float(x > 2) if x % 3 else 1.0 - (x > 2)) for x in range(8)]
    small = spark.createDataFrame([(float(x), y) for x, y in rows], "x double, y double")
    fits = fit_logistic_groups(spark.range(200_000).withColumnRenamed("id", "g").crossJoin(F.broadcast(small)), ["x"], "y", ["g"])
    got = fits.agg(F.count("*").alias("n"), F.min("intercept").alias("a"), F.max("intercept").alias("b"), F.min("x").alias("c"), F.max("x").alias("d")).first()
    want = newton(np.array([[float(x)] for x, _ in rows]), np.array([y for _, y in rows]))
    assert got.n == 200_000
    assert [got.a, got.b, got.c, got.d] == pytest.approx([want[0], want[0], want[1], want[1]], rel=1e-6)


def test_one_class_fails(spark, data):
    df, *_ = data
    with pytest.raises(EmptyClassError):
        fit_logistic(df.withColumn("y", F.lit(0)), FEATURES, "y")


def test_target_among_features_fails(spark, data):
    df, *_ = data
    with pytest.raises(ValueError):
        fit_logistic(df, FEATURES + ["y"], "y")


def test_sigmoid_stays_inside_unit_interval(spark):
    df = spark.createDataFrame([(-1000.0,), (0.0,), (1000.0,)], "z double")
    got = [r[0] for r in df.select(sigmoid(F.col("z"))).collect()]
    assert 0 < got[0] < 1e-300 and got[1] == 0.5 and 1 - 1e-15 < got[2] < 1


def test_a_group_is_summed_by_many_tasks(spark, monkeypatch):
    """Training rows meet their group's weights by group and slice, never by group alone."""
    plans, store = [], model.materialize
    monkeypatch.setattr(model, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    rows = spark.createDataFrame([(n % 2, float(n % 5), int(n % 3 == 0)) for n in range(60)], "day int, x double, y int")
    assert model.fit_logistic_groups(rows, ["x"], "y", ["day"]).count() == 2
    joins = [keys for plan in plans if "_x0" in plan for keys in re.findall(r"Join \[(.*?)\], \[", plan)]
    assert any("_slice" in keys for keys in joins)
