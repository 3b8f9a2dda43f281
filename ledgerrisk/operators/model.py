"""The explainable logistic PD model: fitting, published coefficients and scoring.

The fit minimises  sum(logloss) + ||w||^2 / (2C)  with an unpenalised
intercept on raw, unscaled features.  It is solved by Newton's method where
every iteration is one aggregation over the training rows, which yields the
gradient and the small Hessian.  For many fits at once, one per group, the
parameters of all groups are a table too: each iteration joins it to the rows,
adds up every group's sums and solves the small systems in the tasks that hold
them, so neither the number of groups nor their parameters pass through the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerrisk.config import materialize

# pd is kept strictly inside (0, 1): the nearest doubles to 0 and 1.
PD_FLOOR = 5e-324
PD_CEIL = 1.0 - 2.0 ** -53
# Parts into which the rows of every group are dealt, so that a large group is summed by many tasks.
GROUP_SLICES = 64


class EmptyClassError(ValueError):
    """The target has only one class, so no finite intercept exists."""


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z) without overflow, kept strictly between 0 and 1."""
    pos = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    neg = F.exp(z) / (F.lit(1.0) + F.exp(z))
    p = F.when(z >= 0, pos).otherwise(neg)
    # least and greatest skip NULLs, but a score without its features is unknown.
    return F.when(z.isNotNull(), F.least(F.greatest(p, F.lit(PD_FLOOR)), F.lit(PD_CEIL)))


def _logloss(z: Column, y: Column) -> Column:
    return F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))


def _training_rows(df: DataFrame, features: list[str], label: str, keys: list[Column]) -> DataFrame:
    """``keys`` with the features as _x0, _x1, … and the target as _y, without rows where one is NULL."""
    if label in features:
        raise ValueError(f"target {label!r} is listed among the features")
    values = [F.col(f).cast("double").alias(f"_x{j}") for j, f in enumerate(features)] + [F.col(label).cast("double").alias("_y")]
    return materialize(df.select(*keys, *values).dropna(subset=[f"_x{j}" for j in range(len(features))] + ["_y"]))


def _totals(k: int) -> list[Column]:
    """Rows, defaults and each feature's root mean square, by which it is scaled; 0 becomes 1."""
    size = [F.sqrt(F.avg(F.col(f"_x{j}") * F.col(f"_x{j}"))) for j in range(k)]
    return [F.count(F.lit(1)).alias("rows"), F.sum("_y").cast("long").alias("defaults"),
            F.array(*(F.when(s > 0, s).otherwise(F.lit(1.0)) for s in size)).alias("scales")]


def _newton_sums(weights: list[Column], scales: list[Column]) -> Column:
    """Loss, gradient and upper half of the Hessian at ``weights`` (intercept first), as one array."""
    t = [F.lit(1.0)] + [F.col(f"_x{j}") / s for j, s in enumerate(scales)]
    z = weights[0]
    for w, x in zip(weights[1:], t[1:], strict=True):
        z = z + w * x
    p, y = sigmoid(z), F.col("_y")
    spread = p * (F.lit(1.0) - p)
    return F.array(F.sum(_logloss(z, y)), *(F.sum((p - y) * x) for x in t),
                   *(F.sum(spread * t[a] * t[b]) for a in range(len(t)) for b in range(a, len(t)))).alias("sums")


def newton_update(theta: np.ndarray, loss: np.ndarray, trial: np.ndarray, sums: np.ndarray, scales: np.ndarray,
                  c: float, tol: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One step of many fits, a row each: accepted weights, their loss, the next trial and whether the fit is done.

    ``sums`` were taken at ``trial``.  A trial that lowers the loss is accepted
    and a full Newton step follows; any other is moved halfway back.
    """
    size = theta.shape[1]
    penalty = np.concatenate([np.zeros((len(theta), 1)), 1 / (c * scales**2)], axis=1)
    found = sums[:, 0] + 0.5 * (penalty * trial**2).sum(axis=1)
    gradient = sums[:, 1 : 1 + size] + penalty * trial
    hessian = np.zeros((len(theta), size, size))
    upper = np.triu_indices(size)
    hessian[:, upper[0], upper[1]] = hessian[:, upper[1], upper[0]] = sums[:, 1 + size :]
    hessian[:, range(size), range(size)] += penalty
    try:
        step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
    except np.linalg.LinAlgError:
        step = -(np.linalg.pinv(hessian, hermitian=True) @ gradient[..., None])[..., 0]
    better = found <= loss + 1e-12 * np.abs(np.where(np.isfinite(loss), loss, 0))
    following = np.where(better[:, None], trial + step, (theta + trial) / 2)
    theta = np.where(better[:, None], trial, theta)
    done = np.abs(following - theta).max(axis=1) <= tol * np.maximum(1.0, np.abs(theta).max(axis=1))
    # The last step is taken too: it is within the tolerance and lands closer still.
    return np.where((done & better)[:, None], following, theta), np.where(better, found, loss), following, done


def fit_logistic(df: DataFrame, features: list[str], label: str, c: float = 1.0, max_iter: int = 100, tol: float = 1e-9) -> dict[str, float]:
    """Fits one L2-penalised logistic regression: the intercept and one weight per feature.

    Rows with a NULL feature or label are left out.  A feature that is 0 in
    every row gets weight 0.  A target with one class is an error.
    """
    rows = _training_rows(df, features, label, [])
    total = rows.agg(*_totals(len(features))).first()
    if not total["rows"] or not 0 < total["defaults"] < total["rows"]:
        raise EmptyClassError("the target has an empty class" if total["rows"] else "no training rows")
    scales = np.array([total["scales"]])
    theta = trial = np.array([[np.log(total["defaults"] / (total["rows"] - total["defaults"]))] + [0.0] * len(features)])
    loss = np.array([np.inf])
    for _ in range(max_iter):
        sums = rows.agg(_newton_sums([F.lit(float(w)) for w in trial[0]], [F.lit(float(s)) for s in scales[0]])).first()["sums"]
        theta, loss, trial, done = newton_update(theta, loss, trial, np.array([sums]), scales, c, tol)
        if done[0]:
            break
    return dict(zip(["intercept", *features], (theta[0] / np.append(1.0, scales)).tolist(), strict=True))


def _advance(c: float, tol: float):
    """Applies :func:`newton_update` to every group of a batch that has sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue

            def matrix(name: str, batch: pa.RecordBatch = batch) -> np.ndarray:
                return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)

            theta, loss, trial, done = newton_update(matrix("theta"), batch.column("loss").to_numpy(), matrix("trial"), matrix("sums"),
                                                     matrix("scales"), c, tol)
            lists = [pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * theta.shape[1], m.ravel()) for m in (theta, trial)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("group", "rows", "defaults", "scales")), lists[0], pa.array(loss),
                                              lists[1], pa.array(done)], ["group", "rows", "defaults", "scales", "theta", "loss", "trial", "done"])
    return run


def fit_logistic_groups(df: DataFrame, features: list[str], label: str, groups: list[str], c: float = 1.0, max_iter: int = 100,
                        tol: float = 1e-9) -> DataFrame:
    """Fits one logistic regression per group, all groups together: one row per group.

    Columns: ``groups``, rows, defaults, intercept and one weight per feature,
    as :func:`fit_logistic` finds them; the weights of a group with one class
    are NULL.  A NULL group value is a group.  No step holds a whole group or
    all groups in one place, so there may be any number of either.
    """
    k = len(features)
    part = (F.monotonically_increasing_id() % GROUP_SLICES).cast("int").alias("_slice")
    rows = _training_rows(df, features, label, [F.struct(*groups).alias("group"), part])
    start = F.array(F.log(F.col("defaults") / (F.col("rows") - F.col("defaults"))), *[F.lit(0.0)] * k)
    totals = materialize(rows.groupBy("group").agg(*_totals(k)))
    two_classes = (F.col("defaults") > 0) & (F.col("defaults") < F.col("rows"))
    state = materialize(totals.where(two_classes).select(
        "*", start.alias("theta"), F.lit(float("inf")).alias("loss"), start.alias("trial"), F.lit(False).alias("done")))
    finished = state.where("done")
    for _ in range(max_iter):
        if state.isEmpty():
            break
        points = state.select("group", "trial", F.col("scales").alias("by"), F.explode(F.sequence(F.lit(0), F.lit(GROUP_SLICES - 1))).alias("_slice"))
        sums = rows.join(points, ["group", "_slice"]).groupBy("group").agg(
            _newton_sums([F.col("trial")[j] for j in range(k + 1)], [F.col("by")[j] for j in range(k)]))
        after = materialize(state.join(sums, "group").mapInArrow(_advance(c, tol), state.schema))
        finished, state = finished.union(after.where("done")), after.where(~F.col("done"))
    fitted = finished.union(state).select("group", *(
        (F.col("theta")[j] / (F.col("scales")[j - 1] if j else F.lit(1.0))).alias(name) for j, name in enumerate(["intercept", *features])))
    return totals.join(fitted, "group", "left").select("group.*", "rows", "defaults", "intercept", *features)


def linear_score(coefficients: dict[str, float], columns: set[str]) -> Column:
    """z = intercept (0 if absent) + sum(coefficient x column); an unknown column is an error."""
    z = F.lit(float(coefficients.get("intercept", 0.0)))
    for feature, weight in coefficients.items():
        if feature == "intercept":
            continue
        if feature not in columns:
            raise ValueError(f"coefficient names unknown feature {feature!r}")
        z = z + F.lit(float(weight)) * F.col(feature).cast("double")
    return z


def _numeric_features(df: DataFrame, coefficients: DataFrame) -> list[str]:
    """The numeric columns of ``df``; a coefficient that names none of them is an error."""
    features = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    unknown = coefficients.where(~F.coalesce(F.col("feature").isin("intercept", *features), F.lit(False))).first()
    if unknown is not None:
        raise ValueError(f"coefficient names unknown feature {unknown['feature']!r}")
    return features


def explain_scores(df: DataFrame, coefficients: DataFrame, keys: list[str]) -> DataFrame:
    """What each coefficient adds to each row's score: one row per input row, model and feature.

    ``contribution`` is coefficient x value, with value 1 for the intercept
    and NULL for a missing one; a row's contributions under a model sum to
    the log-odds of its PD.
    """
    values = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
              for f in _numeric_features(df, coefficients)]
    values.append(F.struct(F.lit("intercept").alias("feature"), F.lit(1.0).alias("value")))
    long = df.select(*keys, F.inline(F.array(*values)))
    return (long.join(coefficients, "feature")
            .select(*keys, "model_id", "feature", "value", (F.col("coefficient") * F.col("value")).alias("contribution")))


def score_with_models(df: DataFrame, coefficients: DataFrame, keys: list[str]) -> DataFrame:
    """One row per input row and published model, with ``pd``.

    ``coefficients`` has one row per ``model_id`` and ``feature``.  They are
    pivoted to one row of weights per model; every row is scored by every
    model, so the product of the two tables is the result itself.  A feature
    that is no numeric column of ``df`` is an error.
    """
    features = _numeric_features(df, coefficients)

    def weight(feature: str) -> Column:
        return F.sum(F.when(F.col("feature") == feature, F.col("coefficient")))

    weights = coefficients.groupBy("model_id").agg(
        F.coalesce(weight("intercept"), F.lit(0.0)).alias("_intercept"),
        *[weight(f).alias(f"_weight_{f}") for f in features])
    z = F.col("_intercept")
    for f in features:
        w = F.col(f"_weight_{f}")
        z = z + F.when(w.isNotNull(), w * F.col(f).cast("double")).otherwise(F.lit(0.0))
    return df.crossJoin(weights).select(*keys, "model_id", sigmoid(z).alias("pd"))


def score_pd(df: DataFrame, coefficients: dict[str, float], out: str = "pd") -> DataFrame:
    """Add the probability of default under one set of coefficients."""
    return df.withColumn(out, sigmoid(linear_score(coefficients, set(df.columns))))
