"""Data and model checks.

A rule is a small description; all rules of a table are evaluated together
in ONE aggregation and reshaped into a report with one row per rule, so a
gate costs a single pass however many rules it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerrisk.functions import is_finite


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    max_rate: float | None = None
    values: tuple = ()


def check_not_empty() -> Rule:
    return Rule("not_empty", "*")


def check_null_rate(column: str, max_rate: float = 0.05) -> Rule:
    return Rule("null_rate", column, max_rate=max_rate)


def check_non_negative(column: str) -> Rule:
    return Rule("non_negative", column)


def check_domain(column: str, values=(0, 1)) -> Rule:
    return Rule("domain", column, values=tuple(values))


# The feature gate, in evaluation order.
FEATURE_RULES = [
    check_not_empty(),
    check_null_rate("spend_30d"), check_null_rate("txn_count_30d"), check_null_rate("recency_days_is_inactive_30d"),
    check_non_negative("txn_count_30d"), check_non_negative("spend_30d"), check_non_negative("spend_per_txn_30d"),
    check_domain("recency_days_is_inactive_30d"),
]

REPORT_SCHEMA = "rule_order int, rule string, column_name string, violations bigint, observed double, passed boolean"


class QualityGateError(RuntimeError):
    """A quality rule failed; nothing downstream of the gate was written."""


def _outcomes(rules: list[Rule]) -> Column:
    """All rules as one aggregate: an array of (rule_order, rule, column_name, violations, observed, passed)."""
    n = F.count(F.lit(1))
    entries = []
    for i, r in enumerate(rules, start=1):
        if r.rule == "not_empty":
            violations = F.when(n == 0, 1).otherwise(0).cast("long")
            observed = n.cast("double")
            passed = n > 0
        elif r.rule == "null_rate":
            violations = F.count_if(F.col(r.column).isNull()).cast("long")
            observed = F.try_divide(violations.cast("double"), n.cast("double"))
            passed = F.coalesce(observed <= F.lit(r.max_rate), F.lit(True))
        elif r.rule == "non_negative":
            violations = F.count_if(F.col(r.column) < 0).cast("long")
            observed = violations.cast("double")
            passed = violations == 0
        elif r.rule == "domain":
            violations = F.count_if(~F.col(r.column).isin(*r.values)).cast("long")
            observed = violations.cast("double")
            passed = violations == 0
        else:
            raise ValueError(f"unknown rule {r.rule!r}")
        entries.append(F.struct(F.lit(i).alias("rule_order"), F.lit(r.rule).alias("rule"),
                                F.lit(r.column).alias("column_name"), violations.alias("violations"),
                                observed.alias("observed"), passed.alias("passed")))
    return F.array(*entries).alias("_rules")


def quality_report(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per rule: (rule_order, rule, column_name, violations, observed, passed)."""
    return df.agg(_outcomes(rules or FEATURE_RULES)).select(F.inline("_rules"))


def _require(report: list) -> list:
    failed = [r for r in report if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['rule']}({r['column_name']})={r['violations']}" for r in failed)
        raise QualityGateError(f"feature quality gate failed: {names}")
    return report


def quality_gate(df: DataFrame, rules: list[Rule] | None = None, fail: bool = True) -> list:
    """Evaluate every rule in one job; raise ``QualityGateError`` listing the failures when ``fail``."""
    report = quality_report(df, rules).collect()
    return _require(report) if fail else report


class WatchedGate:
    """A quality gate judged on rows while a layer is written, so it needs no pass of its own.

    Pass it as ``watch`` when writing the layer and call ``require`` after.
    ``derive`` adds the columns that the rules need; they are not written.
    One gate watches one write.
    """

    def __init__(self, derive: Callable[[DataFrame], DataFrame] = lambda df: df, rules: list[Rule] | None = None) -> None:
        self._derive, self._rules, self._seen = derive, rules or FEATURE_RULES, Observation()

    def __call__(self, df: DataFrame) -> DataFrame:
        return self._derive(df).observe(self._seen, _outcomes(self._rules)).select(*df.columns)

    def require(self) -> list:
        """The report of the rows written; raises ``QualityGateError`` if a rule failed."""
        return _require(self._seen.get["_rules"])


def stored_layer(spark: SparkSession, path: str) -> DataFrame:
    """A layer as it was written, with the columns that its files hold; none if nothing was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], T.StructType())


def check_columns(layer: DataFrame, required: list[str]) -> list[tuple[str, bool]]:
    """Whether ``layer`` has each required column, by exact name."""
    return [(column, column in layer.columns) for column in required]


def column_report(spark: SparkSession, paths: dict[str, str], contracts: dict[str, list[str]]) -> DataFrame:
    """(contract, column_name, present) for the columns that each stored layer must hold."""
    rows = [(name, *found) for name, path in paths.items() for found in check_columns(stored_layer(spark, path), contracts[name])]
    return spark.createDataFrame(rows, "contract string, column_name string, present boolean")


def check_unique_key(df: DataFrame, keys: list[str], *also: Column) -> DataFrame:
    """Key values held by more than one row, with their number of ``copies`` and the aggregates ``also``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), *also).where(F.col("copies") > 1)


def date_readiness(layer: DataFrame, dates: DataFrame, required: list[str], keys: list[str]) -> DataFrame:
    """Per process date: stored rows, missing columns, repeated keys, and whether later runs may use the layer.

    ``keys`` identify a row beside its process date.  Rows are counted by
    partition, for which Spark reads no column.
    """
    missing = sum(not present for _, present in check_columns(layer, required))
    report = dates.select("process_date")
    if "process_date" in layer.columns:
        report = report.join(layer.groupBy("process_date").agg(F.count(F.lit(1)).alias("rows")), "process_date", "left")
    else:
        report = report.withColumn("rows", F.lit(0))
    if {"process_date", *keys} <= set(layer.columns):
        repeated = check_unique_key(layer, ["process_date", *keys]).groupBy("process_date").agg(F.count(F.lit(1)).alias("duplicate_keys"))
        report = report.join(repeated, "process_date", "left").withColumn("duplicate_keys", F.coalesce("duplicate_keys", F.lit(0)))
    else:
        report = report.withColumn("duplicate_keys", F.lit(None))
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    ready = (rows > 0) & F.lit(missing == 0) & (F.coalesce("duplicate_keys", F.lit(1)) == 0)
    return report.select("process_date", rows.alias("rows"), F.lit(missing).alias("missing_columns"),
                         F.col("duplicate_keys").cast("long").alias("duplicate_keys"), ready.alias("ready"))


def gold_contract_report(gold: DataFrame, days: int = 30) -> DataFrame:
    """The gold table's guarantees: one row per account, window respected, no negative money."""
    dup = check_unique_key(gold.where(F.col("account_id").isNotNull()), ["account_id"]).agg(F.count(F.lit(1)).alias("v"))
    agg = gold.agg(
        F.count_if(F.col("account_id").isNull()).alias("null_ids"),
        F.count_if(~F.coalesce(F.col("recency_days").between(0, days), F.lit(False))).alias("window"),
        F.count_if((F.col("spend_30d") < 0) | (F.col("avg_amount_30d") < 0)).alias("money"),
    )
    rows = agg.select(F.array(
        F.struct(F.lit("one_row_per_account").alias("rule"), F.col("null_ids").cast("long").alias("violations")),
        F.struct(F.lit("window_respected").alias("rule"), F.col("window").cast("long").alias("violations")),
        F.struct(F.lit("no_negative_money").alias("rule"), F.col("money").cast("long").alias("violations")),
    ).alias("_r")).select(F.inline("_r"))
    dup_row = dup.select(F.lit("one_row_per_account").alias("rule"), F.col("v").cast("long").alias("_dup"))
    return (rows.join(dup_row, "rule", "left")
            .select("rule", (F.col("violations") + F.coalesce(F.col("_dup"), F.lit(0))).alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def pd_null_count(score: str = "pd"):
    return F.count_if(F.col(score).isNull() | F.isnan(score))


def pd_non_finite_count(score: str = "pd"):
    return F.count_if(~is_finite(score))


def pd_below_zero_count(score: str = "pd"):
    return F.count_if(F.col(score) < 0)


def pd_above_one_count(score: str = "pd"):
    return F.count_if((F.col(score) > 1) & ~F.isnan(score))


def pd_score_validation(scores: DataFrame, runs: list[str], score: str = "pd") -> DataFrame:
    """Per score file: rows and counts of missing, non-finite, negative and above-one scores."""
    agg = scores.groupBy(*runs).agg(
        F.count(F.lit(1)).alias("rows"), pd_null_count(score).alias("missing_pd"),
        pd_non_finite_count(score).alias("non_finite_pd"), pd_below_zero_count(score).alias("below_zero_pd"),
        pd_above_one_count(score).alias("above_one_pd"))
    ok = (F.col("missing_pd") == 0) & (F.col("non_finite_pd") == 0) & (F.col("below_zero_pd") == 0) & (
        F.col("above_one_pd") == 0)
    return agg.withColumn("passed", ok)


def check_default_rate(df: DataFrame, label: str = "observed_default_flag", low: float = 0.005,
                       high: float = 0.25) -> DataFrame:
    """One row: rows, defaults, default_rate and whether it lies in [low, high]."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(label), F.lit(0)).cast("long").alias("defaults"))
    rate = F.when(F.col("rows") > 0, F.col("defaults") / F.col("rows"))
    return agg.select("rows", "defaults", rate.alias("default_rate"), F.lit(float(low)).alias("low"),
                      F.lit(float(high)).alias("high")).withColumn(
        "passed", F.coalesce(F.col("default_rate").between(F.col("low"), F.col("high")), F.lit(False)))


def score_distribution(df: DataFrame, runs: list[str], score: str = "pd") -> DataFrame:
    """Range, mean and sample variance of valid scores, with counts of all and of unusable rows."""
    valid = is_finite(score) & (F.col(score) >= 0) & (F.col(score) <= 1)
    v = F.when(valid, F.col(score))
    return df.groupBy(*runs).agg(
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(valid).alias("valid_rows"),
        F.min(v).alias("min_pd"), F.max(v).alias("max_pd"), F.avg(v).alias("mean_pd"),
        F.var_samp(v).alias("var_pd"),
    ).withColumn("invalid_rows", F.col("scored_rows") - F.col("valid_rows"))


def check_risk_ordering(df: DataFrame, runs: list[str], score: str = "pd",
                        segment: str = "behavioral_stress_flag") -> DataFrame:
    """Mean valid score of unstressed and stressed rows; passes when stressed is not lower."""
    valid = is_finite(score) & (F.col(score) >= 0) & (F.col(score) <= 1)
    agg = df.groupBy(*runs).agg(
        F.avg(F.when(valid & (F.col(segment) == 0), F.col(score))).alias("mean_pd_unstressed"),
        F.avg(F.when(valid & (F.col(segment) == 1), F.col(score))).alias("mean_pd_stressed"))
    return agg.withColumn("passed", F.col("mean_pd_stressed") >= F.col("mean_pd_unstressed"))


# Expected signs of the published model's weights: +1 means >= 0, -1 means <= 0.
EXPECTED_SIGNS = {
    "spend_per_txn_30d": 1,
    "txn_count_30d": -1,
    "recency_days_is_inactive_30d": 1,
    "behavioral_stress_flag": 1,
}


def check_model_sanity(coefficients: DataFrame, signs: dict[str, int] | None = None) -> DataFrame:
    """Per model: a negative intercept and every expected feature present with the expected sign."""
    signs = signs or EXPECTED_SIGNS
    intercept = F.max(F.when(F.col("feature") == "intercept", F.col("coefficient")))
    checks = []
    for feature, sign in signs.items():
        ok = (F.col("coefficient") >= 0) if sign > 0 else (F.col("coefficient") <= 0)
        checks.append(F.max(F.when((F.col("feature") == feature) & ok, 1).otherwise(0)) == 1)
    signs_ok = checks[0]
    for c in checks[1:]:
        signs_ok = signs_ok & c
    agg = coefficients.groupBy("model_id").agg(intercept.alias("intercept"), signs_ok.alias("signs_ok"))
    return agg.select("model_id", "intercept", F.coalesce(F.col("intercept") < 0, F.lit(False)).alias(
        "intercept_negative"), "signs_ok").withColumn("passed", F.col("intercept_negative") & F.col("signs_ok"))
