"""The feature quality gate on small feature tables made up for the test."""

import pytest
from pyspark.sql import functions as F

from ledgerrisk.operators.checks import QualityGateError, WatchedGate, quality_gate, quality_report
from ledgerrisk.plans.common import write_layer

SCHEMA = "account_id long, spend_30d double, txn_count_30d long, spend_per_txn_30d double, recency_days_is_inactive_30d int"


def feats(spark, changes=()):
    rows = [[i, 100.0, 2, 50.0, 0] for i in range(20)]
    for i, col, value in changes:
        rows[i][col] = value
    return spark.createDataFrame([tuple(r) for r in rows], SCHEMA)


def failed(report):
    return {(r["rule"], r["column_name"]) for r in report if not r["passed"]}


def test_clean_table_passes(spark):
    assert failed(quality_gate(feats(spark))) == set()


def test_null_rate_boundary(spark):
    assert failed(quality_gate(feats(spark, [(0, 1, None)]))) == set()
    with pytest.raises(QualityGateError):
        quality_gate(feats(spark, [(0, 1, None), (1, 1, None)]))


@pytest.mark.parametrize("col,value,rule", [(2, -1, "non_negative"), (1, -5.0, "non_negative"),
                                            (3, -0.5, "non_negative"), (4, 2, "domain")])
def test_bad_values_fail(spark, col, value, rule):
    report = quality_gate(feats(spark, [(3, col, value)]), fail=False)
    assert {r for r, _ in failed(report)} == {rule}


def test_empty_table_fails_without_division_error(spark):
    report = quality_report(feats(spark).limit(0)).collect()
    assert failed(report) == {("not_empty", "*")}
    assert all(r["observed"] is None for r in report if r["rule"] == "null_rate")


def test_gate_judges_rows_while_they_are_written(spark, scratch_dir):
    table = feats(spark).drop("spend_per_txn_30d")
    gate = WatchedGate(lambda df: df.withColumn("spend_per_txn_30d", F.col("spend_30d") / F.col("txn_count_30d")))
    stored = write_layer(table, f"{scratch_dir}/a", ["recency_days_is_inactive_30d"], watch=gate)
    assert [r.asDict() for r in gate.require()] == [r.asDict() for r in quality_gate(feats(spark))]
    assert stored.count() == 20 and stored.columns == table.columns
    table = feats(spark, [(3, 2, -1)])
    for number, rows in enumerate((table, table.limit(0))):
        gate = WatchedGate()
        write_layer(rows, f"{scratch_dir}/b{number}", watch=gate)
        with pytest.raises(QualityGateError):
            gate.require()
