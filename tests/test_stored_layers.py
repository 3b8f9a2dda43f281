"""Topic loads by offset, and checks of layers by what was really written, on rows made up here."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerrisk.operators.checks import column_report
from ledgerrisk.plans import accounts, modeling, offsets, snapshots
from ledgerrisk.plans.common import write_layer
from ledgerrisk.schemas import LAYER_CONTRACTS, MODEL_FEATURES
from ledgerrisk.sources.topic import topic_options
from test_model import newton


def messages(spark, rows):
    values = [(b'{"transaction_id": 1}', "t", part, place, dt.datetime.fromisoformat(f"{day}T12:00:00+00:00")) for part, place, day in rows]
    return spark.createDataFrame(values, "value binary, topic string, partition int, offset long, timestamp timestamp")


def ledger(frame) -> list[tuple]:
    return sorted((r.partition, str(r.load_date), r.start_offset, r.end_offset, r.records, r.missing_offsets) for r in frame.collect())


def test_loads_start_where_the_last_one_ended(spark, scratch_dir):
    root = f"{scratch_dir}/loads"
    first = [(0, 5, "2026-05-01"), (0, 6, "2026-05-01"), (0, 9, "2026-05-03"), (0, 10, "2026-05-02"), (1, 0, "2026-05-02")]
    want = [(0, "2026-05-01", 5, 7, 2, 0), (0, "2026-05-03", 7, 11, 2, 2), (1, "2026-05-02", 0, 1, 1, 0)]
    assert offsets.next_offsets(offsets.stored_ledger(spark, root)) == "earliest"
    assert ledger(offsets.load_topic_days(messages(spark, first), root)) == want
    assert ledger(offsets.load_topic_days(messages(spark, first), root)) == want
    assert spark.read.parquet(f"{root}/bronze").count() == 5
    starting = offsets.next_offsets(offsets.stored_ledger(spark, root))
    assert json.loads(starting) == {"t": {"0": 11, "1": 1}}
    assert topic_options("host:1", "t", starting)["startingOffsets"] == starting

    # A late clock does not take a record back to an earlier load; a second read of a day joins its row.
    more = [*first, (0, 11, "2026-05-02"), (0, 13, "2026-05-04"), (1, 2, "2026-05-02")]
    want = [(0, "2026-05-01", 5, 7, 2, 0), (0, "2026-05-03", 7, 12, 3, 2), (0, "2026-05-04", 12, 14, 1, 1), (1, "2026-05-02", 0, 3, 2, 1)]
    assert ledger(offsets.load_topic_days(messages(spark, more), root)) == want
    assert spark.read.parquet(f"{root}/bronze").count() == 8


def test_layers_are_judged_by_their_files(spark, scratch_dir):
    """Gold lacks a column, training repeats a key, and no scores were ever written."""
    day, other = dt.date(2026, 5, 31), dt.date(2026, 6, 30)
    dates = spark.createDataFrame([(day,), (other,)], "process_date date")
    rows = spark.range(3).select(F.col("id").alias("account_id"), F.lit(day).alias("process_date"))
    gold = rows.select("*", *(F.lit(1.0).alias(c) for c in LAYER_CONTRACTS["gold"] if c not in ("account_id", "recency_days")))
    training = rows.union(rows.limit(1)).select("*", *(F.lit(1).alias(c) for c in snapshots.PANEL_COLUMNS if c not in rows.columns))
    write_layer(gold, f"{scratch_dir}/gold", ["process_date"])
    write_layer(training, f"{scratch_dir}/training", ["process_date"])
    got = {(r.layer, r.process_date): tuple(r)[2:] for r in snapshots.judge_layers(spark, scratch_dir, dates).collect()}
    assert got == {("gold", day): (3, 1, 0, False), ("gold", other): (0, 1, 0, False), ("training", day): (4, 0, 1, False),
                   ("training", other): (0, 0, 0, False), ("scores", day): (0, 4, None, False), ("scores", other): (0, 4, None, False)}

    report = column_report(spark, {"gold": f"{scratch_dir}/gold"}, LAYER_CONTRACTS).collect()
    assert {r.column_name: r.present for r in report} == {c: c != "recency_days" for c in LAYER_CONTRACTS["gold"]}


def test_readiness_reads_no_column(spark, scratch_dir):
    day = dt.date(2026, 5, 31)
    gold = write_layer(spark.range(3).select(F.col("id").alias("account_id"), F.lit(day).alias("process_date")), f"{scratch_dir}/gold", ["process_date"])
    report = snapshots.readiness(gold, spark.createDataFrame([(day,)], "process_date date"))
    assert "ReadSchema: struct<>" in report._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in report.collect()] == [(day, 3, True)]


def test_column_contract_holds(spark, sf001):
    got = accounts.column_contract_check(spark, sf001).collect()
    assert {(r.contract, r.column_name) for r in got} == {(name, c) for name, columns in LAYER_CONTRACTS.items() for c in columns}
    assert all(r.present for r in got)


def _newton_terms(rows) -> dict[str, float]:
    x, y = rows[MODEL_FEATURES].to_numpy(float), rows["default_within_180d"].to_numpy(float)
    used = [j for j in range(4) if x[:, j].any()]
    size = np.sqrt((x[:, used] ** 2).mean(axis=0))
    found = newton(x[:, used], y) if size.size else []
    return {"intercept": found[0], **dict.fromkeys(MODEL_FEATURES, 0.0), **{MODEL_FEATURES[j]: w for j, w in zip(used, found[1:])}}


def test_fits_on_real_labels_match_newton(spark, sf01):
    panel = snapshots.horizon_training_dataset(spark, sf01).toPandas()
    early = panel[panel["process_date"] <= dt.date(2025, 9, 30)]
    got = {r.term: r.value for r in modeling.pd_model_horizon_fit(spark, sf01).collect()}
    for term, value in _newton_terms(early).items():
        assert got[term] == pytest.approx(value, rel=1e-4, abs=1e-6)
    assert got["oot_rows"] == len(panel) - len(early)

    found = {(r.process_date, r.term): r for r in modeling.coefficient_stability_by_date(spark, sf01).collect()}
    assert len(found) == 5 * panel["process_date"].nunique()
    for day, rows in panel.groupby("process_date"):
        defaults = rows["default_within_180d"].sum()
        terms = _newton_terms(rows) if 0 < defaults < len(rows) else dict.fromkeys(["intercept", *MODEL_FEATURES])
        for term, value in terms.items():
            own = found[day, term]
            assert (own["rows"], own.defaults) == (len(rows), defaults)
            assert own.coefficient is None if value is None else own.coefficient == pytest.approx(value, rel=1e-4, abs=1e-6)
