"""Plan shape: built-in expressions only, filters reach the scan or the deduplication, few shuffles."""

from ledgerrisk.operators.profile import gold_account_risk
from ledgerrisk.plans import outcomes
from ledgerrisk.plans.common import silver, window_silver
from ledgerrisk.plans.landing import decode_transaction_messages


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_in_the_gold_plan(spark, sf001):
    text = plan(gold_account_risk(silver(spark, sf001), "2026-05-31"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_window_filter_runs_before_deduplication(spark, sf001):
    text = optimized(gold_account_risk(silver(spark, sf001), "2026-05-31", share=False))
    first_agg = text.find("Aggregate [transaction_id")
    assert first_agg >= 0
    below = text[first_agg:]
    assert "Filter" in below and "2026-05-01" in below


def test_window_reaches_the_scan(spark, sf001):
    text = plan(window_silver(spark, sf001, "2026-05-31"))
    assert "GreaterThanOrEqual(timestamp,2026-04-30)" in text and "LessThan(timestamp,2026-06-02)" in text


def test_decode_reads_only_needed_columns(spark, sf001):
    text = plan(decode_transaction_messages(spark, sf001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in text or (
        "ReadSchema: struct<partition:int,offset:bigint,value:binary>" in text)


def test_lead_time_profiles_only_defaulted_accounts(spark, sf01, monkeypatch):
    profiled, build = [], outcomes.account_snapshots
    monkeypatch.setattr(outcomes, "account_snapshots", lambda rows, dates: profiled.append(rows) or build(rows, dates))
    outcomes.early_warning_lead_time(spark, sf01)
    accounts = profiled[0].select("account_id").distinct()
    assert not accounts.isEmpty()
    assert accounts.join(outcomes.first_defaults(spark, sf01), "account_id", "left_anti").isEmpty()
