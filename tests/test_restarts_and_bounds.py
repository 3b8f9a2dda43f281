"""Restarts of the gold stream, time bounds, and results for missing input."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerrisk.functions.columns import parse_event_time
from ledgerrisk.operators.model import score_pd
from ledgerrisk.operators.profile import window_bounds
from ledgerrisk.plans.snapshots import DatesNotReadyError, check_dates_ready
from ledgerrisk.sources.layers import read_if_present
from ledgerrisk.streaming import jobs


def test_gold_survives_a_stop_between_silver_and_gold(spark, sf001, scratch_dir, monkeypatch):
    whole = jobs.stream_account_window_30d(spark, sf001, root=f"{scratch_dir}/clean")

    def stop(*_):
        raise RuntimeError("stopped on purpose by the test")

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "gold_account_risk", stop)
        with pytest.raises(Exception, match="stopped on purpose"):
            jobs.stream_account_window_30d(spark, sf001, root=f"{scratch_dir}/stopped")
    again = jobs.stream_account_window_30d(spark, sf001, root=f"{scratch_dir}/stopped")
    assert whole.count() > 0
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))


def test_only_a_missing_layer_counts_as_empty(spark, scratch_dir):
    assert read_if_present(spark, f"{scratch_dir}/none", "a long") is None
    with pytest.raises(Exception) as error:
        read_if_present(spark, "nosuchstore://x/y", "a long")
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_window_bounds_are_utc():
    start, end = window_bounds("2026-05-31")
    assert start == dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc) and end == dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_event_time_with_a_trailing_newline_is_unusable(spark):
    rows = spark.createDataFrame([("2026-01-01T00:00:00Z\n",), ("2026-01-01T00:00:00Z",)], "t string")
    assert rows.filter(parse_event_time("t").isNotNull()).count() == 1


def test_a_missing_feature_gives_no_score(spark):
    rows = score_pd(spark.createDataFrame([(None,), (1.0,)], "x double"), {"intercept": 0.0, "x": 0.0})
    assert [r.pd for r in rows.orderBy(F.col("x").asc_nulls_first()).collect()] == [None, 0.5]


def test_an_unregistered_date_is_not_ready(spark):
    report = spark.createDataFrame([(dt.date(2026, 1, 31), 3, True)], "process_date date, gold_rows long, ready boolean")
    check_dates_ready(report, ["2026-01-31"])
    with pytest.raises(DatesNotReadyError, match="2026-02-01"):
        check_dates_ready(report, ["2026-01-31", "2026-02-01"])
