"""Decoding of topic payloads, checked against a plain-Python decoder of the same rules."""

import json
from pathlib import Path

import duckdb

from ledgerrisk.plans.landing import decode_transaction_messages
from ledgerrisk.sources.topic import decode_transactions

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def decode_by_hand(value):
    """(six fields, is_corrupt) following the decoding rules, one record at a time."""
    if value is None:
        return (None,) * 6, False
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return (None,) * 6, True
    if not isinstance(obj, dict):
        return (None,) * 6, True
    corrupt = False
    out = []
    for f in ("transaction_id", "account_id"):
        v = obj.get(f)
        if v is None:
            out.append(None)
        elif isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX:
            out.append(v)
        else:
            out.append(None)
            corrupt = True
    a = obj.get("amount")
    if a is None:
        out.append(None)
    elif isinstance(a, (int, float)) and not isinstance(a, bool):
        out.append(float(a))
    else:
        out.append(None)
        corrupt = True
    for f in ("merchant_id", "transaction_type", "timestamp"):
        v = obj.get(f)
        if v is None or isinstance(v, str):
            out.append(v)
        else:
            out.append(None)
            corrupt = True
    return tuple(out), corrupt


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def _check_table(spark, source_dir):
    got = {(r["partition"], r["offset"]): r for r in decode_transaction_messages(spark, source_dir).collect()}
    path = Path(source_dir) / "txn_messages.parquet"
    raw = duckdb.connect().sql(f"SELECT \"partition\", \"offset\", value FROM read_parquet('{path}')").fetchall()
    assert len(got) == len(raw)
    fields = ["transaction_id", "account_id", "amount", "merchant_id", "transaction_type", "timestamp"]
    for p, o, value in raw:
        want, corrupt = decode_by_hand(value)
        row = got[(p, o)]
        assert row["is_corrupt"] == corrupt, (p, o, value)
        for f, w in zip(fields, want):
            assert _same(row[f], w), (p, o, f, row[f], w)


def test_topic_matches_hand_decoder(spark, sf001):
    _check_table(spark, sf001)


def test_odd_topic_matches_hand_decoder(spark, odd):
    _check_table(spark, odd)


def test_payload_edge_cases(spark):
    # Payloads made up for the test, one per decoding rule.
    cases = [
        b'{"transaction_id": 1, "account_id": 2, "amount": 3.5, "merchant_id": "M", "transaction_type": "UPI", '
        b'"timestamp": "2024-01-07T02:00:00+05:30", "channel": "x"}',
        b'{"transaction_id": 1, "account_id": 2, "merchant_id": "M"}',
        b"not json",
        b"",
        b'{"transaction_id": "1", "account_id": 2, "amount": 3.5}',
        b'{"transaction_id": 1, "account_id": 2, "amount": "3.5"}',
        b'{"transaction_id": 1, "account_id": 2, "amount": "NaN"}',
        b'{"transaction_id": 1, "account_id": 2, "amount": NaN}',
        b'{"transaction_id": 1, "account_id": 99999999999999999999}',
        b'{"transaction_id": 1, "merchant_id": "S\\u00c9L", "transaction_type": 5}',
        '{"transaction_id": 1, "merchant_id": "SÉL"}'.encode(),
        b"[1, 2]",
        None,
        b'{"transaction_id": 1, "merchant_id": "M", "amount": 2, "meta": {"amount": "9", "merchant_id": 5}}',
        b'{"transaction_id": 1} and more',
        b'{"transaction_id": 1}{"transaction_id": 2}',
        b'{"transaction_id": 1}, {"transaction_id": 2}',
        b'{"transaction_id": 1}] ',
        b'{"transaction_id": 1}}',
        b"{'transaction_id': 1}",
        b'  {"transaction_id": 1, "amount": 1e3, "merchant_id": null}\n',
        b'{"transaction_id": 1.0, "account_id": true, "amount": 12345678901234567890123}',
        b'{"transaction_id": 9223372036854775807, "account_id": 9223372036854775808}',
        b"null",
        b"{}",
        b'{"transaction_id": 1, "merchant_id": "2024-01-01", "transaction_type": {"a": "b"}, "timestamp": ["x"]}',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, value binary")
    rows = {r["i"]: r for r in decode_transactions(df, keep=["i"]).collect()}
    fields = ["transaction_id", "account_id", "amount", "merchant_id", "transaction_type", "timestamp"]
    for i, v in enumerate(cases):
        want, corrupt = decode_by_hand(v)
        assert rows[i]["is_corrupt"] == corrupt, (i, v)
        for f, w in zip(fields, want):
            assert _same(rows[i][f], w), (i, f, rows[i][f], w)
    assert rows[9]["merchant_id"] == rows[10]["merchant_id"] == "SÉL"
