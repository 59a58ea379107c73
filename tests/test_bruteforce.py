"""Queries without SQL statements, checked against plain Python over the tables."""

import json
import math
import os

import duckdb

from paylake.plans import bronze_reports as br
import pytest

from tests.test_pipeline_jobs import _Lit, _event_time, _key, _parse


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _messages(data_dir):
    path = os.path.join(data_dir, "tx_messages.parquet")
    return duckdb.connect().execute(
        f"SELECT topic_part, msg_offset, msg_value, broker_ts FROM read_parquet('{path}')"
    ).fetchall()


def test_parse_events_every_row(spark, folder):
    got = sorted((tuple(r) for r in br.parse_events(spark, folder).collect()), key=_key)
    want = sorted((tuple(_parse(m[2])) for m in _messages(folder)), key=_key)
    assert len(got) == len(want)
    assert [_key(r) for r in got] == [_key(r) for r in want]


def _python_kind(value):
    if value is None:
        return "null", None
    text = value.decode("utf-8", "replace")
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", text
    try:
        obj = json.loads(text, parse_int=_Lit, parse_float=_Lit, parse_constant=_Lit)
    except ValueError:
        return "not_json", text
    return (None if isinstance(obj, dict) else "not_object"), text


def test_decode_and_malformed_every_row(spark, folder):
    msgs = _messages(folder)
    decoded = {(r.topic_part, r.msg_offset): r for r in br.decode_messages(spark, folder).collect()}
    for part, offset, value, _ in msgs:
        kind, text = _python_kind(value)
        row = decoded[(part, offset)]
        assert row.text == text
        if kind == "null":
            assert row.is_json is None
        elif kind in ("not_json",):
            assert row.is_json is False, text
        elif kind is None or kind == "not_object":
            assert row.is_json is True, text
            assert json.loads(row.json, parse_constant=str) == json.loads(text, parse_constant=str)
    got = {(r.topic_part, r.msg_offset): (r.kind, r.text) for r in br.malformed_messages(spark, folder).collect()}
    want = {}
    for part, offset, value, _ in msgs:
        kind, text = _python_kind(value)
        if kind is not None:
            want[(part, offset)] = (kind, text)
    assert got == want


def test_quarantine_payload_holds_normalised_fields(spark, folder):
    rows = br.quarantine_rows(spark, folder).collect()
    assert rows
    for r in rows:
        payload = json.loads(r.raw_payload)
        fields = {
            "transaction_id": r.transaction_id, "user_id": r.user_id, "amount": r.amount,
            "currency": r.currency, "timestamp": r.timestamp,
        }
        expected = {k: v for k, v in fields.items() if v is not None}
        assert set(payload) == set(expected)
        for k, v in expected.items():
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(payload[k])
            else:
                assert payload[k] == v
        when = _event_time(r.timestamp)
        assert r.event_date == (when.date() if when else None)


def test_late_arrival_quantiles_rank_error(spark, folder):
    from paylake.plans import stream_reports as sp

    sql = sp.BRONZE_JUDGED_SQL + """
      SELECT CAST(ingested_at AS DATE) AS d,
             list(epoch_us(ingested_at) - epoch_us(event_ts_utc) ORDER BY 1) AS delays
      FROM validated WHERE validation_reason IS NULL GROUP BY 1"""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW tx_bronze AS SELECT * FROM read_parquet('{folder}/tx_bronze.parquet')")
    exact = {d: sorted(x / 1e6 for x in delays) for d, delays in con.execute(sql).fetchall()}
    got = br.late_arrival_quantiles(spark, folder).collect()
    assert {r.ingest_date for r in got} == set(exact)
    for r in got:
        xs = exact[r.ingest_date]
        assert r.n_rows == len(xs) and math.isclose(r.max_delay_s, xs[-1], abs_tol=1e-6)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            ranks = [i + 1 for i, x in enumerate(xs) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks
            assert min(abs(k - math.ceil(q * len(xs))) for k in ranks) <= max(1, 0.01 * len(xs))
