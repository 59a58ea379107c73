import collections
import datetime as dt
import json

import pytest

from paylake.operators.fields import message_field_report, top_level_fields
from paylake.plans import bronze_reports as br
from paylake.plans import pipeline_jobs as pj
from paylake.plans import stream_reports as sp
from tests.oracle import assert_same, duck_rows


# The messages are made up for these tests.
@pytest.mark.parametrize(
    "value,fields",
    [
        (b'{"a": 1, "a": "x", "a": 2, "A ": null, "\\u00e9": [{"b": 1}]}', [("A ", "null"), ("a", "number"), ("a", "string"), ("é", "array")]),
        (b' {"x": NaN, "y": -Infinity, "z": "NaN", "t": true, "o": {"x": {}}}\n', [("o", "object"), ("t", "boolean"), ("x", "number"), ("y", "number"), ("z", "string")]),
        (b'{"n": ' + b"9" * 10_000 + b"}", [("n", "number")]),
        (b'{"\\ud800": 1}', [("�", "number")]),
        (b"{}", []),
        *[(bad, None) for bad in (None, b"", b"[1]", b'"a"', b'{"a": 1} {}', b'{"a": 1', b'{"a": "\xff"}', b'{"a": ' + b"[" * 100_000)],
    ],
)
def test_top_level_fields(value, fields):
    assert top_level_fields(value) == fields


def test_copies_count_once(spark):
    at = [dt.datetime(2025, 6, day) for day in (1, 2, 3)]
    rows = [(0, 1, at[0], b'{"a": 1, "user_id": "x"}')] * 2 + [(0, 2, at[1], b'{"a": 2}'), (1, 1, at[2], b'{"a": ""}'), (1, 2, at[2], None)]
    messages = spark.createDataFrame([(*map(lambda v: bytearray(v) if isinstance(v, bytes) else v, r), "k") for r in rows], "topic_part int, msg_offset long, broker_ts timestamp, msg_value binary, fields string")
    got = {tuple(r) for r in message_field_report(messages).collect()}
    assert got == {("a", "number", 2, at[0], at[1], False), ("a", "string", 1, at[2], at[2], False), ("user_id", "string", 1, at[0], at[0], True)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_counts_every_member(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    want = collections.Counter()
    for (value,) in duck_rows(data, "SELECT any_value(msg_value) FROM tx_messages GROUP BY topic_part, msg_offset"):
        try:
            members = json.loads(bytes(value or b"").decode())
        except ValueError:
            continue
        want.update(list(members) if isinstance(members, dict) else [])
    got = collections.Counter()
    for r in br.message_field_report(spark, data).collect():
        got[r.field] += r.records
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_silver_metrics_match_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same(pj.silver_metrics_table(spark, data), data, sp.SILVER_METRICS_TABLE_SQL)
