"""Edge cases of parsing and validation on hand-built messages.

All messages here are made up for the tests.
"""
import json

from pyspark.sql import functions as F
from paylake.functions.timestamps import parse_event_time

BASE = {"transaction_id": "t1", "user_id": 1001, "amount": 10.5, "currency": "USD",
        "timestamp": "2024-01-05T10:00:00Z"}

SET_CASES = [
    ({}, None),
    ({"transaction_id": " t1 ", "currency": " eur "}, None),
    ({"extra": 1}, None),
    ({"transaction_id": "   "}, "MISSING_TRANSACTION_ID"),
    ({"transaction_id": "\t"}, None),
    ({"user_id": None, "amount": -1}, "MISSING_USER_ID"),
    ({"amount": None}, "AMOUNT_NULL"),
    ({"amount": "12.5"}, "AMOUNT_NULL"),
    ({"amount": 0}, "AMOUNT_NON_POSITIVE"),
    ({"amount": -3, "currency": "BRL"}, "AMOUNT_NON_POSITIVE"),
    ({"amount": "NaN"}, None),
    ({"currency": "BRL"}, "CURRENCY_INVALID"),
    ({"currency": None}, "CURRENCY_INVALID"),
    ({"currency": "US D"}, "CURRENCY_INVALID"),
    ({"timestamp": "not-a-date"}, "TIMESTAMP_INVALID"),
    ({"timestamp": "2024-02-30T00:00:00Z"}, "TIMESTAMP_INVALID"),
    ({"timestamp": "1704448800"}, "TIMESTAMP_INVALID"),
    ({"timestamp": "05/01/2024"}, "TIMESTAMP_INVALID"),
    ({"timestamp": " 2024-01-05T10:00:00Z"}, "TIMESTAMP_INVALID"),
    ({"timestamp": ""}, "TIMESTAMP_INVALID"),
    ({"timestamp": "2024-01-05T23:30:00-03:00"}, None),
    ({"timestamp": "2024-01-05 10:00:00"}, None),
    ({"timestamp": "2024-01-05T10:00:00.123Z"}, None),
    ({"timestamp": "2024-01-05T10:00Z"}, None),
    ({"timestamp": "2024-01-05T10:00-03:00"}, None),
    ({"timestamp": "2024-01-05T10:00:00 UTC"}, "TIMESTAMP_INVALID"),
    ({"timestamp": "2024-1-5T10:00:00Z"}, "TIMESTAMP_INVALID"),
]
RAW_CASES = [("garbage", "MISSING_TRANSACTION_ID"),
             ('{"transaction_id":"t1","user_id":1,"amount":1,"currency":"USD","timestamp":"2024"} tail',
              "MISSING_TRANSACTION_ID"),
             (' {"transaction_id":"t1","user_id":1,"amount":1,"currency":"USD","timestamp":"2024"}\n', None),
             ('{"transaction_id":"t1","amount":', "MISSING_TRANSACTION_ID"),
             ('[{"transaction_id":"t1"}]', "MISSING_TRANSACTION_ID")]


def _messages(spark, texts):
    rows = [(0, i, None if t is None else t.encode("utf-8") if isinstance(t, str) else t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic_part int, msg_offset long, msg_value binary")


def test_timestamp_ends_where_the_text_ends(spark):
    df = spark.createDataFrame([("2025-06-01T10:00:00Z\n",), ("2025-06-01\n",), ("2025-06-01T10:00Z\n",)], "t string")
    assert df.where(parse_event_time(F.col("t")).isNotNull()).count() == 0
