"""What producers really send: the fields of message objects, without a declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.ingest import RECORD_KEY
from paylake.schemas import EVENT_FIELDS


class _Members(list):
    """Name and value pairs of a JSON object, repeated names included."""


def _number(_: str) -> int:
    """Stands for any number, so long ones cost nothing."""
    return 0


_JSON = json.JSONDecoder(object_pairs_hook=_Members, parse_int=_number, parse_float=_number, parse_constant=_number)


def _json_type(value) -> str:
    if value is None:
        return "null"
    kinds = ((bool, "boolean"), (int, "number"), (str, "string"), (_Members, "object"))
    return next((name for kind, name in kinds if isinstance(value, kind)), "array")


def top_level_fields(value: bytes | None) -> list[tuple[str, str]] | None:
    """Distinct (name, JSON type) pairs of one complete JSON object in valid UTF-8; None for other values.

    The bare words NaN, Infinity and -Infinity are numbers. Half of a surrogate pair in
    a name becomes U+FFFD.
    """
    try:
        members = _JSON.decode((value or b"").decode("utf-8"))
    except (ValueError, RecursionError):
        return None
    if not isinstance(members, _Members):
        return None
    whole = lambda name: name.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    return sorted({(whole(name), _json_type(value)) for name, value in members})


def _read_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("field", pa.string()), ("json_type", pa.string())]))
    for batch in batches:
        found = [top_level_fields(value.as_py()) for value in batch.column("msg_value")]
        fields = pa.array([None if f is None else [{"field": n, "json_type": t} for n, t in f] for f in found], kind)
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in (*RECORD_KEY, "broker_ts")] + [fields], [*RECORD_KEY, "broker_ts", "fields"])


def message_field_report(messages: DataFrame) -> DataFrame:
    """Every top-level field that producers send, with its JSON types, records and period.

    Records that are not one JSON object are left out, and redelivered copies count
    once. Values never leave the task that reads them: records are told apart and
    counted by their lists of fields, of which there are few.
    """
    schema = "topic_part int, msg_offset long, broker_ts timestamp, fields array<struct<field:string,json_type:string>>"
    values = messages.select(*RECORD_KEY, "broker_ts", "msg_value")
    records = values.mapInArrow(_read_fields, schema).where(F.col("fields").isNotNull()).dropDuplicates(RECORD_KEY)
    shapes = records.groupBy("fields").agg(
        F.count(F.lit(1)).alias("records"), F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last")
    )
    return (
        shapes.select(F.explode("fields").alias("f"), "records", "first", "last")
        .groupBy("f.field", "f.json_type")
        .agg(F.sum("records").alias("records"), F.min("first").alias("first_broker_ts"), F.max("last").alias("last_broker_ts"))
        .withColumn("in_bronze", F.col("field").isin(EVENT_FIELDS))
    )
