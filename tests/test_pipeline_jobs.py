"""Pipeline jobs checked against plain-Python versions and round trips."""

import datetime as dt
import json
import math
import os
import re
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from paylake.config import LedgerConfig, prepare_session, shared_work_dir
from paylake.functions.timestamps import ISO_TIMESTAMP_PATTERN
from paylake.plans import pipeline_jobs as pj
from paylake.plans import stream_reports as sp
from paylake.sources.tables import read_table
from paylake.streaming.silver import SilverReplay
from tests.oracle import assert_same

FIELDS = ["transaction_id", "user_id", "amount", "currency", "timestamp"]


class _Lit(str):
    """A JSON number or constant kept as its literal text."""


def _parse(value):
    """One message value to the five fields, the way the pipeline reads it."""
    if value is None:
        return [None] * 5
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_int=_Lit, parse_float=_Lit, parse_constant=_Lit)
    except ValueError:
        return [None] * 5
    if not isinstance(obj, dict):
        return [None] * 5
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if f == "amount":
            if isinstance(v, _Lit) or (isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity")):
                out.append(float(v))
            else:
                out.append(None)
        elif v is None or isinstance(v, str):
            out.append(None if v is None else str(v))
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        else:
            out.append(json.dumps(v, separators=(",", ":")))
    return out


def _event_time(text):
    if text is None or not re.match(ISO_TIMESTAMP_PATTERN, text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def _records(data_dir):
    path = os.path.join(data_dir, "tx_messages.parquet")
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT ON (topic_part, msg_offset) msg_value FROM read_parquet('{path}')"
    ).fetchall()
    return [_parse(r[0]) for r in rows]


def _key(row):
    return tuple((x is None, "nan" if isinstance(x, float) and math.isnan(x) else x) for x in row)


def test_bronze_ingest_matches_python_parse(spark, sf001):
    got = sorted((tuple(r) for r in pj.bronze_ingest(spark, sf001).select(*FIELDS).collect()), key=_key)
    want = sorted((tuple(r) for r in _records(sf001)), key=_key)
    assert [_key(r) for r in got] == [_key(r) for r in want]


def _valid(row):
    tid, uid, amount, cur, ts = row
    tid = None if tid is None else tid.strip(" ")
    uid = None if uid is None else uid.strip(" ")
    cur = None if cur is None else cur.strip(" ").upper()
    when = _event_time(ts)
    ok = bool(tid) and bool(uid) and amount is not None and not (amount <= 0)
    ok = ok and cur in ("USD", "ARS", "EUR") and when is not None
    return (tid, uid, amount, cur, ts, when) if ok else None


def test_medallion_matches_python_pipeline(spark, sf001):
    valid = [v for v in (_valid(r) for r in _records(sf001)) if v is not None]
    first = {}
    for v in sorted(valid, key=lambda v: (v[1], math.inf if math.isnan(v[2]) else v[2], v[3], v[4])):
        first.setdefault(v[0], v)
    totals = {}
    for tid, uid, amount, cur, ts, when in first.values():
        key = (when.date(), cur, uid)
        s, n, nan = totals.get(key, (Decimal(0), 0, False))
        if math.isnan(amount):
            nan = True
        else:
            s += Decimal(repr(amount))
        totals[key] = (s, n + 1, nan)
    groups = {}
    for (d, cur, uid), (s, n, nan) in totals.items():
        groups.setdefault((d, cur), []).append((uid, s, n, nan))
    want = set()
    for (d, cur), users in groups.items():
        order = sorted({(1 if nan else 0, s if not nan else 0) for _, s, _, nan in users}, reverse=True)
        for uid, s, n, nan in users:
            rank = order.index((1 if nan else 0, s if not nan else 0)) + 1
            if rank <= 10:
                want.add((d, cur, uid, n, rank))
    got = pj.medallion_end_to_end(spark, sf001).collect()
    assert {(r.event_date, r.currency, r.user_id, r.tx_count, r["rank"]) for r in got} == want


def test_silver_job_ids(spark, sf01):
    got = pj.silver_job(spark, sf01).select("transaction_id")
    assert_same(got, sf01, "SELECT transaction_id FROM (" + sp.SILVER_IDS_SQL + ")")


def test_silver_replay_completes_a_half_landed_batch(spark):
    prepare_session(spark)
    # Payments made up for this test; those with an amount of 0 or less are rejected.
    at = [dt.datetime(2025, 6, 1, 12, minute) for minute in (0, 2, 4)]
    first = [("a", 1.0, at[0]), ("b", 1.0, at[1]), ("bad", -0.0, at[1]), ("bad", -0.0, at[1])]
    rest = [("c", 1.0, at[1]), ("b", 1.0, at[1]), ("bad", -0.0, at[1]), ("worse", -1.0, at[1])]
    later = [("d", 1.0, at[2]), ("bad", -0.0, at[2])]

    def bronze(rows):
        rows = [(i, "u", amount, "USD", "2025-06-01T11:59:00Z", when) for i, amount, when in rows]
        return spark.createDataFrame(
            rows, "transaction_id string, user_id string, amount double, currency string, timestamp string, ingested_at timestamp"
        )

    cfg = LedgerConfig(root=shared_work_dir(spark, "silver-half"))
    replay = SilverReplay(spark, cfg)
    replay.run(bronze(first))
    log = replay.run(bronze(first + rest + later)).orderBy("batch_no").collect()
    assert [(r.batch_no, r.input_rows, r.valid_rows, r.written) for r in log] == [(1, 7, 3, 2), (2, 2, 1, 1)]
    replay.run(bronze(first + rest + later))
    assert sorted(r.transaction_id for r in spark.read.parquet(cfg.silver).collect()) == ["a", "b", "c", "d"]
    rejected = spark.read.parquet(cfg.quarantine).collect()
    assert sorted((r.transaction_id, str(r.amount)) for r in rejected) == [("bad", "-0.0")] * 4 + [("worse", "-1.0")]


def test_silver_replay_resumes_across_runs(spark, sf01):
    prepare_session(spark)
    bronze = read_table(spark, sf01, "tx_bronze")
    cut = dt.datetime(2025, 6, 16)
    cfg = LedgerConfig(root=shared_work_dir(spark, "silver-resume"))
    replay = SilverReplay(spark, cfg)
    replay.run(bronze.where(F.col("ingested_at") < F.lit(cut)))
    replay.run(bronze)
    replay.run(bronze)  # nothing new: adds nothing
    silver = spark.read.parquet(cfg.silver)
    assert_same(silver.select("transaction_id"), sf01, "SELECT transaction_id FROM (" + sp.SILVER_IDS_SQL + ")")
    quarantined = spark.read.parquet(cfg.quarantine).count()
    rejected = sum(r.n_rows for r in pj_branch(spark, sf01) if r.branch == "quarantine")
    assert quarantined == rejected


def pj_branch(spark, data_dir):
    from paylake.plans import bronze_reports

    return bronze_reports.split_valid_rejected(spark, data_dir).collect()


def test_silver_backfill_replaces_only_range(spark, sf01):
    prepare_session(spark)
    bronze = read_table(spark, sf01, "tx_bronze")
    path = shared_work_dir(spark, "backfill-test") + "/silver"
    everything = (dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    pj.backfill_silver(bronze, path, *everything)
    before = spark.read.parquet(path).where(~F.col("event_date").between(pj.BACKFILL_FIRST, pj.BACKFILL_LAST))
    before_rows = sorted(map(tuple, before.select("transaction_id", "event_date").collect()))
    pj.backfill_silver(bronze, path, pj.BACKFILL_FIRST, pj.BACKFILL_LAST)
    pj.backfill_silver(bronze, path, pj.BACKFILL_FIRST, pj.BACKFILL_LAST)
    after = spark.read.parquet(path)
    outside = after.where(~F.col("event_date").between(pj.BACKFILL_FIRST, pj.BACKFILL_LAST))
    assert sorted(map(tuple, outside.select("transaction_id", "event_date").collect())) == before_rows
    inside = after.where(F.col("event_date").between(pj.BACKFILL_FIRST, pj.BACKFILL_LAST))
    assert inside.count() == inside.select("transaction_id").distinct().count()
    assert inside.count() == pj.silver_backfill(spark, sf01).count()


def test_publish_roundtrip_is_exact(spark, sf01):
    out = pj.publish_roundtrip(spark, sf01)
    silver = read_table(spark, sf01, "tx_silver").select(*FIELDS)
    assert out.count() == silver.count()
    assert out.exceptAll(silver).count() == 0 and silver.exceptAll(out).count() == 0


def test_generator_is_valid_and_repeatable(spark, sf01):
    from paylake.operators import synthetic
    from paylake.operators.quality import validate

    gen = pj.generate_transactions(spark, sf01)
    silver = read_table(spark, sf01, "tx_silver")
    n = silver.count()
    assert gen.count() == n and gen.select("transaction_id").distinct().count() == n
    assert validate(gen).where(F.col("validation_reason").isNotNull()).count() == 0
    uuid = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"
    assert gen.where(~F.col("transaction_id").rlike(uuid)).count() == 0
    assert gen.where((F.col("amount") < 5) | (F.col("amount") > 5000)).count() == 0
    as_decimal = F.col("amount").cast("decimal(38,10)")
    assert gen.where(F.round(as_decimal, 2) != as_decimal).count() == 0
    t0 = silver.agg(F.min(F.unix_micros("event_ts_utc"))).first()[0]
    split = synthetic.generate(spark, n, pj.GENERATOR_SEED, t0, partitions=7)
    assert split.exceptAll(gen).count() == 0
    other = synthetic.generate(spark, n, pj.GENERATOR_SEED + 1, t0)
    assert other.join(gen, "transaction_id").count() == 0
    first_ts = gen.agg(F.min(F.to_timestamp("timestamp"))).first()[0]
    assert first_ts >= silver.agg(F.min("event_ts_utc")).first()[0]


def test_quarantine_job_holds_every_reject_once(spark, sf01):
    from paylake.plans import bronze_reports

    got = pj.quarantine_job(spark, sf01)
    want = bronze_reports.quarantine_rows(spark, sf01)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_silver_replay_log_matches_sql(spark, sf01):
    assert_same(pj.silver_replay_log(spark, sf01), sf01, sp.SILVER_REPLAY_LOG_SQL)


def test_gold_top_users_job_matches_sql(spark, sf01):
    from paylake.plans import gold_reports

    assert_same(pj.gold_top_users_job(spark, sf01), sf01, gold_reports.GOLD_TOP_USERS_JOB_SQL)


def test_bronze_ingest_reads_a_folder_of_part_files(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/tx_messages.parquet")
    messages.repartition(3).write.parquet(str(tmp_path / "tx_messages.parquet"))
    parts, single = (pj.bronze_ingest(spark, folder).select(*FIELDS) for folder in (str(tmp_path), sf001))
    assert parts.count() == single.count() > 0
    assert parts.exceptAll(single).isEmpty()


def test_bronze_ingest_matches_python_parse_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = sorted((tuple(r) for r in pj.bronze_ingest(spark, odd).select(*FIELDS).collect()), key=_key)
    want = sorted((tuple(r) for r in _records(odd)), key=_key)
    assert [_key(r) for r in got] == [_key(r) for r in want]


def test_silver_job_ids_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    got = pj.silver_job(spark, odd).select("transaction_id")
    assert_same(got, odd, "SELECT transaction_id FROM (" + sp.SILVER_IDS_SQL + ")")


def test_medallion_on_odd_rows_matches_python(spark, data_root):
    test_medallion_matches_python_pipeline(spark, os.path.join(data_root, "odd"))


def test_runs_that_write_nothing_leave_readable_tables(spark):
    """Made-up inputs: a landing batch of one unreadable row, then one valid row; an empty topic batch."""
    from paylake.schemas import BRONZE_LANDED_SCHEMA
    from paylake.streaming.bronze import TOPIC_RECORD_SCHEMA, BronzeIngest

    prepare_session(spark)
    cfg = LedgerConfig(root=shared_work_dir(spark, "empty-runs"))
    bad = spark.createDataFrame([(None, None, None, None, None, dt.datetime(2025, 6, 1))], BRONZE_LANDED_SCHEMA)
    first = SilverReplay(spark, cfg).run(bad).collect()
    assert [(r.input_rows, r.valid_rows, r.written) for r in first] == [(1, 0, 0)]
    good = spark.createDataFrame(
        [("t1", "1", 5.0, "USD", "2025-06-01T10:00:00Z", dt.datetime(2025, 6, 2))], BRONZE_LANDED_SCHEMA
    )
    second = SilverReplay(spark, cfg).run(bad.unionByName(good))
    # The last batch of a run is read again by the next one and logged anew.
    assert [(r.input_rows, r.written) for r in second.orderBy("ingested_at").collect()] == [(1, 0), (1, 1)]
    cfg2 = LedgerConfig(root=shared_work_dir(spark, "empty-topic"))
    BronzeIngest(spark, cfg2).write_batch(spark.createDataFrame([], TOPIC_RECORD_SCHEMA), 0)
    assert BronzeIngest(spark, cfg2).committed_offsets(1).count() == 0
