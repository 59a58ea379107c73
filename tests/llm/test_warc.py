import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from paylake.llm import warc
from paylake.llm.warc import archive_pages, page_records, register_warc

SCHEMA = "page_id long, url string, html string, payload string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_and_filters(spark, tmp_path):
    long = "é<p>" * 100_000
    rows = [(5, "http://a/ b\r\nX: y", "same"), (3, None, "same"), (9, "u", long), (None, "u", "same"), (7, "u", None), (8, "u", ""), (3, "v", "same")]
    rows = [(*r, "clash") for r in rows]
    register_warc(spark)
    path = str(tmp_path / "archives")
    page_records(spark.createDataFrame(rows, SCHEMA)).write.format("warc").mode("append").save(path)
    read = lambda **o: spark.read.format("warc").options(**o).load(path)
    stored = [r for r in read().where("record_type = 'response'").collect()]
    assert sorted((r.record_id, r.payload.decode()) for r in stored) == sorted(
        [("<urn:page:3>", "same"), ("<urn:page:3>", "same"), ("<urn:page:9>", long), ("<urn:page:7>", "")]
    )
    again = read(payload="false").where("record_type = 'revisit' AND refers_to = '<urn:page:3>'").collect()
    assert sorted((r.record_id, r.payload_bytes, r.payload) for r in again) == [("<urn:page:5>", 4, None), ("<urn:page:unknown>", 4, None)]
    assert {r.payload_digest for r in again} == {"sha1:" + digest("same")}
    assert read().where("record_type = 'warcinfo'").count() >= 1 and read().count() == len(rows) + read().where("record_type = 'warcinfo'").count()


def test_reads_plain_gzip_members(spark, tmp_path):
    record = lambda i, text: f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()
    (tmp_path / "other.warc.gz").write_bytes(b"".join(gzip.compress(record(i, "x" * i * 70_000)) for i in range(4)))
    register_warc(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [(r.record_id, r.payload_bytes, len(r.payload)) for r in rows] == [(f"<{i}>", i * 70_000, i * 70_000) for i in range(4)]


def test_a_second_write_adds_its_records(spark, tmp_path):
    register_warc(spark)
    for page in (1, 2):
        rows = spark.createDataFrame([(page, "u", f"text {page}", "")], SCHEMA)
        page_records(rows).write.format("warc").mode("append").save(str(tmp_path / "two"))
    stored = spark.read.format("warc").load(str(tmp_path / "two")).where("record_type = 'response'").collect()
    assert sorted(r.payload for r in stored) == [b"text 1", b"text 2"]


def test_empty_table(spark, tmp_path):
    register_warc(spark)
    page_records(spark.createDataFrame([], SCHEMA)).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0


def test_corpus(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(p.html, p.page_id)
    want = sorted(
        (p.page_id, len(p.html.encode()), digest(p.html), *(("response", -1) if first[p.html] == p.page_id else ("revisit", first[p.html])))
        for p in pages
    )
    read = archive_pages(spark, sf001).collect()
    assert sorted((*r[:4], -1 if r.refers_to is None else r.refers_to) for r in read) == want


def test_length_and_digest_come_from_the_stored_payload(spark, sf001, monkeypatch):
    """The writer is made to damage every payload, which the listing then shows."""
    whole = warc.page_records
    monkeypatch.setattr(warc, "page_records", lambda pages: whole(pages).withColumn("payload", F.when(F.col("payload").isNotNull(), F.encode(F.lit("cut"), "UTF-8"))))
    read = archive_pages(spark, sf001).where("record_type = 'response'").select("payload_bytes", "payload_digest").distinct().collect()
    assert [tuple(r) for r in read] == [(3, digest("cut"))]
