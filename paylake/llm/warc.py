"""WARC archives as a Spark data source, for reading and writing.

``spark.dataSource.register(WarcDataSource)`` adds the format ``warc``. Archives are
written as one gzip member per record, whose header tells its own length (the ``sl``
field of the WARC standard), so a reader goes from record to record by their headers
and inflates only the payloads asked for. Filters on record headers are applied before
a payload is touched. The option ``payload`` set to ``false`` leaves all payloads out.

A task writes an archive under a new name and a list of the finished ones is stored
last, so archives of failed or repeated tasks are never read.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from paylake.config import shared_work_dir
from paylake.llm.tables import prepare_text_session, read_table

SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, payload_digest string,"
    " payload_bytes long, payload binary"
)
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
}
# Every finished write leaves a list of its archives, under a name that begins like this.
_FINISHED = "_archives"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes of archives that one read task gets; larger archives are tasks of their own.
PARTITION_BYTES = 128 << 20
# A task begins a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
_CHUNK = 1 << 16


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path inside it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def gzip_member(data: bytes) -> bytes:
    """One gzip member that states its packed and unpacked length in its header."""
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    length = 12 + 12 + len(packed) + 8
    extra = b"sl" + struct.pack("<HII", 8, length & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def format_record(row: dict) -> bytes:
    """A response or revisit record; a revisit keeps the HTTP header that tells its payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    body = http + (row["payload"] or b"") if row["record_type"] == "response" else http
    lines = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response"]
    lines += [f"{header}: {' '.join(row[name].split())}" for name, header in _HEADERS.items() if row[name]]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        names, archive, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if archive is None or size > ARCHIVE_BYTES:
                    if archive:
                        archive.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    archive, size = store.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                    size += archive.write(gzip_member(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"))
                size += archive.write(gzip_member(format_record(row)))
        if archive:
            archive.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{_FINISHED}-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(sorted(n for m in messages if m for n in m.names)).encode())

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = open_folder(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{folder}/{name}")


@dataclass
class Archives(InputPartition):
    names: list[str]


class _Member:
    """One gzip member of an archive, inflated only as far as it is read."""

    def __init__(self, source, start: int):
        source.seek(start)
        self.source, self.start = source, start
        head = source.read(12)
        self.length = None
        if head[3:4] == b"\x04":
            extra = source.read(struct.unpack("<H", head[10:12])[0])
            if extra[:2] == b"sl":
                self.length = struct.unpack("<I", extra[4:8])[0]
        self.source.seek(start)
        self.inflater, self.data = zlib.decompressobj(31), b""

    def more(self) -> bool:
        if self.inflater.eof:
            return False
        packed = self.source.read(_CHUNK)
        self.data += self.inflater.decompress(packed)
        return bool(packed)

    def head(self, start: int = 0) -> int:
        """Where the header block from ``start`` ends."""
        while (end := self.data.find(b"\r\n\r\n", start)) < 0 and self.more():
            pass
        return end + 4 if end >= 0 else len(self.data)

    def rest(self) -> bytes:
        parts = [self.data]
        while not self.inflater.eof and (packed := self.source.read(_CHUNK)):
            parts.append(self.inflater.decompress(packed))
        self.data = b"".join(parts)
        return self.data

    def end(self) -> int:
        """Start of the next member: from the stated length, else by inflating this one."""
        if self.length:
            return self.start + self.length
        while not self.inflater.eof and (packed := self.source.read(_CHUNK)):
            self.inflater.decompress(packed)
        return self.source.tell() - len(self.inflater.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.wanted = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column in _HEADERS:
                self.wanted.append((column, None if isinstance(f, IsNotNull) else f.value if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Archives]:
        store, folder = open_folder(self.path)
        files = {i.base_name: i.size for i in store.get_file_info(fs.FileSelector(folder)) if i.is_file}
        lists = [n for n in files if n.startswith(_FINISHED)]
        names = [] if lists else [n for n in files if n.endswith(".warc.gz")]
        for finished in lists:
            with store.open_input_stream(f"{folder}/{finished}") as source:
                names += json.loads(source.read())
        names.sort()
        parts, size = [Archives([])], 0
        for name in names:
            if parts[-1].names and size + files[name] > PARTITION_BYTES:
                parts.append(Archives([]))
                size = 0
            parts[-1].names.append(name)
            size += files[name]
        return parts

    def _matches(self, row: dict) -> bool:
        return all(row[c] is not None and (values is None or row[c] in values) for c, values in self.wanted)

    def read(self, partition: Archives) -> Iterator[tuple]:
        store, folder = open_folder(self.path)
        for name in partition.names:
            with store.open_input_file(f"{folder}/{name}") as source:
                at, size = 0, source.size()
                while at < size:
                    member = _Member(source, at)
                    head_end = member.head()
                    fields = _fields(member.data[:head_end])
                    row = {column: fields.get(header.lower()) for column, header in _HEADERS.items()}
                    if self._matches(row):
                        yield (*row.values(), *self._payload(member, head_end, fields, row["record_type"]))
                    at = member.end()

    def _payload(self, member: _Member, head_end: int, fields: dict, kind: str) -> tuple[int, bytes | None]:
        """Length of the full payload, and the payload where it is stored and wanted."""
        length, begin = int(fields.get("content-length", 0)), head_end
        if "application/http" in fields.get("content-type", ""):
            begin = member.head(head_end)
            full = int(_fields(member.data[head_end:begin]).get("content-length", length - (begin - head_end)))
        else:
            full = length
        if not self.payload or kind == "revisit":
            return full, None
        return full, member.rest()[begin : head_end + length]


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame) -> DataFrame:
    """Archive records of web pages: equal payloads are stored once, with the smallest page id.

    The others revisit it. NULL pages are empty payloads. A NULL id never holds a payload
    that a known id has too. Rows that repeat the smallest id are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("target_uri"), payload.alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    first = pages.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    # Only payloads met more than once need to be told their first page.
    shared = first.where("copies > 1").select("sha1", "first")
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    digest = F.concat(F.lit("sha1:"), _base32(F.col("sha1")))
    return pages.join(shared, "sha1", "left").select(
        record_id("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, record_id("first")).alias("refers_to"),
        "target_uri",
        digest.alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _base32(hexadecimal):
    """Upper-case base 32 of a hexadecimal text whose length is a multiple of five."""
    letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = []
    for start in range(1, 41, 10):
        # Ten hexadecimal digits are forty bits, which are eight letters.
        text = F.lpad(F.conv(F.substring(hexadecimal, start, 10), 16, 32), 8, "0")
        groups.append(F.translate(text, *letters))
    return F.concat(*groups)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every web page to WARC archives and list the records read back from them.

    Length and digest of a response are those of the payload as read. A revisit stores no
    payload, so it has those that its header gives.
    """
    prepare_text_session(spark)
    register_warc(spark)
    folder = shared_work_dir(spark, "archives")
    page_records(read_table(spark, data_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, 'page:(-?[0-9]+)', 1) AS bigint)")
    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(_base32(F.sha1("payload")), F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
