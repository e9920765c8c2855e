"""WARC archives: pages written as request, response and metadata records, and read back as captures.

A page whose payload another page has too is written as a revisit: the page of
largest id keeps the payload, the others name it.  All records of a capture
carry the record id of its response (or revisit) as ``WARC-Concurrent-To``.
Reading joins the three kinds of records through these ids to one nested row
per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import text_batches
from tessera.llm.common import read_binary, stored, write_binary

#: Compressed bytes after which an archive file ends.
FILE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Stands for a null page id: smaller than all others.
NO_ID = -(2**63)


def record(kind: str, record_id: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id, **fields, "Content-Length": str(len(block))}
    lines = [f"{k}: {v}\r\n" for k, v in head.items() if v is not None]
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def capture_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The records of one capture."""
    new_id = lambda: f"<urn:uuid:{uuid.uuid4()}>"
    own, revisit = new_id(), refers_to is not None
    uri = None if url is None else "".join(f"%{ord(c):02X}" if c < "!" else c for c in url)
    try:
        parts = urlsplit(uri or "")
        target, host = (parts.path or "/") + (f"?{parts.query}" if parts.query else ""), parts.netloc
    except ValueError:  # a malformed address keeps its record
        target, host = "/", ""
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    named = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    facts = f"page-id: {'' if page_id == NO_ID else page_id}\r\npayload-length: {len(payload)}\r\nrefers-to-page: {refers_to if revisit else ''}\r\n"
    return b"".join([
        record("request", new_id(), common | {"WARC-Concurrent-To": own, "Content-Type": "application/http; msgtype=request"},
               f"GET {target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()),
        record("revisit", own, common | named | {"WARC-Profile": PROFILE}, http) if revisit else record("response", own, common | named, http + payload),
        record("metadata", new_id(), common | {"WARC-Concurrent-To": own, "Content-Type": "application/warc-fields"}, facts.encode()),
    ])


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write every page below the new folder ``path``.

    pages: ``page_id``, ``url``, ``html`` (null: empty); other columns are
    ignored.  Payloads under ``min_revisit_bytes`` are always written in full.
    Rows with equal ids and payloads are all responses if their id is the largest.
    """
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("html"))
    keyed = stored(rows.select("page_id", F.unhex(F.sha1("html")).alias("sha1"), F.octet_length("html").alias("size")), "payloads")
    newest = stored(keyed.where(F.col("size") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least"), "repeated-payloads")
    revisits = keyed.join(newest, "sha1").where("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()

    def run(batches):
        parts, size = [], 0
        for batch in text_batches(batches, "html"):
            for page in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                parts.append(capture_records(*page, date))
                size += len(parts[-1])
                if size >= FILE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)])], ["value"])
                    parts, size = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(parts)])], ["value"])

    joined = rows.withColumn("sha1", F.unhex(F.sha1("html"))).join(revisits.hint("shuffle_hash"), ["page_id", "sha1"], "left")
    write_binary(joined.select("page_id", "url", "html", "refers_to").mapInArrow(run, "value binary"), path)


def parse_records(data: bytes):
    """Headers and block of each record of an archive file."""
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as stream:
        while line := stream.readline():
            if line in (b"\r\n", b"\n"):
                continue
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, stream.read(int(fields["Content-Length"]))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records: ``record_id``, ``kind``, ``concurrent_to``, ``uri``, ``payload_digest``, ``block``."""
    names = {"record_id": "WARC-Record-ID", "kind": "WARC-Type", "concurrent_to": "WARC-Concurrent-To", "uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest"}

    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, block in parse_records(content.as_buffer()):
                    rows.append((*(fields.get(n) for n in names.values()), block))
                    size += len(block)
                    if size >= 8 << 20:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows):
        kinds = [pa.string()] * len(names) + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [*names, "block"])

    return read_binary(spark, path).select("content").mapInArrow(run, ", ".join(f"{n} string" for n in names) + ", block binary")


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture`` (its record id), ``response``, ``request`` and ``metadata``.

    A capture is a response or revisit record; a request or metadata record
    that no capture names is left out, and a capture without one has a null
    there.  Record ids are unique; of several requests or metadata records that
    name one capture, one is kept.  The records meet in one grouping, so the
    archives are read once, and blocks that nobody asks for are not shuffled.
    """
    answer, named = F.col("kind").isin("response", "revisit"), F.col("kind").isin("request", "metadata")
    block = lambda kind: F.when(kind, F.col("block"))
    parts = records.where(answer | named).select(
        F.when(answer, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture"),
        *[F.when(answer, F.col(c)).alias(c) for c in ("kind", "uri", "payload_digest", "block")],
        block(F.col("kind") == "request").alias("asked"), block(F.col("kind") == "metadata").alias("facts"))
    # dealt before the grouping, which would otherwise sort whole blocks first
    met = parts.repartition("capture").groupBy("capture").agg(*[F.max(c).alias(c) for c in parts.columns[1:]])
    return met.where("kind IS NOT NULL").select(
        "capture", F.struct("kind", "uri", "payload_digest", "block").alias("response"),
        F.when(F.col("asked").isNotNull(), F.struct(F.col("asked").alias("block"))).alias("request"),
        F.str_to_map(F.col("facts").cast("string"), F.lit("\r\n"), F.lit(": ")).alias("metadata"))
