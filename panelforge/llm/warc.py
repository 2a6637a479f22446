"""WARC archives written and read as tables of record chunks.

A payload larger than a chunk is stored as a segmented record: a first record
and ``continuation`` records that carry the segment number.  Writing and
reading therefore handle one chunk at a time and never hold a large record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.text import column_values

_VERSION = b"WARC/1.1"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PARTS = "record_id string, chunk long, page_id long, record_type string, refers_to long, length long, declared string, body binary"


def payload_chunks(payload: bytes, size: int) -> Iterator[memoryview]:
    """Cut a payload into chunks of at most ``size`` bytes.

    The archive's version line separates records when it is read back, so a
    payload that contains it is cut in its middle.
    """
    view, at = memoryview(payload), 0
    while True:
        end = min(at + size, len(payload))
        found = payload.find(_VERSION, at, min(end + len(_VERSION) - 1, len(payload)))
        if found >= 0:
            end = min(end, found + 5)
        yield view[at:end]
        at = end
        if at >= len(payload):
            return


def _digest_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _records(page_id, url: str, payload: bytes, refers_to, record: str, chunk_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, each without the empty lines that end it."""
    digest = _digest_text(hashlib.sha1(payload).digest())
    own = "" if page_id is None else f"Page-Id: {page_id}\r\n"
    shared = f"WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: {url}\r\n{own}"
    if refers_to is not None:
        yield (
            f"WARC/1.1\r\nWARC-Type: revisit\r\nWARC-Record-ID: <{record}>\r\n{shared}WARC-Payload-Digest: sha1:{digest}\r\n"
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
            f"Refers-To-Page: {refers_to}\r\nPayload-Length: {len(payload)}\r\nContent-Length: 0\r\n\r\n"
        ).encode()
        return
    chunks = payload_chunks(payload, chunk_bytes)
    segmented = len(payload) > chunk_bytes or _VERSION in payload
    done = 0
    for number, chunk in enumerate(chunks, 1):
        done += len(chunk)
        kind, http = ("response", _HTTP) if number == 1 else ("continuation", b"")
        own_id = record if number == 1 else f"{record}:{number}"
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{own_id}>\r\n{shared}"
        if number == 1:
            head += f"WARC-Payload-Digest: sha1:{digest}\r\nPayload-Length: {len(payload)}\r\nContent-Type: application/http;msgtype=response\r\n"
        else:
            head += f"WARC-Segment-Origin-ID: <{record}>\r\n"
        if segmented:
            head += f"WARC-Segment-Number: {number}\r\n"
            if number > 1 and done == len(payload):
                head += f"WARC-Segment-Total-Length: {len(_HTTP) + len(payload)}\r\n"
        yield b"%sContent-Length: %d\r\n\r\n%s%s" % (head.encode(), len(http) + len(chunk), http, chunk)


def write_warc(
    pages: DataFrame, path: str, chunk_bytes: int = 65_536, least_revisit_bytes: int = 0, compression: str = "gzip",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write one WARC record per page into archives under ``path``, a shared folder.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is a response and the others are revisits of it;
    rows that repeat that smallest id are responses too.  Payloads are UTF-8
    and NULL counts as empty.  White space in addresses is escaped; a page
    without an id is always a response.  Each task writes one archive.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), _header_value(F.col(url_col)).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    large = F.octet_length("payload") >= least_revisit_bytes
    first = rows.where(large & F.col("page_id").isNotNull()).groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    revisits = rows.where(large).select("page_id", "digest").join(first.where("first < last"), "digest").where("page_id > first")
    revisits = revisits.groupBy("page_id", "digest").agg(F.min("first").alias("refers_to"))
    rows = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to", F.expr("uuid()").alias("record"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, size = [], 0
        for batch in column_values(batches, 200):
            for i in range(batch.num_rows):
                page_id, url, body, refers_to, record = (c[i].as_py() for c in batch.columns)
                for value in _records(page_id, url, body, refers_to, f"urn:uuid:{record}", chunk_bytes):
                    values.append(value)
                    size += len(value)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])
                        values, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])

    records = rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").text(path, compression=compression)


def _header_value(url: Column) -> Column:
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20")
    return F.replace(bare, F.lit("WARC/1.1"), F.lit("WARC%2F1.1"))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of all archives under ``path``.

    One row per stored chunk: ``record_id`` and ``chunk`` (1, 2, ...), the
    page's id, the record's type, the page it refers to, the declared payload
    length and digest, and the chunk's ``body``.  Uncompressed archives are
    split among tasks at record boundaries.
    """
    raw = spark.read.option("lineSep", "WARC/1.1\r\n").text(path).where("value <> ''").select(F.col("value").cast("binary").alias("value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _PARTS.split(", ")]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in column_values(batches, 500):
            rows = [_parsed(x.as_py()) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    return raw.mapInArrow(run, _PARTS)


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    size = int(fields["Content-Length"])
    if len(rest) < size:
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
    body, kind = rest[:size], fields["WARC-Type"]
    if kind == "response":
        body = body.partition(b"\r\n\r\n")[2]
    whole = lambda name: int(fields[name]) if name in fields else None
    origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
    return (
        origin, whole("WARC-Segment-Number") or 0, whole("Page-Id"), kind, whole("Refers-To-Page"), whole("Payload-Length"),
        fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, body,
    )


def read_payload_digests(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, with the length and SHA-1 of the payload read back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (upper-case
    base32), ``record_type`` and ``refers_to``.  Chunks of segmented records
    are brought together in order and digested one after another; a payload
    that differs from its header raises an error.  Revisits return what they
    declare of the payload they refer to.
    """
    chunks = read_chunks(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in column_values(batches, 500):
            done = []
            for i in range(batch.num_rows):
                record, chunk, page_id, kind, refers_to, length, declared = (batch.column(c)[i].as_py() for c in range(7))
                if kind != "continuation":
                    done += _finished(state)
                    state = [record, page_id, kind, refers_to, length, declared, 0, hashlib.sha1()]
                elif state is None or state[0] != record:
                    raise ValueError(f"the first chunk of {record} is missing")
                body = batch.column(7)[i].as_buffer()
                state[6] += body.size
                state[7].update(body)
            yield _digests(done)
        yield _digests(_finished(state))

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    whole = chunks.where("chunk = 0").mapInArrow(run, schema)
    segments = chunks.where("chunk > 0").repartition("record_id").sortWithinPartitions("record_id", "chunk")
    return whole.unionByName(segments.mapInArrow(run, schema))


def _finished(state: list | None) -> list[tuple]:
    if state is None:
        return []
    record, page_id, kind, refers_to, length, declared, size, sha1 = state
    if kind != "revisit" and (size, _digest_text(sha1.digest())) != (length, declared):
        raise ValueError(f"the payload of {record} differs from its header")
    return [(page_id, length, declared, kind, refers_to)]


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
