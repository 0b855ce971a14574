"""Web archives: writing pages as WARC records and reading them back.

Writing is a text write of whole records, so it works on any store Spark can write
to and a lost task is simply repeated.  A payload is sent once: of equal payloads one
record is the response, the others are revisits of it.  Payloads travel in chunked
transfer framing, and blocks longer than ``SEGMENT_BYTES`` are split into continuation
records.

Reading parses the files record by record, groups continuation records by the id of
their first segment, orders them by segment number, checks their total length and
takes the payload out of its chunks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import UUID, uuid4

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.session import run_folder, written

SEGMENT_BYTES = 1 << 18
CHUNK_BYTES = 1 << 14
FILE_RECORDS = 1_000
DATE = "1970-01-01T00:00:00Z"  # the pages carry no fetch time

RECORD = "key string, segment int, total long, head map<string,string>, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(framed) < line + 2 + size:
            raise ValueError("a chunk ends early")
        parts.append(framed[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line ends that close it."""
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in (fields | {"Content-Length": len(block)}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def page_records(page_id, url: str | None, payload: bytes, refers_to, segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in one or more segments."""
    key, digest = f"<{uuid4().urn}>", payload_digest(payload)
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": key, "WARC-Date": DATE, "WARC-Target-URI": url,
              "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}", "Page-ID": page_id}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page-ID": refers_to}
        yield _record(fields, b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = at + segment_bytes >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{uuid4().urn}>", "WARC-Date": DATE, "WARC-Segment-Origin-ID": key,
                       "WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if last else None}, block[at : at + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``page_id, url, html`` as compressed archives of at most ``FILE_RECORDS`` records.

    Of equal payloads the one with the largest id is the response (several, when rows
    repeat that id).  A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    groups = rows.groupBy("content").agg(F.count(F.lit(1)).alias("pages"), F.max("page_id").alias("response"))
    repeated = written(groups.where("pages > 1").drop("pages"), "repeated_payloads")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"value": [
                r for page, url, payload, refers_to in zip(batch["page_id"], batch["url"], batch["payload"], batch["refers_to"])
                for r in page_records(page, url, bytes(payload), refers_to, segment_bytes)
            ]}, dtype=object)

    # Ids travel as text: pandas holds a column of numbers with nulls as floats, which round large ids.
    refers_to = F.when(~F.col("response").eqNullSafe(F.col("page_id")), F.col("response"))
    linked = rows.join(repeated, "content", "left").select(F.col("page_id").cast("string"), "url", "payload", refers_to.cast("string").alias("refers_to"))
    (
        linked.mapInPandas(records, "value binary").select(F.col("value").cast("string"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)
    )


def split_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(head["content-length"])
        yield head, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def _unzipped(data: bytes) -> bytes:
    """``data`` without compression, whether it is one gzip member, several or none."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) or data


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``head`` (the first record's fields) and whole ``block`` of every record of the archives under ``path``.

    Fails when segments are missing or do not add up to the stated length.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [
                    (h.get("warc-segment-origin-id", h["warc-record-id"]), int(h.get("warc-segment-number", 0)), int(h.get("warc-segment-total-length", 0)), h, b)
                    for h, b in split_records(_unzipped(bytes(content)))
                ]
                yield pd.DataFrame(rows, columns=["key", "segment", "total", "head", "block"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(path)
    records = files.select("content").mapInPandas(parse, RECORD)
    part = F.struct("segment", "total", "head", "block")
    parts = records.where("segment > 0").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("segment", "total", "block"))).alias("parts"), F.max(F.when(F.col("segment") == 1, F.to_json("head"))).alias("head"))
    block = F.aggregate("parts", F.lit(b""), lambda whole, p: F.concat(whole, p["block"]))
    whole = parts.select(F.from_json("head", "map<string,string>").alias("head"), block.alias("block"), F.element_at("parts", -1)["total"].alias("total"))
    fault = F.concat(F.lit("segments do not add up: "), F.col("head")["warc-record-id"])
    checked = whole.select("head", F.when(F.length("block") == F.col("total"), F.col("block")).otherwise(F.raise_error(fault).cast("binary")).alias("block"))
    return records.where("segment = 0").select("head", "block").unionByName(checked)


_LENGTH = re.compile(rb"(?i)\r\ncontent-length:\s*(\d+)")
_CHUNKED = re.compile(rb"(?i)\r\ntransfer-encoding:[^\r]*chunked")


def http_payload(block: bytes) -> tuple[int, bytes | None]:
    """Length and body of an HTTP response; a header alone states the length of a body kept elsewhere."""
    head, _, body = block.partition(b"\r\n\r\n")
    if _CHUNKED.search(head):
        body = unchunked(body)
        return len(body), body
    length = _LENGTH.search(head)
    return (int(length[1]), body or None) if length else (len(body), body)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to`` of every archived page."""

    @F.pandas_udf("payload_bytes long, payload binary")
    def body(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([http_payload(bytes(b)) for b in blocks], columns=["payload_bytes", "payload"])

    head = F.col("head")
    return read_archives(spark, path).select("head", body("block").alias("body")).select(
        head["page-id"].cast("long").alias("page_id"), head["warc-target-uri"].alias("url"), "body.*",
        F.regexp_replace(head["warc-payload-digest"], "^sha1:", "").alias("payload_digest"), head["warc-type"].alias("record_type"),
        head["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: what each record holds and refers to."""
    path = run_folder(spark, "page_archive")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archived_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
