"""Writes web pages as WARC records and reads archives back, with records cut into segments.

Spark's text files hold the records: a record ends where the next one's version line begins, so large
archives are read in parallel, record by record. A long record is written as segments, a first one and
``continuation`` records with the first one's id; they are put together by that id and their numbers, and
the result counts only if it has the stated length. Bodies are in chunked transfer framing, which reading
takes off.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.storage import map_batches, stored

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
CHUNK = 8192
SEGMENT = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _cuts(data: bytes, size: int, framed: bool) -> list[int]:
    """Ends of parts of about ``size`` bytes, none within a character, such that no part looks like a new record.

    A ``framed`` part follows one line break, so it may not begin with another one and a version line; where the data have
    those two, a cut between them keeps them apart. Other parts follow a blank line."""
    line = b"\r\n" + VERSION
    apart = [m.start() + 2 for m in re.finditer(re.escape(line), data)][::-1] if framed else []
    cuts, at = [], 0
    while at < len(data):
        end = min(at + size, len(data))
        while at < end < len(data) and (data[end] & 0xC0 == 0x80 or data.startswith(line, end) or not framed and data.startswith(VERSION, end)):
            end -= 1
        while apart and apart[-1] <= at:
            apart.pop()
        at = max(at + 1, min([end, *apart[-1:]]))
        cuts.append(at)
    return cuts


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """The payload in chunked transfer framing."""
    out, at = [], 0
    for end in _cuts(payload, size, True):
        out += [b"%x\r\n" % (end - at), payload[at:end], b"\r\n"]
        at = end
    return b"".join([*out, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; null if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def record_id(page: object, digest: str) -> str:
    """Name of the record of a page; pages that share an id but not the payload have different ones."""
    return f"<urn:page:{'' if page is None else page}:{digest}>"


def page_of(name: Column) -> Column:
    """The page id in the name of a record; null if it has none."""
    return F.nullif(F.regexp_extract(name, r"^<urn:page:(.*):[A-Z2-7]*>$", 1), F.lit(""))


def _record(headers: dict[str, object], block: bytes) -> str:
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    return VERSION.decode() + "\r\n".join([*lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n" + block.decode() + "\r\n"


def _write(batches: Iterable[pa.RecordBatch], date: str, segment: int) -> Iterator[pa.RecordBatch]:
    for batch, _, _ in T.chunks(batches, "payload"):
        records = []
        for row in batch.to_pylist():
            payload = row["payload"].encode()
            digest = payload_digest(payload)
            name = record_id(row["key"], digest)
            url = None if row["url"] is None else re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), row["url"])
            headers = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url,
                       "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
            if row["refers_to"] is not None:
                headers |= {"WARC-Type": "revisit", "WARC-Refers-To": record_id(row["refers_to"], digest),
                            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                records.append(_record(headers, _HTTP))
                continue
            block = _HTTP + chunked(payload)
            ends = _cuts(block, segment, False)
            for number, (start, end) in enumerate(zip([0, *ends], ends), 1):
                if number > 1:
                    headers = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>",
                               "WARC-Date": date, "WARC-Target-URI": url, "WARC-Segment-Origin-ID": name}
                if len(ends) > 1:
                    headers["WARC-Segment-Number"] = number
                    headers["WARC-Segment-Total-Length"] = len(block) if number == len(ends) else None
                records.append(_record(headers, block[start:end]))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", payload: str = "html",
                   segment: int = SEGMENT, compression: str = "gzip") -> None:
    """Write a record for each row of ``pages`` (key, url, payload) to a new folder ``path``.

    Of the pages with equal payloads the one with the largest key is a response and the others revisit it; rows that
    repeat its key and payload are responses too. A null payload is empty. A page without a key revisits one that has a key, and is a
    response if there is none. Files are compressed as a whole."""
    rows = pages.select(F.col(key).alias("key"), F.col("url").cast("string").alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    digests = stored(rows.select("key", "digest"), "page_digests")
    newest = stored(digests.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null").drop("n"), "newest_pages")
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    now = pages.sparkSession.range(1).select(date).first()[0]
    revisits = F.when(~F.col("key").eqNullSafe(F.col("refers_to")), F.col("refers_to")).alias("refers_to")
    (map_batches(rows.join(newest, "digest", "left").select("key", "url", "payload", revisits), lambda batches: _write(batches, now, segment), "value string")
     .write.option("lineSep", "\r\n").option("compression", compression).text(path))


_PARSED = ("id string, type string, refers_to string, url string, stated_digest string, number int, "
           "total long, block binary")


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Headers and block of each record. A block shorter than its record states is null."""
    for batch, data, offsets in T.chunks(batches, "value"):
        rows, whole = [], data.tobytes()
        for start, end in zip(offsets, offsets[1:]):
            head, _, rest = whole[start:end].removeprefix(VERSION).partition(END)
            h = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode(errors="replace").split("\r\n"))}
            size = int(h["content-length"]) if h.get("content-length", "").isdigit() else -1
            rows.append({
                "id": h.get("warc-segment-origin-id") or h.get("warc-record-id"), "type": h.get("warc-type"),
                "refers_to": h.get("warc-refers-to"), "url": h.get("warc-target-uri"),
                "stated_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "number": int(h.get("warc-segment-number", 0)), "total": int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None,
                "block": rest[:size] if 0 <= size <= len(rest) else None})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            *[(c, pa.string()) for c in ("id", "type", "refers_to", "url", "stated_digest")],
            ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]))


def _payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for kind, blocks, total in zip(*(batch.column(c).to_pylist() for c in ("type", "blocks", "total"))):
            whole = b"".join(blocks) if blocks and None not in blocks else None
            if kind != "response" or whole is None or total is not None and total != len(whole):
                payloads.append(None)
                continue
            head, _, body = whole.partition(END)
            payloads.append(unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", head) else body)
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("id", "type", "refers_to", "url", "stated_digest")], pa.array(payloads, pa.binary()),
             pa.array([None if p is None else payload_digest(p) for p in payloads], pa.string())],
            ["id", "type", "refers_to", "url", "stated_digest", "payload", "payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return (id, type, refers_to, url, stated_digest, payload, payload_digest) for each record of the archives in ``path``, a
    segmented one once. The payload is null for other records than responses, and for one that isn't whole: cut
    short, without one of its segments, or with broken framing."""
    records = spark.read.option("lineSep", (END + VERSION).decode()).text(path).where("length(value) > 0")
    segmented = F.substring_index("value", "\r\n\r\n", 1).contains("WARC-Segment-Number")
    single = map_batches(records.where(~segmented), _parse, _PARSED).select(
        "id", "type", "refers_to", "url", "stated_digest", "total", F.array("block").alias("blocks"))
    first = lambda c: F.max(F.when(F.col("number") == 1, F.col(c))).alias(c)
    # rows that repeat a page have equal segments: one of each is put together, and the record returned for every first one
    parts = F.array_sort(F.collect_set(F.struct("number", "block")))
    joined = (map_batches(records.where(segmented), _parse, _PARSED).groupBy("id")
              .agg(*[first(c) for c in ("type", "refers_to", "url", "stated_digest")], F.coalesce(F.max("total"), F.lit(-1)).alias("total"),
                   parts.alias("parts"), F.greatest(F.lit(1), F.count_if(F.col("number") == 1)).cast("int").alias("copies")))
    joined = joined.select("*", F.col("parts.block").alias("blocks"), F.explode(F.sequence(F.lit(1), "copies"))).select(single.columns)
    whole = single.unionByName(joined)
    return map_batches(whole, _payloads, "id string, type string, refers_to string, url string, stated_digest string, "
                                         "payload binary, payload_digest string")
