"""Web archives: write pages as WARC records, and read archives back into pages.

Large responses are cut into a first segment and continuation records. Reading
frames records by their stated length, groups segments by the record they continue, orders them by
segment number, checks the total length and decodes the chunked transfer framing. A
payload seen before is stored once; later pages are short revisit records that name the first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import slices
from tickline.sources.tables import fresh_location, read_table

VERSION = b"WARC/1.1"
_END = b"\r\n"
_BREAK = b"\r\n\r\n"
#: Archives are cut where this stands. A record that holds it is put together again by its stated length. The line reader can
#: miss one that follows other line ends across its buffers; the records on both sides then come as one value.
_DELIMITER = (_BREAK + VERSION + _END).decode()
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PREFIX = "urn:page:"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """Chunked transfer framing with chunks of ``size`` bytes."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError if the framing is broken or ends early."""
    out, at = [], 0
    while True:
        stop = body.index(_END, at)
        size = int(body[at:stop].split(b";")[0], 16)
        at = stop + 2
        if size == 0:
            return b"".join(out)
        out.append(body[at : at + size])
        if body[at + size : at + size + 2] != _END:
            raise ValueError("a chunk does not end where its length says")
        at += size + 2


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without its leading version line and without the line ends that follow its block."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    return head.encode() + _END + block


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 16_384, chunk_bytes: int = 4_096, min_repeat: int = 0) -> None:
    """Write one response or revisit record per page as gzip archives under ``path``.

    ``pages`` has page_id, url and html; null html is an empty payload. Of pages with equal payloads of at
    least ``min_repeat`` bytes the one with the smallest page_id is the response. Pages are
    compared by digest, so only ids and digests are grouped, and a payload shared by
    very many pages is joined in parts. Rows that repeat a page_id are records of their own.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", "url", payload.alias("payload"))
    known = known.withColumn("sha", F.unhex(F.sha1("payload")))
    firsts = known.where(F.octet_length("payload") >= min_repeat).groupBy("sha").agg(F.min("page_id").alias("first_page"))
    paired = known.join(firsts, "sha", "left").select("page_id", "url", "payload", "first_page", F.monotonically_increasing_id().alias("row"))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "payload"):
            out = []
            for page, url, body, first, row in zip(*(c.to_pylist() for c in rows.columns)):
                out += page_records(page, row, url, body, first, segment_bytes, chunk_bytes)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    records = paired.mapInArrow(compose, "value binary").select(F.col("value").cast("string").alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\r\n").text(path)


def page_records(page, row: int, url, payload: bytes, first, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page, each complete but for its very last line end; ``row`` tells repeated pages apart."""
    name = f"<{_PREFIX}{page}#{row}>"
    common = [("WARC-Target-URI", "".join((url or "urn:none").split())), ("WARC-Payload-Digest", f"sha1:{digest(payload)}")]
    start = VERSION + _END
    if first is not None and first != page:
        about = [("WARC-Type", "revisit"), ("WARC-Record-ID", name), *common,
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{_PREFIX}{first}>")]
        yield start + _record(about, b"HTTP/1.1 200 OK\r\n\r\n") + _END
        return
    block = _HTTP + chunked(payload, chunk_bytes)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        fields = [("WARC-Type", "response" if number == 1 else "continuation")]
        fields.append(("WARC-Record-ID", name if number == 1 else f"<{_PREFIX}{page}#{row}.{number}>"))
        fields += common if number == 1 else common[:1]
        if len(parts) > 1:
            fields.append(("WARC-Segment-Number", number))
        if number > 1:
            fields.append(("WARC-Segment-Origin-ID", name))
            if number == len(parts):
                fields.append(("WARC-Segment-Total-Length", len(block)))
        yield start + _record(fields, part) + _END


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its header fields by lower-case name, and its block.

    An archive is read in order by one task, record by record; the stated lengths decide where records end.
    """
    lines = spark.read.option("lineSep", _DELIMITER).text(path).select(
        F.col("value").cast("binary").alias("value"), F.input_file_name().alias("file")
    )

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, archive = b"", None
        for rows in slices(batches, "value"):
            heads, blocks = [], []
            for value, file in zip(rows.column("value").to_pylist(), rows.column("file").to_pylist()):
                if file != archive:
                    if held:
                        raise ValueError(f"{archive} ends within a record")
                    held, archive = b"", file
                    value = value.removeprefix(VERSION + _END)
                raw = held + _DELIMITER.encode() + value if held else value
                held = b""
                while raw:
                    head, _, block = raw.partition(_BREAK)
                    fields = [(k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in head.decode().split("\r\n"))]
                    length = int(dict(fields)["content-length"])
                    if len(block) < length:
                        held = raw
                        break
                    heads.append(fields)
                    blocks.append(block[:length])
                    after, _, raw = block[length:].partition(_DELIMITER.encode())
                    if after.strip(_END):
                        raise ValueError(f"a record of {archive} is longer than it states")
            yield pa.RecordBatch.from_arrays([pa.array(heads, pa.map_(pa.string(), pa.string())), pa.array(blocks, pa.binary())], ["head", "block"])
        if held:
            raise ValueError(f"{archive} ends within a record")

    return lines.mapInArrow(frame, "head map<string,string>, block binary")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """record_id, record_type, refers_to, payload_bytes and payload_digest of every archived page.

    Segments meet in the group of the record that they continue. A gap in their
    numbers, a total length other than stated or a payload other than its digest fails.
    A revisit has the length and digest of the record that it refers to.
    """
    head = lambda name: F.element_at("head", name)
    parts = read_records(spark, path).select(
        F.coalesce(head("warc-segment-origin-id"), head("warc-record-id")).alias("record_id"),
        F.when(head("warc-type") != "continuation", head("warc-type")).alias("record_type"),
        head("warc-refers-to").alias("refers_to"), head("warc-payload-digest").alias("stated"),
        F.coalesce(head("warc-segment-number").cast("int"), F.lit(1)).alias("number"),
        head("warc-segment-total-length").cast("long").alias("total"), "block",
    )
    joined = parts.groupBy("record_id").agg(
        F.max("record_type").alias("record_type"), F.max("refers_to").alias("refers_to"), F.max("stated").alias("stated"),
        F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments"),
    )

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500).to_pylist()
                sizes = [None if r["record_type"] == "revisit" else _verified_size(r) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([r[k] for r in rows], pa.string()) for k in ("record_id", "record_type", "refers_to")),
                     pa.array(sizes, pa.int64()), pa.array([r["stated"].removeprefix("sha1:") for r in rows], pa.string())],
                    ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"],
                )

    pages = joined.mapInArrow(restore, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string")
    kept = fresh_location(spark, "archived-pages")
    pages.write.parquet(kept)
    pages = spark.read.parquet(kept)
    origin = pages.where("payload_bytes IS NOT NULL").groupBy(
        F.regexp_replace("record_id", "#[0-9]+>$", ">").alias("refers_to"), "payload_digest"
    ).agg(F.max("payload_bytes").alias("first_bytes"))
    return pages.join(origin, ["refers_to", "payload_digest"], "left").select(
        "record_id", "record_type", "refers_to", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest"
    )


def _verified_size(record: dict) -> int:
    """Payload length of a reassembled response."""
    numbers = [s["number"] for s in record["segments"]]
    block = b"".join(s["block"] for s in record["segments"])
    if numbers != list(range(1, len(numbers) + 1)) or record["total"] not in (None, len(block)) or (len(numbers) > 1) != (record["total"] is not None):
        raise ValueError(f"segments of {record['record_id']} are missing or repeated")
    head, _, body = block.partition(_BREAK)
    payload = dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body
    if f"sha1:{digest(payload)}" != record["stated"]:
        raise ValueError(f"the payload of {record['record_id']} does not have its digest")
    return len(payload)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report every page as it was found there."""
    pages = read_table(spark, tables_dir, "pages")
    path = fresh_location(spark, "archives")
    write_archives(pages, path)
    page = lambda name: F.regexp_extract(name, f"^<{_PREFIX}([^#]*)(#[0-9]+)?>$", 1).try_cast(pages.schema["page_id"].dataType)
    return read_payloads(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
