import base64
import gzip
import hashlib
import os

import pytest

from tests.llm.helpers import save_tables
from tickline.llm import warc

HTML = [
    None, "", "<p>é</p>", "<p>é</p>", "x" * 200_000, "x" * 200_000, "ends\r\n\r\n",
    "looks like\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n", "日本語🙂" * 9_000, "\r\n", "0\r\n\r\n",
]


def pages(spark):
    rows = [(3 * i + 1, None if i == 2 else f"http://made.up/{i} a", h, "extra") for i, h in enumerate(HTML)]
    return spark.createDataFrame(rows[::-1], "page_id long, url string, html string, payload string")


def test_every_page_comes_back(spark, scratch):
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark, save_tables(scratch, pages=pages(spark))).collect()}
    firsts, want = {}, {}
    for i, html in enumerate(HTML):
        raw, page = (html or "").encode(), 3 * i + 1
        first = firsts.setdefault(raw, page)
        sha = base64.b32encode(hashlib.sha1(raw).digest()).decode()
        want[page] = (len(raw), sha, "response", None) if first == page else (len(raw), sha, "revisit", first)
    assert got == want


def test_archives_are_well_formed_and_small_repeats_stay_responses(spark, scratch):
    path = f"{scratch}/archives"
    warc.write_archives(pages(spark), path, segment_bytes=300, chunk_bytes=7, min_repeat=100)
    kinds = []
    for name in os.listdir(path):
        raw = gzip.open(f"{path}/{name}").read() if name.endswith(".gz") and name[0] not in "._" else b""
        while raw:
            head, _, rest = raw.partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")
            assert lines[0] == "WARC/1.1"
            fields = dict(x.split(": ", 1) for x in lines[1:])
            size = int(fields["Content-Length"])
            assert rest[size : size + 4] == b"\r\n\r\n"
            kinds.append(fields["WARC-Type"])
            raw = rest[size + 4 :]
    assert kinds.count("revisit") == 1 and kinds.count("response") == len(HTML) - 1 and kinds.count("continuation") > 100
    assert warc.read_payloads(spark, path).count() == len(HTML)


def test_broken_segments_and_framing_are_refused():
    block = b"HTTP/1.1 200 OK\r\n\r\nabc"
    whole = {"record_id": "r", "stated": f"sha1:{warc.digest(b'abc')}", "total": len(block), "segments": [{"number": 1, "block": block[:9]}, {"number": 2, "block": block[9:]}]}
    assert warc._verified_size(whole) == 3
    for change in ({"total": 5}, {"total": None}, {"segments": whole["segments"][1:]}, {"stated": "sha1:other"}):
        with pytest.raises(ValueError):
            warc._verified_size(whole | change)
    for body in (b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc", b""):
        with pytest.raises(ValueError):
            warc.dechunked(body)
    assert warc.dechunked(warc.chunked(b"abcdefg", 3)) == b"abcdefg"


def test_records_that_end_where_a_read_buffer_does_stay_apart(spark, scratch):
    record = lambda page, payload: next(warc.page_records(page, 0, "u", payload, None, 10**6, 10**6)) + b"\r\n"
    around = len(record(10, b"x" * 65_000)) - 65_000
    os.mkdir(f"{scratch}/archives")
    for k in range(40):  # the first record ends up to 20 bytes before or after a buffer of 64 KB
        with gzip.open(f"{scratch}/archives/{k}.txt.gz", "wb") as out:
            out.write(record(10 + k, b"x" * (65_516 + k - around)) + record(100 + k, b"yz"))
    got = {r.record_id: r.payload_bytes for r in warc.read_payloads(spark, f"{scratch}/archives").collect()}
    assert got == {f"<urn:page:{10 + k}#0>": 65_516 + k - around for k in range(40)} | {f"<urn:page:{100 + k}#0>": 2 for k in range(40)}


def test_no_pages(spark, scratch):
    assert warc.archive_pages(spark, save_tables(scratch, pages=pages(spark).limit(0))).count() == 0


def test_repeated_and_null_page_ids(spark, scratch):
    rows = spark.createDataFrame([(1, "u", "a"), (1, "u", "a"), (1, "u", "b"), (None, None, "a"), (2, "u", "b")], "page_id long, url string, html string")
    got = sorted(tuple(r) for r in warc.archive_pages(spark, save_tables(scratch, pages=rows)).select("page_id", "record_type", "refers_to", "payload_bytes").fillna(0).collect())
    assert got == [(0, "revisit", 1, 1), (1, "response", 0, 1), (1, "response", 0, 1), (1, "response", 0, 1), (2, "revisit", 1, 1)]
