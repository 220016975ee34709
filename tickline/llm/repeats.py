"""Remove passages that an earlier document already has, byte for byte.

Every window of the passage length is assigned to an anchor: the short string in
it whose hash is smallest. Equal windows have equal anchors, so stretches of text with a common anchor
meet in one group, wherever they come from, and hold every match there is. In
a group, equal stretches count once. The rest that share more than their anchor form suffix arrays. The
nearest entries from a smaller document, before and after a window, give the longest match that starts
earlier. If it is as long as the window, the window is a later copy.

An anchor that very many different stretches share would make one group too large. Its windows
are dealt out and compared by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import Hasher, flat, mixed, slices
from tickline.sources.tables import fresh_location, read_table

#: Length of an anchor, text bytes of the stretches in one group, and text bytes of the documents put together at once.
ANCHOR = 12
GROUP_BYTES = 4 << 20
TEXT_BYTES = 12 << 20
#: Text bytes put into one suffix array, unless a single anchor has more.
CHUNK_BYTES = 1 << 20
#: Text bytes that one task gathers before it deals out their stretches, or the texts themselves.
HELD_BYTES = 8 << 20
#: Bytes of different stretches from which on an anchor is too common for a group, and text bytes that this is judged on.
COMMON_BYTES = GROUP_BYTES // 4
SAMPLE_BYTES = 32 << 20


def _expanded(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after the other."""
    stop = np.cumsum(length)
    return np.repeat(start - stop + length, length) + np.arange(stop[-1] if len(stop) else 0)


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Start, end, anchor position and anchor hash of the longest runs of windows with one anchor."""
    none = np.zeros(0, np.int64)
    span = window - ANCHOR + 1
    if len(data) < window:
        return none, none, none, none.astype(np.uint64)
    at = np.arange(len(data) - ANCHOR + 1)
    keys = Hasher(data).of(at, at + ANCHOR)
    bits = np.uint64(int(len(data)).bit_length())
    low = keys >> bits << bits | at.astype(np.uint64)
    reach = 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if span > reach:
        low = np.minimum(low[: len(low) - span + reach], low[span - reach :])
    anchor = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int64)
    long = np.diff(offsets) >= window
    whole[offsets[:-1][long]] += 1
    whole[offsets[1:][long] - window + 1] -= 1
    valid = np.cumsum(whole)[: len(anchor)] > 0
    first = valid & np.append(True, (anchor[1:] != anchor[:-1]) | ~valid[:-1])
    last = valid & np.append((anchor[1:] != anchor[:-1]) | ~valid[1:], True)
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + window, anchor[start], keys[anchor[start]]


def _earliest(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each entry the smallest document among those with its key."""
    if not len(keys):
        return doc
    order = np.lexsort((doc, keys))
    new = np.append(True, np.diff(keys[order]) != 0)
    least = np.empty_like(doc)
    least[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return least


def previous_factors(text: np.ndarray, at: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Length, up to ``window``, of the longest match of each position of ``at`` that starts at one with a smaller owner.

    Ranks of ever longer prefixes give the suffix order. The nearest entries with a smaller owner before and after a position
    hold its longest earlier matches; the ranks, from long to short, tell how far these go.
    """
    padded = np.concatenate([text, np.full(window + 8, 0, np.uint8)])
    rank = np.zeros(len(text) + window, np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k : k + len(rank)]
    size = 8
    levels = [(size, np.unique(rank, return_inverse=True)[1].astype(np.uint32))]
    while size < window:
        step = min(size, window - size)
        rank = levels[-1][1]
        pair = rank[: len(rank) - step].astype(np.uint64) << np.uint64(32) | rank[step:]
        size += step
        levels.append((size, np.unique(pair if size < window else pair[at], return_inverse=True)[1].astype(np.uint32)))
    last = levels.pop()[1] if len(levels) > 1 else levels[0][1][at]
    order = np.argsort(last, kind="stable")
    owned, out = owner[order], np.zeros(len(at), np.int64)
    for owners, back in ((owned, order), (owned[::-1], order[::-1])):
        near = _previous_smaller(owners)
        here, there = back[near >= 0], back[near[near >= 0]]
        length = np.where(last[here] == last[there], window, 0)
        part = np.flatnonzero(length < window)
        a, b, reach = at[here[part]], at[there[part]], np.zeros(len(part), np.int64)
        for size, rank in reversed(levels):
            reach += size * (rank[a + reach] == rank[b + reach])
        for _ in range(7):
            reach += padded[a + reach] == padded[b + reach]
        length[part] = np.minimum(reach, window - 1)
        out[here] = np.maximum(out[here], length)
    return out


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest earlier entry with a smaller value, or -1."""
    near = np.arange(-1, len(values) - 1)
    open_ = np.arange(len(values))
    while len(open_):
        open_ = open_[near[open_] >= 0]
        open_ = open_[values[near[open_]] >= values[open_]]
        near[open_] = near[near[open_]]
    return near


def _by_bucket(bucket: np.ndarray, numbers: list[np.ndarray]) -> Iterator[tuple[int, int, bytes]]:
    """Every bucket, how many entries it has, and the differences of their numbers, lowest bytes of all first, which compresses well."""
    order = np.argsort(bucket, kind="stable")
    ends = _ends(bucket[order])
    steps = []
    for values in numbers:
        values = values[order].astype(np.int64)
        step = np.diff(values, prepend=0)
        step[ends[:-1]] = values[ends[:-1]]
        steps.append(step.view(np.uint8).reshape(-1, 8))
    for name, a, b in zip(bucket[order[ends[:-1]]].tolist(), ends[:-1].tolist(), ends[1:].tolist()):
        yield name, b - a, b"".join([step[a:b].T.tobytes() for step in steps])


def _packed(parts: list[tuple[np.ndarray, ...]]) -> Iterator[tuple[int, bytes]]:
    """For every bucket the document, start, length and anchor offset of its stretches, and their text.

    Each part has these numbers after its buckets, in the order of the buckets, and then all text.
    """
    if not parts:
        return
    bucket, *numbers = (np.concatenate(x) for x in zip(*(part[:-1] for part in parts)))
    names = np.unique(bucket)
    texts = []
    for own, _, _, sizes, _, text in parts:
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        texts.append((text, ends[np.searchsorted(own, names)].tolist(), ends[np.searchsorted(own, names, "right")].tolist()))
    pack = zstandard.ZstdCompressor(3).compress
    for k, (name, n, planes) in enumerate(_by_bucket(bucket, numbers)):
        yield name, n.to_bytes(8, "little") + pack(b"".join([planes, *(text[a[k] : b[k]] for text, a, b in texts)]))


def _unpacked(blob: bytes) -> tuple[np.ndarray, ...]:
    n, raw = int.from_bytes(blob[:8], "little"), np.frombuffer(zstandard.decompress(blob[8:]), np.uint8)
    planes = raw[: 32 * n].reshape(4, 8, n)
    return *(np.cumsum(np.ascontiguousarray(p.T).view(np.int64)[:, 0]) for p in planes), raw[32 * n :]


def _runs(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping and touching ranges of each document."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    number = np.cumsum(np.append(0, doc[1:] != doc[:-1]))
    base = number * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(base + stop)
    new = np.append(True, base[1:] + start[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return doc[first], start[first], (reach - base)[np.append(first[1:], len(doc)) - 1]


def _ends(ranked: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(np.diff(ranked)) + 1, [len(ranked)]]) if len(ranked) else np.zeros(1, np.int64)


def _spread(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    ends = _ends(bucket[order]).tolist()
    for a, b in zip(ends, ends[1:]):
        yield int(bucket[order[a]]), order[a:b]


def common_anchors(documents: DataFrame, size: int, window: int) -> np.ndarray:
    """Hashes of the anchors with about COMMON_BYTES of different stretches or more, judged on a part of ``size`` text bytes."""
    share = min(max(1, size // SAMPLE_BYTES), COMMON_BYTES // (16 * window))  # a common anchor is met a dozen times at least

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=2 << 20):
            data, offsets = flat(rows.column("text"))
            start, end, _, key = anchored_stretches(data, offsets, window)
            first = np.unique(Hasher(data).of(start, end), return_index=True)[1]
            found, inverse = np.unique(key[first], return_inverse=True)
            total = np.bincount(inverse, (end - start)[first], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(total)], ["anchor", "size"])

    part = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    sizes = part.mapInArrow(count, "anchor long, size long").groupBy("anchor").agg(F.sum("size").alias("size"))
    return np.array([r.anchor for r in sizes.where(F.col("size") * share >= COMMON_BYTES).collect()], np.int64).view(np.uint64)


def dealt_stretches(batches: Iterator[pa.RecordBatch], window: int, groups: int, text_groups: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``bucket`` and packed stretches, windows or ranges of a task's documents, for ``repeated_ranges``.

    HELD_BYTES of text are gathered before anything is dealt out. The number of groups grows with the table, so
    dealing out less at once would send ever more and ever smaller parts.
    """
    hash_groups = max(24, groups // 4)
    stretches, windows, ranges = [], [], []
    size = 0

    def emitted() -> pa.RecordBatch:
        rows = list(_packed(stretches))
        if windows:
            pack = zstandard.ZstdCompressor(3).compress
            doc, place, hashes = (np.concatenate(x) for x in zip(*windows))
            dealt = _by_bucket((hashes % np.uint64(hash_groups)).astype(np.int64), [doc, place, hashes.view(np.int64)])
            rows += [(groups + k, pack(planes)) for k, _, planes in dealt]
        if ranges:
            rows += [(-1 - k, b) for k, b in _ranges_by_text(*(np.concatenate(x) for x in zip(*ranges)), text_groups)]
        for held in (stretches, windows, ranges):
            held.clear()
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], pa.int64()), pa.array([b for _, b in rows], pa.binary())], ["bucket", "blob"])

    for rows in slices(batches, limit=2 << 20):
        data, offsets = flat(rows.column("text"))
        start, end, anchor, key = anchored_stretches(data, offsets, window)
        row = np.searchsorted(offsets, start, "right") - 1
        doc = rows.column("doc_id").to_numpy(zero_copy_only=False)[row]
        least = _earliest(Hasher(data).of(start, end), doc)
        begin, sizes = start - offsets[row], end - start
        apart = np.isin(key, common)
        wide = np.flatnonzero((doc == least) & apart)
        at, of = _expanded(start[wide], sizes[wide] - window + 1), np.repeat(wide, sizes[wide] - window + 1)
        hashes = Hasher(data).of(at, at + window)
        first = doc[of] == _earliest(hashes, doc[of])
        place = at - offsets[row[of]]
        windows.append((doc[of][first], place[first], hashes[first]))
        ranges.append(_runs(doc[of][~first], place[~first], place[~first] + window))
        done = np.flatnonzero(doc != least)
        ranges.append(_runs(doc[done], begin[done], (begin + sizes)[done]))
        own = np.flatnonzero((doc == least) & ~apart)
        bucket = (key[own] % np.uint64(groups)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        own = own[order]
        text = b"".join([data[_expanded(start[part], sizes[part])].tobytes() for part in np.array_split(own, 8)])
        stretches.append((bucket[order], doc[own], begin[own].astype(np.int32), sizes[own].astype(np.int16), (anchor - start)[own].astype(np.int16), text))
        size += len(data) + 8 * len(windows[-1][0])
        if size > HELD_BYTES:
            yield emitted()
            size = 0
    yield emitted()


def repeated_ranges(documents: DataFrame, window: int, groups: int, text_groups: int, common: np.ndarray) -> DataFrame:
    """``bucket`` and packed ranges of bytes to remove, dealt out by a hash of their document.

    Stretches that an earlier document of the same slice has as a whole are decided there, so a passage
    that very many documents share travels once per slice. Windows with one of the ``common`` anchors
    go by their own hashes to groups numbered from ``groups`` on.
    """

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:
            return rows.assign(bucket=-1 - rows["bucket"])
        if rows["bucket"].iloc[0] >= groups:
            parts = [np.frombuffer(zstandard.decompress(b), np.uint8).reshape(3, 8, -1) for b in rows["blob"]]
            doc, begin, hashes = (np.concatenate([np.cumsum(np.ascontiguousarray(p[i].T).view(np.int64)[:, 0]) for p in parts]) for i in range(3))
            later = doc != _earliest(hashes, doc)
            return pd.DataFrame(list(_ranges_by_text(doc[later], begin[later], begin[later] + window, text_groups)), columns=["bucket", "blob"])
        doc, begin, sizes, offset, text = (np.concatenate(x) for x in zip(*map(_unpacked, rows["blob"])))
        stop, place = begin + sizes, np.cumsum(sizes) - sizes
        hashes = Hasher(text)
        key = hashes.of(place + offset, place + offset + ANCHOR)
        least = _earliest(key, doc)
        most = -_earliest(key, -doc)
        kept = np.flatnonzero(least < most)
        owner = _earliest(hashes.of(place[kept], place[kept] + sizes[kept]), doc[kept])
        copies = doc[kept] != owner
        out = [(doc[kept][copies], begin[kept][copies], stop[kept][copies])]
        own = kept[~copies]
        own = own[_may_match(hashes, place[own], sizes[own], offset[own], window)]
        own = own[np.argsort(key[own], kind="stable")]
        for own in _chunks(own, key, sizes):
            length = sizes[own]
            inside = text[_expanded(place[own], length)]
            local = np.cumsum(length) - length
            at = _expanded(local, length - window + 1)
            which = np.repeat(np.arange(len(own)), length - window + 1)
            later = previous_factors(inside, at, doc[own][which], window) >= window
            which, at = which[later], at[later]
            first = begin[own][which] + at - local[which]
            out.append(_runs(doc[own][which], first, first + window))
        found = list(_ranges_by_text(*(np.concatenate(x) for x in zip(*out)), text_groups))
        return pd.DataFrame(found, columns=["bucket", "blob"])

    stretches = documents.select("doc_id", "text").mapInArrow(
        lambda batches: dealt_stretches(batches, window, groups, text_groups, common), "bucket long, blob binary"
    )
    return stretches.groupBy("bucket").applyInPandas(match, "bucket long, blob binary")


def _may_match(hashes: Hasher, place: np.ndarray, sizes: np.ndarray, offset: np.ndarray, window: int) -> np.ndarray:
    """Stretches that share more than the anchor with another one.

    Equal windows have their anchor at the same place, and half of what is left of a window lies on one side of it. So two stretches
    with an equal window agree on the anchor and that many bytes before it, or on the anchor and that many after it.
    """
    side = -(-(window - ANCHOR) // 2)
    out = np.zeros(len(place), bool)
    for fits, begin in ((offset >= side, offset - side), (offset + ANCHOR + side <= sizes, offset)):
        fits = np.flatnonzero(fits)
        at = place[fits] + begin[fits]
        _, found, times = np.unique(hashes.of(at, at + ANCHOR + side), return_inverse=True, return_counts=True)
        out[fits[times[found] > 1]] = True
    return out


def _chunks(own: np.ndarray, key: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches sorted by anchor in parts of about CHUNK_BYTES; those of one anchor stay together."""
    if not len(own):
        return
    new = np.append(True, key[own[1:]] != key[own[:-1]])
    before = np.cumsum(sizes[own]) - sizes[own]
    part = (before[np.flatnonzero(new)] // CHUNK_BYTES)[np.cumsum(new) - 1]
    yield from np.split(own, np.flatnonzero(np.diff(part)) + 1)


def _text_group(doc: np.ndarray, text_groups: int) -> np.ndarray:
    return (mixed(doc.astype(np.uint64)) % np.uint64(text_groups)).astype(np.int64)


def _ranges_by_text(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, text_groups: int) -> Iterator[tuple[int, bytes]]:
    doc, start, stop = _runs(doc, start, stop)
    bucket = _text_group(doc, text_groups)
    order = np.argsort(bucket, kind="stable")
    ends = _ends(bucket[order])
    ranges = np.stack([np.diff(doc[order], prepend=0), start[order], (stop - start)[order]]).astype(np.int64)
    ranges[0, ends[:-1]] = doc[order[ends[:-1]]]
    pack = zstandard.ZstdCompressor(3).compress
    for name, a, b in zip(bucket[order[ends[:-1]]].tolist(), ends[:-1].tolist(), ends[1:].tolist()):
        yield name, pack(ranges[:, a:b].tobytes())


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_bytes, ``spans`` (start and length of each removed run) and ``kept``, the remaining bytes.

    A byte goes if a string of ``window`` bytes over it also starts in a document with a smaller doc_id,
    judged on the texts as they came. Null texts are empty; shorter ones than a window stay whole. doc_id
    is a whole number; rows that repeat it are treated as one document, so they keep what only they share.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, text_groups = max(24, 4 * size // GROUP_BYTES), max(24, size // TEXT_BYTES)
    path = fresh_location(spark, "repeated-ranges")
    named = documents.where("doc_id IS NOT NULL")
    repeated_ranges(named, window, groups, text_groups, common_anchors(named, size, window)).write.parquet(path)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=HELD_BYTES):
            group = _text_group(pc.fill_null(rows.column("doc_id"), 0).to_numpy(), text_groups)
            found = [(k, _message(rows.take(pa.array(own)))) for k, own in _spread(group)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int64()), pa.array([b for _, b in found], pa.binary())], ["bucket", "blob"])

    def cut(texts: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
        blobs = [np.frombuffer(zstandard.decompress(b), np.int64).reshape(3, -1) for b in ranges["blob"]]
        parts = [(np.cumsum(b[0]), b[1], b[1] + b[2]) for b in blobs]
        doc, start, stop = _runs(*(np.concatenate(x) for x in zip(*parts))) if parts else (np.zeros(0, np.int64),) * 3
        rows = []
        for message in texts["blob"]:
            batch = pa.ipc.open_stream(message).read_all()
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                raw = text or b""
                a, b = (0, 0) if key is None else np.searchsorted(doc, [key, key + 1])
                removed = [*zip(start[a:b].tolist(), stop[a:b].tolist())]
                edges = [0, *(x for run in removed for x in run), len(raw)]
                kept = b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2])) if removed else raw
                rows.append((key, len(raw), [x for s, e in removed for x in (s, e - s)], kept))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(deal, "bucket long, blob binary")
    return texts.groupBy("bucket").cogroup(spark.read.parquet(path).groupBy("bucket")).applyInPandas(
        cut, "doc_id long, n_bytes long, spans array<long>, kept binary"
    )


def _message(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when 50-byte passages of earlier ones are removed."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
