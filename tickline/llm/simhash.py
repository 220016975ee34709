"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

A fingerprint has 64 bits, each set if it is set in more than half of the hashes
of a text's word shingles. Equal fingerprints are merged first. Two that differ in
at most r bits agree on at least s - r of s bit bands, so every choice of s - r bands is a
key under which candidates meet. Fingerprints that share a key are stored as
vertical bit planes: one machine word holds one bit of 64 fingerprints, and a few
bitwise operations add a bit's difference to 64 distances at once. Blocks in
which every distance already exceeds the radius are dropped early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import SMALL_SLICE, slices, split_words
from tickline.llm.components import component_roots
from tickline.llm.rows import numbered
from tickline.sources.tables import fresh_location, read_table

#: Fingerprints compared in one task on average, and those with one key that are compared in one.
_BUCKET_ROWS = 100_000
KEY_ROWS = 20_000
_PAIR_CHUNK = 1 << 18
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprints(text: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprints of texts as unsigned 64-bit numbers; a text without words has zero."""
    words = split_words(text)
    out = np.zeros(len(text), np.uint64)
    if not len(words.start):
        return out
    lengths = words.end - words.start
    start = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(start[-1] + lengths[-1], 0x20, np.uint8)
    joined[np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = words.data[
        np.repeat(words.start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    ]
    end = start + lengths
    first = words.first()
    n = np.diff(first)
    shingles = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
    of_doc = np.repeat(np.arange(len(text)), shingles)
    begin = np.arange(len(of_doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[:-1][of_doc]
    last = np.minimum(begin + shingle, first[1:][of_doc]) - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(raw[a:b], 42) for a, b in zip(start[begin].tolist(), end[last].tolist())], np.uint64)
    full = np.flatnonzero(shingles)
    offsets = (np.cumsum(shingles) - shingles)[full]
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    counts = np.add.reduceat(bits, offsets, axis=0, dtype=np.int32)
    majority = 2 * counts > shingles[full][:, None]
    out[full] = np.packbits(majority, axis=1).view(">u8").ravel()
    return out


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` of one group that differ in at most ``radius`` bits.

    ``group`` is sorted. Values stand in blocks of 64 as bit planes. The distances of
    a value to a block are counters of a few words, increased by carry-save addition.
    """
    n = len(values)
    blocks = -(-n // 64)
    padded = np.zeros(blocks * 64, ">u8")
    padded[:n] = values
    lanes = np.unpackbits(padded.view(np.uint8).reshape(blocks, 64, 8), axis=2).transpose(2, 0, 1)
    planes = np.ascontiguousarray(np.packbits(lanes, axis=2, bitorder="little")).view("<u8")[:, :, 0]
    stop = np.searchsorted(group, group, "right")
    first_block, last_block = (np.arange(n) + 1) // 64, (stop - 1) // 64
    spans = np.where(stop > np.arange(n) + 1, last_block - first_block + 1, 0)
    width = max(1, int(radius).bit_length())
    reach = np.cumsum(spans)
    for lo in range(0, int(reach[-1]) if n else 0, _PAIR_CHUNK):
        at = np.arange(lo, min(lo + _PAIR_CHUNK, int(reach[-1])))
        query = np.searchsorted(reach, at, "right")
        block = first_block[query] + at - (reach[query] - spans[query])
        lane_low, lane_high = query + 1 - block * 64, stop[query] - block * 64
        over = ~_lanes(lane_low, lane_high)
        counter = [np.zeros(len(at), np.uint64) for _ in range(width)]
        for bit in range(64):
            wanted = (values[query] >> np.uint64(63 - bit)) & np.uint64(1)
            carry = planes[bit][block] ^ (np.uint64(0) - wanted)
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over |= carry | _exceeds(counter, radius)
            if bit % 8 == 7:
                alive = np.flatnonzero(over != _ONES)
                if len(alive) < len(query):
                    query, block, over = query[alive], block[alive], over[alive]
                    counter = [c[alive] for c in counter]
                if not len(query):
                    break
        if len(query):
            row, lane = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield query[row], block[row] * 64 + lane


def _lanes(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Words whose bits from ``low`` up to, not including, ``high`` are set."""
    low, high = np.clip(low, 0, 64), np.clip(high, 0, 64)
    below = lambda k: np.where(k >= 64, _ONES, (np.uint64(1) << np.minimum(k, 63).astype(np.uint64)) - np.uint64(1))
    return below(high) & ~below(low)


def _exceeds(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter is above ``radius``."""
    above, equal = np.zeros_like(counter[0]), np.full_like(counter[0], _ONES)
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


def local_roots(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index linked with each of ``n`` indexes, links taken chunk by chunk."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, before[a], low)
            np.minimum.at(root, before[b], low)
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
            if np.array_equal(root[a], root[b]):
                break
    return root


def fingerprint_links(prints: DataFrame, radius: int, bands: int | None = None) -> DataFrame:
    """Links that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct fingerprints. Per key group only a spanning
    star of each connected set is returned, not all of its pairs. The fingerprints of a very common key are dealt into
    blocks, and each pair of blocks is compared on its own.
    """
    bands = bands or radius + 2
    edges = np.linspace(0, 64, bands + 1).astype(int)
    masks = [
        int(sum(((1 << int(edges[k + 1] - edges[k])) - 1) << int(edges[k]) for k in chosen))
        for chosen in combinations(range(bands), bands - radius)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    name = prints.columns[0]
    buckets = max(64, prints.count() * len(masks) // _BUCKET_ROWS)
    keyed = prints.select(
        F.col(name).alias("value"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("mask"), F.col(name).bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(signed)])).alias("at"),
    ).select("value", "at.*")
    blocks = keyed.groupBy("mask", "key").agg(F.ceil(F.count(F.lit(1)) / KEY_ROWS).alias("blocks")).where("blocks > 1")
    dealt = keyed.join(blocks, ["mask", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("value", "mask"), F.col("blocks"))
    pairs = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("value", "mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    keyed = pairs.withColumn("bucket", F.pmod(F.xxhash64("mask", "key", "low", "high"), F.lit(buckets)))
    groups = ["mask", "key", "low", "high"]

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([*groups, "value"])
        group = (rows[groups].diff() != 0).any(axis=1).cumsum().to_numpy()
        size = np.bincount(group)
        rows, group = rows[size[group] > 1], group[size[group] > 1]
        value = rows["value"].to_numpy()
        root = local_roots(len(value), near_pairs(value.view(np.uint64), group, radius))
        linked = root != np.arange(len(value))
        return pd.DataFrame({"a": value[linked], "b": value[root[linked]]})

    return keyed.groupBy("bucket").applyInPandas(compare, "a long, b long")


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed long with the same bits) of every document."""
    key = documents.schema["doc_id"].dataType

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=SMALL_SLICE):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(text_fingerprints(rows.column("text"), shingle).view(np.int64))], ["doc_id", "bits"]
            )

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {key.simpleString()}, bits long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, ``bits`` and component_id, the smallest doc_id reachable over near fingerprints.

    Null and empty texts have fingerprint zero and are linked like any other. Rows
    with equal texts always share a component. An empty table gives an empty result; a null doc_id is
    kept and never names a component that has another id.
    """
    spark = documents.sparkSession
    path = fresh_location(spark, "fingerprints")
    fingerprints(documents, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    roots = component_roots(fingerprint_links(distinct.select("bits"), radius))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_doc", F.coalesce("root", "bits").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one row of every near-duplicate group, with all columns as they are: the one with the smallest doc_id.

    Rows that repeat a doc_id or have none are documents of their own; one without a doc_id stays only if its whole group has none.
    """
    rows, row = numbered(documents)
    groups = near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle, radius).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    several = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("component_id")
    members = groups.join(several, "component_id").join(rows.select("doc_id", row), row)
    first = members.groupBy("component_id").agg(F.min(order)[row].alias("first"))
    dropped = members.join(first, "component_id").where(F.col(row) != F.col("first")).select(row)
    return rows.join(dropped, row, "left_anti").select(*documents.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, two bits apart at most."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
