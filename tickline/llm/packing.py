"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised where they are read; only piece lengths and checksums
travel. Groups of pieces are packed best-fit, longest first. Sequences left
underfull become items themselves, and several groups' leftovers are packed again, in
rounds that form a tree.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import SMALL_SLICE, SPACE, Hasher, flat, slices
from tickline.sources.tables import fresh_location, read_table

#: Pieces packed together in the first round, groups merged per round, and leftovers that one group hands on at least.
GROUP_PIECES = 20_000
FAN_IN = 8
CARRIED = 1_000
#: Distinct words whose ids a worker remembers.
_CACHE_WORDS = 2_000_000
#: Bytes that may follow the white space before which a text can be cut without changing its tokens.
_AFTER_CUT = np.zeros(256, bool)
_AFTER_CUT[[*range(0x21, 0x7F), *range(0xC3, 0xE0)]] = True


#: How the vocabulary's texts are split before merging, and its one special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


class WordEncoder:
    """Ids of single words under a byte-level rank file; words already met are looked up by their hash."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)})
        self.width = np.zeros(len(ranks) + 1, np.int64)
        self.width[list(ranks.values())] = [len(token) for token in ranks]
        self.forget()

    def forget(self) -> None:
        self.keys, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, start: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        keys, start = np.concatenate([self.keys, keys]), np.concatenate([self.start, start + len(self.ids)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.start, self.size = keys[order], start[order], np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, ids])

    def missing(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != keys) if len(self.keys) else np.arange(len(keys))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that begin with white space, from one call over all of them, and their counts."""
        ids = np.array(self.encoding.encode_ordinary(b"".join(words).decode()), np.uint32)
        ends = np.cumsum(self.width[ids])
        stops = np.searchsorted(ends, np.cumsum([len(w) for w in words]), "left") + 1
        return ids, np.diff(stops, prepend=0)

    def encode_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encoding.encode(t.decode(), allowed_special="all") for t in texts]
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


_encoder = lru_cache(maxsize=2)(WordEncoder)


def token_ids(text: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids start.

    A byte-level vocabulary never merges across the white space before a word, so
    each distinct word is encoded once. A text that spells out a special token is
    encoded whole.
    """
    encoder = _encoder(path)
    data, offsets = flat(text)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(text) + 1, np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = SPACE[data[:-1]] & _AFTER_CUT[data[1:]]
    cut[np.maximum(offsets - 1, 0)] = False
    raw = data.tobytes()
    at = 0
    while (at := raw.find(_SPECIAL.encode(), at)) >= 0:
        doc = int(np.searchsorted(offsets, at, "right"))
        cut[offsets[doc - 1] : offsets[doc]] = False
        at = int(offsets[doc])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    keys, first, inverse = np.unique(Hasher(data).of(start, end), return_index=True, return_inverse=True)
    if len(encoder.keys) > _CACHE_WORDS:
        encoder.forget()
    new = encoder.missing(keys)
    spaced = SPACE[data[start[first[new]]]] & ~np.isin(first[new], np.searchsorted(start, offsets))
    for own, encode in ((new[spaced], encoder.encode_words), (new[~spaced], encoder.encode_texts)):
        if len(own):
            ids, sizes = encode([raw[a:b] for a, b in zip(start[first[own]].tolist(), end[first[own]].tolist())])
            encoder.learn(keys[own], np.cumsum(sizes) - sizes, sizes, ids)
    word = np.searchsorted(encoder.keys, keys)[inverse]
    length = encoder.size[word]
    stop = np.cumsum(length)
    where = np.repeat(encoder.start[word] - stop + length, length) + np.arange(stop[-1])
    return encoder.ids[where], np.concatenate([[0], stop])[np.searchsorted(start, offsets)]


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document.

    Each document's ids end with ``end_id``. A longer one is cut into pieces of
    ``length`` tokens, of which the first may be shorter. Null and empty texts are a single end id.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, limit=SMALL_SLICE):
            ids, at = token_ids(rows.column("text"), tokenizer_path)
            doc, piece, begin, size, check = [], [], [], [], []
            for row in range(rows.num_rows):
                own = np.append(ids[at[row] : at[row + 1]], np.uint32(end_id)).astype("<u4")
                stops = range((len(own) - 1) % length + 1, len(own) + 1, length)
                for k, stop in enumerate(stops):
                    lo = max(0, stop - length)
                    lo = 0 if k == 0 else lo
                    doc.append(row)
                    piece.append(k)
                    begin.append(lo)
                    size.append(stop - lo)
                    check.append(zlib.crc32(own[lo:stop].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (begin, size, check))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item: longest first, each into the fullest bin that takes it."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, fills = 0, []
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                open_rooms &= ~(1 << left)
        else:
            left, target = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = target, fills[target]
        fills[target] += size
        left -= size
        if left:
            room[left].append(target)
            open_rooms |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Every group hands on its emptiest sequences. Two sequences can only be joined if one is at most half full, and best fit
    leaves at most one such per group. All rounds together thus join fewer sequences than there were groups at first, and where one
    finds room, it finds it in as many of the emptiest. So every group hands on that many, and the others
    couldn't save a sequence: handing on all would give as many in the end. Every round is written to the shared folder.
    """
    spark = pieces.sparkSession

    def written(frame: DataFrame, purpose: str) -> DataFrame:
        path = fresh_location(spark, purpose)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    pieces = written(pieces.withColumn("unit", F.monotonically_increasing_id()), "pieces")
    groups = max(1, pieces.count() // GROUP_PIECES)
    units = pieces.select("unit", F.col("length").alias("size"), F.pmod(F.xxhash64("unit"), F.lit(groups)).alias("group"))
    carried = max(CARRIED, groups)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("unit", ignore_index=True)
        bins, offsets = best_fit(rows["size"].to_numpy(), capacity)
        fill = np.bincount(bins, rows["size"])
        name = np.zeros(len(fill), np.int64)
        name[bins[::-1]] = rows["unit"].to_numpy()[::-1]
        underfull = np.flatnonzero(fill < capacity)
        handed_on = np.zeros(len(fill), bool)
        handed_on[underfull[np.argsort(fill[underfull], kind="stable")[:carried]]] = True
        leads = offsets == 0
        return pd.DataFrame({
            "unit": rows["unit"], "bin": name[bins], "shift": offsets, "fill": fill[bins].astype(np.int64),
            "group": rows["group"], "carried": leads & handed_on[bins],
        })

    out = pieces.withColumn("sequence_id", F.col("unit")).withColumn("offset", F.lit(0).cast("long"))
    while True:
        placed = written(
            units.groupBy("group").applyInPandas(fit, "unit long, bin long, shift long, fill long, group long, carried boolean"), "packed"
        )
        step = placed.select(F.col("unit").alias("sequence_id"), "bin", "shift")
        out = (
            out.join(step, "sequence_id", "left")
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .withColumn("sequence_id", F.coalesce("bin", "sequence_id"))
            .drop("bin", "shift")
        )
        if groups == 1:
            return out.drop("unit")
        groups = -(-groups // FAN_IN)
        units = placed.where("carried").select(F.col("bin").alias("unit"), F.col("fill").alias("size"), F.floor(F.col("group") / FAN_IN).alias("group"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenise documents and give every piece a place in a sequence of at most ``capacity`` tokens.

    Repeated rows are packed as often as they occur. Null and empty texts are a single end id.
    """
    return pack(token_pieces(documents, tokenizer_path, capacity), capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
