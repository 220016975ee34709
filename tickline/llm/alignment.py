"""Align the tokens of two tokenizers over a corpus, and find which tokens usually stand for each other.

Both tokenizers cut the same bytes. Places where both cut end a group, and two tokens are linked where
their bytes overlap. A first pass counts, for every pair of linked ids, the documents that hold it.
The distinct pairs get a minimal perfect hash, so counts are plain vectors without keys: each task fills one,
and a tree of sums adds them up. A second pass aligns the documents again and looks the counts up; the key
stored under a pair's number tells whether it is that pair.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickline.llm.arrays import Hasher, flat, slices, sums
from tickline.llm.perfect_hash import PerfectHash
from tickline.sources.tables import fresh_location, read_table

#: Pairs whose counts are held in a task at once; a corpus with more is looked up in several passes.
TABLE_PAIRS = 4_000_000
#: Counts in one block of a vector, and vectors added up by one task.
_BLOCK = 1 << 16
_FAN_IN = 32
_CACHE_WORDS = 600_000
#: A pair's code is the first id times this, plus the second id.
_SECOND_IDS = 1 << 24
#: Bytes that may follow a space before which a text can be cut without changing its tokens.
_AFTER_CUT = frozenset([*range(0x21, 0x7F), *range(0xC3, 0xE0)])
_NOT_SPACE = np.isin(np.arange(256), list(_AFTER_CUT))
_SPACE_MARK = "▁"
_MARK = _SPACE_MARK.encode()


class WordAligner:
    """Alignments of single words; each distinct word is tokenised once.

    Neither tokenizer has tokens that go on over the space before a word, so both
    cut there, and the alignment of a text is that of its words, one after the other.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.byte_level = Tokenizer.from_file(byte_path)
        self.byte_level.encode_special_tokens = True
        vocabulary = self.byte_level.get_vocab(with_added_tokens=False)
        self.byte_width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.byte_width[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.piece_width = np.array([
            1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).replace(_SPACE_MARK, " ").encode())
            for i in range(self.pieces.get_piece_size())
        ], np.int64)
        self.decimals = pa.array([str(i) for i in range(max(len(self.byte_width), len(self.piece_width)))])
        self.forget()

    def forget(self) -> None:
        self.keys, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes = np.zeros((0, 3), np.int64)  # first tokenizer's tokens, second's, groups
        self.sound = np.zeros(0, bool)
        self.link_start, self.link_count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.links = np.zeros(0, np.int32)  # places of the linked pairs in ``pairs``
        self.pairs = np.zeros(0, np.int64)
        self.numbers: dict[int, int] = {}
        self.texts: list[bytes] = []

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Row of each known word, -1 for others."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.row[at], -1)

    def learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        """Tokenise and align new words. Each begins with a space."""
        plain = [len(w) > 1 and w[1] in _AFTER_CUT and w[-1] != 0x20 and _MARK not in w for w in words]
        order = sorted(range(len(words)), key=plain.__getitem__)  # the others first, each encoded alone
        alone = len(words) - sum(plain)
        words = [words[i] for i in order]
        runs = [[w] for w in words[:alone]] + [words[i : i + 1000] for i in range(alone, len(words), 1000)]
        texts = [b"".join(run).decode() for run in runs]
        first = np.array([i for e in self.byte_level.encode_batch(texts, add_special_tokens=False) for i in e.ids], np.int64)
        coded = self.pieces.encode([t[1:] for t in texts], num_threads=1)  # it adds the leading space itself
        second = np.array([i for e in coded for i in e], np.int64)
        lengths = np.array([len(w) for w in words], np.int64)
        run_of = np.repeat(np.arange(len(runs)), [len(e) for e in coded])
        widths = np.bincount(run_of, self.piece_width[second], len(runs)).astype(np.int64)
        good_run = widths == [sum(map(len, run)) for run in runs]
        sound = np.repeat(good_run, [len(run) for run in runs])
        second = second[good_run[run_of]]
        ends = np.cumsum(np.where(sound, lengths, 0))
        all_ends = np.cumsum(lengths)
        a_end = np.cumsum(self.byte_width[first])
        if not sound.all():  # leave out the bytes of words that the second tokenizer changes
            word = np.searchsorted(all_ends, a_end, "left")
            first, a_end = first[sound[word]], a_end[sound[word]]
            a_end = a_end - (all_ends - ends)[word[sound[word]]]
        b_end = np.cumsum(self.piece_width[second])
        stops = np.sort(np.concatenate([a_end, b_end]))
        again = stops[1:] == stops[:-1]
        both, stops = stops[1:][again], stops[np.append(~again, True)[: len(stops)]]
        links = first[np.searchsorted(a_end, stops)] * _SECOND_IDS + second[np.searchsorted(b_end, stops)]

        def per_word(stop: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(stop, ends, "right"), prepend=0)

        base = len(self.sound)
        self.texts += self._texts(first, a_end, second, b_end, both, ends)
        self.sizes = np.concatenate([self.sizes, np.stack([per_word(a_end), per_word(b_end), per_word(both)], 1)])
        self.sound = np.concatenate([self.sound, sound])
        count = per_word(stops)
        self.link_start = np.concatenate([self.link_start, len(self.links) + np.cumsum(count) - count])
        self.link_count = np.concatenate([self.link_count, count])
        self.links = np.concatenate([self.links, self._numbered(links)])
        keys, row = np.concatenate([self.keys, keys[order]]), np.concatenate([self.row, base + np.arange(len(words))])
        sort = np.argsort(keys)
        self.keys, self.row = keys[sort], row[sort]

    def _numbered(self, pairs: np.ndarray) -> np.ndarray:
        """Small numbers for the codes of pairs, the same for equal ones."""
        order = np.argsort(pairs)
        fresh = np.diff(pairs[order], prepend=-1) != 0
        codes = pairs[order][fresh].tolist()
        numbers = np.array([self.numbers.setdefault(code, len(self.numbers)) for code in codes], np.int32)
        self.pairs = np.fromiter(self.numbers, np.int64, len(self.numbers))
        out = np.zeros(len(pairs), np.int32)
        out[order] = numbers[np.cumsum(fresh) - 1] if len(codes) else 0
        return out

    def _texts(self, first, a_end, second, b_end, both, ends) -> list[bytes]:
        """Each word's groups as text: ids of one side by commas, sides by a bar, every group closed by a semicolon."""
        if not len(both):
            return [b""] * len(ends)
        a_group, b_group = np.searchsorted(both, a_end), np.searchsorted(both, b_end)
        place = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        ids = np.concatenate([first, second])[place]
        mark = np.concatenate([np.where(np.isin(a_end, both), 1, 0), np.where(np.isin(b_end, both), 2, 0)])[place]
        text = pc.binary_join_element_wise(self.decimals.take(pa.array(ids)), pa.array([",", "|", ";"]).take(pa.array(mark)), "")
        data, at = flat(text)
        stop = at[np.flatnonzero(mark == 2)[np.searchsorted(both, ends, "right") - 1] + 1]
        stop = np.where(ends > 0, stop, 0).tolist()
        raw = data.tobytes()
        return [raw[a:b] for a, b in zip([0, *stop[:-1]], stop)]


@lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> WordAligner:
    return WordAligner(byte_path, piece_path)


def _aligned_words(text: pa.Array, aligner: WordAligner) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the words of all texts, and where each text's words start. Texts without tokens have no words."""
    data, offsets = flat(text)
    size = np.diff(offsets)
    spaced = np.full(len(data) + len(size), 0x20, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(size)), size) + 1] = data
    offsets = offsets + np.arange(len(offsets))
    cut = np.zeros(len(spaced) + 1, bool)
    cut[1:-2] = (spaced[1:-1] == 0x20) & (spaced[:-2] != 0x20) & _NOT_SPACE[spaced[2:]]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    keys, first, inverse = np.unique(Hasher(spaced).of(start, end), return_index=True, return_inverse=True)
    if len(aligner.keys) > _CACHE_WORDS:
        aligner.forget()
    new = np.flatnonzero(aligner.rows(keys) < 0)
    if len(new):
        raw = spaced.tobytes()
        aligner.learn(keys[new], [raw[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
    rows = aligner.rows(keys)[inverse]
    doc = np.searchsorted(offsets, start, "right") - 1
    bad = size == 0
    bad[doc[~aligner.sound[rows]]] = True
    rows = rows[~bad[doc]]
    return rows, np.searchsorted(doc[~bad[doc]], np.arange(len(offsets)))


def _links(rows: np.ndarray, at: np.ndarray, aligner: WordAligner) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all linked pairs in text order, and the text that each link is in."""
    count = aligner.link_count[rows]
    stop = np.cumsum(count)
    where = np.repeat(aligner.link_start[rows] - stop + count, count) + np.arange(stop[-1] if len(stop) else 0)
    return aligner.links[where], np.repeat(np.repeat(np.arange(len(at) - 1), np.diff(at)), count)


def _written(frame: DataFrame, purpose: str) -> DataFrame:
    path = fresh_location(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def pair_counts_by_task(documents: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """pair and n: in how many of a task's documents two ids are linked. Tasks repeat pairs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        held, size = [], 0
        for rows in slices(batches, limit=1 << 21):
            links, doc = _links(*_aligned_words(rows.column("text"), aligner), aligner)
            held_pairs = np.sort(doc * len(aligner.pairs) + links)
            once = held_pairs[np.diff(held_pairs, prepend=-1) != 0] % max(1, len(aligner.pairs))
            count = np.bincount(once, minlength=len(aligner.pairs))
            met = np.flatnonzero(count)
            held.append((aligner.pairs[met], count[met]))
            size += len(met)
            if size > TABLE_PAIRS:
                held, size = [_summed(held)], 0
                size = len(held[0][0])
                if size > TABLE_PAIRS // 2:
                    yield from _pair_rows(held.pop())
                    size = 0
        if held:
            yield from _pair_rows(_summed(held))

    return documents.select("text").mapInArrow(scan, "pair long, n long")


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, inverse = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return pairs, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)


def _pair_rows(counts: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(counts[0]), _BLOCK):
        yield pa.RecordBatch.from_arrays([pa.array(x[i : i + _BLOCK]) for x in counts], ["pair", "n"])


class PairTable:
    """How many documents hold each pair, by the pair's number under a perfect hash."""

    def __init__(self, numbering: PerfectHash, keys: np.ndarray, counts: np.ndarray):
        self.numbering, self.keys, self.counts = numbering, keys, counts
        self.highest = np.zeros(int(keys.max()) // _SECOND_IDS + 1 if len(keys) else 1, np.int64)
        np.maximum.at(self.highest, keys // _SECOND_IDS, counts)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, zero if it isn't in this table, and whether no other pair with its first id has more."""
        if not len(self.keys) or not len(pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        number = self.numbering.numbers(pairs)
        known = self.keys[number] == pairs
        count = np.where(known, self.counts[number], 0)
        return count, known & (count == self.highest[np.where(known, pairs // _SECOND_IDS, 0)])


def pair_table(pairs: DataFrame, by_task: DataFrame) -> PairTable:
    """Corpus-wide counts of the distinct ``pairs`` from those of every task."""
    own = pairs.toPandas()["pair"].to_numpy(np.int64)
    numbering = PerfectHash(own)
    keys = np.zeros(len(own), np.int64)
    keys[numbering.numbers(own)] = own
    return PairTable(numbering, keys, _counts(by_task, numbering))


def _counts(by_task: DataFrame, numbering: PerfectHash) -> np.ndarray:
    """One vector of counts from those of all tasks, added up in a tree."""
    shared = by_task.sparkSession.sparkContext.broadcast(numbering)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(shared.value.size, np.int64)
        for rows in batches:
            np.add.at(vector, shared.value.numbers(rows.column("pair").to_numpy()), rows.column("n").to_numpy())
        part = TaskContext.get().partitionId()
        for block in range(0, len(vector), _BLOCK):
            piece = vector[block : block + _BLOCK]
            if piece.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([part]), pa.array([piece.tobytes()])], ["block", "part", "counts"]
                )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
        return pd.DataFrame({"block": rows["block"][:1], "part": rows["part"][:1] // _FAN_IN, "counts": [total.tobytes()]})

    vectors = _written(by_task.mapInArrow(fill, "block long, part long, counts binary"), "pair-counts")
    while (vectors.agg(F.max("part")).first()[0] or 0) > 0:
        grouped = vectors.groupBy("block", F.floor(F.col("part") / _FAN_IN).alias("parent"))
        vectors = _written(grouped.applyInPandas(add, "block long, part long, counts binary"), "pair-counts")
    total = np.zeros(numbering.size, np.int64)
    for row in vectors.toLocalIterator():
        piece = np.frombuffer(row.counts, np.int64)
        total[row.block : row.block + len(piece)] += piece
    return total


def align_documents(documents: DataFrame, byte_path: str, piece_path: str, limit: int = TABLE_PAIRS) -> DataFrame:
    """How two tokenizers cut each document: a byte-level one and a sentencepiece one. One row per row of ``documents``.

    Columns are doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of overlapping tokens), n_best (links to their first id's most
    common partner, ties included), count_sum (over all links, how many documents hold the pair) and groups_sha256 (of
    the ids, as ``a1,a2|b1;a3|b2``). A space is put before every text. Null and empty texts, and texts that the second tokenizer can't
    give back byte for byte, have zeros and an empty groups_sha256. Repeated rows count as documents of their own. An empty table gives no rows.

    Up to ``limit`` distinct pairs are looked up in one pass; more take several passes, each with the pairs of some first ids.
    """
    spark = documents.sparkSession
    by_task = _written(pair_counts_by_task(documents, byte_path, piece_path), "linked-pairs")
    pairs = _written(by_task.select("pair").distinct(), "token-pairs")
    passes = max(1, -(-pairs.count() // limit))
    share = F.pmod(F.xxhash64(F.floor(F.col("pair") / _SECOND_IDS)), F.lit(passes))
    rows = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    if passes > 1:
        rows = _written(rows, "numbered-documents")  # every pass must find the same numbers
    parts = []
    for own in range(passes):
        table = spark.sparkContext.broadcast(pair_table(pairs.where(share == own), by_task.where(share == own)))
        parts.append(_looked_up(rows, table, byte_path, piece_path))
    if passes == 1:
        return parts[0].drop("row")
    same = [c for c in parts[0].columns if c not in ("row", "n_best", "count_sum")]
    return reduce(DataFrame.unionByName, parts).groupBy("row").agg(
        *[F.first(c).alias(c) for c in same], *[F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    ).select(*[c for c in parts[0].columns if c != "row"])


def _looked_up(documents: DataFrame, table, byte_path: str, piece_path: str) -> DataFrame:
    """Align documents once more and look their pairs up in one table."""
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        for rows in slices(batches, limit=1 << 21):
            words, at = _aligned_words(rows.column("text"), aligner)
            links, doc = _links(words, at, aligner)
            count, best = (found[links] for found in table.value.look_up(aligner.pairs))
            sizes = [sums(aligner.sizes[words, k], at) for k in range(3)]
            edges = np.searchsorted(doc, np.arange(rows.num_rows + 1))
            texts, names = aligner.texts, words.tolist()
            digests = [
                hashlib.sha256(b"".join([texts[w] for w in names[a:b]])[:-1]).hexdigest() if b > a else "" for a, b in zip(at[:-1].tolist(), at[1:].tolist())
            ]
            values = [*sizes, np.diff(edges), sums(best.astype(np.int64), edges), sums(count, edges)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("doc_id"), *map(pa.array, values), pa.array(digests, pa.string())],
                ["row", "doc_id", *columns, "groups_sha256"],
            )

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(scan, f"row long, doc_id {key}, {', '.join(f'{c} long' for c in columns)}, groups_sha256 string")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document under a byte-level and a sentencepiece vocabulary, from the folder TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )
