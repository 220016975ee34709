"""Score texts with a Katz backoff language model learned from the corpus.

The model predicts each word from the one before. Every bigram keeps its own count. Counts are
discounted by Good-Turing estimates; what that frees goes to words not seen after a history, in
proportion to their own frequency, so that every history's chances add up to one.

Words and bigrams are two partitioned tables that grow with the corpus, and texts ask them for their
sums in packed requests. A token's log chance is split for that: its word's own chance, which the vocabulary
answers, and what the bigram adds to it: the backoff weight of its history or, for a counted one, the difference.
The counts of frequent words are known to every task. These words travel as short numbers and don't ask the vocabulary.
Of the few that make up a large share of all tokens, the bigrams are spread, so that no part of a table has to answer
for a large share of the corpus. Words without a count share the chance of one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import SMALL_SLICE, Words, mixed, slices, split_words, sums
from tickline.sources.tables import fresh_location, read_table

#: Common are the words and bigrams from this share of all tokens on, at most 2,000 of each. Every task knows their chances.
COMMON_SHARE = 1 / 2_000
#: Every task knows the counts of words from this share of all tokens on, at most a million.
KNOWN_SHARE = 1 / 1_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Text bytes per part of the vocabulary, and tokens counted together before they are sent.
_PART_BYTES = 12 << 20
_HELD_TOKENS = 2_000_000
#: Neighbouring texts whose partial scores travel and are summed together.
_ROWS_TOGETHER = 4_096

#: Known words are numbered below _CODES by falling count; any other word goes by its hash, which is at least _HASHED.
#: EDGE ends a text as a word, and starts it as a history.
EDGE, _FIRST, _CODE_BITS = 1, 2, np.uint64(20)
_CODES, _HASHED = np.uint64(1 << 20), np.uint64(1 << 40)
#: Leading bits of a key that choose its part.
_PART_BITS = 20
#: Partial scores travel as whole multiples of 1 / _STEPS, which take fewer bytes than floating-point numbers.
_STEPS = 2.0**30


class Model(NamedTuple):
    """Known words by hash (sorted), counts by code, and what the chances of words and of bigrams depend on.

    ``codes`` numbers the known words; the codes below ``common`` are those of common ones.
    """

    words: np.ndarray
    counts: np.ndarray
    discounts: np.ndarray
    scale: float
    unseen: float
    tokens: int
    types: int
    pair_discounts: np.ndarray = np.zeros(DISCOUNTED + 1)
    factors: np.ndarray = np.zeros(0)
    weights: np.ndarray = np.zeros(0)
    pairs: np.ndarray = np.zeros(0, np.uint64)
    gains: np.ndarray = np.zeros(0)
    codes: np.ndarray = np.zeros(0, np.uint64)
    common: int = _FIRST


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to DISCOUNTED, given how many entries have the counts 0 to DISCOUNTED + 1.

    Katz's form of the Good-Turing estimate; where the counts are too few or uneven for it, a constant is taken
    off each count instead.
    """
    n, k = counts_of_counts.astype(float), DISCOUNTED
    c = np.arange(1, k + 1)
    if (n[1 : k + 2] > 0).all():
        tail = (k + 1) * n[k + 1] / n[1]
        found = ((c + 1) * n[2 : k + 2] / (c * n[1 : k + 1]) - tail) / (1 - tail) if tail != 1 else np.zeros(k)
        if ((found > 0) & (found <= 1)).all():
            return np.append(0.0, found)
    off = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return np.append(0.0, (c - off) / c)


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, factors[np.minimum(counts, DISCOUNTED)], 1.0)


def backed_off(total: np.ndarray, kept: np.ndarray, own: np.ndarray, unseen: float) -> tuple[np.ndarray, np.ndarray]:
    """Per history the chance of a counted next word per discounted count, and the weight of all other words' own chances.

    ``total`` counts the history, ``kept`` adds up its discounted bigram counts and ``own`` the own chances of the
    words counted after it; ``unseen`` is the chance of an unknown word, which is never among these.
    """
    left = np.maximum(1 - kept / np.maximum(total, 1), 0.5 / (total + 1))
    return (1 - left) / np.where(kept > 0, kept, 1), left / np.maximum(1 - own, unseen)


def _blob(*columns: np.ndarray) -> bytes:
    """Columns of one length, of which the first is sorted. Of each value, only the bytes in which its column differs from its least are kept."""
    head, body = [len(columns[0])], []
    for i, column in enumerate(columns):
        column = column.view(np.int64)
        if i == 0:
            column = np.diff(column, prepend=np.int64(0))
        least = column.min(initial=np.iinfo(np.int64).max)
        column = (column - least).view(np.uint64)
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        head += [least, width]
        body += [(column >> np.uint64(8 * byte)).astype(np.uint8).tobytes() for byte in range(width)]
    pieces = [np.array(head, np.int64).tobytes(), *body]
    packer = zstandard.ZstdCompressor(level=1).compressobj(size=sum(map(len, pieces)))
    # a block for each, since bytes of different places have different frequencies
    return b"".join([x for piece in pieces for x in (packer.compress(piece), packer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))] + [packer.flush()])


def _columns(blob: bytes, n: int) -> list[np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(blob), np.uint8)
    size, *head = raw[: 8 + 16 * n].view(np.int64).tolist()
    out, at = [], 8 + 16 * n
    for least, width in zip(head[::2], head[1::2]):
        column = np.zeros((size, 8), np.uint8)
        for byte in range(width):
            column[:, byte] = raw[at : at + size]
            at += size
        out.append(column.view(np.int64)[:, 0] + least)
    return [np.cumsum(out[0]).view(np.uint64), *out[1:]]


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> np.uint64(64 - _PART_BITS)) * np.uint64(parts) >> np.uint64(_PART_BITS)).astype(np.int32)


def _packed(part: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each part's rows, ordered as by ``_order``."""
    first = np.flatnonzero(np.diff(part, prepend=-1))
    for p, a, b in zip(part[first].tolist(), first, [*first[1:], len(part)]):
        yield p, _blob(*(c[a:b] for c in columns))


def _order(part: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Order of rows by part and first column. Hashes come after all others; their own order is that of their parts."""
    short, long = np.flatnonzero(first < _HASHED), np.flatnonzero(first >= _HASHED)
    key = part[short].astype(np.uint64) << np.uint64(40) | first[short]
    return np.concatenate([short[np.argsort(key, kind="stable")], long[np.argsort(first[long], kind="stable")]])


def _tallied(part: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """Each part's rows packed, with equal neighbours as one row and how many they are as last column.

    The list is emptied, so that unsorted columns don't stay in memory.
    """
    order = _order(part, columns[0])
    part, own = part[order], []
    while columns:
        own.append(columns.pop(0)[order])
    del order
    new = np.ones(len(part), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in own])
    first = np.flatnonzero(new)
    own.append(np.diff(first, append=len(part)))
    return _packed(part[first], *(c if len(c) == len(first) else c[first] for c in own))


def _joined(history: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bigrams as two columns, of which two known words take only the first."""
    both = (history < _CODES) & (word < _CODES)
    return np.where(both, history << _CODE_BITS | word, history), np.where(both, np.uint64(0), word)


def _pair_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key per bigram: its codes if both words are known, else a hash."""
    first, second = _joined(history, word)
    return np.where(second == 0, first, mixed(history * np.uint64(0x9E3779B97F4A7C15) + word) | _HASHED)


def _place(history: np.ndarray, word: np.ndarray, model: Model, parts: int) -> np.ndarray:
    """Part of each bigram. Those of a history share one, but those of a common history are spread over all parts."""
    short = mixed(mixed(np.where(history < model.common, _pair_keys(history, word), history)))
    return _part(np.where(history < _HASHED, short, history), parts)


def _split(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    second = second.view(np.uint64)
    return np.where(second == 0, first >> _CODE_BITS, first), np.where(second == 0, first & (_CODES - np.uint64(1)), second)


def _hashes(words: Words) -> np.ndarray:
    return words.hashes() | _HASHED


def _is_held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def count_words(documents: DataFrame, parts: int) -> DataFrame:
    """The vocabulary: per part the packed word hashes and counts, with token, type and low-count totals."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emitted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            found = list(_packed(_part(keys, parts), keys, counts))
            return pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.int64()), pa.array([b for _, b in found], pa.binary())], ["part", "blob"])

        for rows in slices(batches, limit=SMALL_SLICE):
            held.append(_hashes(split_words(rows.column("text"))))
            size += len(held[-1])
            if size > _HELD_TOKENS:
                yield emitted()
                held, size = [], 0
        yield emitted()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = (np.concatenate(x) for x in zip(*(_columns(b, 2) for b in rows["blob"])))
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
        low = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[: DISCOUNTED + 2]
        return pd.DataFrame({"part": rows["part"].iloc[:1], "blob": [_blob(keys, counts)], "tokens": counts.sum(), "types": len(keys), "low": [low.tolist()]})

    return documents.select("text").mapInArrow(scan, "part long, blob binary").groupBy("part").applyInPandas(
        merge, "part long, blob binary, tokens long, types long, low array<long>"
    )


def _codes(text: pa.Array, model: Model) -> tuple[np.ndarray, ...]:
    """Codes of each token's history and of the token, texts ending with EDGE; and where each text starts."""
    found = split_words(text)
    code, ends = _hashes(found), found.first()[1:]
    if len(model.words):
        at = np.minimum(np.searchsorted(model.words, code), len(model.words) - 1)
        code = np.where(model.words[at] == code, model.codes[at], code)
    code = np.insert(code, ends, np.uint64(EDGE))
    return np.append(np.uint64(EDGE), code[:-1]), code, found.first() + np.arange(len(ends) + 1)


def _counts(keys: np.ndarray, counts: np.ndarray, words: np.ndarray, model: Model) -> np.ndarray:
    """Counts of words: the model's for known ones, others by hash; 0 for those that are not among the sorted ``keys``."""
    known = words < _CODES
    out = model.counts[np.where(known, words, 0).astype(np.int64)]
    if len(keys):
        at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
        out = np.where(~known & (keys[at] == words), counts[at], out)
    return out


def count_pairs(documents: DataFrame, vocabulary: DataFrame, model: Model, parts: int) -> DataFrame:
    """Count all bigrams, and look up how often each one's word occurs.

    Rows are of three kinds: packed bigrams by the part of their key; for each common history, and for all
    together as history 0, how many of its bigrams have each low count and the sum of their words' own chances;
    and the count of each common bigram.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def emitted() -> pa.RecordBatch:
            history, word = (np.concatenate(x) for x in zip(*held))
            held.clear()
            # a rare word's part knows its count; a known word's bigrams are dealt out by their history
            rare = word >= _CODES
            found = [(p, True, b) for p, b in _tallied(_part(word[rare], parts), [word[rare], history[rare]])]
            history, word = history[~rare], word[~rare]
            found += [(p, False, b) for p, b in _tallied(_place(history, word, model, parts), [*_joined(history, word)])]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.bool_(), pa.binary()))], ["part", "by_word", "blob"])

        for rows in slices(batches, limit=SMALL_SLICE):
            held.append(_codes(rows.column("text"), model)[:2])
            size += len(held[-1][0])
            if size > _HELD_TOKENS:
                yield emitted()
                held, size = [], 0
        if held:
            yield emitted()

    def merge(counted: pa.Table, known: pa.Table) -> pa.Table:
        out = {"part": [], "blob": [], "history": [], "word": [], "seen": []}

        def add(part=None, blob=None, history=None, word=None, seen=None):
            for name, value in zip(out, (part, blob, history, word, seen)):
                out[name].append(value)

        if len(counted):
            found = []
            for row in counted.select(["by_word", "blob"]).to_pylist():
                key, other, n = _columns(row["blob"], 3)
                found.append((other.view(np.uint64), key, n) if row["by_word"] else (*_split(key, other), n))
            history, word, n = (np.concatenate(x) for x in zip(*found))
            _, first, inverse = np.unique(_pair_keys(history, word), return_index=True, return_inverse=True)
            n = np.bincount(inverse, n).astype(np.int64)
            history, word = history[first], word[first]
            keys, counts = _columns(known.column("blob")[0].as_py(), 2) if len(known) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            times = _counts(keys, counts, word, model)
            low, own = np.minimum(n, DISCOUNTED + 2), word_chance(times, model)
            code, wide = np.where(history < model.common, history, 0).astype(np.int64), DISCOUNTED + 3
            seen = np.bincount(code * wide + low, minlength=model.common * wide).reshape(-1, wide).astype(float)
            seen[0] = seen.sum(0)
            seen[:, -1] = np.bincount(code, own, model.common)
            for h in np.flatnonzero(seen.any(1)):
                add(history=int(h), seen=seen[h].tolist())
            for i in np.flatnonzero((word < model.common) & (history < model.common) & (n >= max(2, model.tokens * COMMON_SHARE))):
                add(history=int(history[i]), word=int(word[i]), seen=[float(n[i])])
            part, (key, other) = _place(history, word, model, parts), _joined(history, word)
            order, times = _order(part, key), np.where(word < _CODES, 0, times)
            for p, blob in _packed(part[order], key[order], other[order], n[order], times[order]):
                add(part=p, blob=blob)
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.float64()))
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    counted = documents.select("text").mapInArrow(scan, "part long, by_word boolean, blob binary")
    return counted.groupBy("part").cogroup(vocabulary.select("part", "blob").groupBy("part")).applyInArrow(
        merge, "part long, blob binary, history long, word long, seen array<double>"
    )


def train(documents: DataFrame, parts: int) -> tuple[Model, DataFrame, DataFrame]:
    """Learn from all documents given; returns the model and the tables of words and of bigrams.

    Both tables are written to the shared folder. Only totals, the known words and the common bigrams come to the driver.
    """
    spark, folder = documents.sparkSession, fresh_location(documents.sparkSession, "language-model")
    count_words(documents, parts).write.parquet(f"{folder}/words")
    vocabulary = spark.read.parquet(f"{folder}/words")
    total = vocabulary.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("types"), F.lit(0)), *[F.coalesce(F.sum(F.col("low")[i]), F.lit(0)) for i in range(DISCOUNTED + 2)]).first()
    texts = documents.count()
    tokens, types, low = total[0] + texts, total[1] + (texts > 0), np.array(total[2:])
    if texts and texts <= DISCOUNTED + 1:
        low[texts] += 1

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column("blob").to_pylist():
                keys, counts = _columns(blob, 2)
                top = counts >= max(2, tokens * KNOWN_SHARE)
                yield pa.RecordBatch.from_arrays([pa.array(keys[top].view(np.int64)), pa.array(counts[top])], ["word", "n"])

    top = sorted(((r.n, r.word % 2**64) for r in vocabulary.select("blob").mapInArrow(frequent, "word long, n long").collect()), reverse=True)
    words, counts = np.array([w for _, w in top], np.uint64), np.array([0, texts, *(n for n, _ in top)], np.int64)
    order, common = np.argsort(words), _FIRST + sum(n >= max(2, tokens * COMMON_SHARE) for n, _ in top)
    factors = discounts(low)
    known = sum(low[c] * c * (1 - factors[c]) for c in range(1, DISCOUNTED + 1))
    unseen = max(known / max(tokens, 1), 0.5 / (tokens + 1))
    scale = (1 - unseen) / (1 - known / tokens) if tokens and known < tokens else 1.0
    model = Model(words[order], counts, factors, scale, unseen, int(tokens), int(types), codes=(order + _FIRST).astype(np.uint64), common=int(common))

    count_pairs(documents, vocabulary, model, parts).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    seen = np.zeros((common, DISCOUNTED + 3))
    for r in pairs.where("history IS NOT NULL AND word IS NULL").groupBy("history").agg(F.array(*[F.sum(F.col("seen")[i]) for i in range(DISCOUNTED + 3)]).alias("seen")).collect():
        seen[r.history] = r.seen
    off = discounts(seen[0, :-1])
    kept = counts[:common] - seen[:, 1 : DISCOUNTED + 1] @ (np.arange(1, DISCOUNTED + 1) * (1 - off[1:]))
    kept[0] = seen[0] = 0
    factor, weight = backed_off(counts[:common], kept, seen[:, -1], unseen)
    model = model._replace(pair_discounts=off, factors=factor, weights=weight)
    found = np.array([(r.history, r.word, r.seen[0]) for r in pairs.where("word IS NOT NULL").select("history", "word", "seen").collect()], np.int64).reshape(-1, 3)
    keys = _pair_keys(found[:, 0].astype(np.uint64), found[:, 1].astype(np.uint64))
    gains, order = pair_gain(found[:, 2], factor[found[:, 0]], counts[found[:, 1]], model), np.argsort(keys)
    return model._replace(pairs=keys[order], gains=gains[order]), vocabulary, pairs.where("part IS NOT NULL").select("part", "blob")


def word_chance(counts: np.ndarray, model: Model) -> np.ndarray:
    """Chance of words by their count, whatever comes before them; 0 is any word without a count."""
    return np.where(counts > 0, discounted(counts, model.discounts) * model.scale / max(model.tokens, 1), model.unseen)


def base_score(counts: np.ndarray, model: Model) -> np.ndarray:
    """log10 of the share of each count, with half a count added to every word and to an unknown one."""
    return np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.types + 1)))


def pair_gain(n: np.ndarray, factor: np.ndarray, times: np.ndarray, model: Model) -> np.ndarray:
    """log10 of a counted bigram's chance over its word's own; ``times`` counts the word alone."""
    return np.log10(factor * discounted(n, model.pair_discounts)) - np.log10(word_chance(times, model))


class Part(NamedTuple):
    """One part of the tables: words and their counts, histories and log10 of their weights, and bigrams by key and their gains. All are sorted."""

    words: np.ndarray
    counts: np.ndarray
    histories: np.ndarray
    weights: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray

    @classmethod
    def read(cls, words: bytes | None, pairs: list[bytes], model: Model) -> Part:
        keys, counts = _columns(words, 2) if words else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        if not pairs:
            return cls(keys, counts, np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.uint64), np.zeros(0))
        first, second, n, times = (np.concatenate(x) for x in zip(*(_columns(b, 4) for b in pairs)))
        history, word = _split(first, second)
        known = word < _CODES
        times = np.where(known, model.counts[np.where(known, word, 0).astype(np.int64)], times)
        names, at = np.unique(history, return_inverse=True)
        kept, own = (np.bincount(at, x, len(names)) for x in (discounted(n, model.pair_discounts), word_chance(times, model)))
        factor, weight = backed_off(_counts(keys, counts, names, model), kept, own, model.unseen)
        common = names[names < model.common].astype(np.int64)  # these have bigrams in other parts too
        factor[: len(common)], weight[: len(common)] = model.factors[common], model.weights[common]
        pair, gain = _pair_keys(history, word), pair_gain(n, factor[at], times, model)
        order = np.argsort(pair, kind="stable")  # long stretches are in order
        return cls(keys, counts, names, np.log10(weight), pair[order], gain[order])

    def word_values(self, words: np.ndarray, model: Model) -> tuple[np.ndarray, ...]:
        """Whether each word is counted, its base score and its own log10 chance."""
        n = _counts(self.words, self.counts, words, model)
        return n > 0, base_score(n, model), np.log10(word_chance(n, model))

    def pair_values(self, history: np.ndarray, word: np.ndarray, model: Model) -> np.ndarray:
        """What each bigram adds to its word's own log10 chance: its gain or, if it isn't counted, its history's weight."""
        key = _pair_keys(history, word)
        out, found = _looked_up(self.pairs, self.gains, key)
        missed = np.flatnonzero(~found)
        history = history[missed]
        common = history < model.common
        out[missed] = np.where(common, np.log10(model.weights)[np.where(common, history, EDGE).astype(np.int64)], _looked_up(self.histories, self.weights, history)[0])
        return out


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the wanted keys, 0 for those that are not among the sorted ``keys``; and which are."""
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return np.where(found, values[at], 0.0), found


def _text_scores(documents: DataFrame, model: Model, parts: int) -> DataFrame:
    """Rows of two kinds: what each text scores by known words and common bigrams, and packed requests for the rest by part."""
    key = documents.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        base, own = base_score(model.counts, model), np.log10(word_chance(model.counts, model))

        def record(doc: pa.Array, row: pa.Array, numbers=((), (), (), ()), part=(), pairs=None, blob=()) -> pa.RecordBatch:
            n, m = len(doc), len(blob)
            columns = [pa.concat_arrays([x, pa.nulls(m, x.type)]) for x in (doc, row, *(pa.array(x, pa.float64()) for x in numbers))]
            columns += [pa.array(part, pa.int64()), pa.array([None] * n + [pairs] * m, pa.bool_()), pa.array([None] * n + list(blob), pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "part", "pairs", "blob"])

        def requests(none: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            history, word, row = (np.concatenate(x) for x in zip(*held))
            held.clear()
            rare = word >= _CODES
            asked = [(_part(word[rare], parts), [word[rare], row[rare]]), (_place(history, word, model, parts), [*_joined(history, word), row])]
            del history, word, row, rare
            for pairs in (False, True):
                found = list(_tallied(*asked.pop(0)))
                yield record(none.column("doc_id"), none.column("row"), part=[p for p, _ in found], pairs=pairs, blob=[b for _, b in found])

        for rows in slices(batches, limit=SMALL_SLICE):
            history, word, offsets = _codes(rows.column("text"), model)
            number = rows.column("row").to_numpy()
            token_row = np.repeat(number, np.diff(offsets))
            gain, asked = np.zeros(len(word)), np.ones(len(word), bool)
            common = np.flatnonzero((history < model.common) & (word < model.common))
            gain[common], found = _looked_up(model.pairs, model.gains, _pair_keys(history[common], word[common]))
            asked[common] = ~found
            rare = word >= _CODES
            code = np.where(rare, 0, word).astype(np.int64)
            held.append((history[asked], word[asked], token_row[asked]))
            size += len(word)
            score = np.where(rare, 0.0, own[code]) + gain
            numbers = (np.diff(offsets), sums(~rare & (model.counts[code] > 0), offsets), sums(np.where(rare, 0.0, base[code]), offsets), sums(score, offsets))
            yield record(rows.column("doc_id"), rows.column("row"), numbers, part=number % parts)
            if size > _HELD_TOKENS:
                yield from requests(rows.slice(0, 0))
                size = 0
        if held:
            yield from requests(rows.slice(0, 0))

    schema = f"doc_id {key}, row long, n_tokens double, n_known double, base_score double, score double, part long, pairs boolean, blob binary"
    return documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(scan, schema)


def _sums_by_row(row: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    rows, at = np.unique(row, return_inverse=True)
    return rows, *(np.bincount(at, v, len(rows)) for v in values)


def score_texts(documents: DataFrame, model: Model, vocabulary: DataFrame, pairs: DataFrame, parts: int) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every text.

    Each part of the tables answers the requests of all texts at once, with sums per text. Sums of neighbouring
    texts travel together to where the texts' own rows are. Null and empty texts are a single end. Rows that repeat a doc_id stay apart.
    """
    names = ["n_known", "base_score", "score"]

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        texts = asked.filter(pc.is_null(asked.column("blob"))).drop_columns(["part", "pairs", "blob"])
        group, packed, found = [], [], []
        wanted = asked.filter(pc.is_valid(asked.column("blob"))).select(["pairs", "blob"]).to_pylist()
        if wanted:
            tables = known.select(["pairs", "blob"]).to_pylist()
            part = Part.read(next((t["blob"] for t in tables if not t["pairs"]), None), [t["blob"] for t in tables if t["pairs"]], model)
        for request in wanted:
            if request["pairs"]:
                first, second, row, times = _columns(request["blob"], 4)
                values = (np.zeros(len(row)), np.zeros(len(row)), part.pair_values(*_split(first, second), model))
            else:
                word, row, times = _columns(request["blob"], 3)
                values = part.word_values(word, model)
            found.append(_sums_by_row(row, *(v * times for v in values)))
        if wanted:
            row, n_known, *scores = _sums_by_row(*(np.concatenate(x) for x in zip(*found)))
            whole = [row, *(np.rint(v).astype(np.int64) for v in (n_known, *(s * _STEPS for s in scores)))]
            cuts = [0, *(np.flatnonzero(np.diff(row // _ROWS_TOGETHER)) + 1).tolist(), len(row)]
            for a, b in zip(cuts, cuts[1:]):
                group.append(int(row[a]) // _ROWS_TOGETHER)
                packed.append(_blob(*(column[a:b] for column in whole)))
        rows = texts.column("row").to_numpy() // _ROWS_TOGETHER
        columns = {"group": pa.array([*rows.tolist(), *group], pa.int64())}
        for name in texts.column_names:
            column = texts.column(name).combine_chunks()
            columns[name] = pa.chunked_array([column, pa.nulls(len(group), column.type)]).combine_chunks()
        return pa.table(columns | {"sums": pa.array([None] * len(rows) + packed, pa.binary())})

    def total(rows: pa.Table) -> pa.Table:
        texts = rows.filter(pc.is_null(rows.column("sums")))
        number = texts.column("row").to_numpy()
        order = np.argsort(number)
        more = np.zeros((3, len(number)))
        for blob in rows.column("sums").drop_null().to_pylist():
            row, *part = _columns(blob, 4)
            more[:, order[np.searchsorted(number, row.view(np.int64), sorter=order)]] += np.stack(part) / [[1], [_STEPS], [_STEPS]]
        whole = {"n_tokens": texts.column("n_tokens").to_numpy()} | {k: texts.column(k).to_numpy() + m for k, m in zip(names, more)}
        return pa.table({"doc_id": texts.column("doc_id")} | {k: v.round().astype(np.int64) if k.startswith("n_") else v for k, v in whole.items()})

    asked = _text_scores(documents, model, parts)
    known = vocabulary.select("part", F.lit(False).alias("pairs"), "blob").unionByName(pairs.select("part", F.lit(True).alias("pairs"), "blob"))
    key = documents.schema["doc_id"].dataType.simpleString()
    answers = asked.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(
        answer, f"group long, doc_id {key}, row long, n_tokens double, n_known double, base_score double, score double, sums binary"
    )
    return answers.groupBy("group").applyInArrow(total, f"doc_id {key}, n_tokens long, n_known long, base_score double, score double")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model learned from those that are not held out (crc32 of the id as text, modulo 5, is 1)."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    parts = max(12, (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _PART_BYTES)
    model, vocabulary, pairs = train(documents.where(~_is_held_out()), parts)
    return score_texts(documents, model, vocabulary, pairs, parts).select(
        "doc_id", _is_held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
