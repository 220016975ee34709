"""Find and remove text that repeats benchmark items.

The normalised words of all items form one suffix automaton. Documents stream
through it word by word, which keeps the length of the longest item passage that ends at
each word. A passage counts when it reaches the window length, or covers an item
that is shorter than a window. Documents with too large a share of such words lose
these spans, or go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import SMALL_SLICE, slices, split_words
from tickline.sources.tables import fresh_location, read_table

#: Words outside letters, digits and non-ASCII bytes separate.
_OUTSIDE = np.zeros(256, bool)
_OUTSIDE[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True

#: Item words in one automaton; more items make more automata, each with a pass of its own over the documents.
BLOCK_WORDS = 200_000


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that own each window."""

    def __init__(self, items: list[list[int]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        owners: dict[int, set[int]] = {}
        self.shortest = min((min(len(words), window) for words in items if words), default=window)
        for item, words in enumerate(items):
            last = 0
            for word in words:
                last = self._extended(last, word)
                owners.setdefault(last, set()).add(item)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            if self.length[up] >= window and state in owners:
                owners.setdefault(up, set()).update(owners[state])
        self.owners = owners
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(items):
            if 0 < len(words) < window:
                state = 0
                for word in words:
                    state = self.next[state][word]
                self.short.setdefault(state, []).append((len(words), item))
        self.short_up = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short_up[state] = state if state in self.short else self.short_up[self.link[state]]

    def _copy(self, source: int, length: int) -> int:
        self.next.append(dict(self.next[source]))
        self.link.append(self.link[source])
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly the passages that extend ``state`` by ``word``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._copy(target, self.length[state] + 1)
        self.link[target] = clone
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        self.next.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        new, state = len(self.link) - 1, last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, last word, items) of every window occurrence in ``words``."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            else:
                length = 0
            if length >= self.window:
                top = state
                while self.length[self.link[top]] >= self.window:
                    top = self.link[top]
                yield at - self.window + 1, at, self.owners[top]
            mark = self.short_up[state]
            while mark:
                for size, item in self.short[mark]:
                    if size <= length:
                        yield at - size + 1, at, {item}
                mark = self.short_up[self.link[mark]]


@lru_cache(maxsize=2)
def _automaton(block: tuple[bytes, ...], window: int) -> tuple[np.ndarray, ItemAutomaton]:
    hashes = [np.frombuffer(x, np.uint64) for x in block]
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    return vocabulary, ItemAutomaton([np.searchsorted(vocabulary, x).tolist() for x in hashes], window)


def _item_blocks(items: DataFrame) -> Iterator[tuple[list, tuple[bytes, ...]]]:
    """Item ids and word hashes, in blocks of bounded size; rows arrive one partition at a time."""
    ids, block, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = split_words(pa.array([row.text], pa.string()), outside=_OUTSIDE).hashes()
        if size and size + len(words) > BLOCK_WORDS:
            yield ids, tuple(block)
            ids, block, size = [], [], 0
        ids.append(row.item_id)
        block.append(words.tobytes())
        size += len(words)
    yield ids, tuple(block)


def mark_contamination(documents: DataFrame, items: DataFrame, window: int = 13, cut: bool = False) -> tuple[DataFrame, str]:
    """Add one struct column to ``documents``; returns the frame and the new column's name.

    The struct has n_words, n_hit (words inside any occurrence of an item window), ``spans``
    (first and last word of each maximal hit run), ``items`` (ids of the items met) and
    ``kept_text``, the text without its hit spans if ``cut`` is set. Null and empty texts
    have no words. Items without words never match. Other columns stay as they are. Every row is judged by
    its own text, also if it repeats another row or its doc_id; an item_id listed twice counts once.
    """
    name = "contamination"
    while name in documents.columns:
        name += "_"
    key = items.schema["item_id"].dataType.simpleString()
    kind = f"struct<n_words:long,n_hit:long,spans:array<int>,items:array<{key}>,kept_text:string>"
    out = documents.withColumn(name, F.lit(None).cast(kind))
    schema, spark = out.schema, documents.sparkSession
    for number, (ids, block) in enumerate(_item_blocks(items)):
        if number:  # finish the pass before, so that a task never holds more than one automaton
            path = fresh_location(spark, "contamination")
            out.write.parquet(path)
            out = spark.read.schema(schema).parquet(path)
        out = out.mapInArrow(_scanner(name, ids, block, window, cut), schema)
    return out, name


def _scanner(name: str, ids: list, block: tuple[bytes, ...], window: int, cut: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, automaton = _automaton(block, window)
        for rows in slices(batches, limit=SMALL_SLICE):
            place = rows.schema.get_field_index(name)
            column = rows.column(place)
            found = _marks(rows.column("text"), column.to_pylist() if column.null_count < len(column) else None, vocabulary, automaton, ids, cut)
            arrays = [pa.array(found, column.type) if i == place else rows.column(i) for i in range(rows.num_columns)]
            yield pa.RecordBatch.from_arrays(arrays, schema=rows.schema)

    return scan


def _marks(text: pa.Array, earlier: list | None, vocabulary: np.ndarray, automaton: ItemAutomaton, ids: list, cut: bool) -> list[dict]:
    words = split_words(text, outside=_OUTSIDE)
    hashes, n = words.hashes(), len(words.start)
    edge = np.zeros(n + 2, np.int64)
    met: dict[int, set] = {}
    if len(vocabulary) and n:
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = np.zeros(n + 2, bool)
        known[1:-1] = vocabulary[at] == hashes
        border = np.zeros(n + 1, bool)
        border[words.first()] = True
        begins = np.flatnonzero(known[1:] & (~known[:-1] | border))
        ends = np.flatnonzero(known[:-1] & (~known[1:] | border))
        long = ends - begins >= automaton.shortest
        for a, b in zip(begins[long].tolist(), ends[long].tolist()):
            for first, last, items in automaton.matches(at[a:b].tolist()):
                edge[a + first] += 1
                edge[a + last + 1] -= 1
                met.setdefault(int(words.doc[a]), set()).update(ids[i] for i in items)
    first = words.first().tolist()
    hit = np.cumsum(edge)[:n] > 0
    out = []
    for doc in range(len(text)):
        a, b = first[doc], first[doc + 1]
        before = earlier[doc] if earlier else None
        if doc not in met and not (before and before["n_hit"]):
            out.append({"n_words": b - a, "n_hit": 0, "spans": [], "items": [], "kept_text": text[doc].as_py() if cut else None})
            continue
        own = np.zeros(b - a + 2, bool)
        own[1:-1] = hit[a:b]
        for x, y in zip(before["spans"][::2], before["spans"][1::2]) if before else ():
            own[x + 1 : y + 2] = True
        begins, ends = np.flatnonzero(own[1:] & ~own[:-1]), np.flatnonzero(own[:-1] & ~own[1:]) - 1
        kept = None
        if cut:
            raw, shift = text[doc].as_py().encode(), int(words.offsets[doc])
            stops = [0, *(int(words.end[a + y]) - shift for y in ends)]
            starts = [*(int(words.start[a + x]) - shift for x in begins), len(raw)]
            kept = b"".join(raw[x:y] for x, y in zip(stops, starts)).decode()
        out.append({
            "n_words": b - a, "n_hit": int(own.sum()), "spans": np.stack([begins, ends], 1).ravel().tolist(),
            "items": sorted(met.get(doc, set()) | set(before["items"] if before else ()), key=str), "kept_text": kept,
        })
    return out


def is_contaminated(mark: str, share: float = 0.05):
    """Whether hit words make up at least ``share`` of a marked document."""
    return (F.col(f"{mark}.n_hit") > 0) & (F.col(f"{mark}.n_hit") * round(1 / share) >= F.col(f"{mark}.n_words"))


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """Documents in which benchmark passages make up less than ``share`` of the words, unchanged."""
    marked, mark = mark_contamination(documents, items, window)
    return marked.where(~is_contaminated(mark, share)).select(*documents.columns)


def cut_contaminated(documents: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """All documents; those that ``drop_contaminated`` rejects lose their benchmark passages instead."""
    marked, mark = mark_contamination(documents, items, window, cut=True)
    text = F.when(is_contaminated(mark, share), F.col(f"{mark}.kept_text")).otherwise(F.col("text"))
    return marked.withColumn("text", text).select(*documents.columns)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13-word passages of the benchmark items, and which items."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked, mark = mark_contamination(documents, read_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.transform(f"{mark}.items", lambda x: x.cast("string")))
    return marked.select(
        "doc_id", f"{mark}.n_words", f"{mark}.n_hit", F.size(f"{mark}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), is_contaminated(mark).alias("contaminated"),
    )
