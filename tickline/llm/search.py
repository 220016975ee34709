"""Rank documents for many queries by how well their words match, exactly, without scoring every pair.

What a term adds to a score is its weight times its impact in the document. Each document's impacts are folded into a short
sketch: terms are hashed to its places, and every place keeps the largest impact it gets. A query's weights times the
sketch can't be below the true score, and one matrix product gives these bounds for a whole batch of documents
and queries. For each query, documents are then scored exactly in the order of their bounds, until no bound is left
that reaches the lowest score among the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.arrays import slices, split_words, sums
from tickline.sources.tables import fresh_location, read_table

#: Places of a sketch, query terms looked up in one pass over the documents, and documents scored between two looks at the bounds.
WIDTH = 512
BLOCK_TERMS = 500_000
_STEP = 64
#: Room for rounding in the single-precision bounds.
_MARGIN = np.float32(1.0001)
#: Terms are separated by anything but letters, digits and non-ASCII bytes.
_OUTSIDE = np.zeros(256, bool)
_OUTSIDE[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True
_ENTIRE = {"documents": -1, "terms": -2}


@dataclass
class Queries:
    """Queries of one block: their numbers, the distinct terms of all, and where each query's places in ``terms`` begin."""

    numbers: np.ndarray
    terms: np.ndarray
    at: np.ndarray
    places: np.ndarray


def _query_terms(queries: DataFrame) -> DataFrame:
    """query (a number), item_id, n and the distinct term hashes of every query, in a written table."""
    key = queries.schema["item_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = split_words(rows.column("text"), outside=_OUTSIDE)
            hashes, first = words.hashes(), words.first().tolist()
            own = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays(
                [rows.column("item_id"), pa.array([len(x) for x in own], pa.int64()), pa.array([x.tobytes() for x in own], pa.binary())], ["item_id", "n", "terms"]
            )

    path = fresh_location(queries.sparkSession, "query-terms")
    found = queries.select("item_id", "text").mapInArrow(scan, f"item_id {key}, n long, terms binary")
    found.withColumn("query", F.monotonically_increasing_id()).write.parquet(path)
    return queries.sparkSession.read.parquet(path)


def _blocks(terms: DataFrame) -> Iterator[Queries]:
    """All queries with terms, in blocks of about ``BLOCK_TERMS``; only one block is held at a time."""
    blocks = max(1, -(-(terms.agg(F.sum("n")).first()[0] or 0) // BLOCK_TERMS))
    for block in range(blocks):
        rows = terms.where((F.col("n") > 0) & (F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)).select("query", "terms").collect()
        if rows:
            own = [np.frombuffer(r.terms, np.uint64) for r in rows]
            vocabulary, places = np.unique(np.concatenate(own), return_inverse=True)
            yield Queries(np.array([r.query for r in rows]), vocabulary, np.cumsum([0, *map(len, own)]), places)


class _Terms:
    """Occurrences of query terms in a batch of documents: one entry per document and term."""

    def __init__(self, text: pa.Array, vocabulary: np.ndarray):
        words = split_words(text, outside=_OUTSIDE)
        self.n = np.diff(words.first())
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        asked = vocabulary[place] == hashes
        keys = np.sort(words.doc[asked] * len(vocabulary) + place[asked])
        begin = np.flatnonzero(np.diff(keys, prepend=-1))
        self.times = np.diff(np.append(begin, len(keys)))
        self.doc, self.term = np.divmod(keys[begin], len(vocabulary))


def _corpus_counts(documents: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """In how many documents each query term is, by its place; and under -1 and -2 all documents with terms, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, filled, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for rows in slices(batches):
            found = _Terms(rows.column("text"), vocabulary)
            held += np.bincount(found.term, minlength=len(vocabulary))
            filled, length = filled + int((found.n > 0).sum()), length + int(found.n.sum())
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*_ENTIRE.values(), *term.tolist()], pa.int64()), pa.array([filled, length, *held[term].tolist()], pa.int64())], ["term", "n"]
        )

    return dict(map(tuple, documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))


def _best_of_task(documents: DataFrame, queries: Queries, counts: dict[int, int], top: int) -> DataFrame:
    """query, doc_id and score of each query's ``top`` documents in every task."""
    total, length = (counts.get(_ENTIRE[k], 0) for k in ("documents", "terms"))
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(queries.terms))], np.int64)
    place = (queries.terms % np.uint64(WIDTH)).astype(np.int64)
    key = documents.schema["doc_id"].dataType

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        amounts = np.zeros((WIDTH, len(queries.numbers)), np.float32)
        np.add.at(amounts, (place[queries.places], np.repeat(np.arange(len(queries.numbers)), np.diff(queries.at))), weight[queries.places])
        own_weight = np.zeros(len(queries.terms), np.int64)
        best: list[pa.Table | None] = [None] * len(queries.numbers)
        least = np.ones(len(queries.numbers), np.int64)
        for rows in slices(batches):
            found = _Terms(rows.column("text"), queries.terms)
            norm = np.array([50 + 50 * n * total // length for n in found.n.tolist()], np.int64) if length else found.n
            impact = 1_000_000_000 * found.times // (1000 * found.times + 20 * norm[found.doc])
            sketch = np.zeros(rows.num_rows * WIDTH, np.int64)
            np.maximum.at(sketch, found.doc * WIDTH + place[found.term], impact)
            bounds = (sketch.reshape(-1, WIDTH).astype(np.float32) @ amounts) * _MARGIN
            first = np.searchsorted(found.doc, np.arange(rows.num_rows + 1))
            for query in np.flatnonzero((bounds >= least).any(axis=0)).tolist():
                terms = queries.places[queries.at[query] : queries.at[query + 1]]
                own_weight[terms] = weight[terms]
                open_docs = np.flatnonzero(bounds[:, query] >= least[query])
                open_docs = open_docs[np.argsort(-bounds[open_docs, query], kind="stable")]
                while len(open_docs):
                    now, open_docs = open_docs[:_STEP], open_docs[_STEP:]
                    size = first[now + 1] - first[now]
                    stop = np.cumsum(size)
                    at = np.repeat(first[now] - stop + size, size) + np.arange(stop[-1])
                    score = sums(own_weight[found.term[at]] * impact[at], np.append(0, stop))
                    good = score >= least[query]
                    if good.any():
                        best[query] = _merged(best[query], rows.column("doc_id").take(pa.array(now[good])), score[good], top)
                        if best[query].num_rows == top:
                            least[query] = best[query]["score"][-1].as_py()
                            open_docs = open_docs[bounds[open_docs, query] >= least[query]]
                own_weight[terms] = 0
        for query, table in zip(queries.numbers.tolist(), best):
            if table is not None:
                table = table.combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * table.num_rows, pa.int64()), *(c.combine_chunks() for c in table.columns)], ["query", "doc_id", "score"]
                )

    return documents.select("doc_id", "text").mapInArrow(rank, f"query long, doc_id {key.simpleString()}, score long")


def _merged(best: pa.Table | None, ids: pa.Array, score: np.ndarray, top: int) -> pa.Table:
    """The ``top`` rows by score, ties by doc_id, with the new ones among them."""
    both = pa.table({"doc_id": ids, "score": pa.array(score)})
    both = pa.concat_tables([best, both]) if best is not None else both
    order = pc.sort_indices(both, sort_keys=[("score", "descending"), ("doc_id", "ascending")], null_placement="at_end")
    return both.take(order[:top])


def search_documents(documents: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents for every row of ``queries`` (item_id and text).

    Rare terms weigh more, repeated ones add less each time, and long documents count less. Only scores above zero are
    listed, ties by ascending doc_id, null ids last. Null texts have no terms. Repeated documents are ranked one by one, and a repeated query gets its list
    again. Empty tables give no rows.
    """
    terms = _query_terms(queries)
    schema = f"query long, doc_id {documents.schema['doc_id'].dataType.simpleString()}, score long"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in _blocks(terms):
        found = found.unionByName(_best_of_task(documents, block, _corpus_counts(documents, block.terms), top))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(terms.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item's words."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
