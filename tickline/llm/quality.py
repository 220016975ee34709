"""Quality rules: plain counts, and how far a text's character and word habits are from its language.

A document's character classes and common words form two histograms. Each is compared with that
of all documents of the same language by Jensen-Shannon distance. Histograms of few
words say little, so each comparison has a least length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import SPACE, Hasher, mixed, slices, split_words, sums
from tickline.sources.tables import fresh_location, read_table

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

#: Character classes: lower case, upper case, digits, sentence marks, other ASCII signs, further letters.
_CLASS = np.full(256, 4, np.uint8)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[list(b".,;:!?'\"()-")] = 3
_CLASS[128:] = 5
CLASSES = 6

#: Frequent words of English, German, French and Spanish; all others share one class.
COMMON_WORDS = (
    "the of and to in a is that it for on was with as be by this are from or "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et des en un une du que qui dans est pour par sur pas plus au ce "
    "el los las del y se una por con no su al lo como más pero sus para es"
).split()

#: Largest distances from the language, and the fewest words for which each is asked.
CLASS_DISTANCE, CLASS_WORDS = 0.25, 50
COMMON_DISTANCE, COMMON_LEAST = 0.30, 100

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(doc: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once within its document."""
    keys = mixed(keys + mixed(doc.astype(np.uint64)))
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _distinct(doc: np.ndarray, keys: np.ndarray, documents: int) -> np.ndarray:
    """Number of different keys of each document."""
    keys = mixed(keys + mixed(doc.astype(np.uint64)))
    return np.bincount(doc[np.unique(keys, return_index=True)[1]], minlength=documents)


def text_counts(text: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The plain counts of each text, its character classes and its common words."""
    words = split_words(text, lower=False)
    n, first = len(text), words.first()
    inside = ~SPACE[words.data]
    hashes = Hasher(words.data)
    of_word = hashes.of(words.start, words.end)
    out = {
        "n_words": np.diff(first),
        "word_chars": sums(inside & ((words.data & 0xC0) != 0x80), words.offsets),
        "n_symbols": sums(_SYMBOLS[words.data], words.offsets),
    }
    breaks = np.flatnonzero(words.data == 10)
    start = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    start = start[start < len(words.data)]
    stop = np.append(start[1:], len(words.data))[: len(start)]
    ended = words.data[stop - 1] == 10
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, start)
    line_doc = np.searchsorted(words.offsets, start, "right")[filled] - 1
    lines = hashes.of(start[filled], (stop - ended)[filled])
    out["n_dup_lines"] = np.bincount(line_doc, minlength=n) - _distinct(line_doc, lines, n)
    whole = np.flatnonzero(words.doc[2:] == words.doc[:-2]) if len(of_word) > 2 else np.zeros(0, np.int64)
    triple = mixed(mixed(of_word[whole]) + of_word[whole + 1]) + of_word[whole + 2]
    twice = whole[_repeated(words.doc[whole], triple)]
    covered = np.zeros(len(of_word), bool)
    for k in range(3):
        covered[twice + k] = True
    out["n_repeat_words"] = sums(covered, first)
    signs = inside & ((words.data & 0xC0) != 0x80)
    kinds = _CLASS[words.data]
    classes = np.stack([sums(signs & (kinds == k), words.offsets) for k in range(CLASSES)], 1)
    listed = split_words(pa.array([" ".join(COMMON_WORDS)])).hashes()
    order = np.argsort(listed)
    lower = split_words(text).hashes()
    at = np.minimum(np.searchsorted(listed[order], lower), len(listed) - 1)
    common = np.flatnonzero(listed[order][at] == lower)
    size = len(listed) + 1
    found = np.bincount(words.doc[common] * size + order[at[common]], minlength=n * size).reshape(n, size)
    found[:, -1] = out["n_words"] - found.sum(1)
    return out, classes, found


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, lang, the plain counts, and the histograms ``classes`` and ``common`` of every document."""
    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, lang string, {', '.join(f'{c} long' for c in _COUNTS)}, classes array<int>, common array<int>"

    def rows_of(table: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32), pa.array(table.ravel().astype(np.int32)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            counts, classes, common = text_counts(rows.column("text"))
            arrays = [rows.column("doc_id"), rows.column("lang"), *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS), rows_of(classes), rows_of(common)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang", *_COUNTS, "classes", "common"])

    return documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).mapInArrow(scan, schema)


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms; null if one is empty."""
    total = lambda h: F.aggregate(h, F.lit(0.0), lambda s, x: s + x)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def with_totals(t: Column) -> Column:
        terms = F.zip_with(a, b, lambda x, y: part(x / t["a"], y / t["b"]) + part(y / t["b"], x / t["a"]))
        return F.when((t["a"] > 0) & (t["b"] > 0), F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))))

    # bound as a lambda's argument, the totals are added up once and not for every bin
    return F.get(F.transform(F.array(F.struct(total(a).alias("a"), total(b).alias("b"))), with_totals), F.lit(0))


def judge(documents: DataFrame) -> DataFrame:
    """One row per document: the plain counts, both distances from its language, ``base_failed`` and ``kept``.

    Base rules reject texts of under 50 words, or with over half of the words in repeated three-word
    windows. The others are kept unless they are long enough to judge and too far from
    their language. A null language is a language of its own. Null and empty texts have no words.
    """
    spark = documents.sparkSession
    path = fresh_location(spark, "text-counts")
    measured(documents).write.parquet(path)
    counts = spark.read.parquet(path).withColumn("language", F.coalesce("lang", F.lit("")))
    summed = lambda name, size: F.array(*[F.sum(F.col(name)[i]).cast("double") for i in range(size)])
    normal = counts.groupBy("language").agg(
        summed("classes", CLASSES).alias("language_classes"), summed("common", len(COMMON_WORDS) + 1).alias("language_common")
    )
    as_double = lambda name: F.col(name).cast("array<double>")
    far = counts.join(normal, "language").select(
        "doc_id", *_COUNTS, distance(as_double("classes"), F.col("language_classes")).alias("class_distance"),
        distance(as_double("common"), F.col("language_common")).alias("common_distance"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd = ((F.col("n_words") >= CLASS_WORDS) & (F.col("class_distance") > CLASS_DISTANCE)) | (
        (F.col("n_words") >= COMMON_LEAST) & (F.col("common_distance") > COMMON_DISTANCE)
    )
    return far.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(odd, F.lit(False)))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain quality counts and the verdict of all rules for every document."""
    return judge(read_table(spark, tables_dir, "documents"))
