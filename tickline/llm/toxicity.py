"""Toxic text by compression distance.

Two zstandard dictionaries share a part learned from ordinary text and differ in a short part in
front: phrases that recur in toxic samples, or ordinary text of the same length.
A window of text that compresses better with the first holds such phrases. How much
better, over all windows of a document, gives a score that held-back samples calibrate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.arrays import slices
from tickline.sources.tables import read_table

#: Labelled documents that the model learns from: at most so many per class, each of at most so many bytes.
TOXIC_SAMPLES, ORDINARY_SAMPLES, SAMPLE_BYTES = 1_500, 3_500, 20_000

WINDOW, OVERLAP, LEVEL = 64, 8, 6
SHARED_BYTES = 16_384
#: Length of the byte strings compared between the classes, and how much likelier a telling one is in toxic samples.
_GRAM, _TELLING = 6, 8.0
#: Phrases cover each toxic sample so often, unless they would occur in under a hundredth of the samples.
_COVER = 6

_WORDLESS = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


class Model(NamedTuple):
    """Dictionary contents, and weights of the calibrated score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def plain(text: str | None) -> bytes:
    """Lower-case words with single spaces between and around them."""
    return b" %b " % b" ".join((text or "").encode().translate(_WORDLESS).split())


def _grams(text: bytes) -> set[bytes]:
    return {text[i : i + _GRAM] for i in range(len(text) - _GRAM + 1)}


def telling_phrases(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Short strings that recur in toxic samples but hardly in ordinary ones, most useful first."""
    inside, outside = Counter(g for t in toxic for g in _grams(t)), Counter(g for t in ordinary for g in _grams(t))
    least = max(2, len(toxic) / 50)
    telling = {g for g, n in inside.items() if n >= least and n / len(toxic) > _TELLING * (outside[g] / len(ordinary) + 0.002)}
    open_grams, missing = [_grams(t) & telling for t in toxic], [_COVER] * len(toxic)
    phrases = []
    while counts := Counter(g for grams, left in zip(open_grams, missing) if left > 0 for g in grams):
        gram, found = min(counts.items(), key=lambda x: (-x[1], x[0]))
        if found < max(2, len(toxic) / 100):
            break
        phrase = _extended(gram, [t for t, grams in zip(toxic, open_grams) if gram in grams])
        phrases.append(phrase)
        known = _grams(phrase)
        for i, grams in enumerate(open_grams):
            missing[i] -= gram in grams
            grams -= known
    return phrases


def _extended(phrase: bytes, texts: list[bytes]) -> bytes:
    """The phrase with the neighbouring bytes that most of its occurrences share."""
    while len(phrase) < 14:
        before, after, n = Counter(), Counter(), 0
        for text in texts:
            at = text.find(phrase)
            while at >= 0:
                n += 1
                before[text[max(0, at - 1) : at]] += 1
                after[text[at + len(phrase) : at + len(phrase) + 1]] += 1
                at = text.find(phrase, at + 1)
        (left, many), (right, more) = before.most_common(1)[0], after.most_common(1)[0]
        if max(many, more) < 0.6 * n or not (right if more >= many else left):
            break
        phrase = phrase + right if more >= many else left + phrase
    return phrase


@lru_cache(maxsize=2)
def _compressors(model: Model) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        for d in (model.ordinary, model.toxic)
    ]


def features(text: bytes, model: Model) -> tuple[float, ...]:
    """How much shorter the windows of a plain text get with the toxic dictionary."""
    ordinary, toxic = _compressors(model)
    windows = [text[i : i + WINDOW + OVERLAP] for i in range(0, max(1, len(text) - OVERLAP), WINDOW)]
    gain = np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows])
    up = np.maximum(gain, 0)
    return 1.0, up.mean(), np.sqrt(np.maximum(up - 1, 0).mean()), up.max() / 4, (up >= 3).mean(), np.log(len(gain)) / 4


def train(toxic: list[str], ordinary: list[str]) -> Model | None:
    """Learn dictionaries from one half of each class and the score from the other; None without enough samples."""
    toxic, ordinary = ([*dict.fromkeys(map(plain, texts))] for texts in (toxic, ordinary))
    if min(len(toxic), len(ordinary)) < 8:
        return None
    phrases = b"".join(reversed(telling_phrases(toxic[::2], ordinary[::2])))
    pieces = [t[i : i + 200] for t in ordinary[::2] for i in range(0, len(t), 200)]
    size = SHARED_BYTES + len(phrases)
    try:
        learned = zstandard.train_dictionary(size, pieces, k=64, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        learned = b"".join(pieces)
    learned = learned[-size:].rjust(len(phrases) + 8)
    shared = learned[len(phrases) :]
    model = Model(learned[: len(phrases)] + shared, phrases + shared, ())
    x = np.array([features(t, model) for t in [*toxic[1::2], *ordinary[1::2]]])
    y = np.repeat([1.0, 0.0], [len(toxic[1::2]), len(ordinary[1::2])])
    return model._replace(weights=tuple(_logistic(x, y)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w


def score(text: str | None, model: Model | None) -> float:
    """Chance from 0 to 1 that a text is toxic; a text without words has that of an empty one."""
    if model is None:
        return 0.0
    return float(1 / (1 + np.exp(-np.clip(np.dot(features(plain(text), model), model.weights), -30, 30))))


def train_on_labels(documents: DataFrame, labels: DataFrame) -> Model | None:
    """Learn from a bounded sample of the labelled documents that are not held out.

    Held out are those whose crc32 of the doc_id as text is divisible by five. Labels
    choose the samples by a hash of their id; texts are only read for the chosen ones.
    """
    open_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1) AND crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 != 0")
    texts = {}
    for toxic, size in ((1, TOXIC_SAMPLES), (0, ORDINARY_SAMPLES)):
        chosen = open_labels.where(F.col("toxic") == toxic).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.octet_length("text") <= SAMPLE_BYTES)
        texts[toxic] = [r.text for r in sorted(rows.collect(), key=lambda r: r.doc_id)]
    return train(texts[1], texts[0])


def with_scores(documents: DataFrame, model: Model | None) -> tuple[DataFrame, str]:
    """Add each document's score in a new column, whose name is returned too.

    Every row is scored by its own text, so repeated rows get equal scores; null texts count as empty.
    """
    name = "toxic_score"
    while name in documents.columns:
        name += "_"
    out = documents.withColumn(name, F.lit(0.0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            scores = pa.array([score(t, model) for t in rows.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], scores], schema=rows.schema)

    return out.mapInArrow(scan, out.schema), name


def drop_toxic(documents: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Documents that score below ``limit``, unchanged. Without labels of both classes nothing is dropped."""
    scored, name = with_scores(documents, train_on_labels(documents, labels))
    return scored.where(F.col(name) < limit).select(*documents.columns)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored, name = with_scores(documents, train_on_labels(documents, read_table(spark, tables_dir, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), F.col(name).alias("score"), (F.col(name) >= 0.5).cast("int").alias("predicted"))
