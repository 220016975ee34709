import collections
import math
import re

import numpy as np

from tests.llm.helpers import documents, save_tables
from tickline.llm import search


def plain_terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(texts, items, top=50):
    found = [collections.Counter(plain_terms(t)) for t in texts]
    total = sum(1 for c in found if c)
    length = sum(sum(c.values()) for c in found)
    held = collections.Counter(t for c in found for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
    out = set()
    for item, text in items:
        scores = []
        for doc, c in enumerate(found):
            norm = 50 + 50 * sum(c.values()) * total // length
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * norm)) for t in set(plain_terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def made_up_corpus():
    rng = np.random.default_rng(8)
    vocabulary = [f"W{i}é" for i in range(300)]
    share = 1 / np.arange(1, 301)
    share /= share.sum()
    texts = [("-" if i % 2 else "\n").join(rng.choice(vocabulary, rng.integers(1, 120), p=share)) for i in range(700)]
    texts += [texts[3]] * 80 + [None, "", "--", "word " * 30_000, " ".join(vocabulary * 3)]
    items = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 30), p=share))) for i in range(40)]
    return texts, items + [(40, texts[3]), (41, None), (42, "?"), (43, "unheard of"), (44, texts[3]), (45, " ".join(vocabulary))]


def test_rankings_equal_a_brute_force_version(spark, scratch, monkeypatch):
    texts, items = made_up_corpus()
    folder = save_tables(
        scratch, documents=documents(spark, texts).repartition(6), benchmark=spark.createDataFrame(items, "item_id long, text string")
    )
    want = plain_ranking(texts, items)
    assert set(map(tuple, search.documents_for_items(spark, folder).collect())) == want
    monkeypatch.setattr(search, "BLOCK_TERMS", 100)  # many blocks of queries
    assert set(map(tuple, search.documents_for_items(spark, folder).collect())) == want


def test_empty_tables_null_ids_and_other_columns(spark):
    rows = documents(spark, ["a b", "a b", "c", None]).selectExpr("nullif(doc_id, 0) AS doc_id", "text", "'x' AS query", "1 AS score")
    items = spark.createDataFrame([("x", "a", 1), ("x", "a", 2), (None, "c", 3)], "item_id string, text string, rank int")
    got = [tuple(r)[:3] for r in search.search_documents(rows, items).collect()]
    assert sorted(got, key=str) == sorted([("x", 1, 1), ("x", 2, None)] * 2 + [(None, 1, 2)], key=str)
    assert search.search_documents(rows.limit(0), items).count() == 0
    assert search.search_documents(rows, items.limit(0)).count() == 0
