import hashlib
import re

import numpy as np

from tests.llm.helpers import documents, save_tables
from tickline.llm import decontaminate as d

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window=13):
    own, hit, met = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(window, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1) if w else ():
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                met.add(item_id)
    ids = hashlib.sha256(",".join(sorted(map(str, met))).encode()).hexdigest()
    return len(own), len(hit), len(met), ids, bool(hit) and 20 * len(hit) >= len(own)


def cases():
    rng = np.random.default_rng(3)
    draw = lambda n, k=12: " ".join(f"é{x}" if x % 3 else f"W{x}" for x in rng.integers(0, k, n))
    items = [(i, draw(n)) for i, n in enumerate([40, 25, 13, 14, 12, 5, 3, 60, 60])]
    items += [(20, None), (21, ""), (22, "..."), (23, items[0][1]), (24, items[0][1][20:]), (7, "Z9 z9")]
    texts = [draw(rng.integers(0, 80)) for _ in range(40)]
    for _, item in items[:9]:
        w = item.split()
        texts += [f"{draw(9, 99)} {'-- '.join(w[2:17]).upper().replace('É', 'é')}, {draw(20, 99)}", " ".join(w[:12]), item + item]
    return items, texts + [None, "", "?!", "z9 z9", "z9", "far " * 60_000 + items[0][1]]


def test_overlap_equals_a_brute_force_version(spark, scratch, monkeypatch):
    items, texts = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    folder = save_tables(scratch, documents=documents(spark, texts), benchmark=bench)
    want = {i: brute_force(t, items) for i, t in enumerate(texts)}
    assert {r[0]: tuple(r)[1:] for r in d.benchmark_overlap(spark, folder).collect()} == want
    monkeypatch.setattr(d, "BLOCK_WORDS", 90)
    assert {r[0]: tuple(r)[1:] for r in d.benchmark_overlap(spark, folder).collect()} == want


def test_documents_are_dropped_or_cut(spark):
    items, texts = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = documents(spark, texts).selectExpr("*", "1 AS contamination", "2 AS n_hit")
    bad = {i for i, t in enumerate(texts) if brute_force(t, items)[-1]}
    assert bad and {r.doc_id for r in d.drop_contaminated(rows, bench).collect()} == set(range(len(texts))) - bad
    cut = {r.doc_id: r.text for r in d.cut_contaminated(rows, bench).collect()}
    for i, text in enumerate(texts):
        if i not in bad:
            assert cut[i] == text
        else:
            assert len(words(cut[i])) == brute_force(text, items)[0] - brute_force(text, items)[1]


def test_no_items_or_no_documents(spark):
    bench = spark.createDataFrame([], "item_id long, text string")
    rows = documents(spark, ["a b c", None])
    assert d.drop_contaminated(rows, bench).count() == 2
    assert d.drop_contaminated(rows.limit(0), bench).count() == 0
