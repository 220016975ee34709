import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import DOCUMENT_SCHEMA, Scanned, documents, peak_mb, save_tables
from tickline.llm import language_model as lm


def tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def invented(seed, n):
    """Made-up sentences in which the next word often follows from the last."""
    rng = np.random.default_rng(seed)
    words = [f"W{i}é" for i in range(30)]
    out = []
    for _ in range(n):
        at, text = 0, []
        for _ in range(rng.integers(0, 70)):
            at = (at * 7 + 3) % 30 if rng.random() < 0.7 else int(rng.integers(30))
            text.append(words[at] if rng.random() < 0.9 else f"rare{rng.zipf(1.3) % 3000}")
        out.append(" \n".join(text))
    return out


def test_counts_and_base_score_equal_a_plain_version_and_the_model_beats_it(spark, scratch):
    texts = invented(1, 400) + [None, "", " ", "one", "never-seen-before", "W1é " * 30_000]
    rows = lm.language_model_scores(spark, save_tables(scratch, documents=documents(spark, texts))).collect()
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))}
    counts = Counter(t for i, text in enumerate(texts) if not held[i] for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    gain = 0
    assert sorted(r.doc_id for r in rows) == sorted(held)
    for r in rows:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (types + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 1e-9 and math.isfinite(r.score)
        gain += (r.score - r.base_score) * r.held_out * (r.n_tokens < 1000)
    assert gain > 0.1 * sum(r.n_tokens for r in rows if r.held_out and r.n_tokens < 1000)


def plain_katz(texts):
    """The chance of a word after a history, with a count of its own for every bigram; None is the edge, "?" any unknown word."""
    single, pairs = Counter(), Counter()
    for text in texts:
        own = tokens(text)
        single.update(own)
        pairs.update(zip([None, *own], own))
    of = lambda counts: np.array([0, *(sum(c == i for c in counts.values()) for i in range(1, lm.DISCOUNTED + 2))])
    less = lambda n, factors: n * (factors[n] if n <= lm.DISCOUNTED else 1)
    factors, pair_factors, total = lm.discounts(of(single)), lm.discounts(of(pairs)), sum(single.values())
    kept = sum(less(n, factors) for n in single.values()) / total
    unseen = max(1 - kept, 0.5 / (total + 1))
    chance = {w: less(n, factors) / total * (1 - unseen) / kept for w, n in single.items()} | {"?": unseen}
    after = {}
    for (h, w), n in pairs.items():
        after.setdefault(h, {})[w] = less(n, pair_factors)

    def rows(h):
        seen = after.get(h, {})
        share = sum(seen.values()) / max(single[h], 1)
        left = max(1 - share, 0.5 / (single[h] + 1))
        weight = left / (1 - sum(chance[w] for w in seen))
        return {w: seen[w] / single[h] * (1 - left) / share if w in seen else weight * c for w, c in chance.items()}

    return rows, chance


@pytest.mark.parametrize("share, known", [(1 / 2_000, 1e-6), (1 / 60, 1e-6), (1.0, 1e-6), (1 / 60, 1 / 200), (1.0, 1.0)])
def test_every_bigram_keeps_its_own_count(spark, scratch, monkeypatch, share, known):
    monkeypatch.setattr(lm, "COMMON_SHARE", share)
    monkeypatch.setattr(lm, "KNOWN_SHARE", known)
    monkeypatch.setattr(lm, "_HELD_TOKENS", 500)
    texts = invented(2, 300) + ["seldom pair"] * 9 + [None, "never-seen-before W1é"]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    rows, chance = plain_katz([t for t, out in zip(texts, held) if not out])
    after = {}
    for r in lm.language_model_scores(spark, save_tables(scratch, documents=documents(spark, texts))).collect():
        own = [w if w in chance else "?" for w in tokens(texts[r.doc_id])]
        for h in (None, *own[:-1]):
            if h not in after:
                after[h] = rows(h)
                assert sum(after[h].values()) == pytest.approx(1)
        assert r.score == pytest.approx(sum(math.log10(after[h][w]) for h, w in zip([None, *own], own)))


def test_discounts_of_smooth_and_of_few_counts():
    smooth = np.array([0, 1000, 400, 210, 130, 90, 65])
    assert ((lm.discounts(smooth)[1:] > 0) & (lm.discounts(smooth)[1:] < 1)).all()
    assert ((lm.discounts(np.array([0, 3, 0, 1, 0, 0, 0]))[1:] > 0)).all()
    pairs, own = np.array([[0, 0, 0], [9, 9, 9], [8, 0, 0], [1, 2, 0]]), np.array([0.5, 0.3, 0.1])
    kept = lm.discounted(pairs, lm.discounts(np.array([0, 1, 1, 0, 0, 0, 0])))
    factor, weight = lm.backed_off(pairs.sum(1), kept.sum(1), np.where(pairs > 0, own, 0).sum(1), 0.1)
    rows = np.where(np.c_[pairs, np.zeros(4)] > 0, factor[:, None] * np.c_[kept, np.zeros(4)], weight[:, None] * np.append(own, 0.1))
    assert np.allclose(rows.sum(1), 1) and (rows > 0).all() and np.allclose(rows[0], [0.5, 0.3, 0.1, 0.1])


def test_no_rows_and_only_held_out_rows(spark, scratch):
    rows = documents(spark, ["a b"]).limit(0)
    assert lm.language_model_scores(spark, save_tables(f"{scratch}/none", documents=rows)).count() == 0
    only = next(i for i in range(50) if zlib.crc32(str(i).encode()) % 5 == 1)
    got = lm.language_model_scores(spark, save_tables(f"{scratch}/held", documents=documents(spark, ["a b"], only))).collect()
    assert got[0].train_tokens == 0 and got[0].n_known == 0 and math.isfinite(got[0].score)


def test_asking_for_the_scores_of_a_batch_takes_little_memory(spark):
    model = lm.Model(np.zeros(0, np.uint64), np.array([0, 5]), np.ones(6), 1.0, 1e-7, 10**8, 10**6, np.ones(6), np.ones(2), np.ones(2))
    assert peak_mb(lm._text_scores(Scanned(spark.createDataFrame([], DOCUMENT_SCHEMA).schema), model, 12)) < 130


def test_requests_and_bigrams_take_few_bytes(spark):
    words = np.array([f"w{i:04}" for i in range(3_000)])[np.random.default_rng(7).integers(0, 3_000, (1_000, 300))]
    texts = documents(spark, [" ".join(row) for row in words]).coalesce(1)  # made-up words in no order
    model, _, pairs = lm.train(texts, 12)
    size = lambda frame: sum(len(r.blob) for r in frame.select("blob").where("blob IS NOT NULL").collect())
    assert size(lm._text_scores(texts, model, 12)) < 4 * words.size
    assert size(pairs) < 2 * words.size
