import hashlib

import numpy as np
import pyarrow as pa

from tests.llm.helpers import documents, save_tables
from tickline.llm import repeats
from tickline.llm.arrays import flat
from tickline.llm.repeats import _previous_smaller, anchored_stretches, drop_repeated_passages, previous_factors, without_repeats


def brute_force(texts, window=50):
    """Judge every window against all documents before it."""
    seen, out = set(), {}
    for doc in sorted(texts):
        raw = (texts[doc] or "").encode()
        starts = range(len(raw) - window + 1)
        gone = np.zeros(len(raw) + 1, bool)
        for i in starts:
            if raw[i : i + window] in seen:
                gone[i : i + window] = True
        seen.update(raw[i : i + window] for i in starts)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[doc] = (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def mixed_texts():
    rng = np.random.default_rng(12)
    word = lambda: "".join(rng.choice(list("abé日 \n"), rng.integers(1, 9)))
    passages = ["".join(word() for _ in range(n)) for n in rng.integers(8, 60, 12)]
    texts = []
    for _ in range(160):
        parts = [word() * int(rng.integers(1, 9)) for _ in range(rng.integers(0, 25))]
        for _ in range(rng.integers(0, 4)):
            p = passages[rng.integers(len(passages))]
            parts.insert(int(rng.integers(0, len(parts) + 1)), p[rng.integers(0, 9) :])
        texts.append("".join(parts))
    texts += [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 300, "ab" * 40, "ab" * 90, texts[3], texts[3], texts[5] + texts[6], "q" * 20_000]
    return texts


def test_removal_equals_a_brute_force_version(spark, scratch):
    texts = mixed_texts()
    rng = np.random.default_rng(1)
    ids = (rng.permutation(len(texts)) * 3 - 100).tolist()
    rows = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, bucket string").repartition(7)
    got = {r[0]: tuple(r)[1:] for r in drop_repeated_passages(spark, save_tables(scratch, documents=rows)).collect()}
    assert got == brute_force(dict(zip(ids, texts)))


def test_a_phrase_in_ever_new_surroundings_is_split_up(spark, scratch, monkeypatch):
    rng = np.random.default_rng(4)
    letters = lambda n: "".join(rng.choice(list("abcdefgh"), n))
    ends = [letters(60) for _ in range(20)]
    texts = [letters(60) + "a phrase in most of them" + (letters(60) if i % 3 else ends[i % 20]) for i in range(300)] + mixed_texts()
    rows = documents(spark, texts).repartition(5)
    monkeypatch.setattr(repeats, "COMMON_BYTES", 4_000)
    common = repeats.common_anchors(rows, 1, 50)
    assert 0 < len(common) < 40
    got = {r[0]: tuple(r)[1:] for r in drop_repeated_passages(spark, save_tables(scratch, documents=rows)).collect()}
    assert got == brute_force(dict(enumerate(texts)))


def test_a_task_sends_each_group_one_part_for_all_its_slices():
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("abcdefgh "), 400_000)) for _ in range(12)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(12)), "text": texts})
    common = np.unique(anchored_stretches(*flat(batch.column("text")), 50)[3])[::50]
    buckets = [k for part in repeats.dealt_stretches(iter([batch]), 50, 400, 30, common) for k in part.column("bucket").to_pylist()]
    assert len(buckets) == len(set(buckets)) and len(buckets) >= 500


def test_suffix_order_gives_the_longest_earlier_match():
    rng = np.random.default_rng(2)
    for window in (8, 9, 20, 50):
        text = np.tile(rng.integers(97, 99, 90).astype(np.uint8), 6)
        text[rng.integers(0, len(text), 12)] = 120
        at = np.arange(len(text) - window + 1)
        owner = rng.integers(0, 9, len(at))
        same = np.array([[text[i : i + window] == text[j : j + window] for j in at] for i in at])
        common = np.where(same.all(axis=2), window, same.argmin(axis=2))
        want = np.where(owner[None, :] < owner[:, None], common, 0).max(axis=1)
        assert previous_factors(text, at, owner, window).tolist() == want.tolist()


def test_previous_smaller():
    values = np.random.default_rng(3).integers(0, 30, 500)
    want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(500)]
    assert _previous_smaller(values).tolist() == want
    assert _previous_smaller(np.arange(1000)[::-1]).tolist() == [-1] * 1000


def test_null_and_repeated_ids_and_no_rows(spark):
    text = "a passage that is longer than fifty bytes, so that it may be a copy"
    rows = documents(spark, [text]).union(documents(spark, [text])).union(documents(spark, [text], first=4)).selectExpr("nullif(doc_id, 9) AS doc_id", "text")
    got = sorted((r.doc_id, len(r.kept)) for r in without_repeats(rows).collect())
    assert got == [(0, len(text)), (0, len(text)), (4, 0)]
    assert without_repeats(rows.selectExpr("nullif(doc_id, 4) AS doc_id", "text")).count() == 3
    assert without_repeats(rows.limit(0)).count() == 0
