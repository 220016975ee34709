import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.helpers import documents, save_tables
from tickline.llm import minhash
from tickline.llm.minhash import near_duplicate_sets, shingle_groups, shingle_sets, similarity_sketches


def plain_set(text, size=4):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, percent=80):
    sets = [plain_set(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if root[j] < root[i] and 100 * len(x & y) >= percent * len(x | y) and x:
                    root[i], changed = root[j], True
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def changed_copies(rng, words, count, edits):
    out = []
    for _ in range(count):
        copy = list(words)
        for place in rng.integers(0, len(words), edits):
            copy[place] = f"new{rng.integers(1_000_000)}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("block", [4096, 5])
def test_groups_equal_a_brute_force_version(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)
    rng = np.random.default_rng(11)
    vocabulary = [f"w{i}é" for i in range(500)]
    texts = []
    for edits in (0, 1, 2, 3, 5, 8):  # around the threshold some copies are linked only through others
        for _ in range(4):
            texts += changed_copies(rng, rng.choice(vocabulary, 90), 7, edits)
    chain = list(rng.choice(vocabulary, 200))
    for step in range(12):  # each text is close to the next one only
        texts.append("\n ".join(chain[step * 8 : step * 8 + 104]).upper().replace("É", "é"))
    passage = " ".join(rng.choice(vocabulary, 60))  # shared by texts that are not alike
    texts += [passage + " " + " ".join(rng.choice(vocabulary, 40)) for _ in range(30)]
    texts += [None, None, "", " \t\n", "one", "ONE", "one two", "one two three", "one two three four", texts[0], "word " * 30_000]
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    folder = save_tables(scratch, documents=documents(spark, texts))
    got = {r.doc_id: tuple(r)[1:] for r in shingle_groups(spark, folder).collect()}
    assert got == plain_groups(texts)


def test_places_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(2)
    shares = {0.5: [], 0.8: []}
    for size in (1, 3, 10, 90, 900):
        for share in shares:
            for _ in range(30):
                common = rng.integers(0, 2**63, round(size * share), np.uint64)
                own = [rng.integers(0, 2**63, (size - len(common) + k) // 2, np.uint64) for k in (0, 1)]
                sets = [np.unique(np.concatenate([common, x])) for x in own]
                if not all(map(len, sets)):
                    continue
                sketch = similarity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
                assert (sketch != np.uint64(2**64 - 1)).all()
                shares[share].append(((sketch[0] == sketch[1]).mean(), len(common) / size))
    for found in shares.values():
        found = np.array(found)
        assert abs((found[:, 0] - found[:, 1]).mean()) < 0.01
        assert np.abs(found[:, 0] - found[:, 1]).max() < 0.25


def test_sets_do_not_depend_on_the_texts_beside_them():
    texts = ["a b c d e f", "a b c d a b c d", None, "x", "", "a b c d e f"]
    values, at = shingle_sets(pa.array(texts), 4)
    assert np.diff(at).tolist() == [len(plain_set(t)) for t in texts]
    assert np.array_equal(values[at[0] : at[1]], values[at[5] :])
    assert np.array_equal(shingle_sets(pa.array(texts[:1]), 4)[0], values[: at[1]])


def test_empty_table_repeated_and_null_ids_and_other_columns(spark):
    text = "a b c d e f g h"
    rows = documents(spark, [text, text, text, None, "q r"]).selectExpr(
        "CASE doc_id WHEN 1 THEN 0 WHEN 2 THEN NULL ELSE doc_id END AS doc_id", "text", "'x' AS band", "1 AS node", "2 AS root"
    )
    got = sorted((tuple(r) for r in near_duplicate_sets(rows).collect()), key=str)
    assert got == [(0, 5, 0), (0, 5, 0), (3, 0, 3), (4, 1, 4), (None, 5, 0)]
    assert near_duplicate_sets(rows.limit(0)).count() == 0
