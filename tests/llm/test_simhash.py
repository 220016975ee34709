import re

import numpy as np
import pytest
import xxhash

from tests.llm.helpers import DOCUMENT_SCHEMA, Scanned, documents, peak_mb, save_tables
from tickline.llm import simhash
from tickline.llm.components import component_roots
from tickline.llm.simhash import drop_near_duplicates, fingerprints, local_roots, near_pairs, simhash_groups


def plain_fingerprint(text, shingle=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=2):
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("rows", [20_000, 3])
def test_groups_equal_a_brute_force_version(spark, scratch, monkeypatch, rows):
    monkeypatch.setattr(simhash, "KEY_ROWS", rows)  # with few rows, common keys are split up
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}é" for i in range(40)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(60)]
    for t in texts[:30]:
        words = t.split()
        words[rng.integers(len(words))] = "changed"
        texts.append("\n ".join(words).upper().replace("É", "é"))
    texts += [None, "", " \t\n", "one", "ONE", "one two", texts[0], texts[0], "word " * 30_000]
    folder = save_tables(scratch, documents=documents(spark, texts))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark, folder).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    roots = plain_components(prints)
    assert got == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}


def test_pairs_within_the_radius_are_complete():
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 2**64, 9, np.uint64)
    values = np.array([c ^ np.uint64(sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 4)))) for c in centres for _ in range(40)])
    group = np.repeat(np.arange(4), [1, 70, 129, 160])
    for radius in (0, 1, 2, 3, 6):
        got = {(int(i), int(j)) for a, b in near_pairs(values, group, radius) for i, j in zip(a, b)}
        want = {
            (i, j) for i in range(360) for j in range(i + 1, 360)
            if group[i] == group[j] and int(values[i] ^ values[j]).bit_count() <= radius
        }
        assert got == want


def test_local_roots_follow_chains():
    chain = np.arange(99)
    assert not local_roots(100, iter([(chain[::-1], chain[::-1] + 1)])).any()


def test_component_roots_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}


def test_empty_table_and_extra_columns(spark):
    rows = documents(spark, ["a b c d", "a b c d", None]).selectExpr("*", "'x' AS bits", "1 AS component_id")
    kept = drop_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert drop_near_duplicates(rows.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = ["a b c d"] * 5 + ["e f g h"] * 2 + [None, None]
    ids = [None, 7, 3, 3, 9, None, None, 1, 1]
    rows = documents(spark, texts).selectExpr("'x' AS row_number", "element_at(array({}), int(doc_id) + 1) AS doc_id".format(
        ", ".join("null" if i is None else f"{i}L" for i in ids)), "text", "doc_id AS source")
    kept = drop_near_duplicates(rows).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(3, "a b c d"), (None, "e f g h"), (1, None)], key=str)


def test_fingerprints_of_a_batch_take_little_memory(spark):
    assert peak_mb(fingerprints(Scanned(spark.createDataFrame([], DOCUMENT_SCHEMA).schema), 3)) < 120
