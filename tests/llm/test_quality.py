import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.helpers import documents, save_tables
from tickline.llm.quality import distance, judge, quality_rules


def plain_counts(text):
    text = text or ""
    find = lambda s: re.findall(r"[^\x20\x09-\x0D]+", s)
    words = find(text)
    lines = [x for x in text.split("\n") if find(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), n < 50 or 100 * len(repeated) > 50 * n)


def test_counts_equal_a_plain_version(spark, scratch):
    rng = np.random.default_rng(4)
    signs = ["the", "wé", "日本", "#x", "a|b", "\n", "\n\n", "  ", "\t", "Same line", "🙂", "\r"]
    texts = [" ".join(rng.choice(signs, rng.integers(0, 160))) for _ in range(150)]
    texts += [None, "", "\n", "a\na\n a\na", "x", "a a a a", "ends\n", "one two three " * 30_000, "a\nb\nc"]
    folder = save_tables(scratch, documents=documents(spark, texts))
    rows = quality_rules(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert got == plain_counts(texts[r.doc_id]), repr(texts[r.doc_id])[:200]
        assert not (r.base_failed and r.kept)


def test_texts_unlike_their_language_are_rejected(spark):
    rng = np.random.default_rng(6)
    common = ["the", "of", "and", "to", "in"]
    draw = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice(list("abcdehilmnorst"), 5)) for _ in range(n))
    texts = [draw(150) for _ in range(60)] + [draw(150).upper(), draw(150).replace(" ", "%%% ")]
    kept = {r.doc_id for r in judge(documents(spark, texts).selectExpr("*", "1 AS kept", "2 AS language")).where("kept").collect()}
    assert kept == set(range(60))
    assert judge(documents(spark, ["a"]).limit(0)).count() == 0
    assert judge(documents(spark, ["a", None]).withColumn("lang", F.lit(None).cast("string"))).count() == 2


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms(spark):
    row = spark.sql("SELECT array(1D, 3D, 0D) a, array(2D, 6D, 0D) b, array(0D, 0D, 5D) c, array(0D, 0D, 0D) z").select(
        distance(F.col("a"), F.col("b")), distance(F.col("a"), F.col("c")), distance(F.col("a"), F.col("z"))
    ).first()
    assert abs(row[0]) < 1e-6 and abs(row[1] - 1) < 1e-9 and row[2] is None
