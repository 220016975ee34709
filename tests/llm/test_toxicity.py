import zlib

import numpy as np

from tests.llm.helpers import documents, save_tables
from tickline.llm.toxicity import drop_toxic, toxicity_scores

RNG = np.random.default_rng(8)
SYLLABLES = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "un", "ar")]


def invented(toxic, words=80):
    """Made-up text for the test; the toxic kind holds a few made-up slurs, some with endings."""
    out = ["".join(RNG.choice(SYLLABLES, RNG.integers(1, 4))) for _ in range(words)]
    for at in RNG.choice(words, 5, replace=False) if toxic else ():
        out[at] = RNG.choice(["zwixxo", "qhubbly", "vroxxen", "vroxxing"])
    return " ".join(out)


def tables(spark, folder, n=900):
    toxic = [i % 3 == 0 for i in range(n)]
    texts = [invented(t) for t in toxic]
    extra = [None, "", " .. ", "word " * 40_000, texts[0]]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    return save_tables(folder, documents=documents(spark, texts + extra), labels=labels), toxic


def test_held_out_documents_are_told_apart(spark, scratch):
    folder, toxic = tables(spark, scratch)
    rows = {r.doc_id: r for r in toxicity_scores(spark, folder).collect()}
    assert len(rows) == len(toxic) + 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    held = [i for i in range(len(toxic)) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert [i for i in sorted(rows) if rows[i].held_out and i < len(toxic)] == held
    assert np.mean([rows[i].predicted == toxic[i] for i in held]) > 0.95
    assert rows[len(toxic)].score == rows[len(toxic) + 1].score < 0.5


def test_filter_keeps_columns_and_works_without_labels_or_rows(spark, scratch):
    folder, toxic = tables(spark, scratch, 300)
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.selectExpr("*", "'x' AS toxic_score", "1 AS toxic")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and 190 < kept.count() < 225
    assert drop_toxic(docs, labels.where("toxic = 0")).count() == docs.count()
    assert drop_toxic(docs.limit(0), labels).count() == 0
