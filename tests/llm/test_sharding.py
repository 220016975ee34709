import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import documents, save_tables
from tickline.llm.sharding import permuted, shard_documents, shuffle_into_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_is_one_to_one_and_mixes(total):
    places = permuted(np.arange(total), total)
    assert sorted(places) == list(range(total))
    if total > 500:
        assert abs(np.corrcoef(places, np.arange(total))[0, 1]) < 0.2


def test_every_document_gets_a_gapless_slot(spark, scratch):
    texts = [None, "", "é" * 10, "long " * 50_000, *["same"] * 40]
    folder = save_tables(scratch, documents=documents(spark, texts, first=7))
    rows = shard_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(7, 7 + len(texts)))
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for r in rows:
        raw = (texts[r.doc_id - 7] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "rows", None)
    again = {(r.doc_id, r.shard, r.slot) for r in shard_documents(spark, folder).collect()}
    assert again == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_null_and_repeated_keys_clashing_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 6), (3, 3, 7), (3, 3, 7)], "k long, shard long, place long")
    got = shuffle_into_shards(rows, "k", 3).collect()
    assert len({(r.shard, r.slot) for r in got}) == 4 and sorted(r.place for r in got) == [5, 6, 7, 7]
    assert shuffle_into_shards(rows.limit(0), "k", 3).count() == 0
