import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import documents, save_tables
from tickline.llm import packing

ODD_TEXTS = [
    None, "", " ", "\n", "a", " a  b\n\nc \t d ", "x  y  z 　w", "don't we'll\n 'tis", "ends in space  ",
    "a  <|endoftext|> b <|endoftext|>", "日本 語   x", "tab\there \r\n new", "naïve café — 12 345", "\x1c \x1d a", "🙂 🙂\n🙂",
]


def test_word_by_word_ids_equal_whole_text_ids():
    path = packing.tokenizer_file()
    whole = Tokenizer.from_file(packing.tokenizer_file("byte_bpe_50k.json"))
    rng = np.random.default_rng(1)
    signs = list("ab é日'.\n\t    1🙂") + [" ", "the ", "'s"]
    texts = ODD_TEXTS + ["".join(rng.choice(signs, rng.integers(1, 40))) for _ in range(3000)]
    ids, at = packing.token_ids(pa.array(texts), path)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


def checked(rows, texts, capacity):
    whole = Tokenizer.from_file(packing.tokenizer_file("byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert sorted(by_doc) == list(range(len(texts)))
    for doc, pieces in by_doc.items():
        ids = np.array(whole.encode(texts[doc] or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for k, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            assert r.length == capacity or k == 0
            at += r.length
        assert at == len(ids) and len(pieces) == -(-len(ids) // capacity)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packing_is_whole_gapless_and_tight_over_several_rounds(spark, scratch, monkeypatch):
    rng = np.random.default_rng(2)
    texts = ODD_TEXTS + ["word " * int(n) for n in rng.integers(1, 1500, 400)] + ["long one " * 4000]
    folder = save_tables(scratch, documents=documents(spark, texts))
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    monkeypatch.setattr(packing, "FAN_IN", 2)
    rows = packing.packed_sequences(spark, folder).collect()
    sequences = checked(rows, texts, 2048)
    assert sequences <= 1.05 * sum(r.length for r in rows) / 2048 + 1


def test_best_fit_fills_the_fullest_bin_that_takes_an_item():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


@pytest.mark.parametrize("least,most", [(30, 100), (300, 1900), (900, 1300)])
def test_handing_on_every_sequence_saves_none(spark, monkeypatch, least, most):
    lengths = np.random.default_rng(least).integers(least, most, 1200)
    pieces = spark.createDataFrame([(int(n),) for n in lengths], "length long").repartition(2)
    monkeypatch.setattr(packing, "GROUP_PIECES", 150)
    monkeypatch.setattr(packing, "FAN_IN", 2)
    counts = []
    for carried in (12, 10**9):
        monkeypatch.setattr(packing, "CARRIED", carried)
        packed = packing.pack(pieces, 2048)
        assert packed.count() == 1200 and packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
        counts.append(packed.select("sequence_id").distinct().count())
    assert counts[0] == counts[1]


def test_a_leftover_finds_the_only_room_in_another_group(spark, monkeypatch):
    lengths = [5] + [2046] * 298 + [2040]
    pieces = spark.createDataFrame([(n,) for n in lengths], "length long").coalesce(1)
    monkeypatch.setattr(packing, "GROUP_PIECES", 30)
    monkeypatch.setattr(packing, "FAN_IN", 3)
    assert packing.pack(pieces, 2048).select("sequence_id").distinct().count() == 299


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["x"]).limit(0), packing.tokenizer_file()).count() == 0
