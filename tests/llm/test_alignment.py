import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.helpers import documents, save_tables
from tickline.llm.alignment import align_documents, tokenizer_alignment
from tickline.llm.perfect_hash import PerfectHash

BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignments(texts):
    """Groups and links of each text, token by token."""
    tokenizer = Tokenizer.from_file(BYTE)
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE)
    names = {i: w for w, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    out = []
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = [(i, len(names[i])) for i in tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in pieces.encode(text or ""):
            piece = pieces.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in b) != raw:
            out.append(None)
            continue
        b = [(i, len(x)) for i, x in b]
        spans = [[(i, end - n, end) for (i, n), end in zip(side, np.cumsum([n for _, n in side]).tolist())] for side in (a, b)]
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [[[i for i, _, e in side if lo < e <= hi] for side in spans] for lo, hi in zip([0, *shared], shared)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        out.append((len(a), len(b), groups, links))
    return out


def expected(texts):
    found = plain_alignments(texts)
    held = collections.Counter(pair for x in found if x for pair in set(x[3]))
    best = collections.Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    rows = {}
    for i, x in enumerate(found):
        if x is None:
            rows[i] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = x
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows[i] = (n_a, n_b, len(groups), len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links),
                   hashlib.sha256(text.encode()).hexdigest())
    return rows


def made_up_texts():
    rng = np.random.default_rng(3)
    alphabet = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "\t", "é", "ß", "中文", "🙂", "1", "23", "'s", ".", " ", "　", "\x00", "X", "▁", "ё"]
    texts = ["".join(rng.choice(alphabet[:-2] if i % 7 else alphabet, rng.integers(1, 60))) for i in range(150)]
    words = ["walking", "in", "thunder,", "naïve", "don't", "3.14", "Übermut", "zzxq"]
    texts += [" ".join(rng.choice(words, rng.integers(1, 40))) for _ in range(60)]
    return texts + [None, "", " ", "   ", "\n", "a ", " a", "<|endoftext|> and <s>", "<0x0A>", "é", "word " * 5000, texts[0], texts[0]]


def test_alignments_equal_a_token_by_token_version(spark, scratch):
    texts = made_up_texts()
    folder = save_tables(scratch, documents=documents(spark, texts).repartition(5))
    want = expected(texts)
    got = {r.doc_id: tuple(r)[1:] for r in tokenizer_alignment(spark, folder).collect()}
    assert got == want
    # few pairs at a time give the same in many passes
    passes = align_documents(documents(spark, texts), BYTE, PIECE, limit=200)
    assert {r.doc_id: tuple(r)[1:] for r in passes.collect()} == want


def test_empty_table_null_ids_and_other_columns(spark):
    rows = documents(spark, ["a b", "a b", None]).selectExpr("nullif(doc_id, 1) AS doc_id", "text", "'x' AS row", "1 AS pair")
    got = align_documents(rows, BYTE, PIECE).collect()
    assert sorted((r.doc_id is None, r.n_a, r.count_sum) for r in got) == [(False, 0, 0), (False, 2, 4), (True, 2, 4)]
    assert align_documents(rows.limit(0), BYTE, PIECE).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 999, 200_000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**50, n))
    assert np.array_equal(np.sort(PerfectHash(keys).numbers(keys)), np.arange(len(keys)))
