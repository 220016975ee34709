import hashlib
import re

import numpy as np

from tests.llm.helpers import documents, save_tables
from tickline.llm.privacy import KINDS, personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def base_spans(text):
    out = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def made_up_texts():
    """Invented addresses and numbers in odd surroundings."""
    rng = np.random.default_rng(9)
    parts = ["a.b@c-d.example", "@", ".", "x@y", "1.2.3.4", "0300.1.1.1", "256.1.1.1", "é", "🙂", " ", "  ", "-", "_", "+1 (555) 010-0199", "+",
             "4111 1111 1111 1111", "4111111111111112", "555-010-0142", "12", "word", "\n", "(", ")", "u [at] v.example", "%"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 14))) for _ in range(900)]
    card = lambda: next(c for c in iter(lambda: "".join(map(str, rng.integers(0, 10, 16))), None) if luhn(c))
    texts += [f"the card {card()} and call +1 (555) 010-{n:04d} now" for n in range(300)]
    return texts + [None, "", "9" * 40_000, "a" * 40_000, "1 " * 30_000, "x@y.z " * 3_000, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]


def test_base_spans_equal_a_plain_version_and_stay(spark, scratch):
    texts = made_up_texts()
    rows = personal_data(spark, save_tables(scratch, documents=documents(spark, texts))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base_spans(texts[r.doc_id])
        listed = [f"{KINDS[k]}:{a}:{b}" for a, k, b in want]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), repr(texts[r.doc_id])[:200]
        assert [r[f"n_{k}"] for k in KINDS] == [sum(x[1] == i for x in want) for i in range(4)]
        assert set(listed) <= set(r.spans.split(",")) or not listed


def test_written_out_addresses_and_plain_numbers_are_found(spark, scratch):
    # invented addresses and numbers
    texts = [f"write to user{i}@site{i % 7}.example or call +1 (555) 010-{i:04d} now" for i in range(12)]
    texts += ["parts 12 34 and 300.1.1.1"] * 12
    texts += ["write to some.name [at] site [dot] example now", "call (555) 010-0142 now", "we meet (at) 5.30 today"]
    spans = {r.doc_id: r.spans for r in personal_data(spark, save_tables(scratch, documents=documents(spark, texts))).collect()}
    assert [spans[i] for i in (24, 25, 26)] == ["email:9:42", "phone:5:19", ""]
    only = documents(spark, ["a.b@c.example", "some.name [at] site [dot] example"])
    assert [r.text for r in redact(only).orderBy("doc_id").collect()] == ["<EMAIL>", "<EMAIL>"]


def test_redaction_removes_every_base_span_and_nothing_else(spark):
    texts = [t for t in made_up_texts()[:300]] + [None, "", "nothing here", "mail a@b.example or +1 (555) 010-0199 é a@b.example!"]
    rows = documents(spark, texts).selectExpr("*", "1 AS spans", "2 AS personal_spans")
    got = redact(rows)
    assert got.columns == rows.columns
    text = {r.doc_id: r.text for r in got.collect()}
    assert text[303] == "mail <EMAIL> or <PHONE> é <EMAIL>!" and text[302] == "nothing here" and text[300] is None
    for i, t in enumerate(texts):
        if not re.search("[0-9@]|at]", t or ""):
            assert text[i] == t
    assert redact(rows.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_are_redacted_by_their_own_text(spark):
    # made-up addresses
    texts = ["write to ann@example.org today", "see 10.0.0.1 and bob@example.org", "nothing here", None, "x cat@example.org"]
    rows = documents(spark, texts).selectExpr("IF(doc_id IN (0, 4), NULL, 5L) AS doc_id", "text", "1 AS row_number", "2 AS personal_spans")
    kept = redact(rows)
    assert kept.columns == rows.columns
    assert sorted((r.text for r in kept.collect()), key=str) == sorted(
        ["write to <EMAIL> today", "see <IP> and <EMAIL>", "nothing here", None, "x <EMAIL>"], key=str)
