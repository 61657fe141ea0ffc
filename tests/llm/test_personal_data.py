"""The personal-data scan: openly written identifiers against the plain patterns, disguised ones by
their place in the text. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from ledgerwatch.llm import jobs, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]


def test_open_spans_equal_the_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "x@y.de", ".", " ", "-", "+", "+1 (555) 010-99", "4", "11", "4111 1111 1111 1111", "255", "1.2.3.4", "0", "%", "é", "(", "@@"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert [s[:3] for s in personal_data.find_spans(text) if not s[3]] == plain_spans(text), text


@pytest.mark.parametrize("text,kind,found", [
    ("mail john.doe [at] example [dot] com now", "email", "john.doe [at] example [dot] com"),
    ("write to john at example dot com today", "email", "john at example dot com"),
    ("ｊｏｈｎ＠example．com", "email", "ｊｏｈｎ＠example．com"),
    ("by jo​hn@exa​mple.com.", "email", "jo​hn@exa​mple.com"),
    ("ask аdmin&#64;example.com", "email", "аdmin&#64;example.com"),
    ("call plus one five five five one two three four five six seven today", "phone", "plus one five five five one two three four five six seven"),
    ("ip one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
    ("card ４１１１ 1111 1111 1111!", "card", "４１１１ 1111 1111 1111"),
])
def test_disguised_spans_keep_their_place(text, kind, found):
    assert [(k, text[a:b]) for k, a, b, disguised in personal_data.find_spans(text) if disguised] == [(kind, found)]


@pytest.mark.parametrize("text", [
    "we met at example.com yesterday", "look at me dot dot dot", "one two three, go", "at the polka dot dress", "naïve café at 5 º", "", "to the point at last",
])
def test_ordinary_prose_has_no_spans(text):
    assert personal_data.find_spans(text) == []


def test_time_grows_with_the_text_alone():
    began = time.monotonic()
    for unit in ("a", "1", "1 ", "+1", "@", "a@", "1.", "one "):
        personal_data.find_spans(unit * 300_000)
    assert time.monotonic() - began < 60


def test_every_document_has_a_row(spark, tmp_path):
    texts = [None, "", "a@b.com or c at d dot com", "a@b.com or c at d dot com", "+1 555 010 9999 and 1.2.3.4"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    spark.createDataFrame(rows + rows[2:3], "doc_id long, text string, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(tuple(r) for r in jobs.personal_data_spans(spark, str(tmp_path)).collect())
    assert [r[0] for r in got] == [0, 1, 2, 2, 3, 4]
    assert got[2] == got[3] and got[2][1:5] == (1, 0, 0, 0) and got[2][6] == "email:0:7,email:11:25"
    assert got[5][1:5] == (0, 1, 0, 1) and got[0][6] == ""
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.scan_documents(empty).count() == 0
