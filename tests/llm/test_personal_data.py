"""Personal data: plain patterns against the same patterns searched naively, and made-up disguises."""

from __future__ import annotations

import random
import re

import pytest

from kitchenledger.llm import personal_data as P

NAIVE = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
         r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + (2 * int(d)) // 10 for i, d in enumerate(reversed(digits))) % 10 == 0


def naive(text):
    found = []
    for kind, pattern in enumerate(NAIVE):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split(".")) or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15):
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda f: (f[0], f[2]))


def test_plain_identifiers_equal_naive_search():
    rng = random.Random(1)
    parts = ["a", "@", ".", "-", "1", "22", "255", "256", " ", "+", "(", ")", "é", "%", "4111 1111 1111 1111", "4111-1111-1111-1111", "x@y.z", "\n", "0"]
    for n in range(6000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert P.identifiers(text) == naive(text), text
        if n % 3 == 0:
            assert {f for f in naive(text)} <= {f[:3] for f in P.find_personal_data(text) if not f[3]}


# Addresses, numbers and disguises below are made up for the test.
DISGUISED = [
    ("mail jane.doe [at] example [dot] com now", "jane.doe [at] example [dot] com", "email"),
    ("jane at example dot co dot uk", "jane at example dot co dot uk", "email"),
    ("to ｊａｎｅ＠example．com.", "ｊａｎｅ＠example．com", "email"),
    ("so jаne@example.com", "jаne@example.com", "email"),
    ("host 192[.]168[.]0[.]1 up", "192[.]168[.]0[.]1", "ip"),
    ("at one nine two dot one six eight dot one dot one ok", "one nine two dot one six eight dot one dot one", "ip"),
    ("call plus four four seven seven double zero nine zero zero one two three please",
     "plus four four seven seven double zero nine zero zero one two three", "phone"),
    ("été four one one one one one one one one one one one one one one one", "four one one one one one one one one one one one one one one one", "card"),
    ("card 4111​1111​1111​1111!", "4111​1111​1111​1111", "card"),
]


@pytest.mark.parametrize("text, stands, kind", DISGUISED)
def test_disguised_identifiers_map_back_to_the_source(text, stands, kind):
    assert [(text[s:e], P.KINDS[k]) for s, e, k, disguised in P.find_personal_data(text) if disguised] == [(stands, kind)]


def test_ordinary_prose_is_left_alone():
    for text in ("look at example.com or meet at noon", "one two three four steps", "the dot at the end", "Привет, как дела", "at 5 point 3 (at) home", ""):
        assert P.find_personal_data(text) == []


def test_spans_of_rewritten_text():
    text = "ab--cd++ef"
    new = P.Rewritten(text, [(2, 4, ""), (6, 8, "#")])
    assert new.text == "abcd#ef"
    assert [text[slice(*new.span(i, j))] for i, j in ((0, 2), (2, 4), (1, 3), (4, 5), (3, 6))] == ["ab", "cd", "b--c", "++", "d++e"]


def test_columns(spark):
    rows = [(1, "a@b.c +1 (017) 555-7713", "x"), (2, None, "y"), (3, "", "z"), (4, "é 1.2.3.4 " * 50000, "long")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    found = {r.doc_id: r for r in P.scan(frame).collect()}
    assert [tuple(s) for s in found[1].personal_data] == [("email", 0, 5, False), ("phone", 6, 23, False)]
    assert found[2].personal_data == found[3].personal_data == [] and found[2].kind == "y"
    assert len(found[4].personal_data) == 50000 and found[4].personal_data[1].start == 12
    assert P.scan(frame.limit(0)).count() == 0
