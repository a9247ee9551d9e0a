"""Personal data in texts, written plainly or in disguise, with the places where it stands.

Each transducer rewrites one kind of disguise: look-alike characters, ``at`` and
``dot`` in place of their signs, digits spelled out. It also keeps which
source characters every change stands for. Identifiers are searched for in the
source text and again in the rewritten one, and what the second search finds is
mapped back, so all spans count characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h", "ո": "n",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X", "І": "I",
    "α": "a", "ο": "o", "ν": "v", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O",
    "Ρ": "P", "Τ": "T", "Χ": "X", "ı": "i", "ɑ": "a", "ɡ": "g",
    "․": ".", "。": ".", "·": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-",
}
#: Characters that take no room.
INVISIBLE = "­​‌‍⁠﻿"

#: Names of the digits from 0 to 9 in the languages of the texts.
DIGIT_NAMES = (
    ("zero", "oh", "null", "zéro", "cero"), ("one", "eins", "un", "uno"), ("two", "zwei", "zwo", "deux", "dos"), ("three", "drei", "trois", "tres"),
    ("four", "vier", "quatre", "cuatro"), ("five", "fünf", "cinq", "cinco"), ("six", "sechs", "seis"), ("seven", "sieben", "sept", "siete"),
    ("eight", "acht", "huit", "ocho"), ("nine", "neun", "neuf", "nueve"),
)
_DIGIT_OF = {name: str(digit) for digit, names in enumerate(DIGIT_NAMES) for name in names}

_AT = r"(?:at|arroba|arobase)"
_DOT = r"(?:dot|punkt|point|punto)"
_BRACKETED = r"\s{{0,3}}[\[({{<]\s{{0,3}}{}\s{{0,3}}[\])}}>]\s{{0,3}}"
_NAME = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))

Edit = tuple[int, int, str]


class Rewritten:
    """A text with some stretches replaced, and the way back to the text before."""

    def __init__(self, source: str, edits: list[Edit]):
        """``edits``: (start, end, replacement) in order, without overlap."""
        self.text_starts, self.lengths, self.source = [0], [0], [(0, 0)]
        parts, at, length = [], 0, 0
        for start, end, new in edits:
            parts += [source[at:start], new]
            length += start - at
            self.text_starts.append(length)
            self.lengths.append(len(new))
            self.source.append((start, end))
            length += len(new)
            at = end
        self.text = "".join([*parts, source[at:]])

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters of a stretch; one that begins or ends within a replacement takes in all that it replaced."""
        return self._place(start)[0], self._place(end - 1)[1]

    def _place(self, at: int) -> tuple[int, int]:
        k = bisect_right(self.text_starts, at) - 1
        past = at - self.text_starts[k] - self.lengths[k]
        if past < 0:
            return self.source[k]
        return self.source[k][1] + past, self.source[k][1] + past + 1


@lru_cache(maxsize=1)
def _characters() -> tuple[re.Pattern, dict[str, str]]:
    """Look-alikes by character: the table above, and all wide and mathematical forms of ASCII characters."""
    table = dict(LOOKALIKES) | dict.fromkeys(INVISIBLE, "")
    for code in (*range(0x660, 0x66A), *range(0x6F0, 0x6FA), *range(0xFE50, 0xFE6C), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        plain = unicodedata.normalize("NFKC", chr(code))
        value = unicodedata.digit(chr(code), None)
        if value is not None:
            table[chr(code)] = str(value)
        elif len(plain) == 1 and plain.isascii():
            table[chr(code)] = plain
    return re.compile("[" + re.escape("".join(table)) + "]"), table


def plain_characters(text: str) -> list[Edit]:
    """Look-alike characters as the ASCII ones they stand for, invisible ones as nothing."""
    try:  # most texts hold Latin letters only, which is quicker to tell than to search
        narrow = text.encode("latin-1")
        if b"\xad" not in narrow and b"\xb7" not in narrow:
            return []
    except UnicodeEncodeError:
        pass
    pattern, table = _characters()
    return [(m.start(), m.end(), table[m.group()]) for m in pattern.finditer(text)]


_BRACKET_AT = re.compile(_BRACKETED.format(rf"(?:{_AT}|@)") + r"(?=[A-Za-z0-9])", re.I)
_BARE_AT = re.compile(rf"(?<=[A-Za-z0-9])\s{{1,3}}{_AT}\s{{1,3}}(?=[A-Za-z0-9-]{{1,63}}(?:{_BRACKETED.format(_DOT)}|\s{{1,3}}{_DOT}\s{{1,3}})[A-Za-z0-9])", re.I)
_DOT_WORD = re.compile(rf"\b{_DOT}\b", re.I)
_DOT_SIGN = re.compile(rf"(?<=[A-Za-z0-9])(?:{_BRACKETED.format(rf'(?:{_DOT}|\.)')}|\s{{1,3}}{_DOT}\s{{1,3}})(?=[A-Za-z0-9])", re.I)


def plain_signs(text: str) -> list[Edit]:
    """``at`` and ``dot`` as signs: in brackets, or as words where both make up an address; ``dot`` also between numbers."""
    found: list[Edit] = []
    bracket, word = any(b in text for b in "[({<"), _DOT_WORD.search(text)
    if bracket:
        found += [(m.start(), m.end(), "@") for m in _BRACKET_AT.finditer(text)]
    if word:
        found += [(m.start(), m.end(), "@") for m in _BARE_AT.finditer(text)]
    if bracket or word:
        found += [(m.start(), m.end(), ".") for m in _DOT_SIGN.finditer(text)]
    kept: list[Edit] = []
    for edit in sorted(found):
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


_SPELLED = re.compile(rf"(?<!\w)(?:plus[ -]?)?(?:(?:double|triple) )?(?:{_NAME}|[0-9]{{1,19}})(?:[ .-](?:(?:double|triple) )?(?:{_NAME}|[0-9]{{1,19}})){{3,}}(?!\w)", re.I)
_PART = re.compile(rf"(plus[ -]?)|(?:(double|triple) )?({_NAME})(?!\w)([ -](?=(?:{_NAME}|double|triple)(?!\w)))?", re.I)


def plain_digits(text: str) -> list[Edit]:
    """Digits spelled out in a row of four or more numbers as digits, without the spaces between them; ``plus`` before them as its sign."""
    edits: list[Edit] = []
    for run in _SPELLED.finditer(text):
        for m in _PART.finditer(text, run.start(), run.end()):
            if m[1]:
                edits.append((m.start(), m.end(), "+"))
                continue
            times = {"double": 2, "triple": 3}.get((m[2] or "").lower(), 1)
            edits.append((m.start(), m.end(3), _DIGIT_OF[m[3].lower()] * times))
            if m[4]:
                edits.append((m.start(4), m.end(4), ""))
    return edits


TRANSDUCERS: tuple[Callable[[str], list[Edit]], ...] = (plain_characters, plain_signs, plain_digits)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @; looking back from the sign keeps the time in proportion to the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start, reach = at, 64
            while start > free:
                low = max(free, start - reach)
                start -= _LOCAL.match(text[low:start][::-1]).end()
                if start > low:
                    break
                reach *= 2
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and _luhn(digits)


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in text.split("."))


def _is_phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) of the plain identifiers of a text, in order."""
    found = [(start, end, 0) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(m.group())]
    return sorted(found, key=lambda f: (f[0], f[2]))


def find_personal_data(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, end, number of the kind, disguised) of all identifiers in a text, by start and kind.

    Plain ones all count. Those that show only after rewriting count unless a
    plain one covers them.
    """
    plain = identifiers(text)
    versions, now = [], text
    for transducer in TRANSDUCERS:
        edits = transducer(now)
        if edits:
            versions.append(Rewritten(now, edits))
            now = versions[-1].text
    found = [(*f, False) for f in plain]
    if versions:
        starts = [f[0] for f in plain]
        reach = [0]
        for f in plain:
            reach.append(max(reach[-1], f[1]))
        for start, end, kind in identifiers(now):
            for version in reversed(versions):
                start, end = version.span(start, end)
            if reach[bisect_right(starts, start)] < end:
                found.append((start, end, kind, True))
    return sorted(found, key=lambda f: (f[0], f[2]))


def scan(docs: DataFrame, text: str = "text", to: str = "personal_data") -> DataFrame:
    """Add ``to``: an array of the identifiers in column ``text``.

    Each has its kind (email, ip, card, phone), its start and end in characters
    (code points, end exclusive), and whether it was disguised. They come by
    start, then by kind in that order. A null or empty text has none. All other
    columns stay; one already named like ``to`` is replaced.
    """
    def run(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": KINDS[kind], "start": start, "end": end, "disguised": disguised}
                 for start, end, kind, disguised in find_personal_data(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])))

    return docs.withColumn(to, F.arrow_udf(run, SPANS)(text))


__all__ = ["KINDS", "Rewritten", "find_personal_data", "identifiers", "scan"]
