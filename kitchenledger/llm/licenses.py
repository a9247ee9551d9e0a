"""Documents that are or carry a known licence, found by digests of canonical text.

Copies of a licence differ in case, punctuation, line breaks, spelling, title and the
copyright lines at their top. Once these are evened out, equal licences have equal
words, so equal digests. Digests of whole texts are joined to those of known licences.
For licences with other text above or below, so are digests of those runs of whole
lines that begin with the same word as a known licence and are as long.
"""

from __future__ import annotations

import json
from hashlib import sha256
from importlib import resources
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "sub licence": "sublicense",
    "organisation": "organization", "favour": "favor", "honour": "honor", "judgement": "judgment",
    "merchantibility": "merchantability", "non infringement": "noninfringement", "per cent": "percent",
    "copyright owner": "copyright holder", "wilful": "willful", "whilst": "while",
}

#: Titles that a licence may have as its first line, as canonical words.
TITLES = (r"(?:the )?(?:mit|isc|zlib|apache|boost software|mozilla public|gnu (?:lesser |affero )?general public|"
          r"(?:(?:new|simplified|modified|revised|[234] clause) )?bsd(?: [234] clause)?(?: new or revised| simplified)?) license(?: mit| isc)?")

#: Licence texts without their copyright lines; ``license_texts`` has the longer ones.
KNOWN = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

#: What notices call a licence.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL v2", "GPLv2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL v3", "GPLv3", "GPL-3.0"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0", f"Creative Commons {words} 4.0 International License", f"Creative Commons {words} 4.0 License")
       for kind, words in {
           "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}
#: How notices put it.
SUBJECTS = ("", "This work is ", "This project is ", "This software is ")
GRANTS = ("Licensed under ", "Released under ", "Distributed under ")


def _lines(text: Column) -> Column:
    """Canonical words of a text with a space around each, and a line feed as a word between lines and at both ends."""
    lines = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?m)^\W*(copyright\b|\(c\)|©)(?=.*(\d{4}|\(c\)|©)).*$", " ")
    words = F.regexp_replace(lines, r"[^\p{L}\p{N}\n\r]+", " ")
    words = F.regexp_replace(F.concat(F.lit("\n"), words, F.lit("\n")), r" ?[\n\r][ \n\r]*", " \n ")
    for spelling, usual in SPELLINGS.items():
        if " " in spelling:  # may be parted by a line break
            words = F.replace(words, F.lit(f" {spelling.replace(' ', f' {chr(10)} ')} "), F.lit(f" {spelling} \n "))
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    words = F.regexp_replace(words, r" neither the name (?:[^ ]+ ){1,20}?nor the names of ", " neither the name of the copyright holder nor the names of ")
    return F.regexp_replace(words, rf"^ \n {TITLES} \n (?:version [^\n]+\n )?(?=.)", " \n ")


def _joined(lines: Column) -> Column:
    return F.trim(F.replace(lines, F.lit(" \n "), F.lit(" ")))


def canonical(text: Column) -> Column:
    """Lower-case words of a text without title and copyright lines, in one spelling; null counts as empty."""
    return _joined(_lines(text))


def known_licenses(spark) -> DataFrame:
    """Common licences and notices as a table of ``license`` and ``text``; a licence can have several texts."""
    texts = [*KNOWN.items()]
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        texts.append((file.name.removesuffix(".txt").split("--")[0], file.read_text("utf-8")))
    for name, titles in NAMES.items():
        texts += [(f"{name} notice", f"SPDX-License-Identifier: {name}")]
        texts += [(f"{name} notice", f"{subject}{grant}{the}{title}") for title in titles for subject in SUBJECTS for grant in GRANTS
                  for the in ("", "the ")]
    rows = json.dumps([{"license": license, "text": text} for license, text in texts])
    return spark.range(1).select(F.inline(F.from_json(F.lit(rows), "array<struct<license:string,text:string>>")))


def _digests(lines: str, lengths: dict[str, list[int]]) -> list[str]:
    """Digest of the whole canonical text, then of its runs of lines that may be a licence.

    ``lengths`` has the lengths of known texts by their first word.
    """
    parts = [line for line in lines.split(" \n ") if line]
    words = " ".join(parts)
    starts = list(accumulate((len(line) + 1 for line in parts), initial=0))
    after = set(starts[1:])
    runs = {words[at:at + n] for line, at in zip(parts, starts) for n in lengths.get(line.split(" ", 1)[0], ()) if at + n + 1 in after}
    return [sha256(run.encode()).hexdigest() for run in (words, *(runs - {words}))]


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its ``text_digest`` and the ``license`` that it is or carries, or null.

    ``known`` has ``license`` and ``text``, and is small enough for every task to
    hold; of several with the same canonical text the first by name counts. A
    document with several licences has all their names, sorted, with commas
    between. A text of fewer than two words is no licence. Other columns are ignored.
    """
    texts = known.select("license", canonical(F.col("text")).alias("text")).where(F.col("text").contains(" "))
    lengths: dict[str, list[int]] = {}
    for row in texts.select(F.substring_index("text", " ", 1).alias("first"), F.length("text").alias("n")).distinct().collect():
        lengths.setdefault(row["first"], []).append(row["n"])

    def digests(lines: pa.Array) -> pa.Array:
        return pa.array([_digests(text.as_py(), lengths) for text in lines], pa.list_(pa.string()))

    table = texts.groupBy(F.sha2(F.encode("text", "utf-8"), 256).alias("digest")).agg(F.min("license").alias("license"))
    # Rows are numbered since a doc_id may be null or stand on several.
    digested = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                           F.arrow_udf(digests, "array<string>")(_lines(F.col("text"))).alias("digests"))
    return (digested.select("row", "doc_id", F.get("digests", F.lit(0)).alias("text_digest"), F.explode("digests").alias("digest"))
            .join(F.broadcast(table), "digest", "left").groupBy("row", "doc_id", "text_digest")
            .agg(F.nullif(F.array_join(F.array_sort(F.collect_set("license")), ", "), F.lit("")).alias("license")).drop("row"))


__all__ = ["canonical", "known_licenses", "scan_licenses"]
