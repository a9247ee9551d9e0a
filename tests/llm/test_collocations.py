"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from kitchenledger.llm import collocations as C

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, top=2000, covered=50):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        chosen = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = defaultdict(int)
        for p, a in chosen.items():
            if len(p) == 3:
                for inner in (p[:2], p[1:]):
                    around[inner] = max(around[inner], a)
        ranked = []
        for p, a in chosen.items():
            score, k = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            if 100 * around[p] < covered * a:
                ranked.append((-score, -a, " ".join(p).encode(), a, found[p[:k]], found[p[k:]], totals[lang], score))
        out += [(lang, i + 1, r[2].decode(), *r[3:]) for i, r in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_rows(n=400):
    rng = random.Random(5)
    words = ["the", "The", "of", "new", "york", "city", "hall", "été", "日本", "a-b", "x" * 70, "é"] + [f"w{i}" for i in range(40)]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", " ", "!"]
    rows = [(i, rng.choice(["en", "fr", None, ""]), "".join(w + rng.choice(ends) for w in rng.choices(words, [9] * 12 + [1] * 40, k=rng.randrange(80))))
            for i in range(n)]
    return rows + [(n, "en", None), (n + 1, "en", ""), (n + 2, None, "..."), (n + 3, "de", "new york " * 3000), (n + 3, "de", "new york " * 3000)]


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(C, "SLICE", 300)
    monkeypatch.setattr(C, "DOCUMENTS", 50)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "extra", 7) for r in rows], "doc_id long, lang string, text string, words string, n int")
    for least, top, size in ((10, 2000, 1000), (3, 25, 10 ** 6)):
        found = C.collocations(docs, least=least, top=top, trie_phrases=size).collect()
        assert sorted(map(tuple, found)) == expected(rows, least, top)


def test_more_tries_read_the_texts_no_more_often(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(150), "doc_id long, lang string, text string")
    written = []
    monkeypatch.setattr(C.Stages, "keep", lambda self, df, keep=C.Stages.keep, **named: written.append(df) or keep(self, df, **named))
    few = C.collocations(docs, least=3).collect()
    once = len(written)
    assert sorted(C.collocations(docs, least=3, trie_phrases=40).collect()) == sorted(few)
    assert len(written) == 2 * once


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_trie_counts_phrases_of_any_length():
    rng = random.Random(3)
    names = [f"word{i}" for i in range(3000)]
    phrases = sorted({tuple(rng.choices(names[:60], k=rng.choice([2, 3]))) for _ in range(4000)} | {("word1", w) for w in names} | {(w,) for w in names})
    columns = [pa.array([p[k] if k < len(p) else None for p in phrases], pa.string()) for k in range(3)]
    trie = C.DoubleArrayTrie(columns, np.arange(len(phrases)))
    text = [rng.choice(names[:60]) if rng.random() < 0.9 else rng.choice([*names, "unknown"]) for _ in range(30000)]
    reached = trie.phrase[trie.count(C.split_words(np.frombuffer(" ".join(text).encode(), np.uint8)))]
    plain = Counter(tuple(text[i:i + k]) for k in (1, 2, 3) for i in range(len(text) - k + 1))
    assert Counter(reached[reached >= 0].tolist()) == Counter({i: plain[p] for i, p in enumerate(phrases) if plain[p]})
