"""Streaming byte-pair encoding against the tokenizers library and against merging whole texts at once."""

from __future__ import annotations

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from kitchenledger.llm import bpe

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


@pytest.fixture(scope="module")
def encoder(path):
    with open(path, encoding="utf-8") as file:
        return bpe.StreamingEncoder(file.read())


def odd_texts():
    rng = random.Random(7)
    letters = "aàeÃÂ  \n\t'sđ1٣²!?-—　\x85\x1c日本👍🏽​<|endoftext|>th"
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(1500)]
    return texts + ["", "<|endoftext|>", "a<|endoftext|> b", "it's we'LL  \n x", "a" * 30000, "ÃÂ" * 9000, " " * 9000 + "x",
                    "".join(rng.choices("abcdefghijklmnoprstuwÃÂ", k=20000)), "-" * 7001 + "=" * 6000]


def test_equals_the_library(encoder, path):
    library = Tokenizer.from_file(path)
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    every = ["a" + "b".join(characters[i:i + 5000]) for i in range(0, 200000, 5000)]
    for text in odd_texts() + every:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_is_sufficient_for_random_merge_lists():
    for seed in range(150):
        rng = random.Random(seed)
        words, pairs = ["a", "b", "c"], []
        while len(pairs) < 14:
            a, b = rng.choice(words), rng.choice(words)
            if a + b not in words and len(a + b) < 9:
                pairs.append((a, b))
                words.append(a + b)
        ids = {w: i for i, w in enumerate(words)}
        encoder = bpe.StreamingEncoder.__new__(bpe.StreamingEncoder)
        encoder.bytes_of = [w.encode() for w in words]
        encoder.single = {w.encode()[0]: ids[w] for w in "abc"}
        merges, made = [(ids[a], ids[b]) for a, b in pairs], [ids[a + b] for a, b in pairs]
        encoder.ranks, encoder.made = {p: r for r, p in enumerate(merges)}, made
        encoder.lookahead = bpe.sufficient_lookahead(merges, made, [len(w) for w in words])
        text = "".join(rng.choices("abc", k=300)).encode()
        encoder.window = len(text)
        whole = encoder.piece(text)
        encoder.window = 1
        assert encoder.piece(text) == whole


def test_long_texts_are_cut_piece_by_piece(encoder, monkeypatch):
    text = "It's 12 odd\u00e9  pieces,\n " * 300
    whole = encoder.encode(text).tolist()
    monkeypatch.setattr(bpe, "LONG_TEXT", 10)
    monkeypatch.setattr(bpe, "PIECES_AT_ONCE", 7)
    assert encoder.encode(text).tolist() == whole


def test_columns(spark, path):
    definition = bpe.read_definition(spark, path)
    frame = spark.createDataFrame([(1, "Hello there", 3), (2, None, 4), (3, "", 5)], "doc_id long, text string, token_ids int")
    rows = bpe.decode(bpe.encode(frame, definition), definition).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.token_ids, r.decoded) for r in rows] == [
        (1, "Hello there", [15496, 612], "Hello there"), (2, None, [], ""), (3, "", [], "")]
    assert bpe.decode(bpe.encode(frame.limit(0), definition), definition).count() == 0
