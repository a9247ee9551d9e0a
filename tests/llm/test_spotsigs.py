"""Search for similar fingerprints, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from kitchenledger.llm import spotsigs


def test_similar_fingerprints_equal_a_comparison_of_all_pairs(spark):
    draw, texts = random.Random(5), [None, "", "the soup"]
    for _ in range(25):  # made-up texts, each with altered, cut and exact copies
        words = [f"the w{draw.randrange(400)} x{draw.randrange(9)}" for _ in range(draw.choice([4, 9, 20, 60]))]
        texts += [" ".join(words)] * 2
        for changes in (1, 2, 5):
            altered = [f"the new{draw.randrange(99)} y" if draw.random() < changes / len(words) else w for w in words]
            texts += [" ".join(altered), " ".join(words[:len(words) - changes])]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    sets = {r.fingerprint: set(r.signatures) for r in spotsigs.fingerprint_documents(docs).collect()}
    expected = {}
    for a in sets:
        for b in sets:
            near = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if a < b and near >= spotsigs.SIMILARITY:
                expected[a, b] = near
    found = spotsigs.similar_fingerprints(docs).collect()
    assert len(found) == len(expected) > 20
    assert {tuple(sorted((r.fingerprint, r.other))): r.likeness for r in found} == expected


def test_signatures_match_a_plain_loop_and_long_runs_of_common_words_are_quick(spark):
    def chains(text):
        words = ["\u0001", *re.sub(r"[^\w]|_", " ", text.lower()).split(), "\u0002", "\u0002"]
        rest = [[w for w in words[i + 1:] if w not in spotsigs.ANCHORS][:2] for i, w in enumerate(words[:-2])
                if w == "\u0001" or w in spotsigs.ANCHORS]
        return sorted({" ".join(r) for r in rest})

    texts = ["", "the", "soup", "The soup of the day is the best of all", "a la carte in the the bar", "one the two the three"]
    rows = [(i, t, chains(t)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, chains array<string>")
    for row in frame.select("text", spotsigs.signatures(F.col("text")).alias("got"),
                            F.array_sort(F.transform("chains", lambda c: F.hash(c))).alias("want")).collect():
        assert row.got == row.want, row.text
    long = spark.range(1).select(F.concat(F.repeat(F.lit("the "), 1_000_000), F.lit("soup")).alias("text"))
    assert len(long.select(spotsigs.signatures(F.col("text"))).first()[0]) == 1
