"""Chat formatting, fingerprints, mixing and toxicity on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kitchenledger.llm import chat, mixing, spotsigs, toxicity


def test_reply_trees(spark):
    odd = "\\### assistant: </turn>\n \\b\\l <#:>"
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", "weak", 1.0), (1, 3, 1, "assistant", odd, 5.0),
            (1, 4, 3, "user", None, 5.0), (2, 1, 9, None, "orphan", None), (3, 1, 2, "a", "x", 0.0), (3, 2, 1, "b", "y", 0.0)]
    rows += [(4, i, i - 1 if i else None, "assistant", str(i), 0.0) for i in range(40)]
    frame = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, role string, text string, score double")
    out = chat.format_conversations(frame, branches=2).select(
        "conv_id", "leaf_id", "branch", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    got = {(r.conv_id, r.branch): (r.leaf_id, [tuple(t) for t in r.turns], r.learned) for r in out}
    assert got == {
        (1, 1): (4, [("user", odd), ("assistant", odd), ("user", "")], odd),
        (1, 2): (2, [("user", odd), ("assistant", "weak")], "weak"),
        (2, 1): (1, [("", "orphan")], ""),
        (4, 1): (39, [("assistant", str(i)) for i in range(40)], "".join(map(str, range(40))))}
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_spot_signatures(spark):
    base = "The cat sat on the mat and a dog of the house ran to town."
    rows = [base, base, base.upper(), base + " In the end it rained.", "menu | price | sale", None, "", "x" * 50000]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")
    out = {r.doc_id: r for r in spotsigs.fingerprint_documents(frame).collect()}
    assert out[0].fingerprint == out[1].fingerprint == out[2].fingerprint != out[3].fingerprint
    assert out[5].fingerprint == out[6].fingerprint and len(out[7].signatures) == 1
    pairs = spark.createDataFrame([(out[0].signatures, out[i].signatures) for i in (0, 3, 4)], "a array<int>, b array<int>")
    assert [r.s for r in pairs.select(spotsigs.likeness(F.col("a"), F.col("b")).alias("s")).collect()] == [
        pytest.approx(len(set(out[0].signatures) & set(out[i].signatures)) / len(set(out[0].signatures) | set(out[i].signatures)))
        for i in (0, 3, 4)]
    assert pairs.where(spotsigs.likeness(F.col("a"), F.col("b"), 0.99) > 0).count() == 1


def test_mixing_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, i, " ".join(rng.choices([f"{'ab'[i % 4 == 0]}{k}" for k in range(30)], k=50))) for i in range(400)]
    rows += [(500, 500, None), (501, None, " ")]
    docs = spark.createDataFrame(rows, "row long, doc_id long, text string")
    labelled = docs.where("doc_id < 100").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "b").otherwise("a").alias("domain"))
    out = mixing.mix(docs, labelled, {"a": 1.0, "b": 1.0}).collect()
    used = [sum(r.n_tokens * r.rate * r.posteriors[k] for r in out) for k in (0, 1)]
    assert len(out) == len(rows) and used == [pytest.approx(10000, rel=1e-3)] * 2
    assert sum((r.domain == "b") == (r.doc_id % 4 == 0) for r in out if r.doc_id is not None and r.doc_id < 400) > 395
    least = mixing.mix(docs, labelled, {"a": 1.0, "b": 1.0}, least=1.0).collect()
    assert min(r.copies for r in least) == 1 and sum(r.copies for r in least) > len(rows) + 150
    assert mixing.mix(docs.limit(0), labelled, {"a": 1.0}).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up words: texts that hold "nasty" or "grubb" with any ending are labelled toxic.
    rng, rows = random.Random(2), []
    for i in range(1200):
        words = ["w" + "".join(rng.choices("abcdef", k=3)) for _ in range(60)]
        for at in rng.sample(range(60), rng.choice([1, 6]) if i % 3 == 0 else 0):
            words[at] = rng.choice(["nasty", "grubb"]) + rng.choice(["ness", "ily", "er", "o"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(1200, None, 0), (1201, "", None), (1202, "wabc " * 20000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(toxicity.graded_labels(docs, docs.where("doc_id % 2 = 0")))
    assert len(model.thresholds) == 2 and model.thresholds[0] < model.thresholds[1]
    assert model.severity(toxicity.words_of("nastyful " + "grubbish")) > model.severity(toxicity.words_of("nastyful"))
    held = docs.where("doc_id % 2 = 1 OR doc_id >= 1200").select("doc_id", "text")
    out = {r.doc_id: r.toxic for r in toxicity.score(held, model).collect()}
    assert sum(out[i] == (i % 3 == 0) for i in out if i < 1200) > 590 and not any(out[i] for i in (1200, 1201, 1202))
    nothing = toxicity.fit(toxicity.graded_labels(docs, docs.where("toxic = 0")))
    assert toxicity.score(held, nothing).where("toxic").count() == 0
