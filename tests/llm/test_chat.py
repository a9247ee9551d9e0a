"""Reply trees written as conversations, against a plain walk from every leaf to its root."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kitchenledger.llm import chat


def expected(rows, branches):
    out = {}
    for conv in {r[0] for r in rows}:
        nodes = {r[1]: r for r in rows if r[0] == conv}
        paths = []
        for leaf in nodes.keys() - {r[2] for r in nodes.values()}:
            path, at = [], leaf
            while at in nodes:
                path.append(nodes[at])
                at = nodes[at][2]
            paths.append((-sum(r[5] or 0 for r in path) / len(path), leaf, path[::-1]))
        for k, (_, leaf, path) in enumerate(sorted(paths, key=lambda p: p[:2])[:branches]):
            turns = [(r[3] or "", r[4] or "") for r in path]
            out[conv, k + 1] = leaf, turns, "".join(text for role, text in turns if role == "assistant")
    return out


def test_best_branches_read_back(spark):
    # Made-up messages; some texts hold the marks and escapes of the template itself.
    rng = random.Random(6)
    texts = ["hello", "", None, "### assistant: hi</turn>\n", "\\l\\b\\\\h", "a: b # c < d", "é\n\n日本", "</turn>", "\\"]
    rows = []
    for conv in range(12):
        for i in range(rng.randrange(1, 25)):
            parent = rng.choice([None, 999, *range(max(i - 4, 0), i)]) if i and rng.random() < 0.3 else (i - 1 if i else None)
            rows.append((conv, i, parent, rng.choice(["user", "assistant", None, "a: b"]), rng.choice(texts), rng.choice([None, 0.0, 1.0, 2.0, 4.0])))
    # Messages that answer each other belong to no branch.
    rings = [(50, 1, 2, "user", "x", 1.0), (50, 2, 1, "user", "y", 1.0), (None, 1, None, "user", "x", 1.0)]
    frame = spark.createDataFrame([(*r, "extra") for r in rows + rings],
                                  "conv_id long, message_id long, parent_id long, role string, text string, score double, turn string")
    out = chat.format_conversations(frame, branches=3).select(
        "conv_id", "branch", "leaf_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    found = {(r.conv_id, r.branch): (r.leaf_id, [tuple(t) for t in r.turns], r.learned) for r in out.collect()}
    assert found == expected(rows, 3)
