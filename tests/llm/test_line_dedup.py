"""Line dedup against a plain loop, and insertions and deletions against a fresh index."""

from __future__ import annotations

import random

from kitchenledger.llm import line_dedup as L

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def expected(rows, min_docs=3):
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def texts(n, seed=1):
    # Made-up lines: some shared by many documents, in other case or with other white space around them.
    rng = random.Random(seed)
    shared = [f"Line {i} that some documents have in common É" for i in range(40)] + ["short", "", "é" * 19, "é" * 20]
    rows = []
    for i in range(n):
        lines = [rng.choice(shared) if rng.random() < .6 else f"only here {rng.random()} and nowhere else" for _ in range(rng.randrange(12))]
        lines = [rng.choice([x, x.upper().replace("É", "É"), f"\t {x}\r", x]) for x in lines]
        rows.append((i, "\n".join(lines)))
    return rows + [(n, None), (n + 1, ""), (n + 2, "\n\n"), (n + 3, "A line repeated in one document\n" * 5000)]


def cleaned(index, frame):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in L.clean_documents(index, frame).collect()}


def test_equals_a_plain_loop_and_can_be_undone(spark):
    rows, schema = texts(120), "doc_id long, text string, n_lines string"
    frame = spark.createDataFrame([(*r, "x") for r in rows], schema)
    index = L.build_index(frame)
    want = expected(rows)
    assert cleaned(index, frame) == want
    more = [(1000 + i, t) for i, t in texts(60, seed=2)]
    added = spark.createDataFrame(more, "doc_id long, text string")
    both = L.add_documents(index, added)
    everything = spark.createDataFrame(rows + more, "doc_id long, text string")
    assert cleaned(both, everything) == expected(rows + more)
    back = L.remove_documents(both, added)
    assert cleaned(back, frame) == want
    assert {tuple(r) for r in back.counts.collect()} == {tuple(r) for r in index.counts.collect()}


def test_many_filters_are_joined_by_shard(spark, monkeypatch):
    monkeypatch.setattr(L, "PLANNED", 5)
    monkeypatch.setattr(L, "BROADCAST", 2)
    rows = texts(120)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    index = L.build_index(frame)
    assert index.shards > 2 and cleaned(index, frame) == expected(rows)


def test_filters_that_run_full_are_built_anew(spark, monkeypatch):
    monkeypatch.setattr(L, "PLANNED", 10 ** 6)
    counts = spark.range(L.BUCKETS * L.SLOTS + 1000).selectExpr("cast(cast(id AS string) AS binary) AS key", "3L AS n_docs")
    filters, shards = L._new_filters(counts, 3)
    assert shards == 2 and filters.where("buckets IS NOT NULL").count() == 2


def test_empty_table_and_null_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert L.clean_documents(L.build_index(empty), empty).count() == 0
    rows = spark.createDataFrame([(None, "a line that is long enough")] * 4, "doc_id long, text string")
    assert {r.n_dropped for r in L.clean_documents(L.build_index(rows), rows).collect()} == {0}


def test_filter_holds_what_was_inserted_and_not_deleted():
    rng = random.Random(4)
    table = [[0] * L.SLOTS for _ in range(L.BUCKETS)]
    keys = [(rng.randrange(1, 65536), rng.randrange(L.BUCKETS)) for _ in range(28000)]
    assert all(L._insert(table, *k) for k in keys)
    assert all(L._delete(table, *k) for k in keys[:14000])
    assert all(p in table[b] or p in table[L._other(b, p)] for p, b in keys[14000:])
    assert sum(x > 0 for bucket in table for x in bucket) == 14000
