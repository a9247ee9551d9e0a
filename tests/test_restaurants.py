"""Restaurant resolution against a plain sequential model, on fixed and random made-up rows."""

from __future__ import annotations

import random

import pytest

from kitchenledger.operators.restaurants import resolve_restaurants, restaurant_components
from kitchenledger.schemas import RESTAURANTS_SCHEMA


def sequential(rows, dim):
    """Row-by-row resolution; a conflicting row is dropped (each row is its own file here)."""
    state = {rid: [name, ext] for rid, name, ext in dim}
    next_id = max(state, default=0) + 1
    out = {}
    for i, (name, ext) in enumerate(rows):
        by_ext = {v[1]: k for k, v in state.items() if v[1] is not None}
        by_name = {v[0]: k for k, v in state.items()}
        if ext is not None and ext in by_ext:
            rid = by_ext[ext]
            if state[rid][0] != name and by_name.get(name, rid) != rid:
                continue
            state[rid][0] = name
        elif name in by_name:
            rid = by_name[name]
            if ext is not None:
                state[rid][1] = ext
        else:
            rid = next_id
            next_id += 1
            state[rid] = [name, ext]
        out[i + 1] = rid
    return out, {rid: tuple(v) for rid, v in state.items()}


def run_spark(spark, rows, dim):
    recs = spark.createDataFrame(
        [(1, name, ext, i + 1, 1) for i, (name, ext) in enumerate(rows)],
        "platform_id bigint, restaurant_name string, restaurant_external_id string, file_id bigint, line_no int")
    current = spark.createDataFrame([(rid, name, 1, ext, None) for rid, name, ext in dim], RESTAURANTS_SCHEMA)
    res = resolve_restaurants(recs, current)
    assigned = {r.file_id: r.restaurant_id for r in res.assignments.collect()}
    final = {r.id: (r.name, r.external_id) for r in res.dimension.collect()}
    return assigned, final, sorted(r.file_id for r in res.conflict_files.collect())


@pytest.mark.parametrize("rows,ids,final,lost", [
    ([("A", None), ("A", "1")], [1, 1], {1: ("A", "1")}, []),
    ([("A", "1"), ("B", "1"), ("A", None)], [1, 1, 2], {1: ("B", "1"), 2: ("A", None)}, []),
    ([("A", "1"), ("A", "2"), ("B", "1")], [1, 1, 2], {1: ("A", "2"), 2: ("B", "1")}, []),
    ([("A", "1"), ("B", "2"), ("B", "1")], [1, 2], {1: ("A", "1"), 2: ("B", "2")}, [3]),
])
def test_scenarios(spark, rows, ids, final, lost):
    assigned, dim, conflicts = run_spark(spark, rows, [])
    assert [assigned[k] for k in sorted(assigned)] == ids
    assert dim == final
    assert conflicts == lost


def test_random_rows_match_sequential_model(spark):
    rng = random.Random(7)
    for _ in range(4):
        dim = [(1, "A", "1"), (2, "C", None)]
        rows = [(rng.choice("ABCD"), rng.choice([None, None, "1", "2", "3"])) for _ in range(25)]
        want_ids, want_final = sequential(rows, dim)
        got_ids, got_final, _ = run_spark(spark, rows, dim)
        assert got_ids == want_ids, rows
        assert got_final == want_final, rows


def by_files(rows, whole_files):
    """Plain model over (file_id, line_no, name, external_id) rows, restarted without what each first conflict costs."""
    lost = set()
    while True:
        kept = [r for r in rows if r[0] not in lost and r[:2] not in lost]
        holders, names, ids = {}, {}, {}
        for file_id, line_no, name, ext in kept:
            key = holders.get(ext) if ext else None
            if key is not None and names[key] != name:
                if name in names.values():
                    lost.add(file_id if whole_files else (file_id, line_no))
                    break
                names[key] = name
            elif key is None:
                key = next((k for k, n in names.items() if n == name), None)
                if key is None:
                    key = (file_id, line_no)
                    names[key] = name
                if ext:
                    holders = {e: k for e, k in holders.items() if k != key} | {ext: key}
            ids[file_id, line_no] = key
        else:
            return lost, ids, sorted((n, next((e for e, k in holders.items() if k == key), None)) for key, n in names.items())


@pytest.mark.parametrize("whole_files", [True, False])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_conflicts_across_clusters_match_plain_model(spark, whole_files, seed):
    """Made-up files of several lines over separate groups of names, with far more than fifty conflicts."""
    rng = random.Random(seed)
    rows = []
    for file_id in range(1, 181):
        for line_no in range(2, 2 + rng.choice([1, 2, 4])):
            group = rng.choice("PQR")
            rows.append((file_id, line_no, group + rng.choice("abc"), rng.choice([None, group + "1", group + "2", group + "3"])))
    given = spark.createDataFrame(
        [(1, name, ext, file_id, line_no) for file_id, line_no, name, ext in rows],
        "platform_id bigint, restaurant_name string, restaurant_external_id string, file_id bigint, line_no int")
    res = resolve_restaurants(given, spark.createDataFrame([], RESTAURANTS_SCHEMA), drop_whole_file=whole_files)
    lost, ids, final = by_files(rows, whole_files)
    assert len(lost) > 50
    got_lost = ([r.file_id for r in res.conflict_files.collect()] if whole_files
                else [(r.file_id, r.line_no) for r in res.conflict_records.collect()])
    assert sorted(got_lost) == sorted(lost)
    assert sorted((r.name, r.external_id) for r in res.dimension.collect()) == final
    got = {(r.file_id, r.line_no): r.restaurant_id for r in res.assignments.collect()}
    numbers = {key: n for n, key in enumerate(sorted(set(ids.values())), 1)}
    assert got == {record: numbers[key] for record, key in ids.items()}


def test_components(spark):
    names = spark.createDataFrame(
        [(1, "B", "x"), (1, "A", "x"), (1, "C", "y"), (1, "D", "y"), (1, "D", "z"), (1, "E", None), (2, "A", "x")],
        "platform_id bigint, name string, external_id string")
    got = {(r.platform_id, r.name): (r.component_name, r.component_size) for r in restaurant_components(names).collect()}
    assert got == {(1, "A"): ("A", 2), (1, "B"): ("A", 2), (1, "C"): ("C", 2), (1, "D"): ("C", 2),
                   (1, "E"): ("E", 1), (2, "A"): ("A", 1)}


def test_components_match_union_find(spark):
    import os

    from conftest import sf_dir
    path = os.path.join(sf_dir("sf0.01"), "restaurants.parquet")
    names = spark.read.parquet(path).select("platform_id", "name", "external_id")
    # Made-up extra links so that clusters of more than one name exist.
    extra = spark.createDataFrame(
        [(r.platform_id, r.name + " Express", r.external_id) for r in names.where("external_id IS NOT NULL").limit(20).collect()],
        names.schema)
    names = names.unionByName(extra)
    rows = names.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_ext = {}
    for r in rows:
        node = (r.platform_id, r.name)
        find(node)
        if r.external_id:
            key = (r.platform_id, r.external_id)
            if key in by_ext:
                a, b = find(by_ext[key]), find(node)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_ext[key] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        smallest = min(m[1].encode("utf-8") for m in members).decode("utf-8")
        for m in members:
            want[m] = (smallest, len(members))
    got = {(r.platform_id, r.name): (r.component_name, r.component_size)
           for r in restaurant_components(names).collect()}
    assert got == want
