"""Reversible removal of lines that many documents repeat.

A ``LineIndex`` holds what is known about the lines of all indexed documents:

* ``references``: one row per (line key, document), the exact record that lets a
  document be taken out again;
* ``counts``: per line key, the number of documents that hold it and the largest
  doc_id among them;
* ``filters``: cuckoo filters, sharded by key, with the keys held by at least
  ``min_docs`` documents. A key enters its filter when its count reaches that
  number and leaves it when a deletion takes the count below it.

To clean documents, their lines are first tested against the filters; only the
few lines that pass are looked up in the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.session import materialize

STRIPPED = b" \t\n\x0b\x0c\r"
#: A filter has 8192 buckets of four 16-bit fingerprints (64 KB). Planned at half its room, it can grow.
BUCKETS, SLOTS, PLANNED = 8192, 4, 16384
#: At most so many filters are broadcast: 16 MB.
BROADCAST = 256
FILTERS = "shard long, buckets array<long>"


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def build_index(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> LineIndex:
    """Index the lines of ``docs`` (``doc_id`` long, ``text``); other columns are ignored.

    A line's key is the line without white space (0x20, 0x09-0x0D) at its ends and
    with A-Z lower-cased. Keys shorter than ``min_chars`` code points are not
    indexed. A null text has no lines worth indexing, a row with a null doc_id is
    not indexed, and rows that share a doc_id count as one document.
    """
    references = materialize(_references(docs, min_chars), "line-references")
    counts = materialize(_counts(references), "line-counts")
    filters, shards = _new_filters(counts, min_docs)
    return LineIndex(references, counts, filters, shards, min_docs, min_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with ``docs`` inserted; documents that it holds already are left as they are."""
    new = materialize(_references(docs, index.min_chars).join(index.references, ["key", "doc_id"], "left_anti"),
                      "line-references")
    return _updated(index, index.references.unionByName(new), new)


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index as if the documents named in ``doc_ids`` (``doc_id``) had never been inserted."""
    ids = doc_ids.select(F.col("doc_id").cast("long")).distinct()
    gone = materialize(index.references.join(ids, "doc_id", "left_semi").select("key", "doc_id"), "line-references")
    return _updated(index, index.references.join(ids, "doc_id", "left_anti").select("key", "doc_id"), gone)


def clean_documents(index: LineIndex, docs: DataFrame) -> DataFrame:
    """Drop the repeated lines of ``docs``, which the index must hold.

    A line whose key is held by ``min_docs`` documents or more stays only in the
    one with the largest doc_id, there with all its occurrences. The result has the
    columns of ``docs`` with the new ``text``, and ``n_lines`` (before dropping)
    and ``n_dropped``. A null or empty text is one empty line and becomes empty;
    a row with a null doc_id keeps all its lines. Clashing ``n_lines`` or
    ``n_dropped`` columns of ``docs`` are replaced.
    """
    references = index.references.withColumn("code", F.xxhash64("key"))
    references = references.withColumn("shard", F.pmod("code", F.lit(index.shards)))
    # Few filters go to every task. More meet the lines of their shard in a sort-merge join, whose hot shards Spark can split.
    filters = index.filters.withColumnRenamed("shard", "of_shard").hint("broadcast" if index.shards <= BROADCAST else "merge")
    suspects = references.join(filters, (F.col("shard") == F.col("of_shard")) & _may_hold(), "left_semi")
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs).select("key", "last_doc_id")
    dropped = (suspects.select("key", "doc_id").join(repeated, "key").where("doc_id < last_doc_id")
               .groupBy("doc_id").agg(F.collect_set("key").alias("_keys")).withColumnRenamed("doc_id", "_id"))
    joined = docs.join(dropped, F.col("doc_id") == F.col("_id"), "left")
    lines = F.arrow_udf(_without_lines, "struct<text string, n_lines long, n_dropped long>")
    out = joined.withColumn("_lines", lines("text", "_keys"))
    return out.withColumns({name: F.col(f"_lines.{name}") for name in ("text", "n_lines", "n_dropped")}).drop(
        "_id", "_keys", "_lines")


def _key(line: bytes) -> bytes:
    return hashlib.blake2b(line, digest_size=16).digest()


def _references(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each line key of each document once."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                own = {_key(x) for line in (text.as_py() or b"").lower().split(b"\n")
                       if len(x := line.strip(STRIPPED)) >= min_chars
                       and (len(x) >= 4 * min_chars or len(x.decode("utf-8", "replace")) >= min_chars)}
                ids += [doc_id] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

    named = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    return named.mapInArrow(keys, "key binary, doc_id long")


def _counts(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc_id"))


def _without_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
    """Each text without the lines whose keys are listed, its number of lines, and how many went."""
    out, n_lines, n_dropped = [], [], []
    for text, gone in zip(texts.cast(pa.binary()), keys):
        lines = (text.as_py() or b"").split(b"\n")
        gone = gone.as_py()
        kept = lines
        if gone:
            gone = set(gone)
            kept = [x for x in lines if _key(x.lower().strip(STRIPPED)) not in gone]
        out.append(b"\n".join(kept))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept))
    return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                                       pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])


# Cuckoo filters. A key's fingerprint sits in one of two buckets; either bucket and the fingerprint give the other.

def _places(code: Column) -> tuple[Column, Column, Column]:
    """Fingerprint (1-65535) and the two buckets of a 64-bit key code."""
    print_ = F.shiftrightunsigned(code, 48).bitwiseAND(F.lit(65535))
    print_ = F.greatest(print_, F.lit(1).cast("long"))
    first = F.shiftrightunsigned(code, 24).bitwiseAND(F.lit(BUCKETS - 1))
    return print_, first, first.bitwiseXOR((print_ * 40503).bitwiseAND(F.lit(BUCKETS - 1)))


def _may_hold() -> Column:
    """Whether the filter column ``buckets`` may hold the key of column ``code``."""
    print_, first, second = _places(F.col("code"))
    held = F.lit(False)
    for place in (first, second):
        bucket = F.get("buckets", place.cast("int"))
        for slot in range(SLOTS):
            held = held | (F.shiftrightunsigned(bucket, 16 * slot).bitwiseAND(F.lit(65535)) == print_)
    return held


def _new_filters(counts: DataFrame, min_docs: int) -> tuple[DataFrame, int]:
    repeated = counts.where(F.col("n_docs") >= min_docs)
    shards = max(1, -(-repeated.count() // PLANNED))
    while True:
        filters = _changed_filters(None, repeated.select("key", F.lit(True).alias("enters")), shards)
        if not _any_full(filters):
            return filters, shards
        shards *= 2


def _any_full(filters: DataFrame) -> bool:
    return bool(filters.where(F.col("buckets").isNull()).limit(1).count())


def _changed_filters(filters: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after keys have entered and left; a filter that ran full has no buckets."""
    code = F.xxhash64("key")
    print_, first, _ = _places(code)
    changes = changes.select(F.pmod(code, F.lit(shards)).alias("shard"), print_.alias("print"),
                             first.alias("place"), "enters")
    if filters is None:
        filters = changes.sparkSession.createDataFrame([], FILTERS)
    return materialize(filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_apply_changes, FILTERS),
                       "line-filters")


def _apply_changes(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    shard = int((old if len(old) else changes)["shard"].iloc[0])
    packed = np.array(old["buckets"].iloc[0] if len(old) else np.zeros(BUCKETS), np.int64)
    table = packed.view(np.uint16).reshape(BUCKETS, SLOTS).tolist()
    for enters in (False, True):
        part = changes[changes["enters"] == enters]
        for print_, place in zip(part["print"].tolist(), part["place"].tolist()):
            if not (_insert if enters else _delete)(table, print_, place):
                return pd.DataFrame({"shard": [shard], "buckets": [None]})
    return pd.DataFrame({"shard": [shard], "buckets": [np.array(table, np.uint16).reshape(-1).view(np.int64)]})


def _other(place: int, print_: int) -> int:
    return place ^ (print_ * 40503 & BUCKETS - 1)


def _insert(table: list[list[int]], print_: int, place: int) -> bool:
    for at in (place, _other(place, print_)):
        if 0 in table[at]:
            table[at][table[at].index(0)] = print_
            return True
    for kick in range(500):
        slot = (kick + print_) % SLOTS
        print_, table[place][slot] = table[place][slot], print_
        place = _other(place, print_)
        if 0 in table[place]:
            table[place][table[place].index(0)] = print_
            return True
    return False


def _delete(table: list[list[int]], print_: int, place: int) -> bool:
    for at in (place, _other(place, print_)):
        if print_ in table[at]:
            table[at][table[at].index(print_)] = 0
            return True
    return False


def _updated(index: LineIndex, references: DataFrame, changed: DataFrame) -> LineIndex:
    """The index over ``references``, which differ from its own in the rows ``changed``."""
    references = materialize(references, "line-references")
    touched = materialize(changed.select("key").distinct(), "line-keys")
    fresh = _counts(references.join(touched, "key", "left_semi"))
    counts = materialize(index.counts.join(touched, "key", "left_anti").unionByName(fresh), "line-counts")
    often = F.col("n_docs") >= index.min_docs
    was = index.counts.where(often).join(touched, "key", "left_semi").select("key")
    now = counts.where(often).join(touched, "key", "left_semi").select("key")
    changes = (now.join(was, "key", "left_anti").withColumn("enters", F.lit(True))
               .unionByName(was.join(now, "key", "left_anti").withColumn("enters", F.lit(False))))
    filters, shards = _changed_filters(index.filters, changes, index.shards), index.shards
    if _any_full(filters):
        filters, shards = _new_filters(counts, index.min_docs)
    return replace(index, references=references, counts=counts, filters=filters, shards=shards)


__all__ = ["LineIndex", "add_documents", "build_index", "clean_documents", "remove_documents"]
