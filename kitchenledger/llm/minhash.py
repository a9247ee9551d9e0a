"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes a set of word shingles, 128 minima over it, and a packed
   signature that keeps four low bits of each minimum. Texts with equal sets
   collapse into their smallest doc_id, so copies cost one row from then on.
2. Minima are joined into bands. Documents that share a band are candidates.
   Inside a band, documents are compared with a few leaders instead of with each
   other: bit counts of two signatures, corrected for chance agreement, estimate
   their similarity. The margins below cover the error of that estimate, so two
   documents that meet the threshold always end up in one candidate cluster.
3. Within each cluster, full sets decide. A cluster larger than a block is cut
   into blocks that meet pairwise, so no task holds more than two blocks, and
   only links that join something new are returned, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.words import binary_rows, mix, shingle_sets
from kitchenledger.operators.graph import connected_components
from kitchenledger.session import Stages

MINIMA = 128
LOW_BITS = 4
BLOCK = 2048
#: Four standard errors of the similarity estimated from 128 minima, near the threshold and at worst.
OWN_MARGIN, LINK_MARGIN = 0.14, 0.18
_FACTORS = np.random.default_rng(128).integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LANES = np.uint64(0x1111111111111111)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    Two documents are linked if 100 * intersection >= percent * union. The result
    has one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over links) and ``kept`` (true for that document).

    A text with fewer words counts as one shingle. A null or blank text has an
    empty set and is linked with nothing, as is a row with a null doc_id, whose
    component is null and which is kept. Rows that share a doc_id count as one
    document that has each of their texts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    with Stages(spark, "minhash") as stages:
        rows = band_rows(percent / 100)
        signed = stages.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _sign(batches, words, rows),
            "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"))
        filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        firsts = stages.keep(filled.groupBy("digest").agg(F.min("doc_id").alias("first_id")))
        distinct = filled.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        near = stages.keep(_candidate_links(stages, distinct, percent / 100))
        clusters = connected_components(near).toDF("doc_id", "cluster")
        links = stages.keep(_confirmed_links(docs, clusters, words, percent))
        components = connected_components(links).toDF("first_id", "component")
        classes = firsts.join(components, "first_id", "left").select(
            "digest", F.coalesce("component", "first_id").alias("component"))
        found = (signed.select("doc_id", "n_shingles", F.when(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
            .join(classes, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
        return stages.result(found)


def band_rows(threshold: float) -> int:
    """Most minima per band that still miss a pair at the threshold less than once in a million."""
    return max((r for r in range(1, 9) if (1 - threshold ** r) ** (MINIMA // r) < 1e-6), default=1)


def _sign(batches: Iterator[pa.RecordBatch], words: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Shingle count, set digest, packed low bits and band keys of each text."""
    for batch in batches:
        values, offsets = shingle_sets(batch.column(1), words)
        counts = np.diff(offsets)
        minima = _minima(values, offsets)
        low = minima ^ (minima >> np.uint64(32))
        packed = np.zeros((len(counts), MINIMA * LOW_BITS // 64), np.uint64)
        for j in range(MINIMA):
            packed[:, j // 16] |= (low[:, j] & np.uint64(15)) << np.uint64(j % 16 * LOW_BITS)
        bands = np.zeros((len(counts), MINIMA // rows), np.uint64)
        for band in range(bands.shape[1]):
            key = np.full(len(counts), band + 1, np.uint64)
            for j in range(band * rows, (band + 1) * rows):
                key = mix(key ^ minima[:, j])
            bands[:, band] = key
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (values, mix(values))]
        digest = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], 1)
        steps = np.arange(len(counts) + 1)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(counts, pa.int64()), binary_rows(digest.ravel(), steps * 2),
            binary_rows(packed.ravel(), steps * packed.shape[1]),
            pa.ListArray.from_arrays(pa.array(steps * bands.shape[1], pa.int32()), pa.array(bands.ravel().view(np.int64))),
        ], ["doc_id", "n_shingles", "digest", "signature", "bands"])


def _minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each set under each of 128 permutations of 64-bit numbers."""
    out = np.zeros((len(offsets) - 1, MINIMA), np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    at = 0
    while at < len(filled):
        to = max(at + 1, int(np.searchsorted(offsets[filled], offsets[filled[at]] + 32768)))
        part = filled[at:to]
        lo, hi = offsets[part[0]], offsets[part[-1] + 1]
        piece, starts = values[lo:hi], offsets[part] - lo
        for j in range(MINIMA):
            out[part, j] = np.minimum.reduceat(piece * _FACTORS[j], starts)
        at = to
    return out


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from packed signatures (rows of 64-bit numbers).

    Unequal minima still agree in their four low bits once in 16 times; the
    share of agreeing lanes is corrected for that.
    """
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    agree = 1 - np.bitwise_count(x & _LANES).sum(axis=-1) / MINIMA
    chance = 0.5 ** LOW_BITS
    return (agree - chance) / (1 - chance)


def _candidate_links(stages: Stages, signed: DataFrame, threshold: float) -> DataFrame:
    """Links that hold together all documents which share a band and may be similar."""
    banded = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = banded.join(shared, "band").join(signed.select("doc_id", "signature"), "doc_id")
    parts = F.ceil(F.col("size") / F.lit(2 * BLOCK))
    members = members.select("band", F.pmod(F.xxhash64("doc_id"), parts).alias("part"), "doc_id", "signature",
                             (parts > 1).alias("split"))
    own, link = threshold, 2 * threshold - 1 - OWN_MARGIN - LINK_MARGIN
    found = stages.keep(members.repartition("band", "part").sortWithinPartitions("band", "part", "doc_id").mapInArrow(
        lambda batches: _follow_leaders(batches, own, link), "a long, b long, band long"))
    # The leaders of a band that was split into parts are tied together, whatever their similarity.
    leaders = found.where("band IS NOT NULL")
    heads = leaders.groupBy("band").agg(F.min("a").alias("b"))
    return (found.where("band IS NULL").select("a", "b")
            .unionByName(leaders.select("band", "a").join(heads, "band").select("a", "b")).distinct())


def _follow_leaders(batches: Iterator[pa.RecordBatch], own: float, link: float) -> Iterator[pa.RecordBatch]:
    """Link each document of a band to the leaders that it resembles.

    A document that resembles no leader closely becomes one. A link between two
    that are linked already is left out, so links grow with documents, not pairs.
    Rows come sorted by band; only the leaders of the current band stay in memory.
    """
    group, docs, signs = None, np.zeros(0, np.int64), np.zeros((0, MINIMA * LOW_BITS // 64), np.uint64)
    tied = np.zeros(0, np.int64)  # leaders with one number are linked already
    for batch in batches:
        if not batch.num_rows:
            continue
        band, part, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        split = batch.column(4).to_numpy(zero_copy_only=False)
        sign = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
        new = np.concatenate([[True], (band[1:] != band[:-1]) | (part[1:] != part[:-1])])
        starts = np.flatnonzero(new)
        first = starts[np.cumsum(new) - 1]
        close = estimated_similarity(sign, sign[first])
        a, b, bands = [], [], []
        bounds = np.append(starts, len(doc))
        loose = np.add.reduceat((close < own).astype(np.int64), starts) > 0
        loose[0] = loose[0] or group == (band[0], part[0])
        loose[-1] = True
        loose |= split[starts]
        easy = np.repeat(~loose, np.diff(bounds)) & (first != np.arange(len(doc)))
        a.append(doc[easy])
        b.append(doc[first[easy]])
        for g in np.flatnonzero(loose):
            lo, hi = bounds[g], bounds[g + 1]
            if group != (band[lo], part[lo]):
                group, docs, signs, tied = (band[lo], part[lo]), docs[:0], signs[:0], tied[:0]
            rows = _Followers(doc[lo:hi], own, link)
            for k, its in enumerate(signs):
                rows.follow(0, estimated_similarity(sign[lo:hi], its), docs[k], tied, k)
            while not rows.owned.all():
                at = int(np.argmin(rows.owned))
                docs, signs = np.append(docs, doc[lo + at]), np.vstack([signs, sign[lo + at:lo + at + 1]])
                # A new leader stands with those that it followed itself.
                tied = np.append(tied, rows.side[at] if rows.side[at] >= 0 else len(tied))
                if split[lo + at]:
                    bands.append((doc[lo + at], band[lo + at]))
                rows.side[at], rows.owned[at] = tied[-1], True
                rows.follow(at, estimated_similarity(sign[lo + at:hi], sign[lo + at]), docs[-1], tied, len(tied) - 1)
            a += rows.a
            b += rows.b
        a, b = np.concatenate(a), np.concatenate(b)
        a, b = a[a != b], b[a != b]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([a, np.array([x for x, _ in bands], np.int64)])),
            pa.array([*b.tolist(), *[None] * len(bands)], pa.int64()),
            pa.array([*[None] * len(a), *[int(x) for _, x in bands]], pa.int64())], ["a", "b", "band"])


class _Followers:
    """Documents of one band on their way past its leaders."""

    def __init__(self, docs: np.ndarray, own: float, link: float):
        self.docs, self.own, self.link = docs, own, link
        self.owned = np.zeros(len(docs), bool)
        self.side = np.full(len(docs), -1)  # the number of the leaders that a document is linked with
        self.a: list[np.ndarray] = []
        self.b: list[np.ndarray] = []

    def follow(self, start: int, similarity: np.ndarray, leader: int, tied: np.ndarray, k: int) -> None:
        """Link the documents from ``start`` on that resemble leader ``k``, and tie leaders that they join."""
        near = np.flatnonzero(similarity >= self.link) + start
        self.owned[start:] |= similarity >= self.own
        new = near[self.side[near] < 0]
        self.side[new] = tied[k]
        sides, first = np.unique(self.side[near], return_index=True)
        for side, bridge in zip(sides, near[first]):
            if side != tied[k]:
                new = np.append(new, bridge)
                self.side[self.side == side] = tied[k]
                tied[tied == side] = tied[k]
        self.a.append(self.docs[new])
        self.b.append(np.full(len(new), leader))


def _confirmed_links(docs: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links on full shingle sets that connect each true component of each cluster."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK)).alias("blocks"))
    # Merged whatever its size, so that the plan is the same for any amount of text.
    members = clusters.join(sizes, "cluster").hint("merge")
    sets = (docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
            .select("doc_id", "cluster", "blocks", "text")
            .mapInArrow(lambda batches: _full_sets(batches, words),
                        "doc_id long, cluster long, blocks long, shingles binary"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    met = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (met.select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       "doc_id", "shingles")
            .groupBy("cluster", "i", "j").applyInArrow(lambda t: _spanning_links(t, percent), "a long, b long"))


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = shingle_sets(batch.column(3), words)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], binary_rows(values, offsets)],
                                         ["doc_id", "cluster", "blocks", "shingles"])


def _spanning_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between documents of one block pair, just enough to connect what is connected."""
    ids = table.column("doc_id").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    marked = np.zeros(int(codes.max(initial=0)) + 1, np.int64)
    left, links, queue = np.flatnonzero(sizes), [], []
    flat, starts = None, None
    while len(left):
        if not queue:
            queue, left, flat = [left[0]], left[1:], None
            continue
        x = queue.pop()
        if flat is None:
            flat = np.concatenate([codes[ends[i] - sizes[i]:ends[i]] for i in left])
            starts = np.cumsum(sizes[left]) - sizes[left]
        own = codes[ends[x] - sizes[x]:ends[x]]
        marked[own] = 1
        both = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        near = 100 * both >= percent * (sizes[x] + sizes[left] - both)
        if near.any():
            links += [(ids[x], ids[i]) for i in left[near]]
            queue += list(left[near])
            left, flat = left[~near], None
    return pa.table({"a": pa.array([int(a) for a, _ in links], pa.int64()),
                     "b": pa.array([int(b) for _, b in links], pa.int64())})


__all__ = ["near_duplicates"]
