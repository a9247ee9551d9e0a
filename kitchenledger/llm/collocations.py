"""Phrases whose words occur together more often than their parts suggest, per language.

Phrases are counted with double-array tries of candidates. A phrase can only be
frequent if all phrases inside it are, and if the hash bucket that it falls in
is, so two passes over the texts that shuffle nothing but hash counts leave few
candidates and miss none. In a third pass, each task gathers a stretch of text,
puts the candidates in it into tries of bounded size, moves all word positions
through a trie at once, one symbol a step, and counts the accepting states they
reach. The counts of all stretches are summed. So the number of passes does not
depend on how many phrases there are.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.llm.words import binary_rows, mix, word_hashes
from kitchenledger.session import Stages

LONGEST = 3
#: Bytes and documents that a task works on at once.
SLICE, DOCUMENTS = 1 << 19, 1000
#: Size in bits of the filter of frequent hash buckets that is broadcast. More buckets than it can tell apart only add candidates.
FILTER_BITS = 27
#: Phrases are counted in 2**32 hash buckets; a task sums up 2**20 of them at a time.
BUCKET_BITS, STRETCH_BITS = 32, 20
#: Hashes, or words, that a task gathers before it hands their counts on.
GATHERED = 4_000_000
#: Phrases in one trie. A task builds its tries one after the other.
TRIE_PHRASES = 500_000
SYMBOLS, DIGITS = 256, 3

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LETTER = ~_BREAK & ~np.isin(np.arange(256), list(b"\x20\x09"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a stretch of text: the distinct ones, a number for each place, and how many words follow it in its piece."""

    distinct: pa.Array
    at: np.ndarray
    follows: np.ndarray

    def __len__(self) -> int:
        return len(self.at)

    def starts(self, size: int) -> np.ndarray:
        """Places at which a phrase of ``size`` words begins."""
        return np.flatnonzero(self.follows >= size - 1)


def _word_starts(data: np.ndarray) -> np.ndarray:
    letter = _LETTER[data]
    letter[1:] &= ~letter[:-1]
    return letter


def split_words(data: np.ndarray) -> Words:
    """Words of lower-cased text; punctuation and line ends separate pieces that no phrase crosses."""
    letter = _LETTER[data]
    starts = np.flatnonzero(_word_starts(data))
    offsets = np.append(np.cumsum(letter, dtype=np.int32)[starts] - 1, np.count_nonzero(letter)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[letter]]))
    numbered = words.dictionary_encode()
    piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
    follows = np.zeros(len(starts), np.int8)
    for k in range(1, LONGEST):
        follows[:-k] += piece[k:] == piece[:-k]
    return Words(numbered.dictionary, numbered.indices.to_numpy(), follows)


def _slices(data: np.ndarray) -> Iterator[np.ndarray]:
    """Short stretches that end where a piece ends."""
    at = 0
    while at < len(data):
        to = min(at + SLICE, len(data))
        while to < len(data):
            ends = np.flatnonzero(_BREAK[data[to - SLICE:to]])
            if len(ends):
                to += int(ends[-1]) + 1 - SLICE
                break
            to = min(to + SLICE, len(data))
        yield data[at:to]
        at = to


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of each language in a batch with the columns lang and text, in short stretches."""
    for at in range(0, len(batch), DOCUMENTS):
        lang, text = batch.slice(at, DOCUMENTS).columns
        for name in lang.unique().to_pylist():
            chosen = text.filter(pc.equal(lang, name))
            whole = pc.binary_join(pa.ListArray.from_arrays([0, len(chosen)], chosen), "\n")[0].as_buffer()
            for part in _slices(np.frombuffer(whole, np.uint8)):
                yield name, part


def _phrase_hashes(lang: str, words: Words) -> list[np.ndarray]:
    """A hash of the phrase of 1, 2 and 3 words from each place on, for one language."""
    single = word_hashes(words.distinct)[0][words.at] if len(words) else np.zeros(0, np.uint64)
    out = [mix(single + np.uint64(zlib.crc32(lang.encode()) + 1))]
    for size in range(1, LONGEST):
        longer = np.zeros(len(words), np.uint64)
        longer[:-size] = out[-1][:-size] * _STEP + single[size:]
        out.append(mix(longer))
    return out


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _possible(filters: list[np.ndarray], hashes: list[np.ndarray], words: Words, size: int) -> np.ndarray:
    """Places of the phrases of ``size`` words that may be frequent, as their shorter phrases and their own bucket allow."""
    at = words.starts(size)
    for shorter in range(2, size + 1):
        if len(filters) > shorter - 2:
            for k in range(size - shorter + 1):
                at = at[_in_filter(filters[shorter - 2], hashes[shorter - 1][at + k])]
    return at


def _frequent_buckets(texts: DataFrame, size: int, filters: list[np.ndarray], least: int) -> np.ndarray:
    """Bits of the hash buckets that hold ``least`` phrases of ``size`` words or more."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for batch in batches:
            for lang, data in _by_language(batch):
                words = split_words(data)
                hashes = _phrase_hashes(lang, words)
                chosen = hashes[size - 1][_possible(shared.value, hashes, words, size)]
                found.append((chosen >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32))
                n += len(chosen)
                if n > GATHERED:
                    yield _bucket_counts(np.concatenate(found))
                    found, n = [], 0
        if n:
            yield _bucket_counts(np.concatenate(found))

    sums = (texts.mapInArrow(count, "stretch int, places binary, counts binary").repartition("stretch").sortWithinPartitions("stretch")
            .mapInArrow(lambda batches: _frequent_bits(batches, least), "stretch int, bits binary"))
    width = 1 << (FILTER_BITS + STRETCH_BITS - BUCKET_BITS - 3)
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for stretch, found in sums.collect():
        bits[stretch * width:(stretch + 1) * width] = np.frombuffer(found, np.uint8)
    return bits


def _bucket_counts(buckets: np.ndarray) -> pa.RecordBatch:
    """How often each bucket occurs, with one row for each stretch of buckets."""
    bucket, n = np.unique(buckets, return_counts=True)
    stretch, starts = np.unique(bucket >> np.uint32(STRETCH_BITS), return_index=True)
    offsets = np.append(starts, len(bucket))
    packed = [binary_rows(x, offsets) for x in (bucket & np.uint32((1 << STRETCH_BITS) - 1), n.astype(np.uint32))]
    return pa.RecordBatch.from_arrays([pa.array(stretch.astype(np.int32)), *packed], ["stretch", "places", "counts"])


def _frequent_bits(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The part of the filter that each stretch of buckets fills. Rows come sorted by stretch."""
    totals, current = np.zeros(1 << STRETCH_BITS, np.int64), None

    def filled() -> pa.RecordBatch:
        often = np.zeros(1 << (FILTER_BITS + STRETCH_BITS - BUCKET_BITS), bool)
        often[np.flatnonzero(totals >= least) >> (BUCKET_BITS - FILTER_BITS)] = True
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(often, bitorder="little").tobytes()])],
                                          ["stretch", "bits"])

    for batch in batches:
        for stretch, places, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            if stretch != current:
                if current is not None:
                    yield filled()
                totals[:], current = 0, stretch
            totals[np.frombuffer(places.as_buffer(), np.uint32)] += np.frombuffer(counts.as_buffer(), np.uint32)
    if current is not None:
        yield filled()


def _joined(parts: list[Words]) -> Words:
    """The words of several stretches as those of one."""
    numbered = pa.concat_arrays([p.distinct for p in parts]).dictionary_encode()
    numbers = np.split(numbered.indices.to_numpy(), np.cumsum([len(p.distinct) for p in parts])[:-1])
    return Words(numbered.dictionary, np.concatenate([n[p.at] for n, p in zip(numbers, parts)]), np.concatenate([p.follows for p in parts]))


def _candidates(lang: str, words: Words, filters: list[np.ndarray]) -> list[pa.Array]:
    """First, second and third words of every phrase in ``words`` that may be frequent, and of every single word."""
    hashes, found = _phrase_hashes(lang, words), []
    for size in range(1, LONGEST + 1):
        at = _possible(filters, hashes, words, size)
        # Equal phrases, and no others, have equal keys.
        key = words.at[at].astype(np.int64)
        for k in range(1, size):
            key = (np.unique(key, return_inverse=True)[1] if k > 1 else key) * len(words.distinct) + words.at[at + k]
        at = at[np.unique(key, return_index=True)[1]]
        found.append([words.at[at + k] if k < size else np.full(len(at), -1, words.at.dtype) for k in range(LONGEST)])
    numbers = [np.concatenate(column) for column in zip(*found)]
    return [words.distinct.take(pa.array(n, mask=n < 0)) for n in numbers]


class DoubleArrayTrie:
    """Phrases of word numbers in two arrays: the child of state s by symbol c is base[s] + c, if its parent is s.

    A word is three symbols, the digits of its number, so no state has more than
    256 children and the arrays stay dense.
    """

    def __init__(self, phrases: list[pa.Array], names: np.ndarray):
        """``phrases``: their first, second and third words, null after the last; ``names``: a number for each phrase."""
        used = pa.chunked_array(phrases).drop_null().value_counts()
        order = np.argsort(-used.field("counts").to_numpy(), kind="stable")
        self.words = used.field("values").take(pa.array(order))
        numbers = [pc.index_in(p, self.words).fill_null(-1).to_numpy() for p in phrases]
        state = np.zeros(len(names), np.int64)
        alive = np.arange(len(names))
        self.base, self.parent, self.phrase = np.zeros(1, np.int32), np.full(1, -1, np.int32), np.full(1, -1, np.int32)
        for number in numbers:
            ended = alive[number[alive] < 0]
            self.phrase[state[ended]] = ended
            alive = alive[number[alive] >= 0]
            for digit in range(DIGITS - 1, -1, -1):
                symbol = number[alive] // SYMBOLS ** digit % SYMBOLS
                state[alive] = self._add(state[alive], symbol)
        self.phrase[state[alive]] = alive
        self.names = names

    def _add(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Give states new children, and return the child of each given pair."""
        edges, edge = np.unique(state * SYMBOLS + symbol, return_inverse=True)
        parents, owner, n = np.unique(edges // SYMBOLS, return_inverse=True, return_counts=True)
        symbols = edges % SYMBOLS
        base = _free_bases(owner, symbols, n) + len(self.base)
        slots = base[owner] + symbols
        size = int(slots.max(initial=len(self.base) - 1)) + 1
        grown = size - len(self.base)
        self.base[parents] = base
        self.base = np.append(self.base, np.zeros(grown, np.int32))
        self.parent = np.append(self.parent, np.full(grown, -1, np.int32))
        self.phrase = np.append(self.phrase, np.full(grown, -1, np.int32))
        self.parent[slots] = parents[owner]
        return slots[edge]

    def count(self, words: Words) -> np.ndarray:
        """The states that phrases reach from all places, once for each time."""
        known = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()[words.at]
        at, state, found = np.arange(len(words)), np.zeros(len(words), np.int32), []
        for size in range(LONGEST):
            on = (words.follows[at] >= size)
            at, state = at[on], state[on]
            number = known[at + size]
            on = number >= 0
            at, state, number = at[on], state[on], number[on]
            for digit in range(DIGITS - 1, -1, -1):
                after = self.base[state] + number // SYMBOLS ** digit % SYMBOLS
                after[after >= len(self.base)] = 0
                on = self.parent[after] == state
                at, state, number = at[on], after[on], number[on]
            found.append(state)
        return np.concatenate(found)


def _free_bases(owner: np.ndarray, symbols: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A base for each state so that no two children meet; ``owner`` and ``symbols`` list the children, ``n`` counts them.

    States with many children get a stretch of their own. The others try random
    places together, those with more children first, and keep what is free.
    """
    base = np.full(len(n), -1, np.int64)
    room = 2 * len(symbols) + SYMBOLS
    taken = np.zeros(room + SYMBOLS, bool)
    random = np.random.default_rng(1)
    for low, high in ((16, 48), (6, 16), (3, 6), (1, 3)):
        for _ in range(40):
            trying = (base < 0) & (n >= low) & (n < high)
            if not trying.any():
                break
            guess = random.integers(0, room, len(n))
            child = np.flatnonzero(trying[owner])
            slots = guess[owner[child]] + symbols[child]
            _, place, times = np.unique(slots, return_inverse=True, return_counts=True)
            clash = np.bincount(owner[child], taken[slots] | (times[place] > 1), len(n)) > 0
            placed = trying & ~clash
            base[placed] = guess[placed]
            taken[slots[placed[owner[child]]]] = True
    alone = np.flatnonzero(base < 0)
    base[alone] = len(taken) + SYMBOLS * np.arange(len(alone))
    return base


def _counted(lang: str, words: Words, filters: list[np.ndarray], trie_phrases: int) -> Iterator[pa.RecordBatch]:
    """lang, phrase and n of the candidates in ``words``, counted with tries of bounded size."""
    phrases = _candidates(lang, words, filters)
    for start in range(0, len(phrases[0]), trie_phrases):
        chosen = [p.slice(start, trie_phrases) for p in phrases]
        trie = DoubleArrayTrie(chosen, np.arange(len(chosen[0])))
        reached = trie.phrase[trie.count(words)]
        n = np.bincount(reached[reached >= 0], minlength=len(trie.names))
        yield pa.RecordBatch.from_arrays([pa.array([lang], pa.string()).take(pa.array(np.zeros(len(n), np.int8))),
                                          pc.binary_join_element_wise(*chosen, " ", null_handling="skip"), pa.array(n)], ["lang", "phrase", "n"])


def count_phrases(texts: DataFrame, least: int, stages: Stages, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """lang, words (array) and n of all phrases of up to three words that occur ``least`` times.

    ``texts`` has the columns lang and text, neither null.
    """
    filters: list[np.ndarray] = []
    for size in range(2, LONGEST + 1):
        filters.append(_frequent_buckets(texts, size, filters, least))
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[str, list[Words]] = {}
        sizes: Counter[str] = Counter()
        for batch in batches:
            for lang, data in _by_language(batch):
                words = split_words(data)
                gathered.setdefault(lang, []).append(words)
                sizes[lang] += len(words)
                if sizes.total() > GATHERED:
                    largest = max(sizes, key=sizes.get)
                    del sizes[largest]
                    yield from _counted(largest, _joined(gathered.pop(largest)), shared.value, trie_phrases)
        for lang, parts in gathered.items():
            yield from _counted(lang, _joined(parts), shared.value, trie_phrases)

    counted = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stages.keep(counted.where(F.col("n") >= least).select("lang", F.split("phrase", " ").alias("words"), "n"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)), exact."""
    wide = [c.cast("decimal(18,0)") for c in (a, left, right)]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (wide[0] * wide[0]).cast("decimal(31,0)"), wide[1] * wide[2])


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered_percent: int = 50, lang: str = "lang",
                 text: str = "text", trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of two or three words of each language that hold together best.

    A-Z is lower-cased. Words are separated by spaces and tabs, and phrases do
    not cross punctuation (.,;:!?) or line ends. A phrase is cut in two where
    its parts bind it least: its score there is the share of its occurrences
    among those of each part, multiplied, in millionths. A phrase is left out
    if a longer one around it has at least ``covered_percent`` of its occurrences.

    Returns lang, rank, phrase, a (occurrences), l and r (those of the two
    parts), n (words of the language) and score. A null text counts as empty, a
    null language as ``und``. Repeated documents count as often as they occur,
    ties go by occurrences and then by phrase, other columns are ignored, and an
    empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    with Stages(docs.sparkSession, "phrases") as stages:
        counts = count_phrases(texts, least, stages, trie_phrases)
        totals = _word_totals(texts)
        phrases = counts.where((F.size("words") > 1) & (F.col("n") >= least))
        part = counts.select("lang", "words", F.col("n").alias("part_n"))
        cuts = phrases.select("lang", F.col("words").alias("phrase"), F.col("n").alias("a"),
                              F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
        left = cuts.withColumn("words", F.slice("phrase", F.lit(1), F.col("k"))).join(part, ["lang", "words"]).withColumnRenamed("part_n", "l")
        both = (left.withColumn("words", F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")))
                .join(part, ["lang", "words"]).withColumnRenamed("part_n", "r"))
        lowest = (both.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))).groupBy("lang", "phrase")
                  .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))
        inner = (phrases.where(F.size("words") == LONGEST)
                 .select("lang", F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2))).alias("phrase"), "n")
                 .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
        kept = (lowest.join(inner, ["lang", "phrase"], "left")
                .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
                .withColumn("phrase", F.array_join("phrase", " ")))
        best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        # A first choice within 64 shares of each language keeps any one task from sorting a whole language.
        shared = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
        ranked = (kept.withColumn("rank", F.row_number().over(shared)).where(F.col("rank") <= top)
                  .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top))
        return stages.result(ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _word_totals(texts: DataFrame) -> DataFrame:
    """lang and n, its number of words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, np.count_nonzero(_word_starts(data))) for lang, data in _by_language(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.int64())], ["lang", "n"])

    return texts.mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


__all__ = ["DoubleArrayTrie", "collocations", "count_phrases", "split_words"]
