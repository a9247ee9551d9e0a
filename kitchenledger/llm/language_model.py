"""Log-likelihood of whole documents under a small gated recurrent language model.

The model predicts symbols: the most frequent words, and for every other word the
bucket of its last two letters. The softmax over symbols is factored into classes,
so a prediction costs two short softmaxes. Within a bucket, a word has its share
of the bucket's counts over the whole training corpus, with one share left for
unknown words, so every word of a text gets a proper probability.

Training is truncated backpropagation in numpy over every training document: each
task descends from the shared parameters over its own documents, and the results
are averaged after every round. Scoring carries the state from window to window
through the whole document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.llm.words import binary_rows, mix, word_hashes
from kitchenledger.session import Stages

CLASSES, MEMBERS, BUCKETS, HIDDEN = 32, 32, 256, 16
SYMBOLS = CLASSES * MEMBERS
#: Counts of so many frequent words are sent to every task; those of all others are joined.
FREQUENT = 100_000
ROUNDS, LANES, WINDOW, STEP = 3, 256, 32, 0.05
#: Steps, in whole windows, that lanes are laid out for at a time; bounds memory for very long texts.
STRETCH = 512 * WINDOW
END = 1  # stands for the end of a text among word hashes


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """Score every text with a model learned from the rows for which ``held_out`` (a boolean Column) is not true.

    ``docs`` needs ``doc_id`` and ``text``. Tokens are the runs of characters other
    than ASCII white space, with A-Z lower-cased, and one end per text; a null text
    is empty. The result has one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies alone) and
    ``score`` (log10 probability by the model). Null and repeated ids are kept.
    """
    with Stages(docs.sparkSession, "lm") as stages:
        rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                           F.coalesce(held_out, F.lit(False)).alias("held_out"))
        counts = stages.keep(rows.where(~F.col("held_out")).select("text").mapInArrow(
            _count_words, "word long, bucket int, n long")
            .groupBy("word").agg(F.min("bucket").alias("bucket"), F.sum("n").alias("n")))
        vocabulary = Vocabulary(counts)
        coded = stages.keep(rows.mapInArrow(
            lambda b: _code(b, vocabulary), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
            "logs double, inner_logs double, symbols binary, rare array<long>"))
        rare = stages.keep(coded.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
                           .groupBy("row").agg(F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs")))
        parameters = initial_parameters(vocabulary.symbol_counts)
        learned = coded.where(~F.col("held_out"))
        for k in range(ROUNDS):
            part = learned.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == k)
            parameters = _averaged(part, parameters)
        model = coded.drop("rare").mapInArrow(
            lambda b: _score(b, parameters), "row long, doc_id long, held_out boolean, n_tokens long, n_known long, "
            "logs double, inner_logs double, outer_logs double")
        more = F.coalesce("more_logs", F.lit(0.0))
        return stages.result(model.join(rare, "row", "left").select(
            "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("logs") + more - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.words + 1))).alias("base_score"),
            (F.col("outer_logs") + F.col("inner_logs") + more).alias("score")))


def _buckets(endings: np.ndarray) -> np.ndarray:
    return (mix(endings.astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, _, endings = word_hashes(batch.column(0), endings=True)
        found, first, n = np.unique(words, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(found.view(np.int64), END)), pa.array(np.append(_buckets(endings[first]), 0), pa.int32()),
            pa.array(np.append(n, batch.num_rows), pa.int64())], ["word", "bucket", "n"])


class Vocabulary:
    """Corpus totals, counts of the most frequent words, and the symbols; bounded whatever the corpus."""

    def __init__(self, counts: DataFrame):
        row = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
        self.tokens, self.words = row[0] or 0, row[1]
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
        shares = np.ones(BUCKETS)  # one for unknown words
        for bucket, n in counts.where(F.col("word") != END).groupBy("bucket").agg(F.sum(F.col("n") + 1)).collect():
            shares[bucket] += n
        heads = top[top["word"] != END].head(SYMBOLS - BUCKETS - 1)
        np.subtract.at(shares, heads["bucket"].to_numpy(np.int64), heads["n"].to_numpy() + 1)
        ends = max(int(top.loc[top["word"] == END, "n"].sum()), 1)
        weights = np.concatenate([shares, [ends], heads["n"].to_numpy() + 1.0,
                                  np.full(SYMBOLS - BUCKETS - 1 - len(heads), 1e-9)])
        place = np.empty(SYMBOLS, np.int64)  # symbols in order of frequency, so classes hold similar ones
        place[np.argsort(-weights, kind="stable")] = np.arange(SYMBOLS)
        self.symbol_counts = np.sort(weights)[::-1]
        self.bucket_symbol, self.end_symbol = place[:BUCKETS], int(place[BUCKETS])
        self.bucket_log = np.log10(shares)
        order = np.argsort(top["word"].to_numpy())
        self.frequent = top["word"].to_numpy(np.int64)[order]
        self.logs = np.log10(top["n"].to_numpy(float)[order] + 1)
        symbol = np.full(len(top), -1)
        symbol[heads.index.to_numpy()] = place[BUCKETS + 1:BUCKETS + 1 + len(heads)]
        self.symbol = symbol[order]
        self.end_count = int(top.loc[top["word"] == END, "n"].sum())


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive slices, some of which may be empty."""
    return np.bincount(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), values, len(offsets) - 1)


def _code(batches: Iterator[pa.RecordBatch], v: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Symbols of each text, what frequent words add to its scores, and its other words for the join."""
    for batch in batches:
        words, offsets, endings = word_hashes(batch.column(2), endings=True)
        words = words.view(np.int64)
        at = np.minimum(np.searchsorted(v.frequent, words), max(len(v.frequent) - 1, 0))
        known = v.frequent[at] == words if len(v.frequent) else np.zeros(len(words), bool)
        logs = np.where(known, v.logs[at] if len(v.frequent) else 0.0, 0.0)
        symbols = np.where(known, v.symbol[at] if len(v.frequent) else -1, -1)
        buckets = _buckets(endings)
        inner = np.where(symbols < 0, logs - v.bucket_log[buckets], 0.0)
        symbols = np.where(symbols < 0, v.bucket_symbol[buckets], symbols)
        ends = np.insert(symbols.astype(np.int16), offsets[1:], v.end_symbol)
        counts = np.diff(offsets)
        rare = np.concatenate([[0], np.cumsum(~known)])[offsets]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1).cast(pa.int64()), batch.column(3), pa.array(counts + 1),
            pa.array((_sums(known, offsets) + (v.end_count > 0)).astype(np.int64)),
            pa.array(_sums(logs, offsets) + np.log10(v.end_count + 1)), pa.array(_sums(inner, offsets)),
            binary_rows(ends, offsets + np.arange(len(offsets))),
            pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~known]))],
            ["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "inner_logs", "symbols", "rare"])


# The network. Parameters are one flat vector, so that they can be averaged and sent as they are.

SHAPES = {"x": (SYMBOLS, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "wc": (HIDDEN, CLASSES), "bc": (CLASSES,),
          "wm": (CLASSES, HIDDEN, MEMBERS), "bm": (CLASSES, MEMBERS)}


def unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the flat parameter vector by name."""
    out, at = {}, 0
    for name, shape in SHAPES.items():
        n = int(np.prod(shape))
        out[name] = flat[at:at + n].reshape(shape)
        at += n
    return out


def initial_parameters(symbol_counts: np.ndarray) -> np.ndarray:
    """Small random weights, and biases that predict each symbol by its frequency."""
    flat = np.random.default_rng(3).normal(0, 0.1, sum(int(np.prod(s)) for s in SHAPES.values())).astype(np.float32)
    p, table = unpacked(flat), symbol_counts.reshape(CLASSES, MEMBERS)
    p["bc"][:] = np.log(table.sum(1) / table.sum())
    p["bm"][:] = np.log(table / table.sum(1, keepdims=True))
    p["wc"][:] = 0
    p["wm"][:] = 0
    return flat


def lanes(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """Lay texts end to end in parallel lanes and cut these into windows.

    Yields (previous symbol, symbol or -1, text number, whether a text starts) for
    each window, as arrays of step by lane; a text goes on where the last window ended.
    The longest lanes come first, and lanes that have ended are left out.
    """
    width = min(LANES, max(len(texts), 1))
    loads = [(0, k) for k in range(width)]
    placed = []
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        load, lane = heapq.heappop(loads)
        placed.append((lane, load, i))
        heapq.heappush(loads, (load + len(texts[i]), lane))
    loads.sort(reverse=True)
    rank = {lane: k for k, (_, lane) in enumerate(loads)}
    ends = np.array([load for load, _ in loads])
    steps = -(-int(ends[0]) // WINDOW) * WINDOW
    last = np.zeros((width, 1), np.int16)
    for begin in range(0, steps, STRETCH):
        size = (int((ends > begin).sum()), min(STRETCH, steps - begin))
        symbol, owner, start = np.full(size, -1, np.int16), np.zeros(size, np.int32), np.zeros(size, bool)
        for lane, load, i in placed:
            low, high = max(load, begin), min(load + len(texts[i]), begin + size[1])
            if low < high:
                here = rank[lane], slice(low - begin, high - begin)
                symbol[here], owner[here] = texts[i][low - load:high - load], i
                start[rank[lane], low - begin] = low == load
        before = np.concatenate([last[:size[0]], symbol[:, :-1]], 1)
        last = symbol[:, -1:]
        for at in range(0, size[1], WINDOW):
            busy = int((ends > begin + at).sum())
            yield tuple(np.ascontiguousarray(x[:busy, at:at + WINDOW].T) for x in (before, symbol, owner, start))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(p: dict, state: np.ndarray, before: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """States after each step, and the gates that training needs; ``state`` is what came before."""
    inputs = p["x"][np.maximum(before, 0)]
    h, keep = np.empty((len(before) + 1, *state.shape), np.float32), (~start)[..., None]
    gates, inner = np.empty((len(before), *state.shape[:1], 3 * HIDDEN), np.float32), np.empty((len(before), *state.shape), np.float32)
    h[0] = state
    for t in range(len(before)):
        old = h[t] * keep[t]
        u = old @ p["u"]
        zr = _logistic(inputs[t, :, :2 * HIDDEN] + u[:, :2 * HIDDEN])
        inner[t] = u[:, 2 * HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN:] + zr[:, HIDDEN:] * inner[t])
        gates[t, :, :2 * HIDDEN], gates[t, :, 2 * HIDDEN:] = zr, new
        h[t + 1] = new + zr[:, :HIDDEN] * (old - new)
    return h, gates, inner


def _predict(p: dict, h: np.ndarray, symbol: np.ndarray, gradients: dict | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each symbol after its state; with ``gradients``, also the slope by state."""
    group, member = symbol // MEMBERS, symbol % MEMBERS
    out, slope = np.empty(len(h), np.float32), None

    def softmax(logits, right):
        logits -= logits.max(1, keepdims=True)
        e = np.exp(logits)
        total = e.sum(1, keepdims=True)
        picked = logits[np.arange(len(e)), right] - np.log(total[:, 0])
        e /= total
        e[np.arange(len(e)), right] -= 1
        return picked, e

    out[:], error = softmax(h @ p["wc"] + p["bc"], group)
    if gradients is not None:
        gradients["wc"] += h.T @ error
        gradients["bc"] += error.sum(0)
        slope = error @ p["wc"].T
    order = np.argsort(group, kind="stable")
    for c, part in enumerate(np.split(order, np.searchsorted(group[order], np.arange(1, CLASSES)))):
        if len(part):
            picked, error = softmax(h[part] @ p["wm"][c] + p["bm"][c], member[part])
            out[part] += picked
            if gradients is not None:
                gradients["wm"][c] += h[part].T @ error
                gradients["bm"][c] += error.sum(0)
                slope[part] += error @ p["wm"][c].T
    return out, slope


def train(flat: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Descend over all windows of ``texts``; gradients stop at the start of a window, the state does not."""
    flat, squares = flat.copy(), np.full(flat.shape, 1e-6, np.float32)
    p, state = unpacked(flat), None
    for before, symbol, _, start in lanes(texts):
        if state is None:
            state, size = np.zeros((before.shape[1], HIDDEN), np.float32), symbol.size
        h, gates, inner = _run(p, state[:before.shape[1]], before, start)
        state, real = h[-1].copy(), symbol >= 0
        step = np.zeros_like(flat)
        g = unpacked(step)
        slopes = np.zeros_like(inner)
        slopes[real] = _predict(p, h[1:][real], symbol[real], g)[1]
        inputs, back = np.empty_like(gates), np.zeros_like(state)
        for t in reversed(range(len(before))):
            z, r, new = np.split(gates[t], 3, 1)
            old = h[t] * ~start[t][:, None]
            d = slopes[t] + back
            d_new = d * (1 - z) * (1 - new * new)
            d_z, d_r = d * (old - new) * z * (1 - z), d_new * inner[t] * r * (1 - r)
            inputs[t] = np.hstack([d_z, d_r, d_new])
            d_u = np.hstack([d_z, d_r, d_new * r])
            g["u"] += old.T @ d_u
            back = (d * z + d_u @ p["u"].T) * ~start[t][:, None]
        seen, rows = np.maximum(before, 0).ravel(), inputs.reshape(-1, 3 * HIDDEN)
        order = np.argsort(seen, kind="stable")
        found, first = np.unique(seen[order], return_index=True)
        g["x"][found] = np.add.reduceat(rows[order], first)
        step /= size  # a window with few texts left moves the parameters less
        squares += step * step
        flat -= STEP * step / np.sqrt(squares)
    return flat


def log10_probabilities(flat: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each whole text's symbols."""
    p, state, out = unpacked(flat), None, np.zeros(len(texts))
    for before, symbol, owner, start in lanes(texts) if texts else ():
        state = np.zeros((before.shape[1], HIDDEN), np.float32) if state is None else state
        h, _, _ = _run(p, state[:before.shape[1]], before, start)
        state, real = h[-1], symbol >= 0
        out += np.bincount(owner[real], _predict(p, h[1:][real], symbol[real], None)[0], len(texts))
    return out / np.log(10)


def _averaged(coded: DataFrame, parameters: np.ndarray) -> np.ndarray:
    """Parameters after every task has trained on its documents, weighted by their tokens."""
    def local(batches):
        flat, tokens = parameters, 0
        for batch in batches:
            texts = [np.frombuffer(x, np.int16) for x in batch.column(0).to_pylist()]
            flat, tokens = train(flat, texts) if texts else flat, tokens + sum(map(len, texts))
        if tokens:
            yield pa.RecordBatch.from_pydict({"weight": [float(tokens)], "flat": [flat.astype(np.float64).tobytes()]})

    def summed(batches):
        total, weight = np.zeros(len(parameters)), 0.0
        for batch in batches:
            for w, flat in zip(*(c.to_pylist() for c in batch.columns)):
                total, weight = total + w * np.frombuffer(flat), weight + w
        if weight:
            yield pa.RecordBatch.from_pydict({"weight": [weight], "flat": [(total / weight).tobytes()]})

    schema = "weight double, flat binary"
    rows = coded.select("symbols").mapInArrow(local, schema).repartition(8).mapInArrow(summed, schema).collect()
    if not rows:
        return parameters
    weights = np.array([r["weight"] for r in rows])
    return (sum(w * np.frombuffer(r["flat"]) for w, r in zip(weights, rows)) / weights.sum()).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], parameters: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logs = log10_probabilities(parameters, [np.frombuffer(x, np.int16) for x in batch.column(7).to_pylist()])
        yield pa.RecordBatch.from_arrays([*batch.columns[:7], pa.array(logs)], [*batch.schema.names[:7], "outer_logs"])


__all__ = ["score_documents"]
