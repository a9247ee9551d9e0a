"""Words of whole Arrow text columns as 64-bit hashes, computed without a Python loop over words.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
with A-Z lower-cased. Its hash is a polynomial over random byte values, so all
words of a column come from a few array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_VALUES[_SPACE] = 0
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of ``base``; kept for the usual piece length."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= PIECE + 1:
            _powers[name] = have
    return have[:n]


def _hash_piece(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words in ``data``; no word crosses a break."""
    space = _SPACE[data]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, space[:-1]
    before[breaks[breaks < len(data)]] = True
    starts = np.flatnonzero(~space & before)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    sums = np.add.reduceat(_VALUES[data] * _table("up", _BASE, len(data)), starts)
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, space[1:]
    ends = breaks[(breaks > 0) & (breaks < len(data))] - 1
    after[ends] = True
    return mix(sums * _table("down", _INVERSE, len(data))[starts]), starts, np.flatnonzero(~space & after) + 1


def word_hashes(column: pa.Array, endings: bool = False):
    """Hashes of all words of a column, in order, and the offsets of each row's words.

    With ``endings``, also the last two bytes of each lower-cased word as one number. Works
    through pieces of about a megabyte that end at a row or at white space, so
    memory stays bounded for a text of any length.
    """
    data, offsets = text_bytes(column)
    hashes, firsts, tails, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(data):
        to = min(at + PIECE, len(data))
        if to < len(data):
            row = offsets[np.searchsorted(offsets, to, "right") - 1]
            if row > at:
                to = int(row)
            else:
                inside = np.flatnonzero(_SPACE[data[at:to]])
                while not len(inside) and to < len(data):  # one word longer than a piece
                    more = min(to + PIECE, len(data))
                    inside = np.flatnonzero(_SPACE[data[to:more]]) + (to - at)
                    to = more
                nxt = int(offsets[np.searchsorted(offsets, at, "right")])
                to = min(nxt, at + int(inside[-1]) + 1 if len(inside) else to)
        lo, hi = np.searchsorted(offsets, [at, to])
        h, s, e = _hash_piece(data[at:to], offsets[lo:hi + 1] - at)
        hashes.append(h)
        firsts.append(s + at)
        if endings:
            last = e - 1 + at
            tails.append(np.where(e - s > 1, _LOWER[data[np.maximum(last - 1, 0)]], 0) * 256 + _LOWER[data[last]])
        at = to
    rows = np.searchsorted(np.concatenate(firsts), offsets)
    result = np.concatenate(hashes), rows
    return (*result, np.concatenate(tails)) if endings else result


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``size``-word shingles of each row as hashes, and each row's offsets.

    A row with fewer words has its whole word sequence as its one shingle; a row
    without words has none.
    """
    words, rows = word_hashes(column)
    counts = np.diff(rows)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(size):
        n = max(len(words) - k, 0)
        rolled[:n] = rolled[:n] * _BASE + words[k:]
    owner = np.repeat(np.arange(len(column)), counts)
    place = np.arange(len(words)) - rows[:-1][owner]
    full = place + size <= counts[owner]
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        whole = np.uint64(counts[i])
        for w in words[rows[i]:rows[i + 1]]:
            whole = np.uint64((int(whole) * int(_BASE) + int(w)) & 0xFFFFFFFFFFFFFFFF)
        rolled[rows[i]] = whole
        full[rows[i]] = True
    sets, owner = mix(rolled[full]), owner[full]
    ends = np.searchsorted(owner, np.arange(len(column) + 1))
    keep = np.zeros(len(sets), bool)
    for i in range(len(column)):
        a, b = ends[i], ends[i + 1]
        if b > a:
            part = sets[a:b]
            part.sort()
            keep[a] = True
            np.not_equal(part[1:], part[:-1], out=keep[a + 1:b])
    kept = np.concatenate([[0], np.cumsum(keep)])
    return sets[keep], kept[ends]


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of ``values`` as rows of a binary column."""
    step = values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64) * step), pa.py_buffer(np.ascontiguousarray(values))
    ]).cast(pa.binary())


__all__ = ["binary_rows", "mix", "shingle_sets", "text_bytes", "word_hashes"]
