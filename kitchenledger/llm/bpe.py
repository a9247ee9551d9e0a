"""Byte-pair encoding and decoding as streams with bounded memory.

Merging can change a token only through bytes a limited distance ahead. That
distance follows from the merge list (``sufficient_lookahead``), so an encoder
may emit every token that ends further back than that from the end of what it
has read, and go on from there as if the emitted tokens had never been. Pieces
of any length are encoded in windows of fixed size this way. Decoding feeds the
tokens' bytes to a UTF-8 state machine that keeps at most one unfinished
character between steps.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers of this kind split a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 600_000
#: Texts of more characters are cut into pieces one after another, not all at once.
LONG_TEXT, PIECES_AT_ONCE = 1 << 20, 50_000
DECODED_AT_ONCE = 8192


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[int, int]], made: list[int], lengths: list[int]) -> int:
    """How many bytes past a token's end can still decide whether it stands.

    ``merges`` are pairs of token ids in order of priority, ``made`` the ids they
    become, ``lengths`` the bytes of each id. A pair forms unless its right part
    is taken first by an earlier merge with what follows, for which that token
    has to form in its turn; following such chains through the list gives the
    distance for every token.
    """
    needs, taken = [0] * len(lengths), [0] * len(lengths)
    for (left, right), new in zip(merges, made):
        needs[new] = max(needs[new], needs[left] - lengths[right], needs[right], taken[right])
        taken[left] = max(taken[left], lengths[right] + max(needs[right], taken[right]))
    return max([0, *needs, *taken])


class _KnownPieces(dict):
    """Ids of the pieces met so far; a piece that is looked up for the first time is encoded."""

    def __init__(self, encoder: StreamingEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.piece(piece.encode("utf-8"))
        if len(piece) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class StreamingEncoder:
    """Encodes texts with the merges of one vocabulary file; besides a text and its ids, memory does not grow with the text."""

    def __init__(self, definition: str):
        given = json.loads(definition)
        letters = _byte_letters()
        vocab = given["model"]["vocab"]
        raw = {word: bytes(letters[c] for c in word) for word in vocab}
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for word, token in vocab.items():
            self.bytes_of[token] = raw[word]
        for word, token in self.special.items():
            self.bytes_of[token] = word.encode()
        self.flat, self.ends = np.frombuffer(b"".join(self.bytes_of), np.uint8), np.cumsum([0, *map(len, self.bytes_of)])
        self.single = {raw[w][0]: i for w, i in vocab.items() if len(raw[w]) == 1}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in given["model"]["merges"]]
        merges = [(vocab[a], vocab[b]) for a, b in pairs]
        self.made = [vocab[a + b] for a, b in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, self.made, [len(b) for b in self.bytes_of])
        self.window = 4 * self.lookahead + 1024
        self.pieces = regex.compile(PATTERN)
        self.known = _KnownPieces(self)
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens in it are recognised first, as in any other text they stand for."""
        out, at = [], 0
        for mark in self.specials.finditer(text) if self.specials else ():
            out += [*self._plain(text[at:mark.start()]), np.int32(self.special[mark.group()]).tobytes()]
            at = mark.end()
        return np.frombuffer(b"".join([*out, *self._plain(text[at:] if at else text)]), np.int32)

    def _plain(self, text: str) -> Iterator[bytes]:
        if len(text) <= LONG_TEXT:
            yield b"".join(map(self.known.__getitem__, self.pieces.findall(text)))
        else:
            for some in batched((m.group() for m in self.pieces.finditer(text)), PIECES_AT_ONCE):
                yield b"".join(map(self.known.__getitem__, some))

    def piece(self, data: bytes) -> bytes:
        """Ids of one piece, emitted window by window as soon as they are stable."""
        out, carried, at = [], [], 0
        while True:
            to = min(len(data), at + self.window)
            tokens = self._merged([self.single[b] for t in carried for b in self.bytes_of[t]]
                                  + [self.single[b] for b in data[at:to]])
            at = to
            if at == len(data):
                out.append(np.array(tokens, np.int32).tobytes())
                return b"".join(out)
            ahead, stable = 0, len(tokens)
            while stable and ahead < self.lookahead:
                stable -= 1
                ahead += len(self.bytes_of[tokens[stable]])
            out.append(np.array(tokens[:stable], np.int32).tobytes())
            carried = tokens[stable:]

    def _merged(self, tokens: list[int]) -> list[int]:
        """Apply the merge of highest priority, at all its places from left to right, until none is left."""
        rank, none = self.ranks.get, len(self.made)
        found = [rank(pair, none) for pair in zip(tokens, tokens[1:])]
        while found:
            best = min(found)
            if best == none:
                break
            new, at = self.made[best], found.index(best)
            while True:
                tokens[at:at + 2] = [new]
                del found[at]
                if at:
                    found[at - 1] = rank((tokens[at - 1], new), none)
                if at < len(found):
                    found[at] = rank((new, tokens[at + 1]), none)
                try:
                    at = found.index(best, at)
                except ValueError:
                    break
        return tokens

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        out = [machine.decode(self._bytes(ids[at:at + DECODED_AT_ONCE])) for at in range(0, len(ids), DECODED_AT_ONCE)]
        return "".join([*out, machine.decode(b"", True)])


    def _bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of tokens, taken from one flat table."""
        lengths = self.ends[ids + 1] - self.ends[ids]
        after = np.cumsum(lengths)
        return self.flat[np.repeat(self.ends[ids + 1] - after, lengths) + np.arange(after[-1])].tobytes()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> StreamingEncoder:
    return StreamingEncoder(definition)


def read_definition(spark: SparkSession, path: str) -> str:
    """A vocabulary file (JSON, a few megabytes) as text; ``path`` may be local to the driver or anything Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids`` (array of int), the tokens of column ``text``; null counts as empty and gives no tokens.

    All other columns stay; a column that is already named like ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        rows = [encoder.encode(t.as_py() or "") for t in texts]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()),
                                        pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    return docs.withColumn(ids, F.arrow_udf(run, "array<int>")(text))


def decode(tokens: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``, the text of the tokens in column ``ids``; null counts as no tokens and gives an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)

    def run(rows: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        flat, ends = rows.flatten().to_numpy(zero_copy_only=False), np.cumsum([len(r) if r.is_valid else 0 for r in rows])
        return pa.array([encoder.decode(x) for x in np.split(flat, ends[:-1])] if len(rows) else [], pa.string())

    return tokens.withColumn(text, F.arrow_udf(run, "string")(ids))


__all__ = ["StreamingEncoder", "decode", "encode", "read_definition", "sufficient_lookahead"]
