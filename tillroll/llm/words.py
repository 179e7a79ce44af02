"""Words, lines and shingles of whole Arrow columns at once, as 64-bit hashes.

A text's words are the runs of characters other than the blanks U+0020 and U+0009 to U+000D.
Splitting and hashing work on the UTF-8 bytes of a few megabytes of texts together, so the cost
per word is a few numpy operations and memory stays bounded however many texts a batch holds. A
text is never cut: one that is longer than a chunk is a chunk of its own.

The hash of a span of bytes is ``sum(T[byte] * R**position)`` modulo 2**64 with a table ``T`` of
random values, read off a running sum, then mixed. It is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SHINGLE_WORDS = 5

_R = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
WORD = ~_BLANK
# Letters and digits, and everything beyond ASCII.
TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of R and of its inverse, at least ``size`` of each."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES + 1)
        tables = []
        for base in (_R, pow(_R, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (tables[0], tables[1])
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class TextChunk:
    """Some neighbouring texts of a column: their bytes, words and sums per text."""

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, lower: bool = False, word: np.ndarray = WORD) -> None:
        self.first = first
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        self.size = len(offsets) - 1
        self.in_word = word[data]
        self.starts, self.ends = self._runs(self.in_word)
        # words of text i are bounds[i]:bounds[i + 1]
        self.bounds = np.searchsorted(self.starts, offsets)
        self._sums: np.ndarray | None = None

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside``, none going over from one text to the next."""
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[1:-1] = inside[1:] != inside[:-1]
        edge[self.offsets] = True
        edges = np.flatnonzero(edge)
        if len(edges) < 2:
            return edges[:0], edges[:0]
        kept = inside[edges[:-1]]
        return edges[:-1][kept], edges[1:][kept]

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for the bytes of each span."""
        powers, inverses = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.data] * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts])

    def word_hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged lie in each text."""
        running = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=running[1:])
        return np.diff(running[self.offsets])

    def words_per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the words flagged lie in each text."""
        running = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=running[1:])
        return np.diff(running[self.bounds])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), np.diff(self.bounds))

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def text_chunks(column: pa.Array, lower: bool = False, drop: bytes = b"", word: np.ndarray = WORD) -> Iterator[TextChunk]:
    """The texts of a string column in chunks, in order; a null is an empty text.

    ``lower`` turns A-Z into a-z; ``drop`` names ASCII characters to leave out beforehand.
    ``word`` says which bytes make words.
    """
    texts = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + CHUNK_BYTES, "right")) - 1)
        part, bounds = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if drop:
            keep = np.ones(256, dtype=bool)
            keep[list(drop)] = False
            kept = keep[part]
            running = np.zeros(len(part) + 1, np.int64)
            np.cumsum(kept, out=running[1:])
            part, bounds = part[kept], running[bounds]
        yield TextChunk(i, part, bounds, lower, word)
        i = j


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` neighbouring values, by where it starts."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total *= np.uint64(_R)
        total += hashes[k : k + n]
    return mix(total)


def shingle_sets(chunk: TextChunk, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as a sorted array of hashes.

    A text of fewer than ``size`` words has one shingle, its whole sequence; one without words
    has none.
    """
    words = chunk.word_hashes()
    runs = sequence_hashes(words, size)
    sets = []
    for a, b in zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            sets.append(mix(sequence_hashes(words[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
