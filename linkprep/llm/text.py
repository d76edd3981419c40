"""Text columns as numpy arrays: bytes, words and hashes for operators that read whole texts.

Operators that scan text receive Arrow batches. ``pieces`` cuts a batch into
slices of bounded size, ``Text`` gives the bytes, the word boundaries and the
word hashes of a slice as flat arrays over all its rows, so the work per word is
array arithmetic and not Python.

Hashes are 64 bits wide: the probability that two of a document's ``n`` different
words, lines or windows share one is about ``n * n / 2**65``. Short spans have a polynomial
hash, computed for all of them at once. Polynomials modulo a power of two give some pairs of
long strings equal hashes for certain, whatever their base, so longer spans are hashed by BLAKE2.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A batch is processed in slices of at most this many text bytes (a single longer row is one slice).
SLICE_BYTES = 2 << 20
# For operators to which the slices make no difference: their arrays take a quarter of the memory.
SMALL_SLICE_BYTES = SLICE_BYTES // 4
# Longest span with a polynomial hash.
SHORT_BYTES = 100

# Words end at a space or at one of the control characters 9 to 13.
SPACES = b" \t\n\x0b\x0c\r"
NEWLINE = 10

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
# Byte table that lower-cases A-Z and leaves every other byte of UTF-8 text alone.
LOWER_CASE = np.frombuffer(bytes.maketrans(UPPER, LOWER), np.uint8)

_random = np.random.default_rng(20240229)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_WINDOW_WEIGHTS = _random.integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)


def mixed(keys: np.ndarray) -> np.ndarray:
    """The 64-bit keys with their bits stirred, one to one."""
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    keys = (keys ^ (keys >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer text arrives."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + (1 << 16))
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up, cls.down


def byte_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each row starts in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]
    return data, starts - starts[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices with at most ``most`` bytes of text each (longer rows stand alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(first, last - first)
            first = last


class Text:
    """The rows of a text column as one byte array, with their words.

    ``data`` holds all bytes and ``rows`` the start of each row (one more entry
    than rows). ``starts`` and ``ends`` are the byte positions of the words and
    ``word_row`` the row of each word. Words never reach across rows.
    """

    def __init__(self, column: pa.Array, lower: bool = False, separators: bytes = SPACES):
        self.data, self.rows = byte_column(column)
        if lower:
            self.data = LOWER_CASE[self.data]
        self.n_rows = len(self.rows) - 1
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        self.in_word = inside[self.data]
        self.starts, self.ends = self.runs(self.in_word)
        self.word_row = np.searchsorted(self.rows, self.starts, "right") - 1
        self._prefix = None

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every longest run of marked bytes within a row."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        filled = self.rows[:-1][self.rows[:-1] < self.rows[1:]]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        starts[filled] = inside[filled]
        last = np.append(filled[1:], len(inside)) - 1
        ends[last] = inside[last]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def per_row(self, marked: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each row."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[self.rows[1:]] - total[self.rows[:-1]]

    def words_per_row(self) -> np.ndarray:
        return np.bincount(self.word_row, minlength=self.n_rows)

    def _prefixes(self) -> np.ndarray:
        """Polynomial hash of all bytes before each position."""
        if self._prefix is None:
            up, _ = _Powers.of(len(self.data) + 1)
            self._prefix = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=self._prefix[1:])
        return self._prefix

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each span; equal bytes have equal hashes wherever they stand."""
        prefix, (_, down) = self._prefixes(), _Powers.of(len(self.data) + 1)
        spans = (prefix[ends] - prefix[starts]) * down[starts]
        found = mixed(spans + (ends - starts).astype(np.uint64))
        data = memoryview(self.data)
        for i in np.flatnonzero(ends - starts > SHORT_BYTES):
            found[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest())
        return found

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position on, across row ends."""
        prefix, (_, down) = self._prefixes(), _Powers.of(len(self.data) + 1)
        n = max(len(self.data) - size + 1, 0)
        return mixed((prefix[size : size + n] - prefix[:n]) * down[:n])

    def windows(self, word_hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` consecutive words within a row."""
        n = len(word_hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        keys = np.zeros(n, np.uint64)
        for j in range(size):
            keys += word_hashes[j : j + n] * _WINDOW_WEIGHTS[j]
        first = np.flatnonzero(self.word_row[:n] == self.word_row[size - 1 :])
        return first, mixed(keys[first])
