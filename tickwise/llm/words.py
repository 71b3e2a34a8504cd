"""Split whole columns of text into words with NumPy, inside Spark tasks.

A task receives Arrow batches. ``pieces`` cuts a text column into runs of whole
texts of about a megabyte, so scratch arrays stay small however long a batch
is, and ``Words`` finds every word of such a run and gives each a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93)


class Alphabet:
    """Which bytes of UTF-8 text belong to words, and which bytes count as equal."""

    def __init__(self, separators: bytes, lower: bool = False):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        folded = np.arange(256)
        if lower:
            folded[ord("A"):ord("Z") + 1] += 32
        self.values = np.where(self.is_word, _BYTE_VALUES[folded], np.uint64(0))


SPACES = b"\x09\x0a\x0b\x0c\x0d\x20"
#: Words are whatever stands between white space, unchanged.
SPACED = Alphabet(SPACES)
#: The same, with A-Z read as a-z.
SPACED_LOWER = Alphabet(SPACES, lower=True)
#: Words are runs of letters and digits in any script; A-Z are read as a-z.
ALPHANUMERIC = Alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts and ends; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, end row, bytes, offsets."""
    data, at = text_bytes(texts)
    first, rows = 0, len(at) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


class Words:
    """The words of a run of texts.

    ``starts`` and ``ends`` are byte positions, ``first[i]:first[i + 1]`` are the
    words of text i, and ``hashes`` has equal values for equal words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet):
        inside = alphabet.is_word[data]
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges], after[edges - 1] = False, False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash(data, alphabet)

    def _hash(self, data: np.ndarray, alphabet: Alphabet) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = np.diff(self.starts, append=len(data))
        place = np.arange(self.starts[0], len(data)) - np.repeat(self.starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
        return mix(np.add.reduceat(alphabet.values[data[self.starts[0]:]] * powers[place], self.starts - self.starts[0]))

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """For each word the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``size`` consecutive values from each place that has so many."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _WINDOW_STEP
        out += hashes[k:k + n]
    return mix(out)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Where windows of ``size`` words start that lie in one text."""
    ends = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(words)) + size <= ends)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    depth = np.zeros(n + 1, np.int32)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), values)
