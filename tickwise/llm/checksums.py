"""CRC-32 of any part of a text, from checksums of its beginnings.

A checksum of a whole line is a checksum of its beginning, carried over as many
zero bytes as follow, plus (XOR) the checksum of the rest. So the checksum of
any run of words is what is left when the carried beginning is taken away
again. Carrying over zero bytes is linear over GF(2), and carrying over 2^k of
them is one table look-up per byte of the checksum.
"""

from __future__ import annotations

from itertools import accumulate
from zlib import crc32

import numpy as np

_BYTES = np.arange(256, dtype=np.uint32)


def _one_zero_byte() -> np.ndarray:
    """What each of the 32 bits of a checksum becomes after one zero byte (polynomial EDB88320, lowest bit first)."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        bits = np.where(bits & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (bits >> np.uint32(1))
    return bits


def _tables(bits: np.ndarray) -> np.ndarray:
    """Four look-up tables, one for each byte of a checksum."""
    return np.array([np.bitwise_xor.reduce(np.where(_BYTES[:, None] >> np.arange(8, dtype=np.uint32) & 1, bits[8 * k:8 * k + 8], 0), axis=1) for k in range(4)], np.uint32)


def _look_up(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return tables[0][sums & 255] ^ tables[1][sums >> 8 & 255] ^ tables[2][sums >> 16 & 255] ^ tables[3][sums >> 24]


def _doublings() -> list[np.ndarray]:
    tables = [_tables(_one_zero_byte())]
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    while len(tables) < 40:
        tables.append(_tables(_look_up(tables[-1], _look_up(tables[-1], bits))))
    return tables


#: For each k the tables that carry a checksum over 2^k zero bytes.
DOUBLINGS = _doublings()


def carried(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums after as many zero bytes as ``lengths`` says."""
    out = sums.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> k & 1)
        out[at] = _look_up(DOUBLINGS[k], out[at])
    return out


def running(words: list[bytes]) -> np.ndarray:
    """Checksums of the line of words up to the end of each word, each word with a space before it."""
    sums = accumulate(words, lambda so_far, word: crc32(word, crc32(b" ", so_far)), initial=0)
    return np.fromiter(sums, np.uint32, len(words) + 1)


def word_runs(sums: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """CRC-32 of every run of ``size`` words, joined by one space, of a line.

    ``sums`` are the line's running checksums, ``ends`` the places where its
    words end; both start with 0 for the empty beginning.
    """
    if size >= len(sums):
        return np.zeros(0, np.uint32)
    before = sums[:-size] ^ np.uint32(0xFFFFFFFF)
    with_space = _look_up(DOUBLINGS[0], before ^ np.uint32(32)) ^ np.uint32(0xFFFFFFFF)
    return sums[size:] ^ carried(with_space, ends[size:] - ends[:-size] - 1)
