"""Hashes of words and of runs of words, for many texts at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(20)
#: A random odd number for each byte value.
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)

#: Upper-case A-Z to lower case, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes between words: white space, and white space or ASCII punctuation.
WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
MARKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_FACTOR, _INVERSE)
    )


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers from 0 on of the hash's factor, and of its inverse modulo 2**64. Only the
    longest tables asked for last are kept."""
    return _powers(-(-size // (5 << 18)) * (5 << 18))


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit hashes, so that any of them serve as a smaller hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts (NULL: none), and where each text begins, and the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``range_hashes`` takes the hash of any run of bytes."""
    values = BYTE_VALUES[data]
    values *= powers(len(data) + 1)[0][: len(data)]
    return np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; equal runs have equal hashes wherever they stand."""
    return scramble((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def word_hashes(texts: pa.Array, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word in order, with A-Z in lower case, and where each text's words begin.

    ``between`` says for each byte value whether it separates words.
    """
    data, rows = text_bytes(texts)
    data = LOWER[data]
    inside = np.r_[~between[data], False]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = rows[:-1][rows[:-1] < rows[1:]]
    first[opens] = inside[opens]
    # A word ends before the next separator or text.
    last = inside[:-1] & (~inside[1:] | np.isin(np.arange(1, len(data) + 1), rows, kind="table"))
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return range_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, rows)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A rolling hash of every run of ``length`` words."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for n in range(length):
        total = total * np.uint64(_FACTOR) + words[n : n + count]
    return scramble(total)
