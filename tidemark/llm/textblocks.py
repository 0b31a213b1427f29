"""Vectorised words and hashes of text columns, for functions that run on Arrow batches.

Texts of a batch are viewed as one byte array, cut into blocks of whole texts so that the
working arrays stay small. Prefix polynomial hashes give the hash of any substring in constant
time. Modulo a power of two, some pairs of long texts collide for every base, so words, which can
have any length, are hashed modulo a prime.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_PRIME = (1 << 61) - 1
_BASE = 0x1E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, _PRIME)
_SUM_BYTES = 1 << 14
_powers: dict[int, np.ndarray] = {}
_ODD = 0x9E3779B97F4A7C15
_wrapped = [np.zeros(0, np.uint64)] * 2

#: Bytes that end a word: space and the control characters from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def _low(x: np.ndarray, bits: int) -> np.ndarray:
    return x & np.uint64((1 << bits) - 1)


def _reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    x = _low(x, 61) + (x >> np.uint64(61))
    return np.minimum(x, x - np.uint64(_PRIME))  # a difference below zero wraps to a large number


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product modulo the prime, from halves of 30 and 31 bits."""
    a_high, a_low, b_high, b_low = a >> np.uint64(31), _low(a, 31), b >> np.uint64(31), _low(b, 31)
    middle = a_high * b_low + a_low * b_high
    return _reduce((a_high * b_high << np.uint64(1)) + (middle >> np.uint64(30)) + (_low(middle, 30) << np.uint64(31)) + a_low * b_low)


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base, np.ones(1, np.uint64))
    while len(table) < n:
        table = np.concatenate([table, _times(table, np.uint64(pow(base, len(table), _PRIME)))])
    _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, rows: int = 4096) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` of runs of at most ``rows`` whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = min(row + rows, max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1))
        yield row, end, held[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class PrefixHash:
    """Constant-time substring hashes of one byte array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        powers = _power_table(_BASE, n)
        for at in range(0, n, _SUM_BYTES):
            values, power = data[at:at + _SUM_BYTES].astype(np.uint64) + np.uint64(1), powers[at:at + _SUM_BYTES]
            low, high = np.cumsum(values * _low(power, 32)), _reduce(np.cumsum(values * (power >> np.uint64(32))))
            self.sums[at + 1:at + 1 + len(values)] = _reduce(
                _reduce(low) + (high >> np.uint64(29)) + (_low(high, 29) << np.uint64(32)) + self.sums[at])
        self.shift = _power_table(_INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _times(_reduce(self.sums[end] + np.uint64(_PRIME) - self.sums[start]), self.shift[start])


class StretchHash:
    """Like ``PrefixHash`` but modulo 2**64: several times faster, for stretches under 1,000 bytes only."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(_wrapped[0]) <= n:
            size = max(n, 4 * BLOCK_BYTES) + 1
            _wrapped[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_ODD, pow(_ODD, -1, 1 << 64))]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _wrapped[0][:n], out=self.sums[1:])
        self.shift = _wrapped[1]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.shift[start]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """Starts and ends of all words, and the number of words before each text; no word crosses texts."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
