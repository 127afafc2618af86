"""Words of a text and 64-bit names for words, word windows and byte strings.

Words are the runs of bytes other than space and ``\\t \\n \\v \\f \\r``.  Names are
polynomial hashes modulo 2**64 with random byte weights, so equal strings have equal
names on every machine.  Two different strings share a name with a chance of about one
in 2**64; among n strings about n*n / 2**65 false pairs are to be expected.  As this fails for
some pairs of strings of a thousand items, words of over ``LONG_WORD`` bytes are named by BLAKE2.
"""

from __future__ import annotations

import hashlib

import numpy as np

#: Bytes of the longest word with a polynomial name.
LONG_WORD = 64

_U = np.uint64
_BASE = 0x9E3779B97F4A7C13 & ~7 | 3  # 3 modulo 8: differences of its powers keep nearly all bits

SOLID = np.ones(256, dtype=bool)
SOLID[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit name."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BYTE_NAMES = mix(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_powers = np.ones(1, dtype=_U)


def power(n: int) -> np.uint64:
    return _U(pow(_BASE, n, 1 << 64))


def powers(n: int) -> np.ndarray:
    """The first n powers of the base, kept for the next call."""
    global _powers
    while len(_powers) < n:
        _powers = np.concatenate([_powers, _powers * power(len(_powers))])
    return _powers[:n]


def word_names(data: bytes) -> np.ndarray:
    """One name per word of ``data``, in order."""
    codes = np.frombuffer(data, dtype=np.uint8)
    solid = SOLID[codes]
    codes = codes[solid]
    if not len(codes):
        return np.empty(0, dtype=_U)
    place = np.flatnonzero(solid)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(place) > 1) + 1])
    lengths = np.diff(np.append(starts, len(codes)))
    within = np.arange(len(codes)) - np.repeat(starts, lengths)
    long = np.flatnonzero(lengths > LONG_WORD)
    within[within >= LONG_WORD] = 0  # long words get another name below
    names = mix(np.add.reduceat(BYTE_NAMES[codes] * powers(min(int(lengths.max()), LONG_WORD))[within], starts))
    for i in long.tolist():
        word = codes[starts[i] : starts[i] + lengths[i]]
        names[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
    return names


def window_names(names: np.ndarray, size: int) -> np.ndarray:
    """Names of all windows of ``size`` consecutive items, built by doubling.

    A window of 2s items is named by the names of its halves, as is one of s + 1 items.
    """
    if len(names) < size:
        return np.empty(0, dtype=_U)
    out, s = names, 1
    for bit in bin(size)[3:]:
        out, s = out[:-s] * power(s) + out[s:], 2 * s
        if bit == "1":
            out, s = out[:-1] * power(1) + names[s:], s + 1
    return out
