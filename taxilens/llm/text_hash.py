"""Polynomial hashes of byte strings, computed for a whole Arrow column at once.

A prefix hash sums ``(byte + 1) * BASE**i`` modulo 2**64. Because ``BASE`` is
odd it has an inverse, so the hash of any span comes from two prefix values and
does not depend on where the span lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at a time; longer only where a single word is longer.
PIECE = 1 << 20
#: ASCII white space.
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_tables: dict[int, np.ndarray] = {}


def powers(base: int, length: int) -> np.ndarray:
    """``base**0 .. base**(length - 1)`` modulo 2**64, kept for the next call."""
    have = _tables.get(base)
    if have is None or len(have) < length:
        have = np.full(max(length, PIECE + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _tables[base] = have
    return have


def inverse_powers(length: int) -> np.ndarray:
    return powers(pow(BASE, -1, 1 << 64), length)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every prefix of ``data`` (uint8), from the empty one on."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``start..end`` (end exclusive), wherever they lie."""
    return (prefix[end] - prefix[start]) * inverse_powers(len(prefix))[start]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread hash values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column without nulls, and the offset at which each value begins (and the end)."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of non-blank bytes, taken in pieces that end between words."""
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + PIECE, len(data))
        if high < len(data):
            inside = np.flatnonzero(BLANK[data[low:high]])
            while not len(inside) and high < len(data):
                step = min(high + PIECE, len(data))
                inside = np.flatnonzero(BLANK[data[high:step]]) + high - low
                high = step
            high = low + inside[-1] + 1 if len(inside) else len(data)
        part = data[low:high]
        edges = np.flatnonzero(np.diff(np.r_[True, BLANK[part], True]))
        begin, end = edges[::2], edges[1::2]
        hashes.append(mixed(span_hashes(prefix_hashes(part), begin, end)))
        starts.append(begin + low)
        low = high
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; of all its words if it has fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : len(words) - size + 1 + k]
    return mixed(total)
