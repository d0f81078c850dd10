"""Words and word hashes of many texts at once, over the UTF-8 bytes of an Arrow column.

Tasks that compare texts word by word handle hundreds of millions of words, so
splitting and hashing run on whole arrays.  Texts keep their own words: a word
ends where its text ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed in one go; keeps the working arrays of a task at a few tens of MB.
CHUNK = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(text: str, others: bool) -> np.ndarray:
    """Table over byte values: True for the characters of ``text`` and, as ``others`` says, for all from 0x80."""
    table = np.zeros(256, bool)
    table[list(text.encode("ascii"))] = True
    table[0x80:] = others
    return table


#: Bytes of a word when only white space separates words.
NOT_SPACE = ~byte_class(" \t\n\v\f\r", False)
#: Bytes of a word made of lower-case ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class("abcdefghijklmnopqrstuvwxyz0123456789", True)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and the n + 1 offsets; a null text is empty."""
    column = column.fill_null("") if column.null_count else column
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        column, width = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII capitals in lower case, all other bytes as they are."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n + 1 offsets of the texts among the words."""
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + CHUNK, "right")))
        size = int(ends[upto - 1] - origin)
        prefix = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin : origin + size]] * _table(_BASE, size), out=prefix[1:])
        s, e = starts[done:upto] - origin, ends[done:upto] - origin
        out[done:upto] = (prefix[e] - prefix[s]) * _table(inverse, size)[s]
        done = upto
    return mix(out)


_TABLES: dict[int, np.ndarray] = {}


def _table(base: int, n: int) -> np.ndarray:
    if n > CHUNK:
        return powers(base, n)
    if base not in _TABLES:
        _TABLES[base] = powers(base, CHUNK)
    return _TABLES[base][:n]


def windows(values: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` values that lie within one text, and the n + 1 offsets of the texts among them."""
    sizes = np.maximum(np.diff(offsets) - width + 1, 0)
    n = max(len(values) - width + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k in range(width):
        rolled = rolled * np.uint64(0x5851F42D4C957F2D) + values[k : k + n]
    out = np.zeros(len(offsets), np.int64)
    np.cumsum(sizes, out=out[1:])
    return mix(rolled[run_positions(offsets[:-1], sizes)]), out


def run_positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``sizes[i]`` steps, for every i in turn."""
    total = int(sizes.sum())
    ends = np.cumsum(sizes)
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)
