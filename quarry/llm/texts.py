"""Words, hashes and byte views of texts, shared by the operators that decode text in Arrow batches.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage
return, which are the bytes that ``bytes.split()`` splits at. UTF-8 never uses those bytes, nor A-Z,
inside a longer character, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; NULL becomes the empty text."""
    return [b"" if text is None else text for text in column.cast(pa.large_binary()).to_pylist()]


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts and ends, in bytes."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[np.frombuffer(text, np.uint8)]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order (a polynomial over random byte codes)."""
    starts, ends = word_bounds(text)
    if not len(starts):
        return np.empty(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    codes = _BYTE_CODES[data[~_IS_SPACE[data]]]
    return mix(np.add.reduceat(codes * powers[place], first) + lengths.astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + count]
    return mix(total)
