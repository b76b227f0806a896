"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A text's UTF-8 bytes are cut into words at separator bytes, after lower-casing A-Z. All words of a
batch are hashed together with prefix sums, so no Python object is made per word. Texts are handled
in slices of about a megabyte, which bounds the memory of the temporary arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
GRAM_BASE = 0xD6E8FEB86659FD93


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Blank and the control characters from tab to carriage return.
WHITE_SPACE = _separators((0x20, 0x20), (0x09, 0x0D))
# Every ASCII character that is neither a digit nor a letter.
NOT_ALPHANUMERIC = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Words(NamedTuple):
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``first + i``, in order.

    Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _byte_values() -> np.ndarray:
    """A random-looking value per byte; upper-case letters share those of lower-case ones."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=8)
def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _size(n: int) -> int:
    return max(SLICE_BYTES, 1 << int(n).bit_length())


def hash_words(texts: pa.Array, separators: np.ndarray) -> Iterator[Words]:
    """Hashed words of every text, in slices of whole texts; a null has no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _hash_slice(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], separators, first)
        first = last


def _hash_slice(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, first: int) -> Words:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(first, none.view(np.uint64), np.zeros(len(offsets), np.int64), data, none, none)
    inside = np.concatenate([~separators[data], [False]])
    change = np.concatenate([[inside[0]], inside[1:] != inside[:-1]])
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts - 1]])  # a word ends and another starts here
    edges = np.sort(np.concatenate([np.flatnonzero(change), cuts, cuts]))
    starts, ends = edges[0::2], edges[1::2]
    n = _size(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers(BASE, n)[:len(data)], out=sums[1:])
    inverse = powers(pow(BASE, -1, 1 << 64), n)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(first, hashes, np.searchsorted(starts, offsets), data, starts, ends)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; the last k - 1 positions have none."""
    if len(words) < k:
        return np.zeros(0, np.uint64)
    n = _size(len(words)) if len(words) > 4096 else 4096
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(GRAM_BASE, n)[:len(words)], out=sums[1:])
    return mix((sums[k:] - sums[:-k]) * powers(pow(GRAM_BASE, -1, 1 << 64), n)[:len(words) - k + 1])
