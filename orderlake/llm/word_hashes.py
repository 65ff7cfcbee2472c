"""Vectorised hashes of words and word shingles, straight from Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. All texts of a chunk are hashed together with NumPy: the sum of byte
codes times powers of an odd base, taken modulo 2**64, gives the hash of every word as
the difference of two prefix sums, so there is no Python step per word.

Hashes have 64 bits. Within one text a false match of two different shingles has a
chance of about n**2 / 2**65 for n shingles, which is 1e-9 for 200,000 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """The words of some texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the first text, UTF-8 bytes, offsets) of runs of whole texts.

    A run has about ``chunk_bytes`` bytes, or one longer text. NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, cuts: np.ndarray | None = None) -> Words:
    """Hash every word of a run of texts; ``fold_case`` lower-cases the letters A-Z first.

    Words also end at the positions ``cuts``, besides white space.
    """
    n = len(data)
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
    powers, inverses = _base_powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_CODES[_FOLD] if fold_case else _CODES)[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first one of each text.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    n = len(words.hashes)
    counts = np.diff(words.first)
    last = np.repeat(words.first[1:], counts)
    at = np.arange(n)
    total, factor = words.hashes.copy(), _STEP
    for k in range(1, min(size, n)):
        inside = at[: n - k] + k < last[: n - k]
        total[: n - k] += np.where(inside, words.hashes[k:] * np.uint64(factor), 0)
        factor = factor * _STEP % 2**64
    whole = at + size <= last
    whole[words.first[:-1][(counts > 0) & (counts < size)]] = True
    kept = np.flatnonzero(whole)
    return mix(total[kept]), np.searchsorted(kept, words.first)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order."""
    for _, data, offsets in text_chunks(texts):
        hashes, first = shingle_hashes(hash_words(data, offsets), size)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(hashes[a:b])


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes that begin at each position, as far as there are so many."""
    return run_hashes(_CODES[data], size)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` values that begin at each position, as far as there are so many."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    powers, inverses = _base_powers(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers[:n], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverses[: n - size + 1])
