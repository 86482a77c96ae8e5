"""Words, hashes and shingles of whole Arrow text columns as flat numpy arrays.

The functions work on the UTF-8 bytes of many texts at once, so no Python object is made per
word. ``text_slices`` cuts a column into slices of bounded size; a longer single text is a
slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SHINGLE_WORDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _fold_ascii() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


#: Byte tables: A-Z to lower case, and the ASCII white space that separates words.
LOWER = _fold_ascii()
SPACE = _is_space()
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, kept between calls."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers


@dataclass
class Texts:
    """Texts laid end to end: their bytes, and where each text starts (one entry more)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word hashes of a slice, where each text's words start (one entry more), and each
    word's byte range."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, end row, texts) for slices of at most ``most`` bytes, or of one text.
    Null texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that never cross a text's end: starts, ends, and the
    number of runs before each text."""
    first = np.zeros(len(inside) + 1, dtype=bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, by differences of one running polynomial sum."""
    powers, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def split_words(texts: Texts) -> Words:
    """Words between ASCII white space, A-Z in lower case."""
    starts, ends, offsets = runs(~SPACE[texts.data], texts.offsets)
    return Words(hash_ranges(LOWER[texts.data], starts, ends), offsets, starts, ends)


def shingle_hashes(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, repeats included, and where each text's
    shingles start. A text of fewer words has one shingle of all its words; one without
    words has none."""
    counts = np.diff(words.offsets)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    owner = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(offsets[-1]) - offsets[owner] + words.offsets[owner]
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    hashes = np.zeros(len(first), dtype=np.uint64)
    length = np.minimum(counts, size)[owner]
    factor = 1
    for step in range(size):
        factor = factor * _BASE % (1 << 64)
        part = padded[first + step] * np.uint64(factor)
        hashes += part if length.min(initial=size) == size else np.where(step < length, part, np.uint64(0))
    return mix(hashes + length.astype(np.uint64)), offsets


def rarest(hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray,
           most: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The features of each text that are rarest by ``counts`` (a table that hashes index by
    their remainder), as many as ``most`` says for the texts' numbers of distinct features:
    hashes, text, rank in the text and those numbers. All texts order features alike."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, counts[hashes % np.uint64(len(counts))], owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = rank < most(sizes)[owner]
    return hashes[kept], owner[kept], rank[kept], sizes
