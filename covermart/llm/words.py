"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The operators that compare texts word by word work on whole Arrow batches. A
batch is cut into slices of about ``SLICE_BYTES`` of text, so memory stays
bounded whatever the batch holds (a single longer text makes its own slice),
and the words of a slice are found and hashed with a fixed number of array
operations. Upper-case A-Z counts as lower case. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes that belong to words: everything but white space, or letters and digits only.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, dtype=bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** i mod 2**64 for i below n at least; kept between calls up to the slice size."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        kept = np.multiply.accumulate(steps)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = kept
    return kept


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    first_row: int  # of the slice, in its batch
    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # the words of text i are hashes[bounds[i]:bounds[i + 1]]
    data: np.ndarray  # the lower-cased bytes
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    edges: np.ndarray  # of each text in data

    def rows(self) -> np.ndarray:
        """The text, counted in the slice, that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes each, one row at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def cut(batches: Iterator[pa.RecordBatch], text_col: str, size: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so results leave a task bit by bit."""
    for batch in batches:
        for first, last in slices(text_buffers(batch.column(text_col))[0], size):
            yield batch.slice(first, last - first)


def words(texts: pa.Array, member: np.ndarray = NON_SPACE) -> Iterator[Words]:
    """Find and hash the words of a column of texts, slice by slice.

    ``member`` says for each byte value whether it belongs to words.
    """
    offsets, data = text_buffers(texts)
    for first, last in slices(offsets):
        edge = offsets[first : last + 1] - offsets[first]
        low = _LOWER[data[offsets[first] : offsets[last]]]
        inside = member[low]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        cut = edge[(edge > 0) & (edge < len(low))]
        begins[cut] = inside[cut]
        stops[cut - 1] = inside[cut - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(len(low) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[low] * _power(_BASE, len(low))[: len(low)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(low) + 1)[starts])
        yield Words(first, hashes, np.searchsorted(starts, edge), low, starts, ends, edge)


def joined(parts: Iterator[Words], size: int) -> Iterator[Words]:
    """Join consecutive slices into larger ones of about ``size`` bytes."""
    held: list[Words] = []

    def whole() -> Words:
        shift = np.cumsum([0, *(len(w.data) for w in held)])
        count = np.cumsum([0, *(len(w.hashes) for w in held)])
        put = lambda name: np.concatenate([getattr(w, name) + d for w, d in zip(held, shift)])
        edges = [w.edges[:-1] + d for w, d in zip(held, shift)] + [shift[-1:]]
        bounds = [w.bounds[:-1] + c for w, c in zip(held, count)] + [count[-1:]]
        hashes, data = (np.concatenate([getattr(w, name) for w in held]) for name in ("hashes", "data"))
        return Words(held[0].first_row, hashes, np.concatenate(bounds), data, put("starts"), put("ends"), np.concatenate(edges))

    for w in parts:
        held.append(w)
        if sum(len(x.data) for x in held) >= size:
            large, w = whole(), None
            held.clear()  # the slices are not kept while the larger one is in use
            yield large
    if held:
        yield whole()


def runs(w: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` consecutive words within a text, and the word each starts at."""
    n = len(w.hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = np.repeat(w.bounds[1:], np.diff(w.bounds))
    at = np.flatnonzero(np.arange(n) + length <= last[:n])
    total = w.hashes[at]
    for k in range(1, length):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + w.hashes[at + k])
    return total, at
