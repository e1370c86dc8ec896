"""Words of a batch of texts as arrays: where each lies and a 64-bit hash of its bytes.

A batch of texts is one UTF-8 buffer with an offset per text.  Words are runs
of bytes other than white space, and all of a batch's words are found and
hashed by a few numpy passes over the buffer instead of one Python step per
word.  Null texts have no words.

The hash is a polynomial of the bytes, finished by a bit mixer: equal words always agree, and two different words agree with a chance of about
2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes taken in one pass; keeps the temporary arrays in the processor's cache.
PIECE_BYTES = 1 << 16

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Words:
    """Words of several texts in order; text i has the words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    """Marks white space: space and the control characters tab to carriage return."""
    return (data == 0x20) | ((data - np.uint8(0x09)) < 5)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with the letters A-Z as a-z; all other characters stay as they are."""
    return data + ((data - np.uint8(0x41)) < 26).view(np.uint8) * np.uint8(32)


def text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array and the offset of each text in it; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values *= _power_table(_MULTIPLIER, len(data))[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of the texts in ``data``.

    White space parts words.  With ``lower`` the letters A-Z are hashed as a-z.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(data):
        stop = min(at + PIECE_BYTES, len(data))
        if stop < len(data):  # cut where no word is cut: at a text's start or at a separator
            stop = _cut(data, offsets, at, stop)
        piece = data[at:stop]
        inside = ~is_space(piece)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        low, high = np.searchsorted(offsets, [at, stop], side="right")
        edges = offsets[low:high] - at
        edges = edges[(edges > 0) & (edges < len(piece))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        found.append((_hashed(lowered(piece) if lower else piece, starts, ends), starts + at, ends + at))
        at = stop
    if not found:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def _cut(data: np.ndarray, offsets: np.ndarray, at: int, stop: int) -> int:
    """The last place up to ``stop`` that parts no word, or the next one if there is none."""
    edge = int(offsets[np.searchsorted(offsets, stop, side="right") - 1])
    if edge > at:
        return edge
    tail = np.flatnonzero(is_space(data[at + 1 : stop]))
    if len(tail):
        return at + 1 + int(tail[-1])
    while stop < len(data):
        ahead = np.flatnonzero(is_space(data[stop : stop + PIECE_BYTES]))
        if len(ahead):
            stop += int(ahead[0])
            break
        stop = min(stop + PIECE_BYTES, len(data))
    edge = np.searchsorted(offsets, at, side="right")
    return min(stop, int(offsets[edge])) if edge < len(offsets) else stop


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words within a text, and each text's bounds.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    counts = words.counts
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.zeros(len(words.bounds), np.int64)
    np.cumsum(runs, out=bounds[1:])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    total = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_MULTIPLIER) + padded[k : k + total]
    at = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    out = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.uint64(counts[i])
        for h in words.hashes[words.bounds[i] : words.bounds[i + 1]]:
            value = np.uint64((int(value) * _MULTIPLIER + int(h)) & 0xFFFFFFFFFFFFFFFF)
        out[bounds[i]] = value
    return mix(out), bounds
