"""Word splitting and hashing of whole Arrow columns with numpy.

A word is a maximal run of characters other than the ASCII space and ``\\t \\n \\v \\f
\\r``. Texts are handled as UTF-8 bytes; the letters A-Z count as a-z. A null text has no
words. Work arrays take about forty bytes per text byte, so callers go through
``text_slices``, which cuts a batch at document borders into slices of about a megabyte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Each byte value gets a random 64-bit number; fixed, so that hashes agree between tasks.
_BYTE = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's start (and the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, to bound a task's memory."""
    for batch in batches:
        reach = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(reach // size, prepend=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a or not len(batch):
                yield batch.slice(a, b - a)


def text_slices(data: np.ndarray, bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes together, one text at least."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text, in order, and the bounds of each text's words."""
    starts, ends, at = word_spans(data, bounds)
    return span_hashes(prefix_sums(_LOWER[data]), starts, ends), at


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Weighted sums of the bytes before each place, from which any span's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of byte spans; equal strings have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers(len(sums))[1][starts])


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, _INVERSE):
        power = np.full(size, base)
        power[0] = 1
        tables.append(np.multiply.accumulate(power))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse."""
    power, inverse = _power_table(max(1 << 21, 1 << size.bit_length()))
    return power[:size], inverse[:size]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the range of its words."""
    word = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begin = word.copy()
    begin[1:] &= ~word[:-1] | edge[1:-1]
    stop = word.copy()
    stop[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(stop) + 1, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + words[k:k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for i, j in zip(at[:-1], at[1:]):
        if j - i >= size:
            s = np.sort(rolled[i:j - size + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif j > i:
            h = np.uint64(j - i)
            for w in words[i:j]:
                h = np.uint64((int(h) * int(_BASE) + int(w)) % (1 << 64))
            sets.append(mix(np.array([h], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
