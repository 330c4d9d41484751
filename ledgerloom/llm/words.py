"""Hashes of words and word shingles for whole columns of texts at once.

Words are runs of anything but ASCII white space.  A word's hash comes from running sums
over the bytes of a whole slice of texts, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``size`` bytes.

    Yields (number of the first text, bytes, offsets of the texts in those bytes).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        limit = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        stop = min(max(limit, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first]
        first = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words among them."""
    size = len(data)
    space = np.ones(size + 2, dtype=bool)
    space[1:-1] = _SPACE[data]
    cut = np.zeros(size + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(~space[1:-1] & (space[:-2] | cut[:-1]))
    stops = np.flatnonzero(~space[1:-1] & (space[2:] | cut[1:])) + 1
    length = max(SLICE_BYTES, 1 << max(size, 1).bit_length())
    # In place: at 8 bytes for each byte of text, every further array counts.
    sums = np.zeros(size + 1, dtype=np.uint64)
    run = sums[1:]
    run[:] = data
    run += np.uint64(1)
    run *= _powers(_BASE, length)[:size]
    np.cumsum(run, out=run)
    hashes = mix((sums[stops] - sums[starts]) * _powers(_INVERSE, length)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and each text's offsets among them.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    n = len(words)
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    text_start = np.repeat(offsets[:-1], np.diff(offsets))
    place = np.arange(n)
    out = np.zeros(n, dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for step in range(width):
        factor = np.uint64(pow(_BASE, step + 1, 1 << 64))
        out += np.where(place + step < text_end, padded[step : step + n] * factor, np.uint64(0))
    keep = (place + width <= text_end) | ((place == text_start) & (text_end - text_start < width))
    return mix(out[keep]), np.append(0, np.cumsum(keep))[offsets]
