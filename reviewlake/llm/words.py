"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  The functions work on an Arrow text column and
hash all its words at once with numpy: every word's hash is the difference of
two running sums over the text's bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are handled in runs of about this size

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_EXACT = np.arange(1, 257, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Split a text column into runs of about ``max_bytes``, with their start.

    Nulls become empty texts.  A longer text forms a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins and ends."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@lru_cache(maxsize=8)
def _power_table(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    return _power_table(base, 1 << max(20, count.bit_length()))[:count]


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text, and each text's range of words.

    ``texts`` comes from :func:`text_slices`.  With ``fold_case``, A-Z count as
    a-z.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = np.zeros(len(data) + 2, bool)  # one more on either side
    inside[1:-1] = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text's end also ends its last word
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, bounds)


def shingle_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of ``size`` words of each text, in text order.

    A text with fewer words gives its whole sequence as one run; a text without
    words gives none.  Returns the hashes and each text's range of them.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    at = bounds[:-1][text] + np.arange(out_bounds[-1]) - out_bounds[:-1][text]
    length = np.minimum(counts, size)[text]
    out = length.astype(np.uint64)
    for i in range(size):
        use = slice(None) if (length > i).all() else np.flatnonzero(length > i)
        out[use] = mix(out[use] * np.uint64(_BASE) + hashes[at[use] + i])
    return out, out_bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values in ascending order, repeats removed."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = [len(p) for p in parts]
    return (np.concatenate(parts) if parts else values), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(values: np.ndarray, bounds: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and each row's range."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, dtype))
