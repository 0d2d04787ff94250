"""Words and word shingles of whole Arrow text columns, hashed in bulk.

A word is a maximal run of bytes other than ASCII white space.  Every word of
a column gets a 64-bit Karp-Rabin hash from one running sum over the column's
own UTF-8 bytes, so no Python string is made per word.  Long columns, and
single texts longer than a block, are worked through in blocks of a few
megabytes, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return up_to(_BASE), up_to(_BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _spaces(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def _hash_block(data: np.ndarray, bounds: np.ndarray, lower: bool):
    """Word hashes of ``data``, and how many words start before each bound."""
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data)
    inside = ~_spaces(data)
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    power, inverse = _powers(1 << max(22, n.bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, bounds)


def word_blocks(texts: pa.Array, lower: bool = True,
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, word hashes, word offsets)`` for consecutive rows.

    The words of the block's row ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
    ``lower`` folds A-Z to a-z first.  A null text has no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        start, stop = int(offsets[row]), int(offsets[end])
        if stop - start <= block_bytes:
            bounds = offsets[row:end + 1] - start
            yield row, *_hash_block(data[start:stop], bounds, lower)
        else:
            parts = list(_pieces(data, start, stop, lower, block_bytes))
            hashes = np.concatenate(parts)
            yield row, hashes, np.array([0, len(hashes)])
        row = end


def _pieces(data: np.ndarray, start: int, stop: int, lower: bool, size: int):
    """Word hashes of one long text, piece by piece, cut at white space."""
    while start < stop:
        cut = min(start + size, stop)
        while cut < stop and not _spaces(data[cut:cut + 1])[0]:
            ahead = np.flatnonzero(_spaces(data[cut:min(cut + size, stop)]))
            cut = cut + int(ahead[0]) if len(ahead) else min(cut + size, stop)
        yield _hash_block(data[start:cut], np.array([0, cut - start]), lower)[0]
        start = cut


def window_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, size):
        total = total * _SHINGLE_BASE + words[i:i + n]
    return mix(total)


def run_hasher(words: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function from a length to the hashes of all runs of so many words, by their first word.

    Each call costs the same whatever the length.
    """
    n = len(words)
    power, inverse = _powers(1 << max(22, n.bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * power[:n], out=total[1:])
    return lambda size: mix((total[size:] - total[:n + 1 - size]) * inverse[:n + 1 - size])


def shingle_set(words: np.ndarray, windows: np.ndarray | None = None) -> np.ndarray:
    """Sorted distinct shingle hashes of one text.

    A text with fewer words than a shingle has its whole word sequence as its
    only one; a text without words has none.
    """
    if len(words) >= SHINGLE_WORDS:
        return np.unique(window_hashes(words) if windows is None else windows)
    return window_hashes(words, len(words)) if len(words) else np.empty(0, np.uint64)
