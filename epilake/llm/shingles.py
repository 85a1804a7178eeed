"""Word shingles of many texts at once, as arrays of 64-bit hashes.

Words are runs of ASCII letters and digits and of all other non-ASCII
characters, in lower case. A shingle is five words in a row; a shorter text is
one shingle. Hashes of all words of a batch come from one running sum over its
bytes, so no text is taken apart in Python.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[65:91] = IN_WORD[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)]), dtype=np.uint64)
                 for b in (BASE, inverse))


def words(texts: pa.Array, cut: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and where each text's words begin (one entry more than texts).

    With ``cut``, words that share their first ``cut`` bytes have equal hashes.
    """
    texts = pc.utf8_lower(texts.cast(pa.large_string()))
    texts = pa.concat_arrays([texts])
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    inside = IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    if cut:
        stop = np.minimum(stop, start + cut)
    up, down = _powers(1 << max(21, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start]), np.searchsorted(start, ends)


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, in order and with repeats, and where each text's shingles begin."""
    hashes, offsets = words(texts)
    counts = np.diff(offsets)
    whole = np.zeros(max(0, len(hashes)), np.uint64)
    for k in range(size):
        whole[:len(hashes) - k] = whole[:len(hashes) - k] * BASE + hashes[k:]
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    made = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(made[-1]) - np.repeat(made[:-1] - offsets[:-1], n)
    found = whole[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole_text = counts[short].astype(np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole_text[more] = whole_text[more] * BASE + hashes[offsets[short[more]] + k]
    found[made[short]] = whole_text
    return mix(found), made
