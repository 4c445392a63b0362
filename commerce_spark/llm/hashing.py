"""64-bit hashes of words and word n-grams, computed for many texts at once with numpy.

Words are runs of UTF-8 bytes of a given class; ASCII letters count as lower case. All
functions work on the bytes of an Arrow string array, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b > 127 for b in range(256)])
#: Everything but ASCII white space.
NOT_SPACE = np.array([b != 32 and not 9 <= b < 14 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWERED = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)])
_BYTE_VALUES = mix((_LOWERED + 1).astype(np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def blocks(texts: pa.Array, max_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``max_bytes`` together (a longer text comes alone):
    index of the first text, the UTF-8 bytes, and where each text begins and the last ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, in order: the index of its text within the block, and its hash."""
    inside = is_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = bounds[:-1][bounds[:-1] < len(data)]
    last = bounds[1:][bounds[1:] > 0] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=total[1:])
    hashes = (total[end + 1] - total[start]) * _power(_INVERSE, len(data))[start]
    return np.searchsorted(bounds[1:], start, "right"), mix(hashes + (end - start).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n words, whatever text they belong to."""
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for j in range(n):
        grams = grams * np.uint64(_BASE) + words[j:j + len(grams)]
    return mix(grams + np.uint64(n))


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed bigint."""
    return x.view(np.int64)


def bit_filter(positions: np.ndarray, bits: int) -> np.ndarray:
    """A table of 2**bits flags, set at the given positions."""
    flags = np.zeros(1 << bits, bool)
    flags[positions] = True
    return np.packbits(flags, bitorder="little")


def may_contain(flags: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return (flags[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
