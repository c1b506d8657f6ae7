"""Words of whole texts as 64-bit hashes, computed for a column of texts at a time.

A word is a run of characters other than ASCII white space. Hashing works on the UTF-8
bytes of many texts at once, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text hashed at once; working memory is about 40 times this.
CHUNK_BYTES = 500_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def release_memory() -> None:
    """Give back what Arrow keeps of earlier batches: a worker lives on, and other work needs it."""
    pa.default_memory_pool().release_unused()


@dataclass
class WordChunk:
    """Words of consecutive texts: ``words[bounds[i]:bounds[i + 1]]`` belong to text ``first + i``.

    ``starts`` is each word's first byte in ``data``; text ``i`` begins at ``edges[i]``.
    """

    first: int
    words: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    edges: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@lru_cache(4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; tables double in length, so few are ever made."""
    return _power_table(int(base), 1 << max(n - 1, CHUNK_BYTES).bit_length())[:n]


def word_chunks(texts: pa.Array, lower: bool = False) -> Iterator[WordChunk]:
    """Hash the words of a string column, a few texts at a time; NULL counts as empty.

    ``lower`` folds A-Z first.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    raw = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(texts))
        data = raw[offsets[low]:offsets[high]]
        yield _hash_words(low, data, offsets[low:high + 1] - offsets[low], lower)
        low = high
    release_memory()


def _hash_words(first: int, data: np.ndarray, edges: np.ndarray, lower: bool) -> WordChunk:
    solid = ~IS_SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES[(_LOWER if lower else _AS_IS)[data]]
    values *= _powers(_STEP, len(data))
    np.cumsum(values, out=sums[1:])
    words = (sums[ends] - sums[starts]) * _powers(_STEP_INVERSE, len(data))[starts] if len(data) else sums[:0]
    return WordChunk(first, mix(words), np.searchsorted(starts, edges), starts, edges, data)


class SequenceHashes:
    """Hashes of any runs of the words of a chunk, with or without one word left out."""

    def __init__(self, words: np.ndarray):
        n = len(words) + 1
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(_STEP, n)[:-1])]).astype(np.uint64)
        self.back = _powers(_STEP_INVERSE, n)

    def run(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of words ``a`` up to ``b``; equal runs have equal hashes wherever they stand."""
        return mix((self.sums[b] - self.sums[a]) * self.back[a])

    def without(self, a: np.ndarray, b: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """As :meth:`run` of the same words without one."""
        rest = (self.sums[b] - self.sums[left_out + 1]) * _STEP_INVERSE
        return mix((self.sums[left_out] - self.sums[a] + rest) * self.back[a])


def shingles(chunk: WordChunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and each text's bounds in them.

    A text with fewer words has one shingle, its whole sequence; one without words none.
    """
    counts = np.diff(chunk.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(chunk.bounds[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, size), n)
    out = length.astype(np.uint64)
    padded = np.concatenate([chunk.words, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * _STEP + np.where(k < length, padded[first + k], np.uint64(0))
    return mix(out), bounds
