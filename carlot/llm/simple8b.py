"""Word-aligned packing of token ids: each 64-bit word holds as many ids as fit.

The top four bits of a word select how many equal fields its other 60 bits hold. Ids are
cut into blocks of 256, each starting a new word at a stored offset, so blocks decode
independently and all words of one selector decode at once. Ids that need more than 15
bits are escaped: their field has all 15 bits set and the id follows in a list beside the
words, in order.
"""

from __future__ import annotations

import numpy as np

# Fields per word, by selector, and the bits of each.
FIELDS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4])
BITS = 60 // FIELDS
BLOCK = 256
ESCAPE = (1 << 15) - 1
# Bits that each value below 2**15 takes.
_WIDTHS = np.array([x.bit_length() for x in range(ESCAPE + 1)], np.uint8)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ids below 2**32 into ``(words, offsets, escaped)``.

    ``offsets`` has the first word of every block and the number of words at its end.
    """
    ids = np.asarray(ids, np.uint32)
    escaped = ids[ids >= ESCAPE]
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    codes = np.zeros((blocks, BLOCK + 60), np.uint16)
    codes[:, :BLOCK].flat[:n] = np.minimum(ids, ESCAPE)
    left = np.full(blocks, BLOCK)
    if blocks:
        left[-1] = n - (blocks - 1) * BLOCK
    # The widest run of fields that fits at every position; a word may reach past its
    # block's last id, where its fields stay zero. Where a run does not fit, no longer one does.
    width = _WIDTHS[codes]
    choice = np.full((blocks, BLOCK), len(FIELDS) - 1, np.uint8)
    span = FIELDS[-2]
    widest = np.max([width[:, k:k + BLOCK] for k in range(span)], axis=0).reshape(-1)
    at = np.flatnonzero(widest <= BITS[-2])
    widest, place, width = widest[at], at // BLOCK * (BLOCK + 60) + at % BLOCK, width.reshape(-1)
    for k in range(len(FIELDS) - 2, -1, -1):
        while span < FIELDS[k]:
            widest = np.maximum(widest, width[place + span])
            span += 1
        fits = widest <= BITS[k]
        at, place, widest = at[fits], place[fits], widest[fits]
        choice.reshape(-1)[at] = k
    # All blocks advance together, a word at a time.
    at, rows = np.zeros(blocks, np.int64), np.arange(blocks)
    taken = []
    while len(rows):
        start = at[rows]
        pick = choice[rows, start]
        taken.append((rows, start, pick, np.full(len(rows), len(taken))))
        start = start + FIELDS[pick]
        at[rows] = start
        rows = rows[start < left[rows]]
    if not taken:
        return np.zeros(0, np.uint64), np.zeros(1, np.uint32), escaped
    row, start, pick, step = (np.concatenate(x) for x in zip(*taken))
    place, codes = row * (BLOCK + 60) + start, codes.reshape(-1)
    packed = pick.astype(np.uint64) << np.uint64(60)
    for k, (fields, bits) in enumerate(zip(FIELDS, BITS)):
        own = np.flatnonzero(pick == k)
        first, value = place[own], packed[own]
        for j in range(fields if len(own) else 0):
            value |= codes[first + j].astype(np.uint64) << np.uint64(j * bits)
        packed[own] = value
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=blocks))])
    words = np.empty_like(packed)
    words[offsets[row] + step] = packed
    return words, offsets.astype(np.uint32), escaped


def decode(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids packed by :func:`encode`."""
    pick = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(FIELDS[pick])])
    block = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets.astype(np.int64)))
    start = before[:-1] - before[offsets[:-1]][block]
    out = np.zeros((len(offsets) - 1, BLOCK + 60), np.uint32)
    for k, (fields, bits) in enumerate(zip(FIELDS, BITS)):
        own = np.flatnonzero(pick == k)
        mask = np.uint64((1 << int(bits)) - 1)
        for j in range(fields if len(own) else 0):
            out[block[own], start[own] + j] = (words[own] >> np.uint64(j * bits)) & mask
    ids = out[:, :BLOCK].reshape(-1)[:n].copy()
    ids[ids == ESCAPE] = escaped
    return ids
