"""Canonical, length-limited Huffman codes for token ids, vectorised with NumPy.

A block of ids is one bit string.  Every ``STRIDE`` ids the bit offset is kept as
a checkpoint, so a decoder starts at all checkpoints of a block at once and moves
them forward together, one table look-up for each id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_BITS = 20
STRIDE = 64


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for ids with a positive count.

    Package-merge: at each of ``max_bits`` levels, pairs of the level below are
    merged with the symbols; what the cheapest ``2n - 2`` entries of the top level
    hold of each symbol is its code length.  Ids that do not occur get length 0.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    symbols_before, merged = [], weights
    symbols_before.append(np.arange(len(weights) + 1))
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        symbols_before.append(np.concatenate([[0], np.cumsum(rank < len(weights))]))
    take, depth = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for symbols in reversed(symbols_before):
        single = symbols[take]
        depth[:single] += 1
        take = 2 * (take - single)
    lengths[order] = depth
    return lengths


@dataclass
class Codebook:
    """Codes by id, derived from nothing but the code lengths."""

    lengths: np.ndarray

    def __post_init__(self) -> None:
        used = np.flatnonzero(self.lengths)
        order = used[np.argsort(self.lengths[used], kind="stable")]
        size = self.lengths[order].astype(np.int64)
        self.bits = int(size[-1]) if len(size) else 1
        share = np.left_shift(1, self.bits - size)
        first = np.concatenate([[0], np.cumsum(share)[:-1]]) if len(size) else size
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = first >> (self.bits - size)
        # One entry for each possible window of ``bits`` bits: its first id and length.
        self.ids = np.zeros(1 << self.bits, np.uint32)
        self.steps = np.ones(1 << self.bits, np.uint8)
        filled = int(share.sum())
        self.ids[:filled] = np.repeat(order, share)
        self.steps[:filled] = np.repeat(size, share)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Big-endian 32-bit words of the bit string, and its checkpoints."""
        size = self.lengths[ids].astype(np.int64)
        offset = np.concatenate([[0], np.cumsum(size)])
        words = np.zeros(int(offset[-1] >> 5) + 2, np.uint64)
        if len(ids):
            at = offset[:-1] >> 5
            placed = self.codes[ids] << (64 - (offset[:-1] & 31) - size).astype(np.uint64)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            words[at[first]] = np.bitwise_or.reduceat(placed >> np.uint64(32), first)
            over = placed & np.uint64(0xFFFFFFFF)
            spill = np.flatnonzero(over)
            words[at[spill] + 1] |= over[spill]
        return words.astype(">u4"), offset[:-1:STRIDE].astype("<u4")

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        wide = words.astype(np.uint64)
        wide = (wide[:-1] << np.uint64(32)) | wide[1:]
        position = checkpoints.astype(np.int64)
        out = np.zeros((STRIDE, len(position)), np.uint32)
        shift, mask = 64 - self.bits, np.uint64((1 << self.bits) - 1)
        last = len(wide) - 1
        for step in range(STRIDE):
            at = np.minimum(position >> 5, last)  # the last lane may run past its end
            window = (wide[at] >> (shift - (position & 31)).astype(np.uint64)) & mask
            out[step] = self.ids[window]
            position += self.steps[window]
        return out.T.reshape(-1)[:count]
