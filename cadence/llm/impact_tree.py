"""A K2-treap over a grid of terms and documents, searched for the best documents.

The grid is cut into four quadrants again and again; empty ones are not stored.  One
bit for each quadrant tells whether it exists, and counting the bits before it gives
its place, so no pointers are kept.  Each cell holds the largest impact inside it as
the difference from its parent's, so cells are ordered like a heap from the top down.
"""

from __future__ import annotations

import numpy as np

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**32 moved to the even places."""
    x = x.astype(np.uint64)
    for shift, mask in (
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555),
    ):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTree:
    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        """From points of the grid, each at most once, with positive impacts below 2**32."""
        side = int(max(rows.max(initial=0), columns.max(initial=0)))
        self.height = max(side.bit_length(), 1)
        cells = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(cells)
        cells, largest = cells[order], impacts[order].astype(np.int64)
        places, lowered = [], []
        for _ in range(self.height):
            parents = cells >> np.uint64(2)
            first = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
            above = np.maximum.reduceat(largest, first)
            own = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(cells))))
            places.append(4 * own + (cells & np.uint64(3)).astype(np.int64))
            lowered.append(above[own] - largest)
            cells, largest = parents[first], above
        self.top = int(largest[0])
        self.lowered = np.concatenate([[0], *lowered[::-1]]).astype(np.uint32)
        # Cells are numbered level by level, so the bits of each level follow those above it.
        sizes = np.cumsum([0, 1, *(len(p) for p in places[:0:-1])])
        set_bits = np.concatenate([p + 4 * start for p, start in zip(places[::-1], sizes)])
        bits = np.zeros(-(-4 * int(sizes[-1]) // 64) * 64, np.uint8)
        bits[set_bits] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words).astype(np.int64))[:-1]])

    def children(self, cells: np.ndarray, quadrants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the quadrants exist, and the cells these are."""
        place = 4 * cells + quadrants
        word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
        exists = (word >> bit) & np.uint64(1) == 1
        upto = word[exists] & (_ALL >> (np.uint64(63) - bit[exists]))
        return exists, self.before[place[exists] >> 6] + np.bitwise_count(upto)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the largest weighted sums of impacts in ``rows``, and these sums.

        All columns that can be among the best ``k`` and reach ``least`` are returned,
        ties included.  Each row follows its own path of cells; the paths go down
        together over ranges of columns, those with the largest bounds first.
        """
        # An open range has a level, its number in the level and a bound; its cells are
        # ``cell``, with the number of their range in ``of`` and their row in ``row``.
        level, number = np.zeros(1, np.int64), np.zeros(1, np.int64)
        row, of = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        cell, largest = np.zeros(len(rows), np.int64), np.full(len(rows), self.top)
        bound = np.array([int((weights * self.top).sum())])
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            count = max(len(bound) // 3, 2048)
            chosen = np.ones(len(bound), bool)
            if count < len(bound):
                chosen = bound >= np.partition(bound, len(bound) - count)[len(bound) - count]
            taken = chosen[of]
            at, r, c, m = of[taken], row[taken], cell[taken], largest[taken]
            down = (rows[r] >> (self.height - 1 - level[at])) & 1
            new = []
            for side in (0, 1):
                exists, below = self.children(c, 2 * down + side)
                new.append((2 * at[exists] + side, r[exists], below, m[exists] - self.lowered[below]))
            at, r, c, m = (np.concatenate(part) for part in zip(*new))
            ranges, at = np.unique(at, return_inverse=True)
            total = np.zeros(len(ranges), np.int64)
            np.add.at(total, at, weights[r] * m)
            deeper, place = level[ranges >> 1] + 1, 2 * number[ranges >> 1] + (ranges & 1)
            done = (deeper == self.height) & (total >= least)
            if done.any():
                found, sums = np.append(found, place[done]), np.append(sums, total[done])
                if len(sums) >= k:
                    least = max(least, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
                    found, sums = found[sums >= least], sums[sums >= least]
            # What stays open: ranges not chosen, then the new ones, without those that can't reach ``least``.
            old = ~chosen & (bound >= least)
            fresh = (deeper < self.height) & (total >= least)
            place_of = np.concatenate([np.where(old, np.cumsum(old) - 1, -1), np.where(fresh, old.sum() + np.cumsum(fresh) - 1, -1)])
            of = place_of[np.concatenate([of[~taken], at + len(bound)])]
            open_ = of >= 0
            of = of[open_]
            row, cell, largest = (
                np.concatenate([a[~taken], b])[open_] for a, b in ((row, r), (cell, c), (largest, m))
            )
            level, number, bound = (
                np.concatenate([a[old], b[fresh]]) for a, b in ((level, deeper), (number, place), (bound, total))
            )
        return found, sums
