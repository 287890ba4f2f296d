"""Words of whole texts as 64-bit hashes, computed on the bytes of a batch at once.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  Hashes come from a polynomial over the bytes, so a batch costs a few array
operations per character instead of a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes; longer ones are cut between words.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_VALUE[65:91] = _VALUE[97:123]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers


def hash_runs(
    data: np.ndarray, breaks: np.ndarray, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every run of bytes that are not ``between`` words.

    A run also ends at each of ``breaks``.
    """
    word = ~between[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = breaks[(breaks > 0) & (breaks < len(data))]
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * up[: len(data)], out=total[1:])
    return start, end, mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins and ends, and the bytes of all; nulls are empty."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return bounds, data


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words in each text."""
    counts = np.zeros(len(texts), np.int64)
    if len(texts):
        bounds, data = text_bytes(texts)
        for row, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            gap = SPACE[data[start:end]]
            if end > start:
                counts[row] = np.count_nonzero(gap[:-1] & ~gap[1:]) + (not gap[0])
    return counts


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of consecutive texts: words in each text, and all their hashes.

    A null text has no words.
    """
    if not len(texts):
        return
    bounds, data = text_bytes(texts)
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        own = bounds[row : until + 1]
        at, counts, hashes = int(own[0]), np.zeros(until - row, np.int64), []
        while at < own[-1]:
            stop = int(own[-1])
            if stop - at > 2 * SLICE_BYTES:  # one long text: cut it after a white space
                stop = at + SLICE_BYTES
                while stop < own[-1]:
                    gaps = np.flatnonzero(SPACE[data[max(at, stop - SLICE_BYTES) : stop]])
                    if len(gaps):
                        stop = max(at, stop - SLICE_BYTES) + int(gaps[-1]) + 1
                        break
                    stop = min(stop + SLICE_BYTES, int(own[-1]))
            start, _, found = hash_runs(data[at:stop], own - at)
            counts += np.bincount(np.searchsorted(own - at, start, "right") - 1, minlength=until - row)
            hashes.append(found)
            at = stop
        yield counts, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        row = until


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbours of ``hashes``."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + count])
    return out
