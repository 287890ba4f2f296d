"""A bitmap of fixed size over the hashes of a table, to skip look-ups that must fail.

A hash outside the table may pass by chance, so what passes is still joined; a larger
table only makes more hashes pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB
_PART = 20


def hash_filter(table: DataFrame, key: str) -> np.ndarray:
    """The bitmap of ``key``; each task sets the bits of its parts of the bitmap."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            low = batch.column(0).to_numpy()
            for part in np.unique(low >> _PART).tolist():
                own = low[low >> _PART == part] & ((1 << _PART) - 1)
                parts.setdefault(part, np.zeros(1 << _PART, bool))[own] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int64()), pa.array([np.packbits(x).tobytes() for x in parts.values()], pa.binary())],
            ["part", "bits"],
        )

    low = F.col(key).bitwiseAND((1 << BITS) - 1).alias("low")
    rows = table.select(low).repartition(F.shiftright("low", _PART)).mapInArrow(fill, "part long, bits binary")
    whole = np.zeros((1 << (BITS - _PART), (1 << _PART) // 8), np.uint8)
    for row in rows.toLocalIterator():
        whole[row["part"]] |= np.frombuffer(bytes(row["bits"]), np.uint8)
    return whole.reshape(-1)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in the table."""
    low = (hashes & np.uint64((1 << BITS) - 1)).astype(np.int64)
    return (bits[low >> 3] >> (7 - (low & 7)).astype(np.uint8)) & 1 > 0
