"""Running totals over a whole table in a given order, without one task for all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cadence.llm.common import stored


def running_total(df: DataFrame, value: str, order: list[Column], path: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` over all rows before a row.

    Rows are range-sorted by ``order`` and written to the new folder ``path``; each
    task sums its own range, and the totals of the ranges before it are added.  Rows
    that are equal in ``order`` keep the place they are written in.
    """
    kind = StructType([*df.schema.fields, StructField("range", LongType()), StructField("own", LongType())])
    at, width, names = df.columns.index(value), len(df.columns), kind.names

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far = 0
        for batch in batches:
            sizes = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.cumsum(sizes)
            columns = [*batch.columns[:-1], pa.array(batch.column(width).to_numpy() >> 33)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(so_far + sums - sizes)], names)
            so_far += int(sums[-1]) if len(sums) else 0

    ranges = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("range", F.monotonically_increasing_id())
    )
    written = stored(ranges.mapInArrow(total, kind), path)
    # One row for each range, so these totals are few however long the table is.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy("range").agg(F.sum(value).alias("sum")).select(
        "range", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset")
    )
    return (
        written.join(F.broadcast(offsets), "range")
        .withColumn("before", F.col("own") + F.col("offset")).drop("range", "own", "offset")
    )
