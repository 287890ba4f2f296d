"""Ordered operations within groups that may be very large.

A ``lag`` over ``Window.partitionBy(group)`` sorts a whole group in one task.
When one customer can own a large share of all orders that task becomes the
job.  ``previous_in_group`` splits every group into ordered buckets (for
example calendar months): rows look back within their bucket, and the first
row of a bucket takes the last row of the group's nearest earlier bucket,
found over a table of one row per (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.relational import q


def previous_in_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the group.

    Rows of a group are ordered by ``order``, which must be a total order
    within the group.  ``bucket`` must not decrease along that order (a month
    of the ordering date, say); it bounds how many rows one window sort holds.
    The first row of each group gets NULLs.
    """
    b = "_bucket"
    keyed = df.withColumn(b, bucket)
    packed = F.struct(*[q(c).alias(c) for c in carry])
    ordering = [q(c) for c in order]

    # Look back within (group, bucket).
    w = Window.partitionBy(q(group), q(b)).orderBy(*ordering)
    local = keyed.withColumn("_prev", F.lag(packed).over(w))

    # Last row of every (group, bucket), and for each bucket the last row of
    # the group's previous bucket: a small table, one row per (group, bucket).
    last = keyed.groupBy(q(group), q(b)).agg(
        F.max(F.struct(*ordering, packed.alias("_row"))).alias("_last")
    )
    wb = Window.partitionBy(q(group)).orderBy(q(b))
    bridge = last.select(
        q(group), q(b), F.lag(F.col("_last._row")).over(wb).alias("_carry_in")
    )

    joined = local.join(bridge, on=[group, b], how="left")
    prev = F.coalesce(q("_prev"), q("_carry_in"))
    out = joined.select(
        *[q(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in carry],
    )
    return out


def last_known_before(df: DataFrame, order: str, value: Column, name: str, width: int = 100_000) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` on rows with a smaller ``order``, a whole number.

    Rows are looked through in ranges of ``width`` numbers; what earlier ranges end with is
    found over one row for each range, so no task sorts the whole table.  ``order`` must
    be unique.
    """
    keyed = df.withColumns({"_range": F.floor(q(order) / width), "_value": value})
    before = Window.partitionBy("_range").orderBy(q(order)).rowsBetween(Window.unboundedPreceding, -1)
    ends = keyed.groupBy("_range").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), q(order))).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    return (
        keyed.withColumn("_near", F.last("_value", ignorenulls=True).over(before)).join(carried, "_range")
        .select(*[q(c) for c in df.columns], F.coalesce("_near", "_carried").alias(name))
    )


def in_force(
    facts: DataFrame, versions: DataFrame, key: str, at: str, since: str, attributes: Sequence[str], name: str
) -> DataFrame:
    """Each fact row with the version of its ``key`` in force at its time ``at``.

    That is the version with the greatest ``since`` at or before ``at``; the earliest one
    if all are later, the latest one if ``at`` is NULL.  ``since`` is returned as ``name``;
    it and ``attributes`` are NULL without any version.  Rows equal in ``key`` and
    ``since`` are one version.

    Facts are first reduced to their distinct (key, time) pairs.  These are sorted
    between the versions of their key, so facts never meet versions in pairs, and a key on
    a large share of all facts costs one row for each of its times.
    """
    fields = [q(c) for c in attributes]
    known = versions.groupBy(q(key).alias("_key"), q(since).alias("_time")).agg(F.max(F.struct(*fields)).alias("_fields"))
    known = known.select("_key", "_time", F.struct("_time", "_fields").alias("_version"))
    asked = facts.select(q(key).alias("_key"), q(at).alias("_time")).distinct()
    line = known.unionByName(asked, allowMissingColumns=True)
    # A version comes before the facts of its own moment; facts without a time come last.
    order = Window.partitionBy("_key").orderBy(F.col("_time").asc_nulls_last(), F.col("_version").isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = line.withColumn("_found", F.coalesce(
        F.last("_version", ignorenulls=True).over(so_far), F.first("_version", ignorenulls=True).over(ever)
    )).where("_version is null").select("_key", F.col("_time").alias("_at"), "_found")
    joined = facts.join(found, (q(key) == F.col("_key")) & q(at).eqNullSafe(F.col("_at")), "left")
    return joined.select(
        *[q(c) for c in facts.columns], F.col("_found._time").alias(name),
        *[F.col(f"_found._fields.`{c}`").alias(c) for c in attributes],
    )
