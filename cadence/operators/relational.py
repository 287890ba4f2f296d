"""Relational building blocks: projections, joins, grouping and ranking.

Each is a function from ``DataFrame`` to ``DataFrame`` made of DataFrame API
calls, so Catalyst sees the whole plan and prunes, pushes down and fuses it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column by exact name, safe for names with dots or spaces."""
    return F.col(f"`{name}`")


def project_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and drop columns; renames and drops of absent names are ignored."""
    out = df.select(*[q(c) for c in columns]) if columns is not None else df
    for old, new in (renames or {}).items():
        out = out.withColumnRenamed(old, new)
    return out.drop(*[c for c in drop if c in out.columns])


def join_with_suffix(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "left",
    suffix: str = "_right",
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Equi-join on one shared key column, keeping the left side's columns first.

    Right-side columns are renamed by ``renames`` first; any that still clash
    with a left column get ``suffix``.  The key appears once.  NULL keys never
    match (plain SQL equality).
    """
    renames = dict(renames or {})
    left_cols = set(left.columns)
    right_sel = [q(key)]
    out_right = []
    for c in right.columns:
        if c == key:
            continue
        new = renames.get(c, c)
        if new in left_cols:
            new = f"{new}{suffix}"
        right_sel.append(q(c).alias(new))
        out_right.append(new)
    joined = left.join(right.select(*right_sel), on=key, how=how)
    return joined.select(*[q(c) for c in left.columns], *[q(c) for c in out_right])


def latest_version(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Implemented as a grouped ``max`` over a struct led by the version column,
    which Spark aggregates partially on the map side: a key with very many
    versions never has to sit in one task, unlike a ranking window.  Rows equal
    in key and version are assumed equal; if they are not, the largest row
    (comparing the remaining columns in order) wins, so the result is still
    deterministic.
    """
    others = [c for c in df.columns if c not in keys and c != version_col]
    packed = F.struct(q(version_col).alias(version_col), *[q(c) for c in others])
    agg = df.groupBy(*[q(k) for k in keys]).agg(F.max(packed).alias("_latest"))
    return agg.select(
        *[q(c) if c in keys else F.col(f"_latest.`{c}`").alias(c) for c in df.columns]
    )


def sum_or_zero(c: Column | str) -> Column:
    """Exact sum that skips NULLs and is 0, not NULL, when every value is NULL."""
    c = q(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(38,4)"))


def group_sum(
    df: DataFrame, keys: Sequence[str], value: str, alias: str = "revenue"
) -> DataFrame:
    """Sum of ``value`` per group; NULL keys form groups and an all-NULL sum is 0."""
    return df.groupBy(*[q(k) for k in keys]).agg(
        sum_or_zero(value).cast("decimal(38,4)").alias(alias)
    )


def group_mean(
    df: DataFrame, keys: Sequence[str], value: str, alias: str
) -> DataFrame:
    """Mean of ``value`` per group; NULL keys form groups, NULL values are skipped."""
    v = F.when(~F.isnan(q(value)), q(value))
    return df.groupBy(*[q(k) for k in keys]).agg(F.avg(v).alias(alias))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group under a total order.

    ``order`` must break every tie, so exactly ``min(n, group size)`` rows come
    out of each group.  ``row_number`` over a partitioned window lets Spark plan
    a ``WindowGroupLimit`` that trims each partition before the shuffle, so only
    ``n`` rows per group and map task move.  Meant for aggregated inputs.
    """
    w = Window.partitionBy(*[q(g) for g in group]).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending by the keys, NULL last."""
    return df.orderBy(*[q(k).asc_nulls_last() for k in keys])


def with_presence(left: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when ``left[key]`` occurs in ``keys[key]``.

    The key side is reduced to distinct values first (with map-side partial
    aggregation), so the join is one-to-at-most-one and never multiplies rows.
    """
    present = keys.select(q(key)).where(q(key).isNotNull()).distinct()
    present = present.withColumn(flag, F.lit(True))
    return left.join(present, on=key, how="left").withColumn(
        flag, F.coalesce(q(flag), F.lit(False))
    )


def histogram_median(hist: DataFrame, group: Sequence[str], value: str, weight: str) -> DataFrame:
    """Exact median of ``value`` per group from a histogram of (group, value, weight) rows.

    With n values sorted (``weight`` copies of each histogram value), the
    median is the middle value for odd n and the mean of the two middle
    values for even n; NULL when n is 0.  Rows with a NULL value count
    nothing.  Returns (group..., median, n).  Only the histogram is sorted, so
    the cost depends on the number of distinct values, not on n.
    """
    w = q(weight)
    live = hist.select(
        *[q(g) for g in group], q(value).alias("_v"),
        F.when(q(value).isNotNull(), w).otherwise(F.lit(0)).cast("bigint").alias("_w"),
    )
    by_group = Window.partitionBy(*[q(g) for g in group])
    running = by_group.orderBy(q("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    h = live.select(
        *[q(g) for g in group], "_v", "_w",
        F.sum("_w").over(running).alias("_upto"),
        F.sum("_w").over(by_group).alias("_n"),
    )

    def covers(rank: Column) -> Column:
        # The histogram row whose run of sorted values holds the given rank.
        return (q("_w") > 0) & (q("_upto") - q("_w") < rank) & (q("_upto") >= rank)

    lo, hi = F.floor((q("_n") + 1) / 2), F.floor(q("_n") / 2) + 1
    picked = h.select(
        *[q(g) for g in group], "_n",
        F.when(covers(lo), q("_v")).alias("_lo"), F.when(covers(hi), q("_v")).alias("_hi"),
    )
    return picked.groupBy(*[q(g) for g in group]).agg(
        ((F.max("_lo") + F.max("_hi")) / 2).cast("double").alias("median"),
        F.max("_n").cast("bigint").alias("n"),
    )


def histogram_quantiles(
    hist: DataFrame, group: Sequence[str], value: str, weight: str, qs: Sequence[float]
) -> DataFrame:
    """Nearest-rank quantiles of ``value`` per group from a (group, value, weight) histogram.

    For each ``q`` the result is the smallest value whose running count
    reaches ``ceil(q * n)``: a value that occurs in the group, at a rank less
    than one away from ``q * n``.  Returns (group..., q, value); groups with no
    non-NULL value give no rows.  Only the histogram is sorted.
    """
    w = q(weight)
    live = hist.where(q(value).isNotNull()).select(
        *[q(g) for g in group], q(value).alias("_v"), w.cast("bigint").alias("_w")
    )
    by_group = Window.partitionBy(*[q(g) for g in group])
    running = by_group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = live.select(
        *[q(g) for g in group], "_v", "_w",
        F.sum("_w").over(running).alias("_upto"),
        F.sum("_w").over(by_group).alias("_n"),
    )
    levels = F.explode(F.array(*[F.lit(float(x)) for x in qs])).alias("q")
    ranked = h.select(*[q(g) for g in group], "_v", "_w", "_upto", "_n", levels)
    target = F.greatest(F.ceil(q("q") * q("_n")), F.lit(1))
    hit = ranked.where((q("_w") > 0) & (q("_upto") - q("_w") < target) & (q("_upto") >= target))
    return hit.select(*[q(g) for g in group], q("q").cast("double").alias("q"), q("_v").alias(value))
