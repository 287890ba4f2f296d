"""The item pairs found together in the most groups, counted exactly.

Counting every pair in every group grows with the square of the group size.
A pair (a, b) can be together in at most ``min(n(a), n(b))`` groups, where
``n`` is the number of groups an item is in.  So once some threshold ``L`` is
known to be reached by at least ``top`` pairs, only items with ``n >= L`` can
appear in the answer, and pairs are formed among those candidates alone.

``L`` comes from a seed: the pairs among the most frequent items, whose
``top``-th best count is a lower bound of the overall ``top``-th best.  The seed
starts with ``seed_items`` items and doubles until it has ``top`` pairs.  The final count over the
candidates is exact, so the result is the exact ranking, ties included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.relational import q


def _pair_counts(incidence: DataFrame) -> DataFrame:
    # incidence: distinct (g, v).  Pairs a < b within each group, counted.
    left = incidence.select("g", q("v").alias("a"))
    right = incidence.select("g", q("v").alias("b"))
    return (
        left.join(right, "g")
        .where(q("a") < q("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
    )


def top_pairs(
    incidence: DataFrame, group: str, item: str, top: int = 100, seed_items: int = 64
) -> DataFrame:
    """(rank, item_a, item_b, together) for the ``top`` pairs by groups in common.

    Ranked by ``together`` descending, then ``item_a``, then ``item_b``; pairs
    have ``item_a < item_b``.  Fewer rows come out when fewer pairs exist.
    """
    inc = (
        incidence.select(q(group).alias("g"), q(item).alias("v"))
        .where(q("g").isNotNull() & q("v").isNotNull())
        .distinct()
        .checkpoint()
    )
    freq = inc.groupBy("v").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    items = freq.count()
    while True:
        seed = freq.orderBy(q("n").desc(), q("v")).limit(seed_items).select("v")
        best = (
            _pair_counts(inc.join(seed, "v", "left_semi")).orderBy(q("together").desc()).limit(top)
            .agg(F.count(F.lit(1)).alias("k"), F.min("together").alias("floor")).first()
        )
        if best["k"] >= top or seed_items >= items:
            break
        seed_items *= 2
    # With fewer than ``top`` pairs in all, every pair is in the answer.
    threshold = int(best["floor"]) if best["k"] >= top else 1

    candidates = freq.where(q("n") >= threshold).select("v")
    counts = _pair_counts(inc.join(candidates, "v", "left_semi")).where(q("together") >= threshold)
    order = [q("together").desc(), q("a"), q("b")]
    # A distributed top-k: each task keeps its best ``top`` rows, then merge.
    best_rows = counts.orderBy(*order).limit(top)
    ranked = best_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        q("rank").cast("int").alias("rank"),
        q("a").alias(f"{item}_a"),
        q("b").alias(f"{item}_b"),
        q("together").cast("bigint").alias("together"),
    )
