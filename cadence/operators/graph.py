"""Connected components of items linked through shared groups.

Items (products) are linked when a group (an order) contains both; the
components are found on the bipartite incidence of (group, item) pairs, never
on item pairs, so a group with very many items costs as many rows as it has
items rather than their square.

Min-label propagation: every item starts with its own id as label; each round,
a group takes the smallest label among its items and every item takes the
smallest label among its groups.  After each round labels are also shortcut
through the label's own label, which roughly halves the remaining distance.
Both steps are grouped aggregations (partial on the map side, so hot groups
and hot items are pre-aggregated before shuffling).  Each round's labels are
checkpointed to the shared checkpoint folder so lineage stays short and a lost
executor never forces a replay of earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators.relational import q


def connected_components(incidence: DataFrame, group: str, item: str) -> DataFrame:
    """(item, component) where component is the smallest item id reachable from it.

    ``incidence`` holds (group, item) rows; repeats are harmless.  Items that
    share no group with another item are their own component.  Requires a
    checkpoint folder on the ``SparkContext``.
    """
    edges = (
        incidence.select(q(group).alias("g"), q(item).alias("v"))
        .where(q("g").isNotNull() & q("v").isNotNull())
        .distinct()
        .checkpoint()
    )
    labels = edges.select("v").distinct().withColumn("label", q("v")).checkpoint()
    # Labels only ever fall, so the rounds end.
    while True:
        group_min = edges.join(labels, "v").groupBy("g").agg(F.min("label").alias("gl"))
        pulled = (
            edges.join(group_min, "g").groupBy("v").agg(F.min("gl").alias("pulled"))
        )
        stepped = labels.join(pulled, "v", "left").select(
            "v", F.least(q("label"), F.coalesce(q("pulled"), q("label"))).alias("label")
        )
        # Shortcut: adopt the label of your label when it is smaller.
        hop = stepped.select(q("v").alias("label"), q("label").alias("hop"))
        shortcut = stepped.join(hop, "label", "left").select(
            "v", F.least(q("label"), F.coalesce(q("hop"), q("label"))).alias("label")
        ).checkpoint()
        changed = (
            shortcut.join(labels.withColumnRenamed("label", "old"), "v")
            .where(q("label") != q("old"))
            .limit(1)
            .count()
        )
        labels = shortcut
        if changed == 0:
            return labels.select(q("v").alias(item), q("label").alias("component"))


def component_sizes(components: DataFrame, item: str) -> DataFrame:
    """Adds ``component_size``: the number of items sharing the component."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        item, q("component").alias("component_id"), "component_size"
    )
