"""Attaching dimension attributes to facts without letting hot keys hurt.

Sales lines reach products through ``ProductID``, and one product can sit on a
large share of all lines.  Two strategies keep such a key from funnelling
most of the data through one task:

* ``rollup_via_lookup``: for additive measures, aggregate the facts by
  (group keys, lookup key) *before* the join.  Map-side partial aggregation
  collapses a hot key to one row per group and map task, the join then sees
  one row per (group, key), and the result is re-aggregated by the attributes.
  Because sums distribute over the join, this equals joining every line first,
  including the multiplication of a line by repeated lookup rows.
* ``attach_attributes``: when each fact row is needed (quantiles, samples), a plain
  join; adaptive execution broadcasts a lookup side measured to be small and splits
  skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.relational import q

def rollup_via_lookup(
    facts: DataFrame,
    group_keys: Sequence[str],
    lookup: DataFrame,
    on: str,
    attrs: Sequence[str],
    measures: Mapping[str, Column],
    how: str = "left",
) -> DataFrame:
    """Sums of additive ``measures`` per (group keys, lookup attributes).

    ``measures`` maps an output name to a per-fact expression; its sum skips
    NULLs and is NULL when every value is NULL.  A fact without a lookup row
    gets NULL attributes (``how='left'``); repeated lookup rows multiply it.
    """
    partial_keys = list(group_keys) + [on]
    partial = facts.groupBy(*[q(k) for k in partial_keys]).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    dim = lookup.select(q(on), *[q(a) for a in attrs])
    joined = partial.join(dim, on=on, how=how)
    return joined.groupBy(*[q(k) for k in list(group_keys) + list(attrs)]).agg(
        *[F.sum(q(name)).alias(name) for name in measures]
    )


def attach_attributes(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    attrs: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Every fact row with the lookup attributes of each lookup row sharing its key."""
    dim = lookup.select(q(on), *[q(a) for a in attrs])
    return facts.join(dim, on=on, how=how)
