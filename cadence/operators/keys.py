"""Primary and foreign keys of tables, found from all their values.

**Keys.**  A set of columns is no key if two rows agree in it, and then neither is any
set within what these two rows agree in.  So each pair of agreeing rows rules out many
sets at once: the smallest sets that no known pair rules out are compared over all
rows, and each that fails gives new pairs.  What is left when none fails are the keys.
Comparing is a grouped aggregation, so a value on very many rows is reduced in every
task before it is shuffled.

**Links.**  Each table is reduced to the different values of each column; one
aggregation by value then tells which columns share it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators.relational import q

# Rows that are compared with each other before any comparison of all rows.
FIRST_ROWS = 1000

# Longer texts are compared by their SHA-256, so that no shuffle carries them.
LONG_TEXT = 64


def narrowed(df: DataFrame) -> DataFrame:
    """``df`` with long texts replaced by a hash; equal texts stay equal and others different."""
    return df.select(*(
        F.when(F.octet_length(q(f.name)) < LONG_TEXT, q(f.name)).otherwise(F.sha2(q(f.name), 256)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else q(f.name)
        for f in df.schema.fields
    ))


def rule_out(candidates: set[frozenset[int]], agreeing: Iterable[frozenset[int]], columns: int) -> set[frozenset[int]]:
    """The smallest sets of column numbers that lie in none of the ``agreeing`` sets."""
    for agreed in agreeing:
        failed = {c for c in candidates if c <= agreed}
        candidates = candidates - failed
        longer = {c | {more} for c in failed for more in range(columns) if more not in agreed}
        candidates |= {c for c in longer if not any(k < c for k in candidates | longer)}
    return candidates


def _agreeing_among(rows: DataFrame) -> set[frozenset[int]]:
    """What pairs of the first rows agree in."""
    first = rows.limit(FIRST_ROWS).toArrow()
    size, agreed = first.num_rows, np.zeros((first.num_rows, first.num_rows), np.int64)
    for i, column in enumerate(first.columns):
        codes = column.combine_chunks().dictionary_encode().indices.to_numpy()
        agreed |= (codes[:, None] == codes[None, :]).astype(np.int64) << i
    found = np.unique(agreed[np.triu_indices(size, 1)]).tolist()
    return {frozenset(i for i in range(first.num_columns) if mask >> i & 1) for mask in found}


def _agreeing_in(rows: DataFrame, candidate: frozenset[int]) -> DataFrame:
    """What two rows of each group that agrees in ``candidate`` agree in: ``(agreed)``, arrays of column numbers."""
    whole = F.struct(*(q(c) for c in rows.columns))
    pairs = rows.groupBy(*(q(rows.columns[i]) for i in sorted(candidate))).agg(
        F.count(F.lit(1)).alias("_n"), F.min(whole).alias("_low"), F.max(whole).alias("_high")
    ).where("_n > 1")
    same = (F.when(q("_low")[c].eqNullSafe(q("_high")[c]), F.lit(i)) for i, c in enumerate(rows.columns))
    return pairs.select(F.array_compact(F.array(*same)).alias("agreed")).distinct()


def minimal_keys(df: DataFrame) -> list[list[str]]:
    """Every smallest set of never-NULL columns in which no two different rows agree.

    Rows equal in all columns, NULL equal to NULL, count as one.  A table of at most one
    such row has each never-NULL column as a key.  At most 63 columns.  Requires a
    checkpoint folder on the ``SparkContext``.
    """
    different = narrowed(df).distinct()
    nulls = df.agg(*(F.count_if(q(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns))).first()
    names = [c for c, n in zip(df.columns, nulls) if not n]
    if not names:
        return []
    rows = different.select(*(q(c) for c in names)).checkpoint()
    candidates = rule_out({frozenset([i]) for i in range(len(names))}, _agreeing_among(rows), len(names))
    keys: set[frozenset[int]] = set()
    while candidates - keys:
        untested = sorted(candidates - keys, key=sorted)
        # The sets found are subsets of the columns; their number does not grow with the rows.
        found = reduce(DataFrame.union, (_agreeing_in(rows, c) for c in untested)).distinct().collect()
        agreeing = {frozenset(r.agreed) for r in found}
        candidates = rule_out(candidates, agreeing, len(names))
        keys = candidates & (keys | set(untested))
    return [[names[i] for i in sorted(key)] for key in sorted(keys, key=sorted)]


def _as_text(name: str, kind: T.DataType) -> Column:
    """A value as text that is equal for equal values of a type only."""
    # Adding zero turns -0.0 into 0.0.
    return (q(name) + F.lit(0.0) if isinstance(kind, (T.DoubleType, T.FloatType)) else q(name)).cast("string")


def shared_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of columns of one type in two tables that share values, and how far they do.

    ``distinct_values`` counts the different values of the referring column,
    ``found_values`` those that ``ref_column`` has as well, and ``missing_rows`` the
    rows whose value it lacks.  NULLs count nowhere.
    """
    columns = [(table, f) for table, df in tables.items() for f in df.schema.fields]
    owners: dict[str, set[str]] = {}
    for table, field in columns:
        owners.setdefault(field.dataType.simpleString(), set()).add(table)
    counted = []
    for table, df in tables.items():
        values = [
            F.struct(F.lit(i).alias("col"), F.lit(f.dataType.simpleString()).alias("kind"), _as_text(f.name, f.dataType).alias("value"))
            for i, (owner, f) in enumerate(columns)
            if owner == table and len(owners[f.dataType.simpleString()]) > 1
        ]
        if values:
            stacked = narrowed(df).select(F.inline(F.array(*values))).where("value is not null")
            counted.append(stacked.groupBy("col", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    if not counted:
        return next(iter(tables.values())).sparkSession.createDataFrame(
            [], "table_name string, column_name string, ref_table string, ref_column string, "
            "distinct_values bigint, found_values bigint, missing_rows bigint"
        )
    # A value has at most one entry for each column, so these lists stay short.
    by_value = reduce(DataFrame.union, counted).groupBy("kind", "value").agg(F.collect_list(F.struct("col", "n")).alias("holders"))
    pairs = by_value.select("holders", F.inline("holders")).select("col", "n", F.explode("holders.col").alias("ref"))
    links = pairs.groupBy("col", "ref").agg(F.count(F.lit(1)).alias("found"), F.sum("n").alias("found_rows"))
    # A column's link to itself holds its totals.
    per_column = links.groupBy("col").agg(
        F.max(F.when(q("col") == q("ref"), F.struct("found", "found_rows"))).alias("own"),
        F.collect_list(F.struct("ref", "found", "found_rows")).alias("links"),
    ).select("col", "own", F.inline("links"))
    table_of = F.array(*(F.lit(t) for t, _ in columns))
    name_of = F.array(*(F.lit(f.name) for _, f in columns))
    return per_column.select(
        table_of[q("col")].alias("table_name"), name_of[q("col")].alias("column_name"),
        table_of[q("ref")].alias("ref_table"), name_of[q("ref")].alias("ref_column"),
        F.col("own.found").alias("distinct_values"), q("found").alias("found_values"),
        (F.col("own.found_rows") - q("found_rows")).alias("missing_rows"),
    ).where("table_name != ref_table")
