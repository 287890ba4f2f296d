"""Column profiling in one aggregate pass per table.

Each profile computes every column's statistics inside a single ``agg``, so a
table is scanned once however many columns it has, and only one small row per
task is shuffled.  The wide result is then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.coerce import INTEGER_PATTERN, NUMBER_PATTERN
from cadence.operators.relational import q

BOOLEAN_TEXTS = ("True", "TRUE", "true", "False", "FALSE", "false")


def value_counts(df: DataFrame, table: str, tokens: Iterable[str]) -> DataFrame:
    """Per column: NULL values, missing-value tokens and other values (table, column, counts)."""
    tokens = tuple(tokens)
    aggs, items = [], []
    for i, f in enumerate(df.schema.fields):
        c = q(f.name)
        is_text = isinstance(f.dataType, T.StringType)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(c.isin(*tokens)) if is_text else F.lit(0).cast("bigint")).alias(f"t{i}"))
        items.append(
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                q(f"n{i}").alias("null_count"),
                q(f"t{i}").alias("token_count"),
                (q("_rows") - q(f"n{i}") - q(f"t{i}")).alias("value_count"),
            )
        )
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return wide.select(F.inline(F.array(*items)))


def infer_column_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Inferred type of each column from all its values: (column_name, inferred_type).

    A text column is BIGINT if every non-NULL value is an integer literal, else
    DOUBLE if every one is a decimal literal, else BOOLEAN if every one is
    True/False (in the usual three spellings), else STRING.  A column with no
    non-NULL value is DOUBLE.  Columns that are already typed keep their type.
    """
    wanted = set(columns) if columns is not None else None
    aggs, items = [], []
    for i, f in enumerate(df.schema.fields):
        if wanted is not None and f.name not in wanted:
            continue
        c = q(f.name)
        if isinstance(f.dataType, T.StringType):
            present = c.isNotNull()
            aggs += [
                F.count_if(present).alias(f"v{i}"),
                F.count_if(present & ~c.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
                F.count_if(present & ~c.rlike(NUMBER_PATTERN)).alias(f"d{i}"),
                F.count_if(present & ~c.isin(*BOOLEAN_TEXTS)).alias(f"b{i}"),
            ]
            kind = (
                F.when(q(f"v{i}") == 0, F.lit("DOUBLE"))
                .when(q(f"i{i}") == 0, F.lit("BIGINT"))
                .when(q(f"d{i}") == 0, F.lit("DOUBLE"))
                .when(q(f"b{i}") == 0, F.lit("BOOLEAN"))
                .otherwise(F.lit("STRING"))
            )
        else:
            kind = F.lit(f.dataType.simpleString().upper())
        items.append(F.struct(F.lit(f.name).alias("column_name"), kind.alias("inferred_type")))
    if not items:
        return df.sparkSession.createDataFrame([], "column_name string, inferred_type string")
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return wide.select(F.inline(F.array(*items)))


_SPARK_TYPES = {"BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean", "STRING": "string"}


def apply_inferred_types(df: DataFrame, types: DataFrame) -> DataFrame:
    """Cast text columns to the types ``infer_column_types`` chose.

    The type table has one row per column, so collecting it is bounded by the
    column count, not by the data.
    """
    chosen = {r["column_name"]: r["inferred_type"] for r in types.collect()}
    cols = []
    for f in df.schema.fields:
        c = q(f.name)
        kind = chosen.get(f.name)
        if isinstance(f.dataType, T.StringType) and kind in ("BIGINT", "DOUBLE"):
            c = c.try_cast(_SPARK_TYPES[kind])
        elif isinstance(f.dataType, T.StringType) and kind == "BOOLEAN":
            c = F.lower(c) == F.lit("true")
        cols.append(c.alias(f.name))
    return df.select(*cols)
