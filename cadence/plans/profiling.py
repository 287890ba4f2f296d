"""Data-quality checks on the raw sales files, run before typing them.

They answer "what will the store step do with this data?": which values are
missing tokens, which will be rejected or nulled by a cast, how the dates are
written, which ids repeat, and which lines point at nothing.  Every check is
one scan per file plus small aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions import coerce
from cadence.operators import profile
from cadence.operators.keys import minimal_keys
from cadence.operators.relational import q, with_presence
from cadence.sources.files import MISSING_TOKENS

FILE_KEYS = {
    "products": "ProductID",
    "sales_order_header": "SalesOrderID",
    "sales_order_detail": "SalesOrderDetailID",
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missing_token_counts(raw_as_given: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw column: NULL values, missing-value tokens and real values."""
    return _union_all(
        [profile.value_counts(df, name, MISSING_TOKENS) for name, df in raw_as_given.items()]
    )


def raw_column_types(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Inferred type per raw column from all its values, tokens already NULL."""
    frames = [
        profile.infer_column_types(df).select(
            F.lit(name).alias("table_name"), "column_name", "inferred_type"
        )
        for name, df in raw.items()
    ]
    return _union_all(frames)


# Which check each typed column gets: 'strict', 'nullable', 'order_date' fail
# the store step; 'money', 'measure', 'ship_date' turn junk into NULL.
REJECT_RULES: dict[str, dict[str, str]] = {
    "products": {
        "ProductID": "strict", "SafetyStockLevel": "strict", "ReorderPoint": "strict",
        "StandardCost": "money", "ListPrice": "money", "Weight": "measure",
    },
    "sales_order_header": {
        "SalesOrderID": "strict", "CustomerID": "strict", "OrderDate": "order_date",
        "ShipDate": "ship_date", "SalesPersonID": "nullable", "Freight": "money",
    },
    "sales_order_detail": {
        "SalesOrderID": "strict", "SalesOrderDetailID": "strict", "OrderQty": "strict",
        "ProductID": "strict", "UnitPrice": "money", "UnitPriceDiscount": "money",
    },
}


def cast_outcome(x: str, rule: str, dtype: T.DataType) -> str:
    """SQL for 'fail', 'null' or NULL (clean) for one value under one rule."""
    t = f"cast({x} AS string)"
    typed_int = isinstance(dtype, (T.LongType, T.IntegerType))
    if rule == "strict":
        if typed_int:
            return f"CASE WHEN {x} IS NULL THEN 'fail' END"
        return f"CASE WHEN ({coerce.whole_part_sql(t)}) IS NULL THEN 'fail' END"
    if rule == "nullable":
        if typed_int:
            return "CAST(NULL AS string)"
        return f"CASE WHEN {x} IS NOT NULL AND ({coerce.whole_number_sql(t)}) IS NULL THEN 'fail' END"
    if rule in ("order_date", "ship_date"):
        outcome = "'fail'" if rule == "order_date" else "'null'"
        return f"CASE WHEN {x} IS NOT NULL AND ({coerce.date_lenient_sql(t)}) IS NULL THEN {outcome} END"
    if rule == "money":
        return f"CASE WHEN {x} IS NOT NULL AND ({coerce.decimal_lenient_sql(t)}) IS NULL THEN 'null' END"
    if rule == "measure":
        return f"CASE WHEN {x} IS NOT NULL AND ({coerce.double_lenient_sql(t)}) IS NULL THEN 'null' END"
    raise ValueError(f"unknown rule {rule}")


def cast_rejects(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw value a store cast rejects ('fail') or turns into NULL ('null'), with counts.

    Each table is scanned once: every row yields an array of its rejected
    values, which is exploded and counted.  Clean rows yield nothing.
    """
    frames = []
    for name, df in raw.items():
        rules = REJECT_RULES.get(name, {})
        types = {f.name: f.dataType for f in df.schema.fields}
        items = []
        for col_name, rule in rules.items():
            if col_name not in types:
                continue
            x = coerce.ident(col_name)
            outcome = cast_outcome(x, rule, types[col_name])
            items.append(
                f"CASE WHEN ({outcome}) IS NOT NULL THEN named_struct('column_name', "
                f"{coerce.text(col_name)}, 'raw_value', cast({x} AS string), 'outcome', {outcome}) END"
            )
        if not items:
            continue
        rejected = df.selectExpr(f"inline(array_compact(array({', '.join(items)})))")
        frames.append(
            rejected.groupBy("column_name", "raw_value", "outcome")
            .agg(F.count(F.lit(1)).alias("rejects"))
            .select(F.lit(name).alias("table_name"), "column_name", "raw_value", "outcome", "rejects")
        )
    return _union_all(frames)


_REPORTED_FORMAT = {
    "date": "date",
    "datetime": "datetime",
    "year_month": "year_month",
    "month_day_year": "month_day_year",
    "year_month_day_slash": "other",
    "compact": "other",
}


def order_date_formats(raw_header: DataFrame) -> DataFrame:
    """Header rows by the layout of their order date and ship date texts."""
    mapping = F.create_map(*[F.lit(x) for kv in _REPORTED_FORMAT.items() for x in kv])

    def kind(c: str) -> Column:
        k = coerce.date_format_kind(c)
        return F.coalesce(mapping[k], k)

    pairs = F.array(
        F.struct(F.lit("OrderDate").alias("column_name"), kind("OrderDate").alias("format")),
        F.struct(F.lit("ShipDate").alias("column_name"), kind("ShipDate").alias("format")),
    )
    return (
        raw_header.select(F.inline(pairs))
        .groupBy("column_name", "format")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def duplicate_keys(raw_as_given: Mapping[str, DataFrame], keys: Mapping[str, str] = FILE_KEYS) -> DataFrame:
    """Ids on two or more rows of a raw file, with how many different rows they hold.

    Rows are counted per key first, so that whole rows are shuffled for repeated keys
    alone.  Those are counted per distinct full row (NULL equal to NULL, as grouping
    treats it), then per key; all steps aggregate partially on the map side, so a key
    with very many rows never lands in one task whole.
    """
    frames = []
    for name, df in raw_as_given.items():
        key = keys[name]
        repeated = df.groupBy(q(key)).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
        per_row = df.join(repeated, key, "left_semi").groupBy(*[q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_row.groupBy(q(key).alias("key_value"))
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(
                F.lit(name).alias("table_name"),
                q("key_value").cast("bigint").alias("key_value"),
                q("row_count").cast("bigint").alias("row_count"),
                q("distinct_rows").cast("bigint").alias("distinct_rows"),
            )
        )
    return _union_all(frames)


def table_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per primary key of each table, its columns in table order."""
    found = [(name, ",".join(key), len(key)) for name, df in tables.items() for key in minimal_keys(df)]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(found, "table_name string, key_columns string, column_count int")


def orphan_lines(detail: DataFrame, header: DataFrame, products: DataFrame) -> DataFrame:
    """Line rows whose order or product is in neither the header nor the product file."""
    lines = detail.select("SalesOrderDetailID", "SalesOrderID", "ProductID")
    flagged = with_presence(lines, header, "SalesOrderID", "_has_order")
    flagged = with_presence(flagged, products, "ProductID", "_has_product")
    return flagged.where(~q("_has_order") | ~q("_has_product")).select(
        "SalesOrderDetailID", "SalesOrderID", "ProductID",
        (~q("_has_order")).alias("missing_order"),
        (~q("_has_product")).alias("missing_product"),
    )
