"""What versions of products, orders and published tables changed, and when they held."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.expressions import business_days_between
from cadence.operators import sequence
from cadence.operators.relational import q
from cadence.plans import sales

VERSIONED = {"products": "ProductID", "sales_order_header": "SalesOrderID"}
CHANGED_AT = "ModifiedDate"


def order_lines_product_version(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with the product version in force on its order date.

    ``headers`` has one row per order, ``products`` all published versions.
    """
    dated = lines.select("SalesOrderID", "SalesOrderDetailID", "ProductID").join(
        headers.select("SalesOrderID", "OrderDate"), "SalesOrderID", "left"
    ).drop("SalesOrderID")
    return sequence.in_force(
        dated, products, "ProductID", "OrderDate", CHANGED_AT, ["Color", "ProductCategoryName", "ListPrice"], "version_date"
    )


def _revisions(raw: DataFrame, name: str) -> DataFrame:
    key = VERSIONED[name]
    columns = [c for c in raw.columns if c not in (key, CHANGED_AT)]
    texts = F.struct(*[q(c).cast("string").alias(c) for c in columns])
    typed = sales.store_table(raw.withColumn("_texts", texts), sales.SPECS[name])
    # Most ids have one version; only the others' columns are shuffled.
    revised = typed.select(key, CHANGED_AT).distinct().groupBy(key).count().where("count > 1").select(key)
    version = F.struct(*[q(c) for c in columns], "_texts")
    versions = typed.join(revised, key, "left_semi").groupBy(key, CHANGED_AT).agg(F.max(version).alias("now"))
    pairs = versions.withColumn("old", F.lag("now").over(Window.partitionBy(key).orderBy(CHANGED_AT))).where("old is not null")
    changes = [
        F.when(~F.col(f"now.`{c}`").eqNullSafe(F.col(f"old.`{c}`")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"old._texts.`{c}`").alias("old_value"), F.col(f"now._texts.`{c}`").alias("new_value")
        )) for c in columns
    ]
    return pairs.select(
        F.lit(name).alias("table_name"), q(key).alias("id"), CHANGED_AT, F.inline(F.array_compact(F.array(*changes)))
    )


def revision_log(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each column that a version of a product or order changed.

    Values are compared as typed and shown as their raw texts, so another way to write
    the same date or number is no change.  Equal rows are one version.
    """
    return reduce(DataFrame.unionByName, (_revisions(raw[name], name) for name in VERSIONED))


def _digests(df: DataFrame, key: str) -> DataFrame:
    # Hashes skip NULLs, so which values are NULL is hashed as well.  Their halves can't overflow when summed.
    mark = F.xxhash64(*map(q, df.columns), *(q(c).isNull() for c in df.columns))
    halves = F.sum(F.shiftright(mark, 32)), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF)))
    return df.groupBy(q(key).alias("_key")).agg(F.struct(F.count(F.lit(1)), *halves).alias("_digest"))


def table_changes(old: DataFrame, new: DataFrame, key: str | None = None) -> DataFrame:
    """The rows to remove from ``old`` and to add to it to get ``new``, with their numbers.

    Equal rows are counted, so repeated ones are kept apart.  The rows of each value of
    ``key``, the first column by default, are first compared by a digest, and only those of
    values that differ are compared whole.  Tables stored in the same number of buckets by
    ``key`` are compared without shuffling any other rows.
    """
    columns, key = new.columns, key or new.columns[0]
    old = old.select(*map(q, columns))
    before, after = _digests(old, key).alias("b"), _digests(new, key).alias("a")
    differing = before.join(after, F.col("b._key") == F.col("a._key"), "full").where(
        ~F.col("b._digest").eqNullSafe(F.col("a._digest"))
    ).select(F.coalesce("b._key", "a._key").alias(key))

    def suspects(df: DataFrame, n: int) -> DataFrame:
        # A NULL key matches nothing, so its rows are always compared whole.
        found = df.join(differing, key, "left_semi").unionByName(df.where(q(key).isNull()))
        return found.select(*map(q, columns), F.lit(n).alias("_n"))

    counted = suspects(old, -1).unionByName(suspects(new, 1)).groupBy(*map(q, columns)).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return counted.select(F.when(F.col("_n") > 0, "add").otherwise("remove").alias("change"), F.abs("_n").alias("copies"), *map(q, columns))


def order_date_estimates(raw_header: DataFrame) -> DataFrame:
    """A likely day for each order dated only by year and month, from the order before it.

    Order ids rise with the order date, so the last smaller id with a full date gives the
    day, kept within the order's month.  Lead times follow from both dates.
    """
    month_only = q("OrderDate").rlike("^[0-9]{4}-[0-9]{2}$")
    narrow = raw_header.select("SalesOrderID", "OrderDate", "ShipDate", CHANGED_AT).withColumn("vague", F.coalesce(month_only, F.lit(False)))
    orders = sales.header_latest_version(sales.store_sales_order_header(narrow)).withColumn("OrderDate", F.to_date("OrderDate"))
    near = sequence.last_known_before(orders, "SalesOrderID", F.when(~q("vague"), q("OrderDate")), "near")
    guess = F.least(F.greatest(F.coalesce("near", "OrderDate"), "OrderDate"), F.last_day("OrderDate"))
    return near.where("vague").withColumn("estimated_date", guess).select(
        "SalesOrderID", "OrderDate", "estimated_date",
        business_days_between("OrderDate", "ShipDate").alias("reported_lead"),
        business_days_between("estimated_date", "ShipDate").alias("estimated_lead"),
    )
