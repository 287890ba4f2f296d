"""Reports about the product master and lines priced against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import category_from_subcategory
from cadence.operators import lookup
from cadence.operators.relational import q


def category_fill_audit(raw_products: DataFrame) -> DataFrame:
    """Product rows by how their published category was settled: given, rule or missing."""
    derived = category_from_subcategory("ProductSubCategoryName")
    given = q("ProductCategoryName").isNotNull()
    published = F.coalesce(q("ProductCategoryName"), derived)
    source = (
        F.when(given, F.lit("given"))
        .when(derived.isNotNull(), F.lit("rule"))
        .otherwise(F.lit("missing"))
    )
    return (
        raw_products.select(
            source.alias("source"),
            published.alias("ProductCategoryName"),
            "ProductSubCategoryName",
        )
        .groupBy("source", "ProductCategoryName", "ProductSubCategoryName")
        .agg(F.count(F.lit(1)).alias("product_rows"))
    )


def colour_variants(raw_products: DataFrame) -> DataFrame:
    """Colour spellings that differ only in letter case or surrounding blanks.

    The form of a colour is the text with surrounding white space removed and
    lower-cased.  Exact spellings are counted first, so the per-form check
    runs over a few rows per form.
    """
    spellings = (
        raw_products.where(q("Color").isNotNull())
        .groupBy("Color")
        .agg(F.count(F.lit(1)).alias("product_rows"))
        .withColumn("colour_form", F.lower(F.regexp_replace("Color", r"(?U)^\s+|\s+$", "")))
    )
    multi = (
        spellings.groupBy("colour_form")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(q("_n") >= 2)
        .select("colour_form")
    )
    return spellings.join(multi, on="colour_form", how="left_semi").select(
        "colour_form", "Color", "product_rows"
    )


def list_price_exceptions(store_detail: DataFrame, current_products: DataFrame) -> DataFrame:
    """Line rows sold above the list price of the current version of their product."""
    lines = store_detail.where(q("UnitPrice").isNotNull()).select(
        "SalesOrderDetailID", "ProductID", "UnitPrice"
    )
    priced = current_products.where(q("ListPrice").isNotNull())
    joined = lookup.attach_attributes(lines, priced, "ProductID", ["ListPrice"], how="inner")
    return joined.where(q("UnitPrice") > q("ListPrice")).select(
        "SalesOrderDetailID", "ProductID", "UnitPrice", "ListPrice",
        (q("UnitPrice") - q("ListPrice")).cast("decimal(20,4)").alias("excess"),
    )


def product_bundle_components(store_detail: DataFrame) -> DataFrame:
    """Products grouped into bundles: connected through orders that contain both.

    Every product on the lines gets its bundle's smallest product id and size;
    a product never ordered with another is a bundle of one.
    """
    from cadence.operators.graph import component_sizes, connected_components

    components = connected_components(store_detail, "SalesOrderID", "ProductID")
    return component_sizes(components, "ProductID")


def co_purchased_products(store_detail: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` product pairs found together in the most distinct orders."""
    from cadence.operators.pairs import top_pairs

    pairs = top_pairs(store_detail, "SalesOrderID", "ProductID", top=top)
    return pairs.select(
        "rank",
        q("ProductID_a").alias("product_a"),
        q("ProductID_b").alias("product_b"),
        q("together").alias("orders_together"),
    )


def approx_top_products(
    store_detail: DataFrame, share: float = 0.01, max_tracked: int = 10000
) -> DataFrame:
    """Products on at least ``share`` of all line rows, with estimated line counts, in one pass.

    ``approx_top_k`` keeps a mergeable frequent-items sketch per task (at most
    ``max_tracked`` counters), so the pass never groups by product.  With that
    many counters an estimate is within about ``3.5 / max_tracked`` of all rows
    of the true count; products are kept when their estimate reaches 95% of
    ``share``, which keeps every product truly at ``share`` and none below
    half of it.
    """
    k = max(1, int(round(1 / share)) * 2)
    sketch = store_detail.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(ProductID, {k}, {max_tracked})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("ProductID"), F.col("t.count").alias("est")
    )
    slack = share * 0.05
    return items.where(q("est") >= (share - slack) * q("n")).select(
        q("ProductID").cast("bigint").alias("ProductID"), q("est").cast("bigint").alias("line_rows_est")
    )
