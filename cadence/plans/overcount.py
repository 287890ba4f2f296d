"""How much reported revenue comes from rows that are counted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.expressions import extract_year, line_extended_price

CAUSES = ("line", "header", "product", "none")


def revenue_overcount(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Line rows and revenue per order year by the first cause of a repeated count.

    The revenue reports count a line once for every pair of a header row of its order and a
    product row of its product.  ``line``: the line itself is a repeat; ``header``: its
    header row is a repeat or an older version; ``product``: the same for its product row;
    ``none``: counted rightly.

    The pairs are never formed: copies are counted on each side and multiplied.
    """
    price = line_extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount")
    sold = lines.groupBy("SalesOrderDetailID", "SalesOrderID", "ProductID").agg(
        F.count(F.lit(1)).alias("copies"), F.max(price).alias("price")
    )
    newest_first = Window.partitionBy("SalesOrderID").orderBy(F.col("ModifiedDate").desc(), F.col("year"))
    versions = headers.groupBy("SalesOrderID", "ModifiedDate", extract_year("OrderDate").alias("year")).agg(
        F.count(F.lit(1)).alias("header_rows")
    )
    versions = versions.select(
        "SalesOrderID", "year", "header_rows", F.when(F.row_number().over(newest_first) == 1, 1).otherwise(0).alias("counted")
    )
    met = sold.join(versions, "SalesOrderID", "left").select(
        "year", "ProductID", "price",
        ((F.col("copies") - 1) * F.coalesce("header_rows", F.lit(1))).alias("line"),
        F.coalesce(F.col("header_rows") - F.col("counted"), F.lit(0)).alias("header"),
        F.coalesce("counted", F.lit(1)).cast("long").alias("none"),
    )

    def revenue(count: str):
        return F.sum(F.col("price") * F.col(count).cast("decimal(18,0)")).cast("decimal(38,4)")

    # Summed by product first, so a product on many lines is joined once a year.
    kinds = ("line", "header", "none")
    by_product = met.groupBy("year", "ProductID").agg(
        *[F.sum(k).alias(k) for k in kinds], *[revenue(k).alias(f"{k}_revenue") for k in kinds]
    )
    rows = products.groupBy("ProductID").agg(F.count(F.lit(1)).alias("product_rows"))
    n = F.coalesce("product_rows", F.lit(1)).cast("decimal(18,0)")

    def cause(name: str, kind: str, times):
        return F.struct(
            F.lit(name).alias("cause"), (F.col(kind) * times).cast("long").alias("line_rows"),
            (F.col(f"{kind}_revenue") * times).cast("decimal(38,4)").alias("revenue"),
        )

    one = F.lit(1).cast("decimal(18,0)")
    parts = F.array(cause("line", "line", n), cause("header", "header", n), cause("product", "none", n - 1), cause("none", "none", one))
    return (
        by_product.join(rows, "ProductID", "left").select("year", F.inline(parts))
        .groupBy("year", "cause").agg(
            F.sum("line_rows").alias("line_rows"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("revenue")
        ).where("line_rows > 0")
    )
