"""The sales model: typed, published and current-version tables.

Layers, each a lazy ``DataFrame`` built from the one before:

* raw: the three files with missing-value tokens as NULL (``sources.files``);
* store: every column typed by a per-table cast spec (``store_table``);
* publish: the product master with colour and category filled, and the
  order-line fact table joined to its order header (``publish_product``,
  ``publish_orders``);
* current versions: one row per product or order, the latest modification.

Transforms never write; the refresh job in ``plans.pipeline`` decides what is
stored, so the same functions compose into any report lazily.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions import coerce, expressions
from cadence.operators import relational
from cadence.sources import files

# How each column of a raw file is typed: a function of the column (as SQL
# text), its name and its type as read, giving SQL text.  Columns not listed
# pass through unchanged.
CastSpec = Mapping[str, Callable[[str, str, T.DataType], str]]

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)
_DATED = (T.TimestampNTZType, T.TimestampType, T.DateType)


def _strict(x: str, name: str, dtype: T.DataType) -> str:
    return coerce.int_strict_sql(x, name, typed=isinstance(dtype, _INTEGRAL))


def _nullable(x: str, name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, _INTEGRAL):
        return f"cast({x} AS bigint)"
    return coerce.int_nullable_sql(x, name)


def _money(x: str, name: str, dtype: T.DataType) -> str:
    return coerce.decimal_lenient_sql(f"cast({x} AS string)", 19, 4)


def _measure(x: str, name: str, dtype: T.DataType) -> str:
    return coerce.double_lenient_sql(f"cast({x} AS string)")


def _flag(x: str, name: str, dtype: T.DataType) -> str:
    return coerce.bool_truthy_sql(x)


def _text(x: str, name: str, dtype: T.DataType) -> str:
    return f"cast({x} AS string)"


def _order_date(x: str, name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, _DATED):
        return f"cast({x} AS timestamp_ntz)"
    return coerce.date_mixed_sql(x, name=name)


def _ship_date(x: str, name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, _DATED):
        return f"cast({x} AS timestamp_ntz)"
    return coerce.date_lenient_sql(x)


PRODUCT_SPEC: CastSpec = {
    "ProductID": _strict,
    "MakeFlag": _flag,
    "SafetyStockLevel": _strict,
    "ReorderPoint": _strict,
    "StandardCost": _money,
    "ListPrice": _money,
    "Weight": _measure,
}

HEADER_SPEC: CastSpec = {
    "SalesOrderID": _strict,
    "OrderDate": _order_date,
    "ShipDate": _ship_date,
    "OnlineOrderFlag": _flag,
    "AccountNumber": _text,
    "CustomerID": _strict,
    "SalesPersonID": _nullable,
    "Freight": _money,
}

DETAIL_SPEC: CastSpec = {
    "SalesOrderID": _strict,
    "SalesOrderDetailID": _strict,
    "OrderQty": _strict,
    "ProductID": _strict,
    "UnitPrice": _money,
    "UnitPriceDiscount": _money,
}

SPECS: dict[str, CastSpec] = {
    "products": PRODUCT_SPEC,
    "sales_order_header": HEADER_SPEC,
    "sales_order_detail": DETAIL_SPEC,
}


def store_table(raw: DataFrame, spec: CastSpec) -> DataFrame:
    """Apply a cast spec in one projection, keeping column order and unlisted columns."""
    exprs = []
    for field in raw.schema.fields:
        x = coerce.ident(field.name)
        fn = spec.get(field.name)
        exprs.append(f"{fn(x, field.name, field.dataType)} AS {x}" if fn else x)
    return raw.selectExpr(*exprs)


def store_products(raw: DataFrame) -> DataFrame:
    return store_table(raw, PRODUCT_SPEC)


def store_sales_order_header(raw: DataFrame) -> DataFrame:
    return store_table(raw, HEADER_SPEC)


def store_sales_order_detail(raw: DataFrame) -> DataFrame:
    return store_table(raw, DETAIL_SPEC)


def publish_product(store_products_df: DataFrame) -> DataFrame:
    """Product master with a missing colour set to ``N/A`` and a missing category derived."""
    return store_products_df.withColumns(
        {
            "Color": expressions.fill_missing("Color", "N/A"),
            "ProductCategoryName": expressions.derive_category(
                "ProductCategoryName", "ProductSubCategoryName"
            ),
        }
    )


HEADER_RENAMES = {"Freight": "TotalOrderFreight"}


def with_lead_time(header: DataFrame, name: str = "LeadTimeInBusinessDays") -> DataFrame:
    """Headers with their business-day lead time from order date to ship date.

    The day numbers are projected first and the lead time from them, so each
    parsed date is computed once per row.
    """
    days = header.withColumns(
        {"_order_day": expressions.day_number("OrderDate"), "_ship_day": expressions.day_number("ShipDate")}
    )
    lead = expressions.business_days_between_days(F.col("_order_day"), F.col("_ship_day"))
    return days.withColumn(name, lead).drop("_order_day", "_ship_day")


def publish_orders(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Order lines with their header, business-day lead time and line extended price.

    A left join on ``SalesOrderID``: a line without a header keeps NULL header
    columns, and repeated header rows multiply the line.  Header columns follow
    the line columns; ``Freight`` becomes ``TotalOrderFreight`` and header
    columns whose name a line column already has get the suffix ``_header``.
    The lead time depends on the header alone, so it is computed once per
    header row before the join rather than once per line.  Headers grow with
    the facts, so the join is left to the planner (a shuffle join with
    adaptive skew splitting), never forced to broadcast.
    """
    lead = "LeadTimeInBusinessDays"
    joined = relational.join_with_suffix(
        detail, with_lead_time(header, lead), "SalesOrderID", how="left", suffix="_header"
    )
    # The key appears once; a header copy of it is dropped if one exists.
    joined = relational.project_columns(
        joined, renames=HEADER_RENAMES, drop=["SalesOrderID_header"]
    )
    out = [c for c in joined.columns if c != lead]
    return joined.select(
        *[F.col(f"`{c}`") for c in out],
        F.col(lead),
        expressions.line_extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount").alias(
            "TotalLineExtendedPrice"
        ),
    )


def header_latest_version(store_header: DataFrame) -> DataFrame:
    """One row per order: the header version with the greatest ``ModifiedDate``."""
    return relational.latest_version(store_header, ["SalesOrderID"], "ModifiedDate")


def product_latest_version(products: DataFrame) -> DataFrame:
    """One row per product: the version with the greatest ``ModifiedDate``."""
    return relational.latest_version(products, ["ProductID"], "ModifiedDate")


@dataclass
class SalesTables:
    """All layers of the sales model over one set of raw files, built lazily."""

    raw_products: DataFrame
    raw_sales_order_header: DataFrame
    raw_sales_order_detail: DataFrame

    @classmethod
    def from_raw(cls, raw: Mapping[str, DataFrame]) -> "SalesTables":
        return cls(raw["products"], raw["sales_order_header"], raw["sales_order_detail"])

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, fmt: str | None = None) -> "SalesTables":
        return cls.from_raw(files.read_raw_tables(spark, source_dir, files.SALES_FILES, fmt))

    @property
    def store_products(self) -> DataFrame:
        return store_products(self.raw_products)

    @property
    def store_sales_order_header(self) -> DataFrame:
        return store_sales_order_header(self.raw_sales_order_header)

    @property
    def store_sales_order_detail(self) -> DataFrame:
        return store_sales_order_detail(self.raw_sales_order_detail)

    @property
    def publish_product(self) -> DataFrame:
        return publish_product(self.store_products)

    @property
    def publish_orders(self) -> DataFrame:
        return publish_orders(self.store_sales_order_detail, self.store_sales_order_header)

    @property
    def header_latest_version(self) -> DataFrame:
        return header_latest_version(self.store_sales_order_header)

    @property
    def product_latest_version(self) -> DataFrame:
        return product_latest_version(self.publish_product)

    def current_headers(self, *columns: str) -> DataFrame:
        """``header_latest_version`` with only the key, its version date and ``columns``.

        Selecting before the versions are compared keeps other columns out of the
        scan and the shuffle.
        """
        return header_latest_version(
            self.store_sales_order_header.select("SalesOrderID", "ModifiedDate", *columns)
        )

    def current_products(self, *columns: str) -> DataFrame:
        """``product_latest_version`` with only the key, its version date and ``columns``."""
        return product_latest_version(self.publish_product.select("ProductID", "ModifiedDate", *columns))
