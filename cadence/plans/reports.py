"""Reports over the published sales tables.

Every function takes the published order lines (``orders``, as built by
``plans.sales.publish_orders``) and, where it needs product attributes, the
published product master (``products``), and returns a lazy ``DataFrame``.

Conventions shared by all reports:

* a line takes the attributes of *every* product row with its ``ProductID``
  (repeated product rows multiply the line) and NULL attributes when no
  product row exists;
* revenue is the exact DECIMAL sum of ``TotalLineExtendedPrice``, NULLs
  skipped, 0 when every value is NULL;
* NULL keys form groups of their own; text compares as exact binary text.

Aggregates that pass through the product lookup pre-aggregate the lines by
product first (``operators.lookup.rollup_via_lookup``), so a product on a
large share of all lines never concentrates them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.expressions import extract_year, month_start
from cadence.operators import lookup, relational
from cadence.operators.relational import q, sum_or_zero

MONEY = "decimal(38,4)"
PRICE = "TotalLineExtendedPrice"


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY)).cast(MONEY)


def _with_year(orders: DataFrame) -> DataFrame:
    return orders.withColumn("year", extract_year("OrderDate"))


def _count_if(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- colour ----


def revenue_by_year_colour(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and line count of every (order year, product colour) pair."""
    facts = _with_year(orders)
    agg = lookup.rollup_via_lookup(
        facts, ["year"], products, "ProductID", ["Color"],
        {"revenue": q(PRICE), "line_rows": F.lit(1).cast("bigint")},
    )
    return agg.select(
        "year", "Color", _zero_if_null(q("revenue")).alias("revenue"),
        q("line_rows").cast("bigint").alias("line_rows"),
    )


def _colour_revenue_dated(orders: DataFrame, products: DataFrame) -> DataFrame:
    # (year, Color, revenue) for lines with a known order year.
    facts = _with_year(orders).where(q("year").isNotNull())
    agg = lookup.rollup_via_lookup(
        facts, ["year"], products, "ProductID", ["Color"], {"revenue": q(PRICE)}
    )
    return agg.select("year", "Color", _zero_if_null(q("revenue")).alias("revenue"))


def top_colour_by_year(orders: DataFrame, products: DataFrame) -> DataFrame:
    """The colour with the highest line revenue in each order year.

    Lines without an order year are left out.  Ties go to the smallest colour
    in binary order, NULL after every text.  The winner is chosen on the exact
    decimal sum, which is converted to DOUBLE only for the result.
    """
    agg = _colour_revenue_dated(orders, products)
    top = relational.top_per_group(
        agg, ["year"], [q("revenue").desc(), q("Color").asc_nulls_last()]
    )
    out = top.select("year", "Color", q("revenue").cast("double").alias("revenue"))
    return relational.order_by_keys(out, ["year"])


def colour_revenue_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each colour's share of its order year's revenue (NULL when the year's total is 0)."""
    agg = _colour_revenue_dated(orders, products)
    total = F.sum("revenue").over(Window.partitionBy("year"))
    share = F.when(total != 0, q("revenue").cast("double") / total.cast("double"))
    return agg.select("year", "Color", "revenue", share.alias("share"))


def colour_revenue_yoy(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue of each colour against the same colour in the previous calendar year.

    Runs on the aggregate, one row per (year, colour), so a colour's window
    holds one row per year.  The previous row counts only if it is exactly
    the year before; a gap year gives NULL.
    """
    agg = _colour_revenue_dated(orders, products)
    w = Window.partitionBy("Color").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rev = F.when(prev_year == q("year") - 1, F.lag("revenue").over(w))
    with_prev = agg.select("year", "Color", "revenue", prev_rev.alias("prev_revenue"))
    growth = F.when(
        q("prev_revenue") != 0,
        q("revenue").cast("double") / q("prev_revenue").cast("double") - F.lit(1.0),
    )
    return with_prev.select("year", "Color", "revenue", "prev_revenue", growth.alias("growth"))


# -------------------------------------------------------------- category ----


def avg_lead_time_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Mean business-day lead time of the lines of each product category.

    The mean is over lines, weighted neither by quantity nor by order; lines
    with no lead time are skipped.  Lead times are whole days, so the partial
    sums are exact integers and the mean does not depend on summation order.
    """
    lead = q("LeadTimeInBusinessDays")
    agg = lookup.rollup_via_lookup(
        orders, [], products, "ProductID", ["ProductCategoryName"],
        {"lead_sum": lead.cast("bigint"), "lead_lines": _count_if(lead.isNotNull())},
    )
    mean = F.when(
        q("lead_lines") > 0, q("lead_sum").cast("double") / q("lead_lines").cast("double")
    )
    out = agg.select("ProductCategoryName", mean.alias("average_lead_time"))
    return relational.order_by_keys(out, ["ProductCategoryName"])


def lead_time_by_year_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Mean lead time, lines with a lead time, and all lines per (order year, category)."""
    lead = q("LeadTimeInBusinessDays")
    agg = lookup.rollup_via_lookup(
        _with_year(orders), ["year"], products, "ProductID", ["ProductCategoryName"],
        {
            "lead_sum": lead.cast("bigint"),
            "lead_lines": _count_if(lead.isNotNull()),
            "line_rows": F.lit(1).cast("bigint"),
        },
    )
    mean = F.when(
        q("lead_lines") > 0, q("lead_sum").cast("double") / q("lead_lines").cast("double")
    )
    return agg.select(
        "year", "ProductCategoryName", mean.alias("average_lead_time"),
        q("lead_lines").cast("bigint").alias("lead_lines"),
        q("line_rows").cast("bigint").alias("line_rows"),
    )


def revenue_by_year_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and line count per (order year, product category)."""
    agg = lookup.rollup_via_lookup(
        _with_year(orders), ["year"], products, "ProductID", ["ProductCategoryName"],
        {"revenue": q(PRICE), "units": q("OrderQty"), "line_rows": F.lit(1).cast("bigint")},
    )
    return agg.select(
        "year", "ProductCategoryName", _zero_if_null(q("revenue")).alias("revenue"),
        q("units").cast("bigint").alias("units"),
        q("line_rows").cast("bigint").alias("line_rows"),
    )


def discount_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Discount granted (units times the per-unit discount), discounted lines and revenue."""
    disc = q("UnitPriceDiscount")
    agg = lookup.rollup_via_lookup(
        _with_year(orders), ["year"], products, "ProductID", ["ProductCategoryName"],
        {
            "discount": (q("OrderQty") * disc).cast(MONEY),
            "discounted_lines": _count_if(disc > 0),
            "revenue": q(PRICE),
        },
    )
    return agg.select(
        "year", "ProductCategoryName",
        _zero_if_null(q("discount")).alias("discount"),
        q("discounted_lines").cast("bigint").alias("discounted_lines"),
        _zero_if_null(q("revenue")).alias("revenue"),
    )


def margin_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, standard cost and margin per product category.

    A line is costed when both its extended price and its product's standard
    cost are known; its cost is ``OrderQty * StandardCost``.  Lines are first
    summed per product (priced revenue and priced units), and the cost of a
    product's lines is its unit cost times those units, which is exact.
    """
    price = q(PRICE)
    facts = orders.groupBy("ProductID").agg(
        F.sum(price).alias("revenue"),
        F.sum(_count_if(price.isNotNull())).alias("priced_lines"),
        F.sum(F.when(price.isNotNull(), q("OrderQty"))).alias("priced_units"),
    )
    dim = products.select("ProductID", "ProductCategoryName", "StandardCost")
    joined = facts.join(dim, on="ProductID", how="left")
    costed = q("StandardCost").isNotNull()
    agg = joined.groupBy("ProductCategoryName").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(costed, q("priced_lines")).otherwise(F.lit(0))).alias("costed_lines"),
        F.sum(F.when(costed & (q("priced_lines") > 0), q("revenue"))).alias("costed_revenue"),
        F.sum(
            F.when(costed, (q("priced_units") * q("StandardCost")).cast(MONEY))
        ).alias("cost"),
    )
    cost = _zero_if_null(q("cost"))
    costed_revenue = _zero_if_null(q("costed_revenue"))
    return agg.select(
        "ProductCategoryName",
        _zero_if_null(q("revenue")).alias("revenue"),
        q("costed_lines").cast("bigint").alias("costed_lines"),
        costed_revenue.alias("costed_revenue"),
        cost.alias("cost"),
        (costed_revenue - cost).cast(MONEY).alias("margin"),
    )


def lead_time_histogram(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Number of lines per (product category, business-day lead time)."""
    agg = lookup.rollup_via_lookup(
        orders.withColumn("lead_days", q("LeadTimeInBusinessDays")),
        ["lead_days"], products, "ProductID", ["ProductCategoryName"],
        {"line_rows": F.lit(1).cast("bigint")},
    )
    return agg.select(
        "ProductCategoryName", "lead_days", q("line_rows").cast("bigint").alias("line_rows")
    )


def median_lead_time_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Exact median lead time per category, from the lead-time histogram.

    Lead times are whole days within a bounded span, so the histogram has few
    rows per category however many lines there are.  The median is read off
    its running counts: no group of lines is ever sorted or held in one task.
    NULL lead times stay in the histogram with no weight (filtering them out
    would be pushed below the aggregate onto every line), so every category
    among the lines gets a row.
    """
    hist = lead_time_histogram(orders, products)
    med = relational.histogram_median(hist, ["ProductCategoryName"], "lead_days", "line_rows")
    return med.select(
        "ProductCategoryName", q("median").alias("median_lead_time"), q("n").alias("lead_lines")
    )


def approx_lead_time_quantiles(
    orders: DataFrame, products: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """The 50th, 90th and 99th percentile lead time per category.

    Read off the lead-time histogram (lines counted per product and lead
    time, then per category): the nearest-rank quantile is a lead time that
    occurs in the group at a rank less than one away from ``q * n``, so it is
    within any rank tolerance of a sketch, and no line is joined to its
    product or sorted.
    """
    hist = lead_time_histogram(orders, products)
    out = relational.histogram_quantiles(hist, ["ProductCategoryName"], "lead_days", "line_rows", qs)
    return out.select("ProductCategoryName", "q", q("lead_days").cast("double").alias("lead_days"))


def revenue_cube(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and lines over every subset of (year, category, colour), with all subtotals.

    ``level`` is a bit mask of the rolled-up columns: 4 year, 2 category,
    1 colour, so 7 is the grand total.  The cube runs on lines already summed
    per (year, product), which keeps its expanded input small.
    """
    base = lookup.rollup_via_lookup(
        _with_year(orders), ["year"], products, "ProductID",
        ["ProductCategoryName", "Color"],
        {"revenue": q(PRICE), "line_rows": F.lit(1).cast("bigint")},
    )
    cube = base.cube("year", "ProductCategoryName", "Color").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("revenue").alias("revenue"),
        F.sum("line_rows").alias("line_rows"),
    )
    return cube.select(
        "year", "ProductCategoryName", "Color", "level",
        _zero_if_null(q("revenue")).alias("revenue"),
        q("line_rows").cast("bigint").alias("line_rows"),
    )


# ------------------------------------------------------------ order lines ----


def product_sales_summary(orders: DataFrame) -> DataFrame:
    """Per product on the lines: lines, units, revenue, orders and first and last order date.

    The orders of a product are counted apart from the rest: telling them apart takes
    memory for every line, so those rows hold nothing but the two ids.
    """
    sums = orders.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("OrderQty").cast("bigint").alias("units"),
        sum_or_zero(PRICE).cast(MONEY).alias("revenue"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
    )
    counts = (
        orders.select(q("ProductID").alias("_product"), "SalesOrderID").distinct()
        .groupBy("_product").agg(F.count("SalesOrderID").alias("orders"))
    )
    return sums.join(counts, q("ProductID").eqNullSafe(q("_product"))).select(
        "ProductID", "line_rows", "units", "revenue", "orders", "first_order", "last_order"
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Per order: line rows, units, revenue, and the order freight counted once."""
    return orders.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("OrderQty").cast("bigint").alias("units"),
        sum_or_zero(PRICE).cast(MONEY).alias("revenue"),
        F.max("TotalOrderFreight").cast("decimal(19,4)").alias("freight"),
    )


def revenue_by_month(orders: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per order month (NULL month for undated lines)."""
    return (
        orders.withColumn("month", month_start("OrderDate"))
        .groupBy("month")
        .agg(
            sum_or_zero(PRICE).cast(MONEY).alias("revenue"),
            F.count(F.lit(1)).alias("line_rows"),
            F.countDistinct("SalesOrderID").alias("orders"),
        )
    )


def monthly_running_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue with the running total since the start of its calendar year."""
    monthly = (
        orders.withColumn("month", month_start("OrderDate"))
        .where(q("month").isNotNull())
        .groupBy("month")
        .agg(sum_or_zero(PRICE).cast(MONEY).alias("revenue"))
    )
    w = (
        Window.partitionBy(F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select("month", "revenue", F.sum("revenue").over(w).cast(MONEY).alias("ytd_revenue"))


def online_revenue_by_year(orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders and lines per (order year, online flag)."""
    return (
        _with_year(orders)
        .groupBy("year", "OnlineOrderFlag")
        .agg(
            sum_or_zero(PRICE).cast(MONEY).alias("revenue"),
            F.countDistinct("SalesOrderID").alias("orders"),
            F.count(F.lit(1)).alias("line_rows"),
        )
    )


def revenue_by_salesperson_year(orders: DataFrame) -> DataFrame:
    """Revenue and distinct orders per (sales person, order year); no sales person is a group."""
    return (
        _with_year(orders)
        .groupBy("SalesPersonID", "year")
        .agg(
            sum_or_zero(PRICE).cast(MONEY).alias("revenue"),
            F.countDistinct("SalesOrderID").alias("orders"),
        )
    )


def top_product_by_year(orders: DataFrame) -> DataFrame:
    """The product with the highest line revenue in each year; ties to the smallest id."""
    dated = _with_year(orders).where(q("year").isNotNull())
    agg = relational.group_sum(dated, ["year", "ProductID"], PRICE)
    top = relational.top_per_group(
        agg, ["year"], [q("revenue").desc(), q("ProductID").asc()]
    )
    return top.select("year", "ProductID", "revenue")


def top_customers_by_year(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest line revenue in each order year."""
    dated = _with_year(orders).where(q("year").isNotNull() & q("CustomerID").isNotNull())
    agg = relational.group_sum(dated, ["year", "CustomerID"], PRICE)
    top = relational.top_per_group(
        agg, ["year"], [q("revenue").desc(), q("CustomerID").asc()], n=n, rank_col="rank"
    )
    return top.select("year", q("rank").cast("int").alias("rank"), "CustomerID", "revenue")


def sample_order_lines(orders: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the lines, each kept with probability ``fraction``.

    The keep decision is a hash of the line's identity, its number among exact
    repeats and the seed, not a random stream.  So it does not depend on partitioning
    or task order, the same input and seed always give the same sample, and repeats
    are drawn independently.
    """
    keys = ["SalesOrderDetailID", "ModifiedDate", "ModifiedDate_header", "year", PRICE]
    counted = _with_year(orders).groupBy(*keys).agg(F.count(F.lit(1)).alias("repeats"))
    numbered = counted.withColumn("repeat", F.explode(F.sequence(F.lit(1), q("repeats"))))
    identity = F.xxhash64(
        q("SalesOrderDetailID"), q("ModifiedDate"), q("ModifiedDate_header"), q("repeat"), F.lit(seed)
    )
    # Uniform in [0, 1) from the low 53 bits of the hash.
    u = F.pmod(identity, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return numbered.where(u < F.lit(fraction)).select("SalesOrderDetailID", "year", PRICE)
