"""Reports over order headers: customers, freight, ship dates and lead times.

Most take ``current`` headers, one row per order (``plans.sales.
header_latest_version``); the ones about raw data quality take the typed
header rows with repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.expressions import (
    business_days_between,
    extract_year,
    month_start,
    weekday_name,
)
from cadence.operators import relational, sequence
from cadence.operators.relational import q


def order_lead_times(store_header: DataFrame) -> DataFrame:
    """Business-day lead time of every header row, from order date to ship date."""
    return store_header.select(
        "SalesOrderID", "OrderDate", "ShipDate",
        business_days_between("OrderDate", "ShipDate").alias("lead_days"),
    )


def distinct_customers_by_year(current: DataFrame) -> DataFrame:
    """Exact number of distinct customers and of orders per order year."""
    per_customer = (
        current.withColumn("year", extract_year("OrderDate"))
        .groupBy("year", "CustomerID")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return per_customer.groupBy("year").agg(
        F.count(q("CustomerID")).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def approx_distinct_customers_by_year(current: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per year from HyperLogLog sketches, with exact order counts.

    Each task builds a small sketch per year and sketches merge by union, so no
    customer id is shuffled.  With ``2**lg_k`` buckets the relative standard
    error is about ``1.04 / sqrt(2**lg_k)`` (0.8% for the default); the sketch
    is deterministic, so the same input gives the same estimate.
    """
    return (
        current.withColumn("year", extract_year("OrderDate"))
        .groupBy("year")
        .agg(
            F.hll_sketch_agg("CustomerID", lg_k).alias("_sketch"),
            F.count(F.lit(1)).alias("orders"),
        )
        .select(
            "year",
            F.hll_sketch_estimate("_sketch").cast("bigint").alias("customers_est"),
            "orders",
        )
    )


def freight_by_year(current: DataFrame) -> DataFrame:
    """Orders, total and mean freight per order year, each order's freight counted once."""
    return (
        current.withColumn("year", extract_year("OrderDate"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("Freight"), F.lit(0)).cast("decimal(38,4)").alias("freight"),
            # Exact decimal sum over the count, so the mean is not rounded to
            # the decimal average's scale first.
            (F.sum("Freight").cast("double") / F.count("Freight")).alias("avg_freight"),
        )
    )


def reversed_shipments(current: DataFrame) -> DataFrame:
    """Per order year: orders shipped before ordered, on the same day, or with no ship date."""
    order_day = F.to_date("OrderDate")
    ship_day = F.to_date("ShipDate")
    agg = (
        current.withColumn("year", extract_year("OrderDate"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(q("ShipDate").isNull()).alias("no_ship_date"),
            F.count_if(ship_day < order_day).alias("reversed"),
            F.count_if(ship_day == order_day).alias("same_day"),
        )
    )
    shipped = q("orders") - q("no_ship_date")
    return agg.select(
        "year", "orders", "no_ship_date", "reversed", "same_day",
        F.when(shipped != 0, q("reversed").cast("double") / shipped.cast("double")).alias(
            "reversed_share"
        ),
    )


def ship_weekday_counts(current: DataFrame) -> DataFrame:
    """Orders by the English weekday name of their ship date (NULL for no ship date)."""
    return (
        current.withColumn("weekday", weekday_name("ShipDate"))
        .groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def new_customers_by_month(current: DataFrame) -> DataFrame:
    """Customers by the calendar month of their first dated order."""
    first = (
        current.where(q("OrderDate").isNotNull())
        .groupBy("CustomerID")
        .agg(F.min("OrderDate").alias("first_order"))
    )
    return (
        first.withColumn("month", month_start("first_order"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def customer_order_intervals(current: DataFrame) -> DataFrame:
    """Business days between each dated order and the same customer's previous order.

    A customer's orders are ordered by date, then order id.  A customer may
    place a large share of all orders, so the previous order is found with
    ``operators.sequence.previous_in_group``, which splits each customer's
    orders by month instead of sorting them all in one task.
    """
    dated = current.where(q("OrderDate").isNotNull()).select(
        "CustomerID", "SalesOrderID", "OrderDate"
    )
    with_prev = sequence.previous_in_group(
        dated,
        group="CustomerID",
        order=["OrderDate", "SalesOrderID"],
        carry=["SalesOrderID", "OrderDate"],
        bucket=month_start("OrderDate"),
        prefix="prev_",
    )
    gap = business_days_between(q("prev_OrderDate"), q("OrderDate"))
    return with_prev.select(
        "CustomerID", "SalesOrderID", "OrderDate",
        q("prev_SalesOrderID").alias("prev_order"),
        gap.alias("gap_days"),
    )


def account_conflicts(raw_header: DataFrame) -> DataFrame:
    """(customer, account number) pairs of customers whose rows carry two or more account numbers.

    Pairs are counted first; the per-customer check then runs over at most a
    handful of rows per customer, however many orders the customer has.
    """
    pairs = (
        raw_header.where(q("AccountNumber").isNotNull())
        .groupBy("CustomerID", "AccountNumber")
        .agg(F.count(F.lit(1)).alias("order_rows"))
    )
    multi = (
        pairs.groupBy("CustomerID")
        .agg(F.count(F.lit(1)).alias("_accounts"))
        .where(q("_accounts") >= 2)
        .select("CustomerID")
    )
    return pairs.join(multi, on="CustomerID", how="left_semi")


def order_line_profile(current: DataFrame, store_detail: DataFrame) -> DataFrame:
    """Orders by number of distinct line ids, split by online flag; orders without lines count 0."""
    lines = (
        store_detail.select("SalesOrderID", "SalesOrderDetailID")
        .distinct()
        .groupBy("SalesOrderID")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    per_order = current.select("SalesOrderID", "OnlineOrderFlag").join(
        lines, on="SalesOrderID", how="left"
    )
    return (
        per_order.withColumn("lines", F.coalesce(q("lines"), F.lit(0)).cast("bigint"))
        .groupBy("OnlineOrderFlag", "lines")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def late_line_report(store_detail: DataFrame, current: DataFrame, late_days: int = 30) -> DataFrame:
    """How many days after the order date lines are written, per order month."""
    heads = current.where(q("OrderDate").isNotNull()).select("SalesOrderID", "OrderDate")
    lines = store_detail.select("SalesOrderID", "ModifiedDate").join(
        heads, on="SalesOrderID", how="inner"
    )
    lag = F.datediff(F.to_date("ModifiedDate"), F.to_date("OrderDate"))
    return (
        lines.withColumn("lag_days", lag)
        .withColumn("month", month_start("OrderDate"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.count_if(q("lag_days") > late_days).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def order_lead_time_by_customer(current: DataFrame) -> DataFrame:
    """Per customer: orders, orders with a lead time, and the mean and exact median lead time.

    Lead times are counted per current order (order date to ship date, in
    business days).  The median comes from each customer's histogram of
    lead times, so a customer with a very large share of the orders costs as
    many rows as it has distinct lead times.
    """
    lead = business_days_between("OrderDate", "ShipDate")
    per_order = current.select("CustomerID", lead.alias("lead_days"))
    hist = per_order.groupBy("CustomerID", "lead_days").agg(F.count(F.lit(1)).alias("orders"))
    totals = hist.groupBy("CustomerID").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        (F.sum(q("lead_days") * q("orders")) / F.sum(F.when(q("lead_days").isNotNull(), q("orders"))))
        .cast("double").alias("average_lead_days"),
    )
    med = relational.histogram_median(hist, ["CustomerID"], "lead_days", "orders")
    return totals.join(med, "CustomerID").select(
        "CustomerID", "orders", q("n").alias("lead_orders"), "average_lead_days",
        q("median").alias("median_lead_days"),
    )
