"""Monthly demand for each product and its forecast; orders of new customers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Forecasts are means of so many months before, None meaning all of them, and mixes of both.
RECENT_MONTHS = (3, 6, 12, None)
FORECAST_MONTHS = 12


def _month(date: str) -> Column:
    return F.to_date(F.trunc(date, "month"))


def _months_apart(later: str, earlier: str) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def monthly_units(orders: DataFrame) -> DataFrame:
    """``(ProductID, month, units)`` for every product and every month from the first order to the last."""
    sold = orders.where("OrderDate is not null").groupBy("ProductID", _month("OrderDate").alias("month")).agg(F.sum("OrderQty").alias("units"))
    first, last = sold.agg(F.min("month"), F.max("month")).first()
    span = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    every = sold.select("ProductID").distinct().select("ProductID", F.explode(span).alias("month"))
    return every.join(sold, ["ProductID", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)))


def units_forecast(orders: DataFrame) -> DataFrame:
    """Units of each product in the last twelve months, and what earlier months foretold.

    Several means of earlier months are tried.  Each month takes that with the smallest
    squared error over all products and all months before, so a forecast never depends on
    later orders.  The error starts to count in the second month.
    """
    past = Window.partitionBy("ProductID").orderBy("month")
    means = F.array(*[
        F.avg("units").over(past.rowsBetween(-n if n else Window.unboundedPreceding, -1)) for n in RECENT_MONTHS
    ])
    # Half of each recent mean and half of the mean of all months are tried as well.
    tried = F.concat(means, F.transform(F.slice(means, 1, len(RECENT_MONTHS) - 1), lambda m: (m + F.element_at(means, -1)) / 2))
    guesses = monthly_units(orders).withColumn("guesses", tried)
    count = 2 * len(RECENT_MONTHS) - 1
    errors = guesses.groupBy("month").agg(*[
        F.coalesce(F.sum((F.col("units") - F.col("guesses")[i]) ** 2), F.lit(0.0)).alias(f"e{i}") for i in range(count)
    ])
    # One row for each month, so this order needs no more than one task.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    total = F.array(*[F.coalesce(F.sum(f"e{i}").over(earlier), F.lit(0.0)) for i in range(count)])
    newest = Window.orderBy(F.col("month").desc())
    chosen = errors.select(
        "month", (F.array_position(total, F.array_min(total)) - 1).cast("int").alias("best"), F.row_number().over(newest).alias("age")
    ).where(F.col("age") <= FORECAST_MONTHS)
    return guesses.join(F.broadcast(chosen), "month").select(
        "month", "ProductID", F.col("units").cast("long").alias("units"),
        F.coalesce(F.element_at("guesses", F.col("best") + 1), F.lit(0.0)).alias("predicted_units"),
    )


def customer_retention(current: DataFrame) -> DataFrame:
    """Customers by the month of their first order and the months from then to later orders."""
    # At most one row for each customer and month, however many orders a customer places.
    active = current.where("OrderDate is not null").select("CustomerID", _month("OrderDate").alias("month")).distinct()
    first = Window.partitionBy("CustomerID")
    since = active.withColumn("cohort", F.min("month").over(first)).groupBy("cohort", _months_apart("month", "cohort").alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    whole = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return since.withColumn("share", F.col("customers") / whole)
