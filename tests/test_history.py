"""Version, demand and retention reports on hand-written rows and against SQL."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from cadence import jobs
from cadence.operators import sequence
from cadence.plans import demand, history
from cadence.plans import history_sql as sql
from cadence.sources.store import TableStore

from compare import assert_same_rows
from tables import data_dir, duck

CASES = {
    "order_lines_product_version": (jobs.order_lines_product_version, sql.ORDER_LINES_PRODUCT_VERSION_SQL),
    "customer_retention": (jobs.customer_retention, sql.CUSTOMER_RETENTION_SQL),
    "revenue_overcount": (jobs.revenue_overcount, sql.REVENUE_OVERCOUNT_SQL),
    "order_date_estimates": (jobs.order_date_estimates, sql.ORDER_DATE_ESTIMATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_against_sql(spark, name, folder):
    job, statement = CASES[name]
    got = [tuple(r) for r in job(spark, data_dir(folder)).collect()]
    assert_same_rows(got, duck(data_dir(folder)).execute(statement).fetchall())


def day(text):
    return dt.datetime.fromisoformat(text)


def test_version_in_force(spark):
    """A version holds from its moment on; earlier facts take the first, undated ones the last."""
    versions = spark.createDataFrame(
        [(1, day("2022-01-01 12:00"), "a"), (1, day("2022-01-01 12:00"), "a"), (1, day("2023-01-01"), None), (2, day("2022-01-01"), "z")],
        "k int, since timestamp_ntz, colour string",
    )
    facts = spark.createDataFrame([
        (1, day("2022-01-01 11:59"), "before all"), (1, day("2022-01-01 12:00"), "same moment"), (1, day("2022-12-31"), "first"),
        (1, day("2022-12-31"), "first again"), (1, day("2023-01-01"), "second"), (1, None, "undated"), (3, day("2022-01-01"), "unknown"),
    ], "k int, at timestamp_ntz, note string")
    found = {r.note: (r.since, r.colour) for r in sequence.in_force(facts, versions, "k", "at", "since", ["colour"], "since").collect()}
    one, two = (day("2022-01-01 12:00"), "a"), (day("2023-01-01"), None)
    assert found == {
        "before all": one, "same moment": one, "first": one, "first again": one, "second": two, "undated": two, "unknown": (None, None),
    }


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_last_known_before(spark, width):
    values = {2: "a", 3: None, 4: None, 9: "b", 10: None, 30: "c", 31: None, 32: None}
    df = spark.createDataFrame(list(values.items()), "n long, v string")
    got = {r.n: r.near for r in sequence.last_known_before(df, "n", F.col("v"), "near", width).collect()}
    assert got == {2: None, 3: "a", 4: "a", 9: "a", 10: "b", 30: "b", 31: "c", 32: "c"}


def test_revision_log(spark):
    """A made-up order whose ship date is rewritten, changed and lost, and a product that changed nothing."""
    header = "SalesOrderID long, OrderDate string, ShipDate string, OnlineOrderFlag string, AccountNumber string, CustomerID long, SalesPersonID string, Freight string, Comment string, ModifiedDate timestamp_ntz"
    rows = [
        (1, "2023-02-01", "2023-02-05", "1", "A", 7, None, "1,0", "x", day("2023-01-01")),
        (1, "2023-02-01", "2/5/2023", "True", "A", 8, None, "junk", "x ", day("2023-03-01")),
        (1, "2023-02-01", "2/5/2023", "True", "A", 8, None, "junk", "x ", day("2023-03-01")),
        (1, "2023-02-01", None, "True", "A", 8, "274.0", "2", "x ", day("2023-04-01")),
        (2, None, None, None, None, 9, None, None, None, day("2023-04-01")),
    ]
    product = "ProductID long, ProductName string, MakeFlag string, Color string, SafetyStockLevel string, ReorderPoint string, StandardCost string, ListPrice string, Weight string, ProductCategoryName string, ProductSubCategoryName string, ModifiedDate timestamp_ntz"
    items = [(5, "p", "0", None, "100", "1", "1", "2", None, None, None, day("2023-01-01")), (5, "p", "false", None, "100.0", "1", "1.0", "2", None, None, None, day("2023-02-01"))]
    log = history.revision_log({"products": spark.createDataFrame(items, product), "sales_order_header": spark.createDataFrame(rows, header)})
    march, april = day("2023-03-01"), day("2023-04-01")
    assert sorted(tuple(r)[1:] for r in log.collect()) == [
        (1, march, "Comment", "x", "x "), (1, march, "CustomerID", "7", "8"),
        (1, april, "Freight", "junk", "2"), (1, april, "SalesPersonID", None, "274.0"), (1, april, "ShipDate", "2/5/2023", None),
    ]


def test_table_changes_turn_the_old_table_into_the_new_one(spark):
    kind = "id int, note string, amount decimal(10,2)"
    old = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "b", None), (3, None, None), (4, "x", None)], kind)
    new = spark.createDataFrame([(1, "a", None), (2, "B", None), (3, None, None), (4, "x", None), (4, "x", None), (4, "x", None)], kind)
    changes = {tuple(r) for r in history.table_changes(old, new).collect()}
    assert changes == {("remove", 1, 1, "a", None), ("remove", 1, 2, "b", None), ("add", 1, 2, "B", None), ("add", 2, 4, "x", None)}
    assert history.table_changes(new, new).collect() == []


def test_table_changes_see_a_value_that_moved_to_another_column(spark):
    kind = "id int, first string, second string"
    old = spark.createDataFrame([(1, "a", None), (None, "b", None), (None, "c", None)], kind)
    new = spark.createDataFrame([(1, None, "a"), (None, "b", None), (None, None, "c")], kind)
    changes = {tuple(r) for r in history.table_changes(old, new).collect()}
    assert changes == {("remove", 1, 1, "a", None), ("add", 1, 1, None, "a"), ("remove", 1, None, "c", None), ("add", 1, None, None, "c")}


def test_table_changes_of_tables_in_equal_buckets_are_read_by_bucket(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/buckets")
    rows = spark.range(1000).selectExpr("id % 100 AS id", "cast(id AS string) AS note")
    old, new = (store.write(df, n, buckets=(4, ["id"])) for n, df in (("old", rows), ("new", rows.where("note != '7'"))))
    changes = history.table_changes(old, new, "id")
    assert [tuple(r) for r in changes.collect()] == [("remove", 1, 7, "7")]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        changes.explain()
    assert plan.getvalue().count("Bucketed: true") >= 4


def made_up_sales(spark, months=30, changed_from=None):
    """Made-up sales of three products, one of them seasonal; later rows may be changed."""
    rows = []
    for i in range(months):
        date = dt.datetime(2021 + i // 12, i % 12 + 1, 15)
        factor = 10 if changed_from is not None and i >= changed_from else 1
        rows += [(1, date, 5 * factor), (2, date, (i % 12) * factor), (1, date, -1)]
        if i == 20:
            rows.append((3, date, 4))
    return spark.createDataFrame([*rows, (1, None, 99)], "ProductID long, OrderDate timestamp_ntz, OrderQty long")


def test_forecast_ignores_later_orders(spark):
    first = {(r.month, r.ProductID): r for r in demand.units_forecast(made_up_sales(spark)).collect()}
    assert len(first) == 36 and {m for m, _ in first} == {dt.date(2022 + (6 + i) // 12, (6 + i) % 12 + 1, 1) for i in range(12)}
    assert first[dt.date(2022, 9, 1), 3].units == 4 and first[dt.date(2022, 10, 1), 3].units == 0
    assert all(r.predicted_units is not None for r in first.values()) and first[dt.date(2023, 6, 1), 1].predicted_units == 4
    later = demand.units_forecast(made_up_sales(spark, changed_from=24)).collect()
    assert all(r.predicted_units == first[r.month, r.ProductID].predicted_units for r in later if r.month <= dt.date(2023, 1, 1))


def test_retention_of_hand_written_cohorts(spark):
    orders = [(1, "2022-01-31"), (1, "2022-02-01"), (1, "2022-02-20"), (2, "2022-01-05"), (2, "2023-01-01"), (3, "2022-03-01"), (3, None)]
    current = spark.createDataFrame([(c, day(d) if d else None) for c, d in orders], "CustomerID long, OrderDate timestamp_ntz")
    january, march = dt.date(2022, 1, 1), dt.date(2022, 3, 1)
    assert {tuple(r) for r in demand.customer_retention(current).collect()} == {
        (january, 0, 2, 1.0), (january, 1, 1, 0.5), (january, 12, 1, 0.5), (march, 0, 1, 1.0),
    }
