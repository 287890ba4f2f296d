"""The full refresh on a tiny hand-made set of CSV files (ties, orphans, junk)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from cadence.plans import pipeline
from cadence.sources.store import TableStore

# Made-up rows: a tie on revenue, a blank and an N/A colour, an unknown
# product, an order without lines, a line without an order and junk values.
PRODUCTS = """ProductID,MakeFlag,Color,SafetyStockLevel,ReorderPoint,StandardCost,ListPrice,Weight,ProductCategoryName,ProductSubCategoryName
1,True,Red,100,75,10.5,20,1.5,Bikes,Road Frames
2,False,Black,4,3,5,9.99,,,Gloves
3,True,,500,375,oops,50,2,,Touring Frames
4,,N/A,4,3,1,2,,NULL,Headsets
5,False,Blue,4,3,1,2,,,Handlebars
"""

HEADERS = """SalesOrderID,OrderDate,ShipDate,OnlineOrderFlag,AccountNumber,CustomerID,SalesPersonID,Freight
10,2021-06,2021-06-08,True,A-001,1,,3.5
11,2022-01-07,2022-01-10,False,A-002,2,274.0,4
12,2023-01-09,2023-01-07,False,A-003,3,275,x
13,2024-03-01,junk,True,A-004,4,,1
14,2025-01-06,2025-01-07,True,A-005,5,,1
"""

DETAIL = """SalesOrderID,SalesOrderDetailID,OrderQty,ProductID,UnitPrice,UnitPriceDiscount
10,1,2,1,10.5,0.5
10,2,4,2,5,0
11,3,1,3,30,0
11,4,1,4,30,0
11,5,1,1,50,0
12,6,3,999,10,0
12,7,-1,5,10,0
13,8,1,2,bad,0
99,9,1,1,1000,0
"""


def _write_inputs(folder: str, products: str = PRODUCTS) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, text in (
        ("products", products), ("sales_order_header", HEADERS), ("sales_order_detail", DETAIL)
    ):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


@pytest.fixture(scope="module")
def refreshed(spark):
    root = tempfile.mkdtemp(prefix="cadence-refresh-")
    source = _write_inputs(os.path.join(root, "in"))
    store = TableStore(spark, os.path.join(root, "tables"))
    report_dir = os.path.join(root, "reports")
    counts = pipeline.sales_refresh(spark, source, store, report_dir, fmt="csv").collect()
    return store, report_dir, source, counts


def test_counts(refreshed):
    _, _, _, counts = refreshed
    assert dict((r[0], r[1]) for r in counts) == {
        "raw_products": 5, "raw_sales_order_header": 5, "raw_sales_order_detail": 9,
        "store_products": 5, "store_sales_order_header": 5, "store_sales_order_detail": 9,
        "publish_product": 5, "publish_orders": 9,
    }


def test_publish_product(refreshed):
    store, *_ = refreshed
    rows = sorted(store.read("publish_product").collect(), key=lambda r: r["ProductID"])
    assert [r["Color"] for r in rows] == ["Red", "Black", "N/A", "N/A", "Blue"]
    assert [r["ProductCategoryName"] for r in rows] == [
        "Bikes", "Clothing", "Components", "Accessories", None,
    ]


def test_publish_orders(refreshed):
    store, *_ = refreshed
    rows = sorted(store.read("publish_orders").collect(), key=lambda r: r["SalesOrderDetailID"])
    assert [r["LeadTimeInBusinessDays"] for r in rows] == [5, 5, 1, 1, 1, -1, -1, None, None]
    prices = [None if r["TotalLineExtendedPrice"] is None else float(r["TotalLineExtendedPrice"]) for r in rows]
    assert prices == [20, 20, 30, 30, 50, 30, -10, None, 1000]
    assert "TotalOrderFreight" in rows[0].asDict() and "Freight" not in rows[0].asDict()


def test_reports(spark, refreshed):
    _, report_dir, _, _ = refreshed
    lines = pipeline.report_lines(spark, report_dir).orderBy("report", "line_no").collect()
    colour = [(r.field_1, r.field_2, float(r.field_3)) for r in lines if r.report == "colour_revenue"]
    assert colour == [("2021", "Black", 20.0), ("2022", "N/A", 60.0), ("2023", None, 30.0), ("2024", "Black", 0.0)]
    lead = [(r.field_1, float(r.field_2)) for r in lines if r.report == "average_lead"]
    assert lead == [
        ("Accessories", 1.0), ("Bikes", 3.0), ("Clothing", 5.0), ("Components", 1.0), (None, -1.0),
    ]


def test_rerun_gives_the_same_tables(spark, refreshed):
    store, report_dir, source, counts = refreshed
    before = sorted(map(tuple, store.read("publish_orders").collect()), key=str)
    again = pipeline.sales_refresh(spark, source, store, report_dir, fmt="csv").collect()
    assert again == counts
    assert sorted(map(tuple, store.read("publish_orders").collect()), key=str) == before


def test_missing_input_fails_before_writing(spark):
    root = tempfile.mkdtemp(prefix="cadence-missing-")
    store = TableStore(spark, os.path.join(root, "tables"))
    with pytest.raises(FileNotFoundError):
        pipeline.sales_refresh(spark, os.path.join(root, "absent"), store, os.path.join(root, "r"))
    assert not os.path.exists(os.path.join(root, "tables"))


def test_strict_cast_failure_publishes_nothing(spark):
    root = tempfile.mkdtemp(prefix="cadence-strict-")
    bad = PRODUCTS.replace("5,False,Blue,4,3", "5,False,Blue,lots,3")
    source = _write_inputs(os.path.join(root, "in"), bad)
    store = TableStore(spark, os.path.join(root, "tables"))
    with pytest.raises(PySparkException):
        pipeline.sales_refresh(spark, source, store, os.path.join(root, "r"), fmt="csv")
    assert not store.exists("publish_product")
    assert not store.exists("publish_orders")


def test_bucketed_refresh_gives_the_same_tables(spark, refreshed):
    store, _, source, counts = refreshed
    root = tempfile.mkdtemp(prefix="cadence-bucketed-")
    bucketed = TableStore(spark, os.path.join(root, "tables"))
    again = pipeline.sales_refresh(spark, source, bucketed, os.path.join(root, "r"), fmt="csv", buckets=4).collect()
    assert again == counts
    same = sorted(map(tuple, bucketed.read("publish_orders").collect()), key=str)
    assert same == sorted(map(tuple, store.read("publish_orders").collect()), key=str)


def test_report_text_keeps_blanks_and_quotes(spark):
    from cadence.plans.pipeline import report_lines
    from cadence.sources.files import csv_export

    root = tempfile.mkdtemp(prefix="cadence-export-")
    # Made-up report rows: colours with surrounding blanks, a comma and a quote.
    colours = spark.createDataFrame(
        [(2021, " Red", 1.5), (2022, 'Black, "matte" ', 14005242.9752), (2023, None, 0.0)],
        "year int, Color string, revenue double",
    )
    leads = spark.createDataFrame([("Bikes ", 5.5), (None, 1e-7)], "ProductCategoryName string, average_lead_time double")
    csv_export(colours, os.path.join(root, "colour_revenue"))
    csv_export(leads, os.path.join(root, "average_lead"))
    lines = report_lines(spark, root).orderBy("report", "line_no").collect()
    got = [(r.report, r.line_no, r.field_1, r.field_2, r.field_3) for r in lines]
    assert got == [
        ("average_lead", 1, "Bikes ", "5.5", None),
        ("average_lead", 2, None, "0.0000001", None),
        ("colour_revenue", 1, "2021", " Red", "1.5"),
        ("colour_revenue", 2, "2022", 'Black, "matte" ', "14005242.9752"),
        ("colour_revenue", 3, "2023", None, "0.0"),
    ]
