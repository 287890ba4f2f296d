"""Refreshes that fail, set rows aside or read CSV, and merges that replace single parts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.plans import pipeline
from cadence.plans.sales import SalesTables
from cadence.sources import files
from cadence.sources.store import TableStore, show_finished_reports

from compare import assert_same_rows, normalise
from tables import data_dir


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="cadence-runs-")


def land(tables, folder):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def given(spark):
    return {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet") for n in files.SALES_FILES}


def contents(spark, store, reports):
    tables = {n: normalise(map(tuple, spark.table(store.qualified(n)).collect())) for n in pipeline.REFRESH_TABLES}
    # The reports are read from their fixed place, as any reader would.
    return tables, {n: spark.read.option("header", True).csv(p).collect() for n, p in pipeline.report_paths(reports).items()}


def test_a_failed_refresh_changes_nothing(spark, root):
    store, reports = TableStore(spark, f"{root}/tables"), f"{root}/reports"
    tables = given(spark)
    pipeline.sales_refresh(spark, land({n: df.limit(40) for n, df in tables.items()}, f"{root}/few"), store, reports)
    early = store.read("publish_orders")
    rows = normalise(map(tuple, early.collect()))
    pipeline.sales_refresh(spark, data_dir("sf0.001"), store, reports)
    good = contents(spark, store, reports)
    assert good[0]["raw_sales_order_detail"].total() == tables["sales_order_detail"].count()
    broken = tables | {"sales_order_detail": tables["sales_order_detail"].withColumn("OrderQty", F.lit("x"))}
    with pytest.raises(Exception, match="strict integer cast failed"):
        pipeline.sales_refresh(spark, land(broken, f"{root}/broken"), store, reports)
    assert contents(spark, store, reports) == good
    assert normalise(map(tuple, early.collect())) == rows
    assert [f for f in os.listdir(f"{reports}/colour_revenue") if not f.startswith(("_", "."))] == ["report.csv"]


def test_a_run_that_ended_before_showing_its_reports_is_completed(spark, root):
    store, path = TableStore(spark, f"{root}/tables"), f"{root}/report"
    files.csv_export(spark.range(1), path)
    for finished, want in ((False, 1), (True, 3)):
        run = store.run()
        run.export(spark.range(3), path)
        if finished:
            from cadence.sources.versions import finish_run

            finish_run(spark, store.root, run.name)
        show_finished_reports(store, [path])
        assert spark.read.option("header", True).csv(path).count() == want


def test_quarantine_keeps_every_row(spark, root):
    """Made-up faults: junk, a missing value, an impossible date and two faults in one row."""
    tables = given(spark)
    header = tables["sales_order_header"].withColumns({
        "OrderDate": F.when(F.col("SalesOrderID") % 3 == 0, "2023-02-30").otherwise(F.col("OrderDate")),
        "SalesPersonID": F.when(F.col("SalesOrderID") % 2 == 0, "1.5").otherwise(F.col("SalesPersonID")),
        "ShipDate": F.lit("junk"),
    })
    products = tables["products"].withColumn("ReorderPoint", F.when(F.col("ProductID") % 4 == 0, "NA").otherwise("1"))
    source = land(tables | {"sales_order_header": header, "products": products}, f"{root}/source")
    store = TableStore(spark, f"{root}/tables")
    counts = {r.table_name: r.row_count for r in pipeline.sales_refresh(spark, source, store, f"{root}/reports", quarantine=True).collect()}
    assert len(counts) == 11
    for name in files.SALES_FILES:
        assert counts[f"raw_{name}"] == counts[f"store_{name}"] + counts[f"quarantine_{name}"]
    assert counts["quarantine_sales_order_detail"] == 0
    faults = {r.SalesOrderID % 6: r.columns_at_fault for r in store.read("quarantine_sales_order_header").collect()}
    assert faults == {0: ["OrderDate", "SalesPersonID"], 2: ["SalesPersonID"], 3: ["OrderDate"], 4: ["SalesPersonID"]}
    assert {(r.ReorderPoint, *r.columns_at_fault) for r in store.read("quarantine_products").collect()} == {(None, "ReorderPoint")}


def test_csv_files_give_the_same_tables(spark, root):
    """Made-up texts with quotes, blanks, line breaks and escapes in names and comments."""
    odd = ['a "quoted", text', " blanks ", "two\nlines", "\r\n", "back\\slash\\", '"', ",", "#no comment", "日本", "'", "007", "\t", 'end"\n"']
    tables = {n: spark.read.parquet(f"{data_dir('odd')}/{n}.parquet") for n in files.SALES_FILES}
    texts = F.array(*map(F.lit, odd))
    tables["products"] = tables["products"].withColumn("ProductName", texts[(F.col("ProductID") % len(odd)).cast("int")])
    tables["sales_order_header"] = tables["sales_order_header"].withColumn("Comment", texts[(F.col("SalesOrderID") % len(odd)).cast("int")])
    for name, df in tables.items():
        files.csv_dump(df, f"{root}/csv/{name}.csv", 3)
    found = []
    for source in (land(tables, f"{root}/parquet"), f"{root}/csv"):
        t = SalesTables.read(spark, source)
        found.append([t.store_products, t.store_sales_order_header, t.store_sales_order_detail])
    for one, other in zip(*found):
        assert one.dtypes == other.dtypes
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_csv_files_are_limited_in_rows_without_a_shuffle(spark, root, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_CSV_FILE", 40)
    files.csv_dump(spark.range(0, 100, 1, 1), f"{root}/numbers.csv")
    read = spark.read.option("header", True).csv(f"{root}/numbers.csv")
    sizes = read.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [20, 40, 40]


def files_of_parts(table):
    found = {}
    for part, file in table.select("order_range", F.input_file_name()).distinct().collect():
        found.setdefault(part, set()).add(file)
    return found


def test_a_merge_rewrites_only_the_parts_it_touches(spark, root):
    t = SalesTables.read(spark, data_dir("odd"))
    store = TableStore(spark, f"{root}/tables")
    lines, headers = t.store_sales_order_detail, t.store_sales_order_header
    first, last = headers.agg(F.min("SalesOrderID"), F.max("SalesOrderID")).first()
    width = (last - first) // 8
    part = pipeline._part(width)
    store.write_parts(pipeline.publish_orders_current(lines.where("SalesOrderDetailID % 7 != 0"), headers).withColumn("order_range", part), "merged", "order_range")
    before = files_of_parts(store.read("merged"))
    # New lines of the newest part, and one old line that moves there from another part.
    newest = max(before)
    moved = lines.where(part == min(before)).where("SalesOrderDetailID % 7 = 1").limit(1).withColumn("SalesOrderID", F.lit(last))
    new = lines.where(part == newest).where("SalesOrderDetailID % 7 = 0")
    batch = store.write(new.unionByName(moved), "batch")
    merged = pipeline.merge_order_lines(store, "merged", batch, headers.limit(0), headers, width)
    after = files_of_parts(store.read("merged"))
    assert {p for p in after if after[p] != before[p]} == {min(before), newest}
    ids = [r[0] for r in batch.select("SalesOrderDetailID").collect()]
    kept = lines.where("SalesOrderDetailID % 7 != 0").where(~F.col("SalesOrderDetailID").isin(ids))
    want = pipeline.publish_orders_current(kept.unionByName(batch), headers)
    assert_same_rows(map(tuple, merged.collect()), map(tuple, want.collect()))
    # A session without the catalog's entries finds the parts again.
    again = TableStore(spark, store.root, "another_catalog_for_parts").read("merged").drop("order_range")
    assert again.exceptAll(merged).count() == 0 and again.count() == merged.count()
