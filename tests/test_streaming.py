"""Streaming jobs over line files landed in several pieces, with restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from cadence import jobs
from cadence.plans import reports
from cadence.plans.sales import SalesTables
from cadence.streaming import lines as stream
from cadence.streaming.lines import StreamSource, read_line_stream

from compare import assert_same_rows
from tables import data_dir


def _land(table, folder: str, start: int, stop: int, pieces: int) -> None:
    # Slices of the line file in file order, as successive line files.
    os.makedirs(folder, exist_ok=True)
    step = max(1, (stop - start) // pieces)
    for i, lo in enumerate(range(start, stop, step)):
        hi = min(stop, lo + step)
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"lines-{start:07d}-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def odd(spark):
    return SalesTables.read(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def line_table():
    return pq.read_table(os.path.join(data_dir("odd"), "sales_order_detail.parquet"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_publish_resumes_without_loss_or_repeats(spark, odd, line_table):
    root = tempfile.mkdtemp(prefix="cadence-stream-")
    landing, out, ckpt = (os.path.join(root, d) for d in ("landing", "out", "ckpt"))
    half = line_table.num_rows // 2
    _land(line_table, landing, 0, half, 3)
    source = StreamSource(landing, "*.parquet", files_per_batch=1)
    stream.publish_order_lines(read_line_stream(spark, source), odd.store_sales_order_header, out, ckpt)
    assert spark.read.parquet(out).count() < odd.publish_orders.count()
    _land(line_table, landing, half, line_table.num_rows, 4)
    stream.publish_order_lines(read_line_stream(spark, source), odd.store_sales_order_header, out, ckpt)
    # A run with nothing new changes nothing.
    stream.publish_order_lines(read_line_stream(spark, source), odd.store_sales_order_header, out, ckpt)
    assert_same_rows(_rows(spark.read.parquet(out)), _rows(odd.publish_orders))


@pytest.mark.parametrize(
    "publisher,batch_report",
    [
        (stream.revenue_by_year_colour_from_totals, reports.revenue_by_year_colour),
        (stream.top_colour_by_year_from_totals, reports.top_colour_by_year),
        (stream.lead_time_by_category_from_totals, reports.avg_lead_time_by_category),
    ],
)
def test_running_reports_equal_the_batch_report(spark, odd, line_table, publisher, batch_report):
    root = tempfile.mkdtemp(prefix="cadence-stream-")
    landing, out, ckpt = (os.path.join(root, d) for d in ("landing", "out", "ckpt"))
    half = line_table.num_rows // 3
    _land(line_table, landing, 0, half, 2)
    source = StreamSource(landing, "*.parquet", files_per_batch=1)
    publish = publisher(odd.publish_product)
    stream.run_report(read_line_stream(spark, source), odd.store_sales_order_header, publish, out, ckpt)
    _land(line_table, landing, half, line_table.num_rows, 3)
    stream.run_report(read_line_stream(spark, source), odd.store_sales_order_header, publish, out, ckpt)
    expected = batch_report(odd.publish_orders, odd.publish_product)
    assert_same_rows(_rows(spark.read.parquet(out)), _rows(expected))


def test_daily_revenue_closes_days_and_drops_late_lines(spark, odd, line_table):
    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="cadence-stream-")
    landing, out, ckpt = (os.path.join(root, d) for d in ("landing", "out", "ckpt"))
    _land(line_table, landing, 0, line_table.num_rows, 1)
    source = StreamSource(landing, "*.parquet", files_per_batch=1)
    stream.daily_revenue(read_line_stream(spark, source), "3 days", out, ckpt)
    first = spark.read.parquet(out)
    days = _rows(first.select("day"))
    assert len(days) == len(set(days)) > 0

    # One whole batch is never cut by its own watermark: every emitted day
    # equals the batch total of that day.
    lines = odd.store_sales_order_detail.withColumn(
        "day", F.to_date("ModifiedDate")
    ).withColumn(reports.PRICE, F.expr("CAST(OrderQty * (UnitPrice - UnitPriceDiscount) AS DECIMAL(38,4))"))
    totals = lines.groupBy("day").agg(
        F.coalesce(F.sum(reports.PRICE), F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)").alias("revenue"),
        F.count(F.lit(1)).alias("line_rows"),
    )
    expected = totals.join(first.select("day"), "day", "left_semi")
    assert_same_rows(_rows(first.select("day", "revenue", "line_rows")), _rows(expected))

    # A line written long before the watermark arrives late and is dropped.
    late = line_table.slice(0, 1)
    pq.write_table(late, os.path.join(landing, "lines-late.parquet"))
    stream.daily_revenue(read_line_stream(spark, source), "3 days", out, ckpt)
    assert_same_rows(_rows(spark.read.parquet(out)), _rows(first))


def test_strict_cast_failure_stops_the_stream(spark, odd, line_table):
    import pyarrow as pa

    root = tempfile.mkdtemp(prefix="cadence-stream-")
    landing, out, ckpt = (os.path.join(root, d) for d in ("landing", "out", "ckpt"))
    _land(line_table, landing, 0, 100, 1)
    # A made-up line whose quantity is not a number.
    bad = line_table.slice(0, 1).set_column(
        line_table.schema.get_field_index("OrderQty"), "OrderQty", pa.array(["lots"])
    )
    pq.write_table(bad, os.path.join(landing, "lines-zz-bad.parquet"))
    source = StreamSource(landing, "*.parquet", files_per_batch=1)
    with pytest.raises(Exception):
        stream.publish_order_lines(read_line_stream(spark, source), odd.store_sales_order_header, out, ckpt)


@pytest.fixture(scope="module")
def line_parts(line_table):
    """The odd sales files, with the order lines as a folder of part files, latest lines first."""
    folder = tempfile.mkdtemp(prefix="cadence-parts-")
    for name in ("products", "sales_order_header"):
        os.symlink(os.path.join(data_dir("odd"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    latest_first = line_table.sort_by([("ModifiedDate", "descending")])
    _land(latest_first, os.path.join(folder, "sales_order_detail.parquet"), 0, line_table.num_rows, 3)
    return folder


@pytest.mark.parametrize("job", [
    jobs.stream_daily_revenue_watermark,
    jobs.stream_lead_time_by_category,
    jobs.stream_publish_orders,
    jobs.stream_revenue_by_year_colour,
    jobs.stream_top_colour_by_year,
])
def test_lines_in_part_files_give_the_rows_of_one_file(spark, line_parts, job):
    expected = _rows(job(spark, data_dir("odd")))
    assert expected
    assert_same_rows(_rows(job(spark, line_parts)), expected)
