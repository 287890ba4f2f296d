"""Properties of the plans: invariance to layout and time zone, JVM-only evaluation, order."""

from __future__ import annotations

import contextlib
import io

import pytest

from cadence import jobs

from tables import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    jobs.top_colour_by_year, jobs.avg_lead_time_by_category, jobs.revenue_cube,
    jobs.median_lead_time_by_category, jobs.customer_order_intervals, jobs.cast_rejects,
    jobs.duplicate_keys, jobs.order_date_formats, jobs.approx_lead_time_quantiles,
    jobs.account_conflicts, jobs.colour_variants, jobs.sample_order_lines,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("odd")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_reports_do_not_depend_on_partitions_or_time_zone(spark):
    folder = data_dir("odd")
    runs = []
    for parts, tz in ((3, "UTC"), (13, "America/Los_Angeles"), (8, "Asia/Kolkata")):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        spark.conf.set("spark.sql.session.timeZone", tz)
        runs.append((
            jobs.top_colour_by_year(spark, folder).collect(),
            jobs.avg_lead_time_by_category(spark, folder).collect(),
            sorted(map(tuple, jobs.customer_order_intervals(spark, folder).collect()), key=str),
        ))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert runs[0] == runs[1] == runs[2]


def test_reports_sort_by_key_with_null_last(spark):
    rows = jobs.avg_lead_time_by_category(spark, data_dir("odd")).collect()
    keys = [r.ProductCategoryName for r in rows]
    assert keys[-1] is None
    assert keys[:-1] == sorted(keys[:-1])
    years = [r.year for r in jobs.top_colour_by_year(spark, data_dir("odd")).collect()]
    assert years == sorted(years) and None not in years


def test_header_join_is_not_forced_to_broadcast(spark):
    # The header side grows with the lines; only adaptive execution may
    # choose to broadcast it, after measuring it.
    from cadence.plans.sales import SalesTables

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        SalesTables.read(spark, data_dir("odd")).publish_orders.explain(True)
    assert "strategy=broadcast" not in out.getvalue()


def test_current_header_reports_read_only_their_columns(spark):
    plan = _plan(jobs.freight_by_year(spark, data_dir("odd")))
    assert "Freight" in plan and "Comment" not in plan


def test_orders_of_a_product_are_told_apart_by_their_ids_alone(spark, capsys):
    from cadence.plans.reports import product_sales_summary

    rows = [(1, 10, 2, "5.0000"), (1, 10, 1, None), (1, 11, 1, "2.5000"), (2, 10, 4, None), (2, None, 1, None)]
    orders = spark.createDataFrame(rows, "ProductID long, SalesOrderID long, OrderQty long, price string").selectExpr(
        "*", "cast(price as decimal(38,4)) as TotalLineExtendedPrice", "cast(null as timestamp_ntz) as OrderDate"
    )
    found = product_sales_summary(orders)
    assert sorted((r.ProductID, r.line_rows, r.units, float(r.revenue), r.orders) for r in found.collect()) == [
        (1, 3, 4, 7.5, 2), (2, 2, 5, 0.0, 1),
    ]
    found.explain()
    by_order = [x for x in capsys.readouterr().out.splitlines() if "Aggregate(keys=" in x and "SalesOrderID" in x.split("]")[0]]
    assert by_order and all("functions=[]" in x for x in by_order)
