"""Approximate, sampled and graph results checked against exact brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cadence import jobs
from cadence.plans import reports

from tables import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_approx_distinct_customers_within_five_percent(spark, folder):
    approx = {r.year: r for r in jobs.approx_distinct_customers_by_year(spark, folder).collect()}
    exact = {r.year: r for r in jobs.distinct_customers_by_year(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for year, e in exact.items():
        assert approx[year].orders == e.orders
        assert abs(approx[year].customers_est - e.customers) <= 0.05 * e.customers
    again = {r.year: r.customers_est for r in jobs.approx_distinct_customers_by_year(spark, folder).collect()}
    assert again == {y: r.customers_est for y, r in approx.items()}


def test_approx_quantiles_rank_error(spark, folder):
    hist = defaultdict(Counter)
    for r in jobs.lead_time_histogram(spark, folder).collect():
        if r.lead_days is not None:
            hist[r.ProductCategoryName][r.lead_days] += r.line_rows
    got = jobs.approx_lead_time_quantiles(spark, folder).collect()
    assert {(r.ProductCategoryName, r.q) for r in got} == {
        (c, q) for c in hist for q in (0.5, 0.9, 0.99)
    }
    for r in got:
        counts = hist[r.ProductCategoryName]
        n = sum(counts.values())
        assert r.lead_days in counts
        below = sum(v for k, v in counts.items() if k < r.lead_days)
        upto = below + counts[r.lead_days]
        # Some rank held by this value lies within 0.01 * n of q * n.
        assert below - 0.01 * n <= r.q * n <= upto + 0.01 * n


def test_approx_top_products_bounds(spark, folder):
    table = pq.read_table(os.path.join(folder, "sales_order_detail.parquet"), columns=["ProductID"])
    counts = Counter(table.column("ProductID").to_pylist())
    n = table.num_rows
    got = {r.ProductID: r.line_rows_est for r in jobs.approx_top_products(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.005 * n for p in got)
    assert all(abs(est - counts[p]) <= 0.001 * n for p, est in got.items())


def test_sample_is_reproducible_and_within_bounds(spark, folder):
    first = jobs.sample_order_lines(spark, folder).collect()
    second = jobs.sample_order_lines(spark, folder).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    strata = Counter(r.year for r in jobs.publish_orders(spark, folder).select("OrderDate").selectExpr("year(OrderDate) AS year").collect())
    kept = Counter(r.year for r in first)
    for year, size in strata.items():
        expected = 0.01 * size
        assert abs(kept[year] - expected) <= 4 * math.sqrt(expected) + 1


def test_bundles_match_union_find(spark):
    folder = data_dir("odd")
    table = pq.read_table(os.path.join(folder, "sales_order_detail.parquet"), columns=["SalesOrderID", "ProductID"])
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_order: dict[int, int] = {}
    for order, product in zip(table.column("SalesOrderID").to_pylist(), table.column("ProductID").to_pylist()):
        parent.setdefault(product, product)
        if order in first_in_order:
            a, b = find(first_in_order[order]), find(product)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_in_order[order] = product
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.ProductID: (r.component_id, r.component_size) for r in jobs.product_bundle_components(spark, folder).collect()}
    assert got == expected


def test_exact_repeats_are_sampled_independently(spark):
    line = spark.range(20_000).selectExpr(
        "1L AS SalesOrderDetailID", "timestamp_ntz'2021-05-01' AS ModifiedDate",
        "timestamp_ntz'2021-05-01' AS ModifiedDate_header", "timestamp_ntz'2021-05-01' AS OrderDate",
        "cast(5 AS decimal(19,4)) AS TotalLineExtendedPrice",
    )
    assert 130 < reports.sample_order_lines(line).count() < 270
