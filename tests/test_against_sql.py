"""Every job with a reference SQL statement gives the same rows as that statement.

The SQL runs in DuckDB over the same raw files.  The odd data set (NULLs,
repeated rows and keys) runs every job; sf0.01 runs the flagship reports.
"""

from __future__ import annotations

import pytest

from cadence import jobs
from cadence.plans import sales_sql as sql

from compare import assert_same_rows
from tables import data_dir, duck

CASES = {
    "raw_ingest": (jobs.raw_ingest, sql.RAW_INGEST_SQL),
    "store_tables": (jobs.store_tables, sql.STORE_TABLES_SQL),
    "store_products": (jobs.store_products, sql.STORE_PRODUCTS_SQL),
    "store_sales_order_header": (jobs.store_sales_order_header, sql.STORE_SALES_ORDER_HEADER_SQL),
    "store_sales_order_detail": (jobs.store_sales_order_detail, sql.STORE_SALES_ORDER_DETAIL_SQL),
    "publish_product": (jobs.publish_product, sql.PUBLISH_PRODUCT_SQL),
    "publish_orders": (jobs.publish_orders, sql.PUBLISH_ORDERS_SQL),
    "header_latest_version": (jobs.header_latest_version, sql.HEADER_LATEST_VERSION_SQL),
    "product_latest_version": (jobs.product_latest_version, sql.PRODUCT_LATEST_VERSION_SQL),
    "publish_orders_merge": (jobs.publish_orders_merge, sql.PUBLISH_ORDERS_MERGE_SQL),
    "sales_refresh": (jobs.sales_refresh, sql.SALES_REFRESH_SQL),
    "stored_table_read": (jobs.stored_table_read, sql.PUBLISH_ORDERS_SQL),
    "table_append_padded": (jobs.table_append_padded, sql.TABLE_APPEND_PADDED_SQL),
    "table_write_no_clobber": (jobs.table_write_no_clobber, sql.STORE_PRODUCTS_SQL),
    "report_csv_export": (jobs.report_csv_export, sql.REPORT_CSV_EXPORT_SQL),
    "top_colour_by_year": (jobs.top_colour_by_year, sql.TOP_COLOUR_BY_YEAR_SQL),
    "avg_lead_time_by_category": (jobs.avg_lead_time_by_category, sql.AVG_LEAD_TIME_BY_CATEGORY_SQL),
    "revenue_by_year_colour": (jobs.revenue_by_year_colour, sql.REVENUE_BY_YEAR_COLOUR_SQL),
    "revenue_by_year_category": (jobs.revenue_by_year_category, sql.REVENUE_BY_YEAR_CATEGORY_SQL),
    "colour_revenue_share": (jobs.colour_revenue_share, sql.COLOUR_REVENUE_SHARE_SQL),
    "colour_revenue_yoy": (jobs.colour_revenue_yoy, sql.COLOUR_REVENUE_YOY_SQL),
    "discount_by_category": (jobs.discount_by_category, sql.DISCOUNT_BY_CATEGORY_SQL),
    "margin_by_category": (jobs.margin_by_category, sql.MARGIN_BY_CATEGORY_SQL),
    "lead_time_by_year_category": (jobs.lead_time_by_year_category, sql.LEAD_TIME_BY_YEAR_CATEGORY_SQL),
    "lead_time_histogram": (jobs.lead_time_histogram, sql.LEAD_TIME_HISTOGRAM_SQL),
    "median_lead_time_by_category": (jobs.median_lead_time_by_category, sql.MEDIAN_LEAD_TIME_BY_CATEGORY_SQL),
    "revenue_cube": (jobs.revenue_cube, sql.REVENUE_CUBE_SQL),
    "product_sales_summary": (jobs.product_sales_summary, sql.PRODUCT_SALES_SUMMARY_SQL),
    "order_totals": (jobs.order_totals, sql.ORDER_TOTALS_SQL),
    "revenue_by_month": (jobs.revenue_by_month, sql.REVENUE_BY_MONTH_SQL),
    "monthly_running_revenue": (jobs.monthly_running_revenue, sql.MONTHLY_RUNNING_REVENUE_SQL),
    "online_revenue_by_year": (jobs.online_revenue_by_year, sql.ONLINE_REVENUE_BY_YEAR_SQL),
    "revenue_by_salesperson_year": (jobs.revenue_by_salesperson_year, sql.REVENUE_BY_SALESPERSON_YEAR_SQL),
    "top_product_by_year": (jobs.top_product_by_year, sql.TOP_PRODUCT_BY_YEAR_SQL),
    "top_customers_by_year": (jobs.top_customers_by_year, sql.TOP_CUSTOMERS_BY_YEAR_SQL),
    "order_lead_times": (jobs.order_lead_times, sql.ORDER_LEAD_TIMES_SQL),
    "distinct_customers_by_year": (jobs.distinct_customers_by_year, sql.DISTINCT_CUSTOMERS_BY_YEAR_SQL),
    "freight_by_year": (jobs.freight_by_year, sql.FREIGHT_BY_YEAR_SQL),
    "reversed_shipments": (jobs.reversed_shipments, sql.REVERSED_SHIPMENTS_SQL),
    "ship_weekday_counts": (jobs.ship_weekday_counts, sql.SHIP_WEEKDAY_COUNTS_SQL),
    "new_customers_by_month": (jobs.new_customers_by_month, sql.NEW_CUSTOMERS_BY_MONTH_SQL),
    "customer_order_intervals": (jobs.customer_order_intervals, sql.CUSTOMER_ORDER_INTERVALS_SQL),
    "account_conflicts": (jobs.account_conflicts, sql.ACCOUNT_CONFLICTS_SQL),
    "order_lead_time_by_customer": (jobs.order_lead_time_by_customer, sql.ORDER_LEAD_TIME_BY_CUSTOMER_SQL),
    "order_line_profile": (jobs.order_line_profile, sql.ORDER_LINE_PROFILE_SQL),
    "late_line_report": (jobs.late_line_report, sql.LATE_LINE_REPORT_SQL),
    "category_fill_audit": (jobs.category_fill_audit, sql.CATEGORY_FILL_AUDIT_SQL),
    "colour_variants": (jobs.colour_variants, sql.COLOUR_VARIANTS_SQL),
    "list_price_exceptions": (jobs.list_price_exceptions, sql.LIST_PRICE_EXCEPTIONS_SQL),
    "missing_token_counts": (jobs.missing_token_counts, sql.MISSING_TOKEN_COUNTS_SQL),
    "raw_column_types": (jobs.raw_column_types, sql.RAW_COLUMN_TYPES_SQL),
    "cast_rejects": (jobs.cast_rejects, sql.CAST_REJECTS_SQL),
    "order_date_formats": (jobs.order_date_formats, sql.ORDER_DATE_FORMATS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, sql.DUPLICATE_KEYS_SQL),
    "orphan_lines": (jobs.orphan_lines, sql.ORPHAN_LINES_SQL),
    "co_purchased_products": (jobs.co_purchased_products, sql.CO_PURCHASED_PRODUCTS_SQL),
}

FLAGSHIP = ("top_colour_by_year", "avg_lead_time_by_category", "publish_orders", "revenue_cube")


@pytest.fixture(scope="module")
def odd_duck():
    return duck(data_dir("odd"))


@pytest.fixture(scope="module")
def sf_duck():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_data(spark, odd_duck, name):
    job, statement = CASES[name]
    got = [tuple(r) for r in job(spark, data_dir("odd")).collect()]
    assert_same_rows(got, odd_duck.execute(statement).fetchall())


@pytest.mark.parametrize("name", FLAGSHIP)
def test_sf001(spark, sf_duck, name):
    job, statement = CASES[name]
    got = [tuple(r) for r in job(spark, data_dir("sf0.01")).collect()]
    assert_same_rows(got, sf_duck.execute(statement).fetchall())


def test_result_columns_match_the_sql(spark, odd_duck):
    job, statement = CASES["publish_orders"]
    cols = odd_duck.execute(statement).description
    assert job(spark, data_dir("odd")).columns == [c[0] for c in cols]
