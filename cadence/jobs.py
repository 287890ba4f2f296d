"""Runnable jobs: each takes a session and the folder holding the raw files.

These are the entry points a scheduler calls.  Each reads the raw sales files
under ``source_dir`` (``products``, ``sales_order_header`` and
``sales_order_detail``, Parquet by default), builds the model lazily and returns
the result as a ``DataFrame``; nothing is collected to the driver.

Jobs that store tables keep them in one store, the database ``cadence`` under the
session's warehouse folder: each run replaces the tables and report files of the
last one.  Lineage is cut through the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import keys
from cadence.plans import demand, header_reports, history, overcount, pipeline, product_reports, profiling, reports
from cadence.plans.sales import SalesTables
from cadence.session import ensure_checkpoint_dir, new_run_folder, warehouse_root
from cadence.sources import files
from cadence.sources.store import TableStore
from cadence.sources.versions import is_folder


def _tables(spark: SparkSession, source_dir: str) -> SalesTables:
    return SalesTables.read(spark, source_dir)


def _store(spark: SparkSession) -> tuple[TableStore, str]:
    """The store of all jobs and their report folder."""
    root = f"{warehouse_root(spark)}/cadence"
    return TableStore(spark, f"{root}/tables", "cadence"), f"{root}/reports"


def _raw_as_given(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {n: files.read_source(spark, source_dir, n) for n in files.SALES_FILES}


# ------------------------------------------------------------ layers ----


def store_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types the product master (strict ids and stock levels, lenient money and weight, truthy flag) and stores it."""
    store, _ = _store(spark)
    return store.write(_tables(spark, source_dir).store_products, "store_products", "replace")


def store_sales_order_header(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types the order headers (strict ids, mixed-format order dates, lenient ship dates and freight) and stores them."""
    store, _ = _store(spark)
    t = _tables(spark, source_dir)
    return store.write(t.store_sales_order_header, "store_sales_order_header", "replace")


def store_sales_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Types the order lines (strict ids and quantity, lenient prices) and stores them."""
    store, _ = _store(spark)
    t = _tables(spark, source_dir)
    return store.write(t.store_sales_order_detail, "store_sales_order_detail", "replace")


def store_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type all three raw files and store them; (table_name, row_count)."""
    store, _ = _store(spark)
    raw = pipeline.read_inputs(spark, source_dir)
    stored = pipeline.store_typed(store, {f"raw_{n}": df for n, df in raw.items()})
    return pipeline.table_counts(spark, stored)


def publish_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the product master with missing colours set to N/A and categories derived."""
    store, _ = _store(spark)
    return store.write(_tables(spark, source_dir).publish_product, "publish_product", "replace")


def publish_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the order-line fact table with header columns, lead time and extended price."""
    store, _ = _store(spark)
    return store.write(_tables(spark, source_dir).publish_orders, "publish_orders", "replace")


def header_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores one current header row per order, the latest modification."""
    store, _ = _store(spark)
    t = _tables(spark, source_dir)
    return store.write(t.header_latest_version, "header_latest_version", "replace")


def product_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores one current product row per product, the latest modification, published."""
    store, _ = _store(spark)
    t = _tables(spark, source_dir)
    return store.write(t.product_latest_version, "product_latest_version", "replace")


# ----------------------------------------------------- line reports ----


def top_colour_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The colour with the highest line revenue in each order year."""
    t = _tables(spark, source_dir)
    return reports.top_colour_by_year(t.publish_orders, t.publish_product)


def avg_lead_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean business-day lead time of the lines of each product category."""
    t = _tables(spark, source_dir)
    return reports.avg_lead_time_by_category(t.publish_orders, t.publish_product)


def revenue_by_year_colour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per (order year, colour), the table behind the top-colour report."""
    t = _tables(spark, source_dir)
    return reports.revenue_by_year_colour(t.publish_orders, t.publish_product)


def revenue_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per (order year, category)."""
    t = _tables(spark, source_dir)
    return reports.revenue_by_year_category(t.publish_orders, t.publish_product)


def colour_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each colour's share of its order year's revenue."""
    t = _tables(spark, source_dir)
    return reports.colour_revenue_share(t.publish_orders, t.publish_product)


def colour_revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each colour against the same colour the year before."""
    t = _tables(spark, source_dir)
    return reports.colour_revenue_yoy(t.publish_orders, t.publish_product)


def discount_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount granted, discounted lines and revenue per (order year, category)."""
    t = _tables(spark, source_dir)
    return reports.discount_by_category(t.publish_orders, t.publish_product)


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, standard cost and margin per category."""
    t = _tables(spark, source_dir)
    return reports.margin_by_category(t.publish_orders, t.publish_product)


def lead_time_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean lead time and line counts per (order year, category)."""
    t = _tables(spark, source_dir)
    return reports.lead_time_by_year_category(t.publish_orders, t.publish_product)


def lead_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per (category, business-day lead time)."""
    t = _tables(spark, source_dir)
    return reports.lead_time_histogram(t.publish_orders, t.publish_product)


def median_lead_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median lead time per category."""
    t = _tables(spark, source_dir)
    return reports.median_lead_time_by_category(t.publish_orders, t.publish_product)


def approx_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile lead time per category."""
    t = _tables(spark, source_dir)
    return reports.approx_lead_time_quantiles(t.publish_orders, t.publish_product)


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue over every combination of year, category and colour, with subtotals."""
    t = _tables(spark, source_dir)
    return reports.revenue_cube(t.publish_orders, t.publish_product)


def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, revenue, orders and first/last order date per product."""
    return reports.product_sales_summary(_tables(spark, source_dir).publish_orders)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units, revenue and freight (counted once) per order."""
    return reports.order_totals(_tables(spark, source_dir).publish_orders)


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and orders per order month."""
    return reports.revenue_by_month(_tables(spark, source_dir).publish_orders)


def monthly_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with its year-to-date running total."""
    return reports.monthly_running_revenue(_tables(spark, source_dir).publish_orders)


def online_revenue_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and lines of online and offline orders per year."""
    return reports.online_revenue_by_year(_tables(spark, source_dir).publish_orders)


def revenue_by_salesperson_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per (sales person, order year)."""
    return reports.revenue_by_salesperson_year(_tables(spark, source_dir).publish_orders)


def top_product_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product with the highest revenue in each order year."""
    return reports.top_product_by_year(_tables(spark, source_dir).publish_orders)


def top_customers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest revenue in each order year."""
    return reports.top_customers_by_year(_tables(spark, source_dir).publish_orders)


def sample_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible 1% sample of the published lines."""
    return reports.sample_order_lines(_tables(spark, source_dir).publish_orders)


# --------------------------------------------------- header reports ----


def order_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business-day lead time of every header row."""
    return header_reports.order_lead_times(_tables(spark, source_dir).store_sales_order_header)


def distinct_customers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and orders per order year."""
    t = _tables(spark, source_dir)
    return header_reports.distinct_customers_by_year(t.current_headers("OrderDate", "CustomerID"))


def approx_distinct_customers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers (HyperLogLog) and exact orders per order year."""
    t = _tables(spark, source_dir)
    return header_reports.approx_distinct_customers_by_year(t.current_headers("OrderDate", "CustomerID"))


def freight_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, total and mean freight per order year."""
    return header_reports.freight_by_year(_tables(spark, source_dir).current_headers("OrderDate", "Freight"))


def reversed_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders shipped before ordered, same day, or without a ship date, per year."""
    return header_reports.reversed_shipments(_tables(spark, source_dir).current_headers("OrderDate", "ShipDate"))


def ship_weekday_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by the weekday of their ship date."""
    return header_reports.ship_weekday_counts(_tables(spark, source_dir).current_headers("ShipDate"))


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the month of their first order."""
    return header_reports.new_customers_by_month(_tables(spark, source_dir).current_headers("OrderDate", "CustomerID"))


def customer_order_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business days between each order and the same customer's previous order."""
    t = _tables(spark, source_dir)
    return header_reports.customer_order_intervals(t.current_headers("OrderDate", "CustomerID"))


def order_lead_time_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and the mean and median lead time per customer."""
    t = _tables(spark, source_dir)
    return header_reports.order_lead_time_by_customer(t.current_headers("OrderDate", "ShipDate", "CustomerID"))


def account_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose orders carry more than one account number."""
    return header_reports.account_conflicts(_tables(spark, source_dir).raw_sales_order_header)


def order_line_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of distinct lines, online and offline."""
    t = _tables(spark, source_dir)
    return header_reports.order_line_profile(t.current_headers("OnlineOrderFlag"), t.store_sales_order_detail)


def late_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many days after the order date lines are written, per order month."""
    t = _tables(spark, source_dir)
    return header_reports.late_line_report(t.store_sales_order_detail, t.current_headers("OrderDate"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    return demand.customer_retention(_tables(spark, source_dir).current_headers("OrderDate", "CustomerID"))


# ------------------------------------------------ history and demand ----


def order_lines_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with the product version in force on its order date."""
    t = _tables(spark, source_dir)
    return history.order_lines_product_version(t.store_sales_order_detail, t.current_headers("OrderDate"), t.publish_product)


def revision_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each later version of a product or order changed, column by column."""
    return history.revision_log(files.read_raw_tables(spark, source_dir, history.VERSIONED))


def order_date_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """A likely day for each order dated only by year and month, with both lead times."""
    return history.order_date_estimates(_tables(spark, source_dir).raw_sales_order_header)


def units_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly units of each product in the last year and what earlier months foretold."""
    return demand.units_forecast(_tables(spark, source_dir).publish_orders)


def revenue_overcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported revenue per year by what makes its rows count more than once."""
    t = _tables(spark, source_dir)
    return overcount.revenue_overcount(t.store_sales_order_detail, t.store_sales_order_header, t.store_products)


# -------------------------------------------------- product reports ----


def category_fill_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product rows by how their category was settled: given, rule or missing."""
    return product_reports.category_fill_audit(_tables(spark, source_dir).raw_products)


def colour_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Colour spellings that differ only in case or surrounding blanks."""
    return product_reports.colour_variants(_tables(spark, source_dir).raw_products)


def list_price_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines sold above the current list price of their product."""
    t = _tables(spark, source_dir)
    return product_reports.list_price_exceptions(t.store_sales_order_detail, t.current_products("ListPrice"))


# -------------------------------------------------------- profiling ----


def missing_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, missing-value tokens and values per raw column."""
    return profiling.missing_token_counts(_raw_as_given(spark, source_dir))


def raw_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type each raw column would be inferred as from all its values."""
    return profiling.raw_column_types(files.read_raw_tables(spark, source_dir))


def cast_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values the typing step rejects or turns into NULL."""
    return profiling.cast_rejects(files.read_raw_tables(spark, source_dir))


def order_date_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header rows by the layout of their order and ship dates."""
    return profiling.order_date_formats(_tables(spark, source_dir).raw_sales_order_header)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids on several rows of a raw file, exact repeats told from versions."""
    return profiling.duplicate_keys(_raw_as_given(spark, source_dir))


def orphan_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose order or product is missing from the other files."""
    t = _tables(spark, source_dir)
    return profiling.orphan_lines(
        t.raw_sales_order_detail, t.raw_sales_order_header, t.raw_products
    )


def _typed(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = _tables(spark, source_dir)
    return {n: getattr(t, f"store_{n}") for n in files.SALES_FILES}


def table_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The primary keys of the typed tables: smallest column sets that tell all their rows apart."""
    ensure_checkpoint_dir(spark)
    return profiling.table_keys(_typed(spark, source_dir))


def foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the typed tables that take values from another table's, and the rows that break the link."""
    return keys.shared_values(_typed(spark, source_dir))


# -------------------------------------------------- stored pipeline ----


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the three raw files as raw_ tables; returns row counts."""
    store, _ = _store(spark)
    return pipeline.raw_ingest(spark, source_dir, store)


def sales_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the eight tables and both report files; returns row counts."""
    store, report_dir = _store(spark)
    return pipeline.sales_refresh(spark, source_dir, store, report_dir)


def report_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes both reports as CSV and returns their lines read back."""
    _, report_dir = _store(spark)
    t = _tables(spark, source_dir)
    return pipeline.report_csv_export(spark, t.publish_orders, t.publish_product, report_dir)


def stored_table_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then read the stored ``publish_orders`` back whole."""
    store, report_dir = _store(spark)
    pipeline.sales_refresh(spark, source_dir, store, report_dir)
    return store.read("publish_orders")


def table_append_padded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores early headers, then appends the rest without Comment (padded with NULL)."""
    store, _ = _store(spark)
    t = _tables(spark, source_dir)
    return pipeline.table_append_padded(store, t.store_sales_order_header, "header_appended")


def table_write_no_clobber(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes a table in fail-if-exists mode and shows a second write fails."""
    # The name must be free, so each run shows this in a store of its own.
    store = TableStore(spark, new_run_folder(warehouse_root(spark), "no-clobber"))
    t = _tables(spark, source_dir)
    return pipeline.table_write_no_clobber(store, t.store_products, t.publish_product, "products_once")


def publish_orders_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes early lines and headers, then merges later ones by line id."""
    ensure_checkpoint_dir(spark)
    store, _ = _store(spark)
    t = _tables(spark, source_dir)
    return pipeline.publish_orders_merge(
        store, t.store_sales_order_detail, t.store_sales_order_header
    )


# -------------------------------------------------------- streaming ----
#
# The given folder is the landing folder: the order lines in it are read as a
# stream in one micro-batch, headers and products whole.


HEADER_DATES = ("SalesOrderID", "OrderDate", "ShipDate")


def _stream_folders(spark: SparkSession, prefix: str) -> tuple[str, str]:
    """New folders for a stream's output and its checkpoint."""
    from cadence.session import checkpoint_root

    ensure_checkpoint_dir(spark)
    return new_run_folder(warehouse_root(spark), prefix), new_run_folder(checkpoint_root(spark), prefix)


def _line_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed order lines, one file or a folder of part files, as a stream of one micro-batch.

    In several batches, the first ones would close days that later part files still have lines for.
    """
    from cadence.streaming.lines import StreamSource, read_line_stream

    name = "sales_order_detail.parquet"
    path = f"{source_dir.rstrip('/')}/{name}"
    return read_line_stream(spark, StreamSource(path, "*") if is_folder(spark, path) else StreamSource(source_dir, name))


def _stream_report(
    spark: SparkSession, source_dir: str, prefix: str, attribute: str, report: Callable[[DataFrame], Callable]
) -> DataFrame:
    """Run a report over the line stream; it reads the order dates and one product attribute."""
    from cadence.streaming import lines as stream

    out, checkpoint = _stream_folders(spark, prefix)
    t = _tables(spark, source_dir)
    header = stream.static_side(t.store_sales_order_header.select(*HEADER_DATES))
    products = stream.static_side(t.publish_product.select("ProductID", attribute))
    stream.run_report(_line_stream(spark, source_dir), header, report(products), out, checkpoint)
    return spark.read.parquet(out)


def stream_publish_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes the line file as a stream, joined and extended as publish_orders.

    The lines are appended to a table ``publish_orders`` in a store of their own.
    """
    from cadence.streaming import lines as stream

    out, checkpoint = _stream_folders(spark, "stream-publish")
    header = stream.static_side(_tables(spark, source_dir).store_sales_order_header)
    store = TableStore(spark, out)
    stream.publish_order_lines(_line_stream(spark, source_dir), header, store.location("publish_orders"), checkpoint)
    return store.show_folder("publish_orders")


def stream_revenue_by_year_colour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps revenue per (year, colour) current as lines stream in."""
    from cadence.streaming.lines import revenue_by_year_colour_from_totals as report

    return _stream_report(spark, source_dir, "stream-colour", "Color", report)


def stream_top_colour_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps each year's top colour current as lines stream in."""
    from cadence.streaming.lines import top_colour_by_year_from_totals as report

    return _stream_report(spark, source_dir, "stream-top-colour", "Color", report)


def stream_lead_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keeps mean lead time per category current as lines stream in."""
    from cadence.streaming.lines import lead_time_by_category_from_totals as report

    return _stream_report(spark, source_dir, "stream-lead", "ProductCategoryName", report)


def stream_daily_revenue_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue by line write time, each day closed after a week's lateness."""
    from cadence.streaming import lines as stream

    out, checkpoint = _stream_folders(spark, "stream-daily")
    stream.daily_revenue(_line_stream(spark, source_dir), "7 days", out, checkpoint)
    return spark.read.parquet(out)


# ------------------------------------------------- product linkage ----


def product_bundle_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products connected through shared orders, with bundle id and size."""
    ensure_checkpoint_dir(spark)
    return product_reports.product_bundle_components(_tables(spark, source_dir).store_sales_order_detail)


def co_purchased_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 product pairs found together in the most orders."""
    ensure_checkpoint_dir(spark)
    return product_reports.co_purchased_products(_tables(spark, source_dir).store_sales_order_detail)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of the lines, with estimated counts, in one pass."""
    return product_reports.approx_top_products(_tables(spark, source_dir).store_sales_order_detail)


# ------------------------------------------------------------ models ----


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers clustered by recency, frequency and revenue."""
    from cadence.plans import models

    ensure_checkpoint_dir(spark)
    t = _tables(spark, source_dir)
    return models.customer_segments(t.publish_orders, t.current_headers("OrderDate", "CustomerID"))


def _with_figures(spark: SparkSession, name: str, figures: dict[str, float]) -> None:
    """Store a model's held-out figures as ``<name>_figures``, for readers to judge it by."""
    store, _ = _store(spark)
    store.write(spark.createDataFrame(list(figures.items()), "figure string, value double").coalesce(1), f"{name}_figures")


def category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted categories where the rules leave them missing, and for held-out rows.

    Stores the held-out accuracy as ``category_classifier_figures``.
    """
    from cadence.plans import models

    found = models.category_classifier(_tables(spark, source_dir).store_products)
    _with_figures(spark, "category_classifier", found.figures())
    return found.predictions


def lead_time_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted lead time of held-out lines from order-time attributes.

    Stores the held-out error and that of the baseline as ``lead_time_model_figures``.
    """
    from cadence.plans import models

    ensure_checkpoint_dir(spark)
    t = _tables(spark, source_dir)
    found = models.lead_time_model(t.publish_orders, t.current_products("ProductCategoryName"))
    _with_figures(spark, "lead_time_model", found.figures())
    return found.predictions
