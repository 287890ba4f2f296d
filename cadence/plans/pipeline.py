"""Batch jobs that store tables: ingest, typing, publishing, refresh and merges.

Each job writes through a ``TableStore`` and reads every layer back after
writing it, so later layers and the reports read the stored Parquet tables
rather than parsing the raw files again, and no lineage grows across layers.
A refresh replaces all its tables and reports together or, if it fails, none of them,
so a job that stopped part way is repaired by simply running it again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.operators import relational
from cadence.operators.relational import q
from cadence.plans import reports, sales
from cadence.plans.quarantine import split_rows
from cadence.sources import files
from cadence.sources.store import StoreRun, TableExistsError, TableStore, show_finished_reports

RAW_TABLES = tuple(f"raw_{n}" for n in files.SALES_FILES)
STORE_TABLES = tuple(f"store_{n}" for n in files.SALES_FILES)
PUBLISH_TABLES = ("publish_product", "publish_orders")
QUARANTINE_TABLES = tuple(f"quarantine_{n}" for n in files.SALES_FILES)
REFRESH_TABLES = RAW_TABLES + STORE_TABLES + PUBLISH_TABLES

REPORT_FILES = {"colour_revenue": "top_colour_by_year", "average_lead": "avg_lead_time_by_category"}

COUNTS_SCHEMA = "table_name string, row_count bigint"

T = TypeVar("T")


def concurrently(tasks: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions as concurrent jobs and return their results by name.

    Writes of unrelated tables do not depend on each other; submitting them
    together lets the scheduler fill the cluster with all their tasks instead
    of waiting for the narrowest one to finish.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def table_counts(spark: SparkSession, stored: Mapping[str, DataFrame]) -> DataFrame:
    # One small row per stored table; Parquet answers counts from file footers.
    counts = concurrently({name: df.count for name, df in stored.items()})
    rows = [(name, int(counts[name])) for name in stored]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def read_inputs(
    spark: SparkSession, source_dir: str, fmt: str | None = None
) -> dict[str, DataFrame]:
    """The raw files, tokens as NULL; fails at once if any input is missing."""
    try:
        raw = files.read_raw_tables(spark, source_dir, files.SALES_FILES, fmt)
        for df in raw.values():
            df.schema
    except AnalysisException as e:
        raise FileNotFoundError(f"raw sales files not found under {source_dir}") from e
    return raw


def ingest_raw(store: TableStore | StoreRun, raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Store each raw file as ``raw_<name>``, replacing older tables; returns them read back."""
    return concurrently(
        {f"raw_{n}": partial(store.write, df, f"raw_{n}") for n, df in raw.items()}
    )


def raw_ingest(
    spark: SparkSession, source_dir: str, store: TableStore, fmt: str | None = None
) -> DataFrame:
    """Load the three raw files unchanged except for missing-value tokens; (table_name, row_count)."""
    stored = ingest_raw(store, read_inputs(spark, source_dir, fmt))
    return table_counts(spark, stored)


# Tables that can be bucketed on their join key: with the header and line
# tables in matching ``SalesOrderID`` buckets, publishing joins them without a
# shuffle.  Bucketing is opt-in: a shuffle join lets adaptive execution split
# a skewed partition, but a bucket holding one very large order stays one task.
ORDER_KEYED = ("sales_order_header", "sales_order_detail")


def store_typed(
    store: TableStore | StoreRun, raw_stored: Mapping[str, DataFrame], buckets: int | None = None
) -> dict[str, DataFrame]:
    """Type the stored raw tables and store them as ``store_<name>``.

    A strict-cast violation fails the write of its table, so nothing after it
    (in particular nothing published) is written.  With ``buckets``, the
    header and line tables are bucketed by ``SalesOrderID`` into that many
    buckets.
    """
    writes = {}
    for name in files.SALES_FILES:
        typed = sales.store_table(raw_stored[f"raw_{name}"], sales.SPECS[name])
        spec = (buckets, ["SalesOrderID"]) if buckets and name in ORDER_KEYED else None
        writes[f"store_{name}"] = partial(store.write, typed, f"store_{name}", buckets=spec)
    return concurrently(writes)


def publish(store: TableStore | StoreRun, typed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Store ``publish_product`` and ``publish_orders`` from the stored typed tables."""
    product = sales.publish_product(typed["store_products"])
    orders = sales.publish_orders(
        typed["store_sales_order_detail"], typed["store_sales_order_header"]
    )
    return concurrently({
        "publish_product": partial(store.write, product, "publish_product"),
        "publish_orders": partial(store.write, orders, "publish_orders"),
    })


def report_paths(report_dir: str) -> dict[str, str]:
    """The folder of each report; it holds one CSV file, the current report."""
    return {name: f"{report_dir.rstrip('/')}/{name}" for name in REPORT_FILES}


def export_reports(
    orders: DataFrame, products: DataFrame, report_dir: str, export: Callable[[DataFrame, str], None] = files.csv_export
) -> dict[str, str]:
    """Write both reports as CSV under ``report_dir``; returns their locations."""
    built = {
        "colour_revenue": reports.top_colour_by_year(orders, products),
        "average_lead": reports.avg_lead_time_by_category(orders, products),
    }
    paths = report_paths(report_dir)
    concurrently({name: partial(export, df, paths[name]) for name, df in built.items()})
    return paths


def sales_refresh(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    report_dir: str,
    fmt: str | None = None,
    buckets: int | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Full refresh: raw, typed and published tables, then both report files.

    Fails before writing anything when the input is missing.  All tables and reports
    are replaced together at the end, so a run that fails changes none of them and
    rerunning after a stop ends with exactly what one clean run writes.  Returns
    (table_name, row_count) for the eight stored tables.

    With ``quarantine``, rows that a strict cast would stop at are set aside in three
    more tables (see ``plans.quarantine``) and the refresh goes on without them.
    """
    raw = read_inputs(spark, source_dir, fmt)
    show_finished_reports(store, list(report_paths(report_dir).values()))
    run = store.run()
    stored = ingest_raw(run, raw)
    usable = stored
    if quarantine:
        split = {n: split_rows(stored[f"raw_{n}"], n) for n in files.SALES_FILES}
        aside = {f"quarantine_{n}": partial(run.write, bad, f"quarantine_{n}") for n, (_, bad) in split.items()}
        usable = {f"raw_{n}": good for n, (good, _) in split.items()}
        stored.update(concurrently(aside))
    stored.update(store_typed(run, usable, buckets))
    stored.update(publish(run, stored))
    export_reports(stored["publish_orders"], stored["publish_product"], report_dir, run.export)
    run.finish()
    return table_counts(spark, {n: stored[n] for n in REFRESH_TABLES + (QUARANTINE_TABLES if quarantine else ())})


def report_lines(spark: SparkSession, report_dir: str) -> DataFrame:
    """The data lines of both report files read back as text, numbered in file order.

    Reports are a handful of rows, written as one file each, so numbering them
    with a single ordered window is cheap.
    """
    frames = []
    for name in REPORT_FILES:
        raw = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("inferSchema", False)
            .option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(report_paths(report_dir)[name])
        )
        cols = raw.columns + [None] * (3 - len(raw.columns))
        fields = [
            (q(c) if c else F.lit(None).cast("string")).alias(f"field_{i + 1}")
            for i, c in enumerate(cols[:3])
        ]
        frames.append(
            raw.select(F.monotonically_increasing_id().alias("_pos"), *fields).select(
                F.lit(name).alias("report"),
                F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"),
                "field_1", "field_2", "field_3",
            )
        )
    return frames[0].unionByName(frames[1])


def report_csv_export(
    spark: SparkSession, orders: DataFrame, products: DataFrame, report_dir: str
) -> DataFrame:
    """Write both reports as CSV and return their data lines read back."""
    export_reports(orders, products, report_dir)
    return report_lines(spark, report_dir)


def table_append_padded(store: TableStore, header: DataFrame, name: str, split_date: str = "2023-01-01") -> DataFrame:
    """Store early headers in replace mode, then append the rest without ``Comment``.

    Appending matches columns by name and pads the missing one with NULL; the
    table keeps its schema and column order.
    """
    early = q("OrderDate") < F.lit(split_date).cast("timestamp_ntz")
    store.write(header.where(early), name, "replace")
    later = header.where(~F.coalesce(early, F.lit(False))).drop("Comment")
    return store.write(later, name, "append")


def table_write_no_clobber(store: TableStore, first: DataFrame, second: DataFrame, name: str) -> DataFrame:
    """Write ``first`` in fail-if-exists mode, then show a second write under the name fails.

    Returns the stored table, which still holds exactly ``first``.
    """
    store.write(first, name, "fail")
    try:
        store.write(second, name, "fail")
    except TableExistsError:
        return store.read(name)
    raise AssertionError(f"writing {name} twice in fail mode did not fail")


def _lines_with_headers(lines: DataFrame, header: DataFrame) -> DataFrame:
    return sales.publish_orders(lines, header)


def _one_per_line(lines: DataFrame) -> DataFrame:
    return relational.latest_version(lines, ["SalesOrderDetailID"], "ModifiedDate")


def publish_orders_current(lines: DataFrame, header: DataFrame) -> DataFrame:
    """One row per line id with the header columns of its order's latest version."""
    return _lines_with_headers(_one_per_line(lines), sales.header_latest_version(header))


# The merged table is stored in parts of so many order ids.  Ids rise with the order date,
# so a later batch touches the newest parts and a few older ones.
ORDERS_PER_PART = 10_000
PART = "order_range"


def _part(orders_per_part: int) -> Column:
    return F.floor(q("SalesOrderID") / orders_per_part).alias(PART)


def merge_order_lines(
    store: TableStore,
    name: str,
    new_lines: DataFrame,
    new_headers: DataFrame,
    all_headers: DataFrame,
    orders_per_part: int = ORDERS_PER_PART,
) -> DataFrame:
    """Merge a batch of lines and header versions into the stored table ``name`` by line id.

    A line id seen again replaces its row, and every line gets its order's newest header
    version.  Only the parts of the table that hold orders of the batch are read whole and
    replaced; of the others only the line ids are read, to find lines that changed orders.
    """
    current = store.read(name)
    part = _part(orders_per_part)
    seen_again = current.select(PART, "SalesOrderDetailID").join(
        new_lines.select("SalesOrderDetailID").distinct(), on="SalesOrderDetailID", how="left_semi"
    )
    touched = new_lines.select(part).unionByName(new_headers.select(part)).unionByName(seen_again.select(PART))
    # One number for each part, far fewer than orders.
    changed = sorted(r[0] for r in touched.distinct().collect())
    if not changed:
        return current.drop(PART)
    earlier = (
        current.where(q(PART).isin(changed))
        .join(new_lines.select("SalesOrderDetailID").distinct(), on="SalesOrderDetailID", how="left_anti")
        .select(*new_lines.columns)
    )
    lines = earlier.unionByName(_one_per_line(new_lines))
    latest = sales.header_latest_version(all_headers.where(part.isin(changed)))
    merged = _lines_with_headers(lines, latest).withColumn(PART, part)
    return store.write_parts(merged, name, PART, changed).drop(PART)


def publish_orders_merge(
    store: TableStore,
    detail: DataFrame,
    header: DataFrame,
    name: str = "publish_orders_merge",
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Publish lines and headers written before ``cutoff``, then merge the later ones in."""
    before = q("ModifiedDate") < F.lit(cutoff).cast("timestamp_ntz")
    first = publish_orders_current(detail.where(before), header.where(before))
    store.write_parts(first.withColumn(PART, _part(ORDERS_PER_PART)), name, PART)
    return merge_order_lines(store, name, detail.where(~before), header.where(~before), header)
