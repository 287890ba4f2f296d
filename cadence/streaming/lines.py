"""Order lines as a stream: continuous publishing and running reports.

Line files land in a folder over time; each job reads them with Structured
Streaming (one or more files per micro-batch), types every line with the same
casts as the batch store step, and joins it to the order headers and products,
which are read whole as static tables.

Exactly-once across restarts comes from Spark's checkpoint (which files each
micro-batch covered) together with sinks that are idempotent per batch:

* ``publish_order_lines`` appends to a Parquet file sink, whose own commit log
  makes a re-run batch overwrite rather than duplicate its files;
* the running reports keep their totals in the state store and republish the
  whole (small) result after every micro-batch with an overwrite, so replaying
  a batch cannot count a line twice.

Running totals are kept per (order year, ``ProductID``), not per colour or
category: product attributes are attached to the small state snapshot, so a
product on a large share of the lines never funnels them through one task and
a product row repeated in the master multiplies its lines exactly as in the
batch reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadence.functions.expressions import extract_year, line_extended_price
from cadence.operators import relational
from cadence.operators.relational import q
from cadence.plans import reports, sales
from cadence.sources.files import null_missing_tokens


@dataclass(frozen=True)
class StreamSource:
    """Where line files land and how many to take per micro-batch."""

    folder: str
    file_glob: str = "*.parquet"
    files_per_batch: int | None = None


def read_line_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Typed order lines from the landing folder, as a streaming ``DataFrame``.

    The file schema is taken from the files already landed, read once on the
    driver; a streaming file source needs it fixed up front.
    """
    schema = (
        spark.read.option("pathGlobFilter", source.file_glob).parquet(source.folder).schema
    )
    reader = spark.readStream.schema(schema).option("pathGlobFilter", source.file_glob)
    if source.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.files_per_batch)
    raw = null_missing_tokens(reader.parquet(source.folder))
    return sales.store_sales_order_detail(raw)


def static_side(df: DataFrame) -> DataFrame:
    """A static input of a stream-static join, typed once and checkpointed.

    Spark re-evaluates the static side of a stream-static join in every
    micro-batch; checkpointing it to the shared checkpoint folder means each
    batch scans stored typed rows instead of parsing the raw file again.
    """
    return df.checkpoint(eager=True)


def _run(query_builder: Callable[[], StreamingQuery]) -> None:
    query = query_builder()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")


def publish_order_lines(
    lines: DataFrame, header: DataFrame, output: str, checkpoint: str
) -> None:
    """Append every arriving line, joined to its headers and extended, to ``output``.

    Runs until every landed file is processed (``availableNow``) and can be
    started again later: the checkpoint makes it resume after the last
    committed micro-batch.  A strict-cast failure in a line stops the stream.
    """
    published = sales.publish_orders(lines, header)

    def start() -> StreamingQuery:
        return (
            published.writeStream.format("parquet")
            .option("path", output)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )

    _run(start)


def _dated_lines(lines: DataFrame, header: DataFrame) -> DataFrame:
    # Lines with their order year and lead time; repeated header rows
    # multiply a line and a line without a header gets NULLs.
    heads = sales.with_lead_time(header).select(
        "SalesOrderID", extract_year("OrderDate").alias("year"), "LeadTimeInBusinessDays"
    )
    priced = lines.select(
        "SalesOrderID", "ProductID",
        line_extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount").alias(reports.PRICE),
    )
    return relational.join_with_suffix(priced, heads, "SalesOrderID", how="left")


def running_totals(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Streaming per-(year, product) totals: revenue, lines, lead-time sum and count."""
    lead = q("LeadTimeInBusinessDays")
    return (
        _dated_lines(lines, header)
        .groupBy("year", "ProductID")
        .agg(
            F.sum(reports.PRICE).alias("revenue"),
            F.count(F.lit(1)).alias("line_rows"),
            F.sum(lead.cast("bigint")).alias("lead_sum"),
            F.count(lead).alias("lead_lines"),
        )
    )


def run_report(
    lines: DataFrame,
    header: DataFrame,
    publish: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
) -> None:
    """Keep running totals and, after every micro-batch, republish ``publish(totals)``.

    ``publish`` turns the full snapshot of per-(year, product) totals into the
    report; the report replaces ``output`` whole, so a replayed batch rewrites
    the same result.
    """

    def write_snapshot(snapshot: DataFrame, batch_id: int) -> None:
        publish(snapshot).write.mode("overwrite").parquet(output)

    def start() -> StreamingQuery:
        return (
            running_totals(lines, header).writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(write_snapshot)
            .trigger(availableNow=True)
            .start()
        )

    _run(start)


def revenue_by_year_colour_from_totals(products: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def publish(totals: DataFrame) -> DataFrame:
        dim = products.select("ProductID", "Color")
        agg = totals.join(dim, on="ProductID", how="left").groupBy("year", "Color").agg(
            F.sum("revenue").alias("revenue"), F.sum("line_rows").alias("line_rows")
        )
        return agg.select(
            "year", "Color",
            F.coalesce(q("revenue"), F.lit(0).cast(reports.MONEY)).cast(reports.MONEY).alias("revenue"),
            q("line_rows").cast("bigint").alias("line_rows"),
        )

    return publish


def top_colour_by_year_from_totals(products: DataFrame) -> Callable[[DataFrame], DataFrame]:
    by_colour = revenue_by_year_colour_from_totals(products)

    def publish(totals: DataFrame) -> DataFrame:
        agg = by_colour(totals).where(q("year").isNotNull())
        top = relational.top_per_group(
            agg, ["year"], [q("revenue").desc(), q("Color").asc_nulls_last()]
        )
        return top.select("year", "Color", q("revenue").cast("double").alias("revenue"))

    return publish


def lead_time_by_category_from_totals(products: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def publish(totals: DataFrame) -> DataFrame:
        dim = products.select("ProductID", "ProductCategoryName")
        agg = totals.join(dim, on="ProductID", how="left").groupBy("ProductCategoryName").agg(
            F.sum("lead_sum").alias("lead_sum"), F.sum("lead_lines").alias("lead_lines")
        )
        mean = F.when(
            q("lead_lines") > 0, q("lead_sum").cast("double") / q("lead_lines").cast("double")
        )
        return agg.select("ProductCategoryName", mean.alias("average_lead_time"))

    return publish


def wall_clock_instant(c: str):
    """A TIMESTAMP_NTZ as the instant with the same wall-clock time in UTC.

    Watermarks need an instant; reading the wall clock as UTC keeps days
    aligned with calendar days whatever the session time zone is.
    """
    col = F.col(c)
    seconds = (
        F.unix_date(F.to_date(col)).cast("bigint") * 86400
        + F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)
    )
    return F.timestamp_seconds(seconds)


def daily_revenue(
    lines: DataFrame, lateness: str, output: str, checkpoint: str
) -> None:
    """Revenue per day of line write time, each day closed once ``lateness`` has passed.

    Event time is the line's ``ModifiedDate``.  A day is emitted once, when the
    watermark (latest write time seen minus ``lateness``) passes its end; lines
    arriving for a closed day are dropped.  Days still open when the landed
    files run out stay in the state until later files close them.
    """
    priced = lines.select(
        wall_clock_instant("ModifiedDate").alias("written"),
        line_extended_price("OrderQty", "UnitPrice", "UnitPriceDiscount").alias(reports.PRICE),
    )
    day_of = F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    days = (
        priced.withWatermark("written", lateness)
        .groupBy(F.window("written", "1 day"))
        .agg(F.sum(reports.PRICE).alias("revenue"), F.count(F.lit(1)).alias("line_rows"))
        .select(
            day_of.alias("day"),
            F.coalesce(q("revenue"), F.lit(0).cast(reports.MONEY)).cast(reports.MONEY).alias("revenue"),
            "line_rows",
        )
    )

    def start() -> StreamingQuery:
        return (
            days.writeStream.format("parquet")
            .option("path", output)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )

    _run(start)
