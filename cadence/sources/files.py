"""Reading raw sales files and exporting reports.

Raw files arrive as Parquet (ids typed, everything else text) or as CSV with a
header row.  Either way the reader turns the usual missing-value tokens into
NULL in one projection and leaves every other value, the column order and the
column types alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.sources.versions import exists, names_in, new_run, remove_folder, replace_file

# Texts that mean "missing" in any column of a raw file: the empty string and
# the usual spellings of NA, NULL and NaN.  Matching is exact and case-sensitive.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The three raw sales files, by logical name.
SALES_FILES: tuple[str, ...] = ("products", "sales_order_header", "sales_order_detail")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_missing_tokens(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens into NULL in every string column; other columns pass through.

    Each column's rule is one SQL expression, so building the projection costs
    one call into the JVM per column however many tokens there are.
    """
    listed = ", ".join(_sql_text(t) for t in tokens)
    cols = []
    for field in df.schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, T.StringType):
            cols.append(F.expr(f"CASE WHEN {name} IN ({listed}) THEN NULL ELSE {name} END").alias(field.name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def _csv_as_text(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    tokens: Iterable[str] = MISSING_TOKENS,
    keep_text: Iterable[str] = (),
    multiline: bool = False,
    infer: bool = True,
) -> DataFrame:
    """Read a CSV file with a header: tokens become NULL, then column types are inferred.

    Every column is first read as text so that dates and account numbers are
    never reinterpreted by the CSV reader.  Types are then picked from all
    values in a single aggregate pass (see ``infer_column_types``); columns named
    in ``keep_text`` stay text.  ``multiline`` allows quoted line breaks, at the
    cost of reading each file in one task.
    """
    df = _csv_as_text(spark, path, multiline)
    df = null_missing_tokens(df, tokens)
    if not infer:
        return df
    from cadence.operators.profile import apply_inferred_types, infer_column_types

    skip = set(keep_text)
    candidates = [c for c in df.columns if c not in skip]
    types = infer_column_types(df, candidates)
    return apply_inferred_types(df, types)


# The one column that is a timestamp in every raw file and that typing leaves alone.
WRITTEN_AT = "ModifiedDate"


def source_format(spark: SparkSession, source_dir: str, name: str) -> str:
    """``csv`` if the raw file ``name`` is there as CSV only, else ``parquet``."""
    found = [exists(spark, f"{source_dir.rstrip('/')}/{name}.{fmt}") for fmt in ("parquet", "csv")]
    return "csv" if found == [False, True] else "parquet"


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """One raw file ``<source_dir>/<name>.<fmt>`` exactly as given, missing-value tokens included.

    Without ``fmt`` it is the format the file is there in.  A CSV file may be a folder of
    part files.  Its fields may hold line breaks, so each part is read by one task, and
    they are read as text, but for the time a row was written.
    """
    fmt = fmt or source_format(spark, source_dir, name)
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        df = _csv_as_text(spark, path, multiline=True)
        if WRITTEN_AT not in df.columns:
            return df
        fail = F.raise_error(F.concat(F.lit(f"{WRITTEN_AT} is no timestamp: "), F.col(WRITTEN_AT)))
        parsed = F.coalesce(F.col(WRITTEN_AT).try_cast("timestamp_ntz"), F.when(F.col(WRITTEN_AT).isNotNull(), fail))
        return df.withColumn(WRITTEN_AT, parsed.cast("timestamp_ntz"))
    raise ValueError(f"unsupported raw file format: {fmt}")


def read_raw(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str | None = None,
    tokens: Iterable[str] = MISSING_TOKENS,
) -> DataFrame:
    """One raw file with missing-value tokens turned into NULL; see ``read_source``."""
    return null_missing_tokens(read_source(spark, source_dir, name, fmt), tokens)


def read_raw_tables(
    spark: SparkSession,
    source_dir: str,
    names: Iterable[str] = SALES_FILES,
    fmt: str | None = None,
) -> dict[str, DataFrame]:
    """The raw sales files by logical name, tokens turned into NULL."""
    return {n: read_raw(spark, source_dir, n, fmt) for n in names}


def _plain_decimal(c: Column, dtype: T.DataType) -> Column:
    # Doubles print in exponent form past 10^7; export them as plain decimals
    # with at least one fractional digit (20.0, 14005242.9752, 0.0000001).
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        digits = F.regexp_replace(c.try_cast("decimal(38,18)").cast("string"), r"0+$", "")
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(
            F.coalesce(F.regexp_replace(digits, r"\.$", ".0"), c.cast("string"))
        )
    return c


def _csv_text(df: DataFrame) -> DataFrameWriter:
    """A writer for CSV with a header that keeps every text as it is.

    NULL is an empty field, quotes are doubled and numbers are plain decimals.
    """
    cols = [
        _plain_decimal(F.col(f"`{f.name}`"), f.dataType).alias(f.name)
        for f in df.schema.fields
    ]
    return (
        df.select(*cols).write.option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", "")
        .option("emptyValue", '""')
        # The writer trims blanks by default; text must round-trip exactly.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


# A CSV file whose fields hold line breaks can only be read by one task, so a large table needs many.
ROWS_PER_CSV_FILE = 250_000


def csv_dump(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a table as CSV to the new folder ``path``, with at most ``ROWS_PER_CSV_FILE`` rows in a file.

    Each task writes the rows it has.  Only if a number of ``files`` is asked for, the rows are shuffled.
    """
    # Timestamps are written with the fraction they have, and none if they have none.
    texts = {
        f.name: F.col(f"`{f.name}`").cast("string") for f in df.schema.fields
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
    }
    rows = df.withColumns(texts)
    _csv_text(rows.repartition(files) if files else rows).option("maxRecordsPerFile", ROWS_PER_CSV_FILE).csv(path)


def stage_report(df: DataFrame, path: str, run: str) -> None:
    """Write a small report beside the current one under ``path``; ``show_report`` replaces that."""
    _csv_text(df.coalesce(1)).csv(f"{path}/_next_{run}")


def show_report(spark: SparkSession, path: str, run: str) -> None:
    """Replace the report under ``path`` by the one staged by ``run``, in one step; again changes nothing."""
    for name in names_in(spark, f"{path}/_next_{run}"):
        if name.startswith("part-"):
            replace_file(spark, f"{path}/_next_{run}/{name}", f"{path}/report.csv")


def staged_runs(spark: SparkSession, path: str) -> list[str]:
    """The runs whose report is written beside that under ``path`` but not shown."""
    staged = (n for n in names_in(spark, path) if n.startswith("_next_"))
    return [n[6:] for n in staged if any(f.startswith("part-") for f in names_in(spark, f"{path}/{n}"))]


def csv_export(df: DataFrame, path: str) -> None:
    """Write a small report as the only CSV file in the folder ``path``, with a header row.

    The older report stays until the new one is complete and is then replaced.
    """
    run = new_run()
    stage_report(df, path, run)
    show_report(df.sparkSession, path, run)
    remove_folder(df.sparkSession, f"{path}/_next_{run}")
