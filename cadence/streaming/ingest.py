"""Incremental refresh from raw file batches that land over time.

Each raw file arrives as a sequence of batch files in its own landing folder
(``<landing>/products``, ``<landing>/sales_order_header``,
``<landing>/sales_order_detail``).  A run picks up every batch file not yet
processed, appends its rows to the ``raw_`` and ``store_`` tables, and then
rebuilds the ``publish_`` tables and both reports from the stored tables.

Which files were processed is tracked by Structured Streaming's checkpoint
(``availableNow`` trigger: process what has landed, then stop).  Each
micro-batch writes its rows into a folder of its own, ``batch_id=<n>``, in
overwrite mode; if a run stops after writing but before the checkpoint
commits, the next run replays the same batch id with the same files and
replaces the folder, so no row is stored twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadence.plans import pipeline, sales
from cadence.sources.files import SALES_FILES, null_missing_tokens
from cadence.sources.store import COMPRESSION, TableStore

BATCH_COLUMN = "batch_id"


def ingest_landed_batches(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Append every newly landed batch of each raw file to its ``raw_`` and ``store_`` tables.

    The three files are independent streams and run side by side.
    """
    queries: list[tuple[str, StreamingQuery]] = []
    for name in SALES_FILES:
        folder = f"{landing_dir.rstrip('/')}/{name}"
        schema = spark.read.option("recursiveFileLookup", True).parquet(folder).schema
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(folder)
        raw_loc = store.location(f"raw_{name}")
        typed_loc = store.location(f"store_{name}")
        spec = sales.SPECS[name]

        def write_batch(batch: DataFrame, batch_id: int, raw_loc=raw_loc, typed_loc=typed_loc, spec=spec) -> None:
            raw = null_missing_tokens(batch)
            raw.write.mode("overwrite").parquet(f"{raw_loc}/{BATCH_COLUMN}={batch_id}", compression=COMPRESSION)
            typed = sales.store_table(raw, spec)
            typed.write.mode("overwrite").parquet(f"{typed_loc}/{BATCH_COLUMN}={batch_id}", compression=COMPRESSION)

        queries.append((name, (
            stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .trigger(availableNow=True)
            .start()
        )))
    failures = []
    for name, query in queries:
        try:
            query.awaitTermination()
        except Exception as error:
            failures.append(f"{name}: {error}")
            continue
        if query.exception() is not None:
            failures.append(f"{name}: {query.exception()}")
    if failures:
        raise RuntimeError("ingest failed: " + "; ".join(failures))


def incremental_refresh(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    report_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest newly landed batches, then rebuild the published tables and reports.

    Returns (table_name, row_count) for the eight tables, as the full refresh
    does; after the last batch every table equals a full refresh over the
    whole files.
    """
    ingest_landed_batches(spark, landing_dir, store, checkpoint_dir, files_per_batch)
    filled = [f"{layer}_{name}" for layer in ("raw", "store") for name in SALES_FILES]
    stored = {name: store.show_folder(name, BATCH_COLUMN) for name in filled}
    stored.update(pipeline.publish(store, stored))
    pipeline.export_reports(stored["publish_orders"], stored["publish_product"], report_dir)
    return pipeline.table_counts(spark, {n: stored[n] for n in pipeline.REFRESH_TABLES})
