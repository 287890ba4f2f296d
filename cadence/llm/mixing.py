"""Mixes sources of documents to target weights by weighted fair queueing.

Every source is a queue of shuffled documents, served up to ``repeats`` times.  A
document's virtual finish time is the number of words of its source up to its end,
divided by the weight of the source.  Taking documents in the order of these times
until the word budget is spent gives each source its weighted share; a source that
runs out leaves its share to the others.  A document in service when the budget
ends is taken in part.

Null texts have no words and are never taken; a null source is a source of its own
and comes last.  Repeated rows are documents of their own.  The shuffle depends on
ids and texts alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, stored, work_folder
from cadence.llm.ordering import running_total
from cadence.llm.words import word_counts

WEIGHTS = (5, 2, 1)
BUDGET_PERCENT = 150
REPEATS = 2


def document_sizes(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``(row, doc_id, source, size, shuffle)``; ``row`` numbers the rows unless they have a number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(word_counts(batch.column(4)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sizes], ["row", "doc_id", "source", "shuffle", "size"])

    return docs.select(
        (F.monotonically_increasing_id() if row is None else row).alias("row"), "doc_id", "source",
        F.xxhash64("doc_id", "text").alias("shuffle"), "text",
    ).mapInArrow(count, "row long, doc_id long, source string, shuffle long, size long")


def weighted_sources(sizes: DataFrame, weights: tuple[float, ...], folder: str) -> DataFrame:
    """``(source, source_size, weight)``; weights repeat over sources by code point."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1).cast("long"))
    numbered = running_total(totals, "one", [F.col("source").asc_nulls_last()], f"{folder}/sources")
    listed = F.array(*(F.lit(float(w)) for w in weights))
    return numbered.select(
        "source", "source_size",
        F.element_at(listed, (F.col("before") % len(weights) + 1).cast("int")).alias("weight"),
    )


def budget_level(sources: DataFrame, budget: float, repeats: int) -> float | None:
    """The virtual time at which ``budget`` words are served; None if all run out.

    At each step the sources that have run out by the time found so far are set
    aside and the rest share what is left; the time only grows.
    """
    level = 0.0
    while True:
        spent = F.col("source_size") * repeats <= F.col("weight") * level
        used, weight = sources.agg(
            F.sum(F.when(spent, F.col("source_size") * repeats)), F.sum(F.when(~spent, F.col("weight")))
        ).first()
        if not weight:
            return None
        found = max(level, (budget - (used or 0)) / weight)
        if found == level:
            return level
        level = found


def schedule(
    docs: DataFrame, folder: str, weights: tuple[float, ...] = WEIGHTS,
    budget_percent: int = BUDGET_PERCENT, repeats: int = REPEATS, row: Column | None = None,
) -> DataFrame:
    """Every document with its source's ``target`` and the words ``taken`` from it.

    ``finish`` is its first virtual finish time; a later serving ends one
    ``source_size / weight`` after the one before.
    """
    sizes = stored(document_sizes(docs, row), f"{folder}/sizes")
    sources = stored(weighted_sources(sizes, weights, folder), f"{folder}/weights")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = budget_level(sources, total * budget_percent / 100, repeats)
    most = F.col("source_size").cast("double") * repeats
    sources = sources.withColumn(
        "target", most if level is None else F.least(most, F.col("weight") * F.lit(level))
    )
    queued = running_total(
        sizes, "size", [F.col("source").asc_nulls_last(), F.col("shuffle"), F.col("row")], f"{folder}/queues"
    )
    starts = queued.groupBy("source").agg(F.min("before").alias("source_start"))
    sources = stored(
        sources.join(starts.withColumnRenamed("source", "other"), F.expr("source <=> other")).drop("other"),
        f"{folder}/targets",
    ).withColumnRenamed("source", "other")
    served = " + ".join(
        f"greatest(0, least(size, cast(round(target) as long) - start - {k} * source_size))" for k in range(repeats)
    )
    return (
        queued.join(sources, F.expr("source <=> other")).drop("other")
        .withColumn("start", F.col("before") - F.col("source_start"))
        .withColumn("taken", F.expr(served))
        .withColumn("finish", (F.col("start") + F.col("size")) / F.col("weight"))
    )


def mix_documents(docs: DataFrame, folder: str, **settings) -> DataFrame:
    """The documents of the mix in its order, whole, with the columns of ``docs``.

    A document comes once for each time that at least half of it is taken.
    """
    # Numbers depend on how the files are split on reading, so they are stored with the rows.
    rows = stored(docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row")
    ), f"{folder}/rows")
    texts = rows.select("doc.doc_id", "doc.source", "doc.text", F.col("row").alias("number"))
    planned = schedule(texts, folder, **settings, row=F.col("number")).where("taken > 0").select(
        "row", F.col("finish").alias("first_finish"), (F.col("source_size") / F.col("weight")).alias("lap"),
        F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"),
    ).where("copies > 0")
    return (
        rows.join(planned, "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
        .orderBy(F.col("first_finish") + F.col("copy") * F.col("lap"), "row")
        .select("doc.*")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes from each document, in the order of virtual finish times."""
    planned = schedule(read_table(spark, source_dir, "documents"), work_folder(spark, "mix"))
    return planned.orderBy("finish", "row").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish"
    )
