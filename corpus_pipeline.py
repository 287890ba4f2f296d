"""From raw documents to token-id files: the stages of a training corpus.

Each stage is a function of ``(spark, docs, source_dir)``.  ``run`` writes what a
stage returns as Parquet and gives the next stage the table read back, so a lost
executor never sends the run back by more than one stage.  All stages but the last
keep the columns of ``docs``, whatever they are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, stored, work_folder
from cadence.llm.decontamination import contaminated
from cadence.llm.jaccard_join import jaccard_components
from cadence.llm.language import UNKNOWN, learn, predict
from cadence.llm.mixing import mix_documents
from cadence.llm.token_files import encode_documents, tokenizer_settings

# A document stays if its words are of one language with at least this mean probability.
LEAST_LANGUAGE_SCORE = 0.5


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(row, doc)``: every document with a number that no two share.

    Such numbers depend on how Spark splits the files when it reads them, so the
    numbered documents are stored, and each stage reads them from there.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    return stored(rows, f"{work_folder(spark, 'numbered')}/rows")


def _texts(rows: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with the row numbers as ids."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops texts without words or without one prevailing language.

    Without any labelled text there is nothing to judge by, and the stage fails.
    """
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), "text")
    model = learn(docs)
    if model is None and not docs.isEmpty():
        raise ValueError("no document has a known language to learn from")
    labelled = predict(whole, model)
    return labelled.where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    ).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    rows = _numbered(spark, docs)
    groups = jaccard_components(_texts(rows), work_folder(spark, "near-copies"), n=5, percent=80)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = _numbered(spark, docs)
    found = contaminated(
        _texts(rows), read_table(spark, source_dir, "benchmark"), work_folder(spark, "leaks")
    )
    leaks = found.select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes each source by its weight; a document may come twice or not at all."""
    return mix_documents(docs, work_folder(spark, "mix"))


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Writes the documents as token-id files and returns their catalogue."""
    catalogue, _ = encode_documents(docs, tokenizer_settings(), work_folder(spark, "tokens"))
    return catalogue


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; the catalogue of the token-id files."""
    docs, folder = read_table(spark, source_dir, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), f"{folder}/{number}")
    return docs
