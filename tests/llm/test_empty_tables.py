"""Jobs on empty tables return no rows, with the columns they always have."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cadence.llm import (
    conversations, decontamination, jaccard_join, katz, language, mixing, personal_data, quality, quality_network,
    ranked_search, token_files, warc,
)

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
JOBS = [
    warc.archive_pages, conversations.training_chats, mixing.source_mix, language.document_languages,
    personal_data.document_personal_data, quality.document_quality, jaccard_join.near_copies,
    decontamination.benchmark_leaks, token_files.token_files, katz.document_scores, ranked_search.documents_for_benchmark,
    quality_network.document_scores, corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, kind in TABLES.items():
        spark.createDataFrame([], kind).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: f"{job.__module__.rpartition('.')[2]}.{job.__name__}")
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    found = job(spark, empty_tables)
    assert found.collect() == [] and found.columns
