"""Results stay the same when the number of cores changes while a job runs.

Spark splits small files by the number of cores, which it takes anew for each read, so
row numbers given on reading differ between two reads.
"""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from cadence.llm import katz, mixing, warc
from cadence.llm.common import stored, work_folder

WORDS = "the of and river stone light under green cloud seven paper table morning winter letter a in".split()
CORES = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture()
def changing_cores(spark, monkeypatch):
    """Every stored table is read and written with another number of cores than the one before."""
    numbers = itertools.cycle([1, 16, 3])
    read = type(spark).read.fget
    write = DataFrame.write.fget

    def change(get):
        def with_other_cores(self):
            spark.conf.set(CORES, str(next(numbers)))
            return get(self)
        return property(with_other_cores)

    monkeypatch.setattr(type(spark), "read", change(read))
    monkeypatch.setattr(DataFrame, "write", change(write))
    yield
    monkeypatch.undo()
    spark.conf.unset(CORES)


def made_up_documents(spark):
    """Made-up texts in files of very unequal size."""
    rows = [(i, " ".join(WORDS[(i * k) % len(WORDS)] for k in range(1, 9 + i % 50)) + f" n{i}", f"s{i % 3}", "en") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    folder = work_folder(spark, "files")
    for at, to in ((0, 2), (2, 60), (60, 61), (61, 90)):
        docs.where(f"doc_id >= {at} and doc_id < {to}").coalesce(1).write.mode("append").parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents"), rows


def test_archives_keep_their_payloads(spark, changing_cores):
    docs, rows = made_up_documents(spark)
    pages = docs.selectExpr("doc_id as page_id", "'u' as url", "if(doc_id % 2 = 0, text, 'same') as html")
    folder = work_folder(spark, "archives")
    found = warc.read_archives(warc.write_archives(warc.mark_revisits(pages, folder), f"{folder}/a")).collect()
    assert Counter(r.record_type for r in found) == {"response": 46, "revisit": 44} and all(r.intact for r in found)
    assert {r.refers_to for r in found if r.record_type == "revisit"} == {1}


def test_scores_belong_to_their_texts(spark, changing_cores):
    docs, rows = made_up_documents(spark)
    folder = work_folder(spark, "scores")
    scored = katz.score(docs.select("doc_id", "text"), *katz.train(docs, folder), folder).collect()
    assert {r.doc_id: r.n_tokens for r in scored} == {i: len(text.split()) + 1 for i, text, *_ in rows}


def test_stages_keep_and_drop_the_right_documents(spark, changing_cores, tmp_path):
    docs, rows = made_up_documents(spark)
    twice = stored(docs.union(docs.where("doc_id < 30 and doc_id % 50 > 20")), f"{work_folder(spark, 'twice')}/in")
    kept = corpus_pipeline.drop_near_copies(spark, twice, "")
    assert Counter(r.doc_id for r in kept.collect()).most_common(1)[0][1] == 1 and kept.columns == docs.columns
    asked = [(1, rows[45][1])]
    spark.createDataFrame(asked, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()}
    assert 45 not in clean and len(clean) > 80
    mixed = mixing.mix_documents(docs, work_folder(spark, "mix")).collect()
    assert {tuple(r) for r in mixed} <= {tuple(r) for r in rows}
    shares = Counter()
    for r in mixed:
        shares[r.source] += len(r.text.split())
    assert shares["s0"] > shares["s2"]
