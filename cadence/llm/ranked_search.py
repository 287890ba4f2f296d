"""Ranks all documents for each of many queries with a K2-treap over terms and documents.

Tasks build a tree for each run of documents (see ``impact_tree``), search it for all
queries and keep the best documents of their runs; these few rows are then ranked.
Only terms that a query holds get a row of the grid.  Queries with very many terms
between them are answered in blocks of about ``BLOCK_TERMS`` terms, which bounds the
vocabulary that tasks hold.

Rows of queries with the same id are one query with the terms of all.  Queries without
a term that occurs get no rows.  Documents with a null id are left out; null texts have
no terms.  Repeated documents each count and each get a rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, stored, work_folder
from cadence.llm.impact_tree import ImpactTree
from cadence.operators.relational import top_per_group

BEST = 50
BLOCK_TERMS = 200_000

# Impacts grow with a term's count and fall with the document's length against the mean.
SCALE, COUNT_WEIGHT, LENGTH_WEIGHT, LENGTH_SHARE = 1_000_000_000, 1000, 20, 50

_TREE_POINTS = 2_000_000
_BATCH_WORDS = 1_000_000

# ASCII letters and digits and all other characters beyond ASCII make up terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_terms(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def query_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)``, each pair once."""
    words = F.split(F.translate("text", _UPPER, _LOWER), SEPARATORS)
    return items.select("item_id", F.explode(F.array_remove(words, "")).alias("term")).distinct()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's ``length`` in terms, and the ``terms`` of the vocabulary in it with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(ids: list[int], found: list[np.ndarray], lengths: list[int]) -> pa.RecordBatch:
        words = np.concatenate(found)
        doc = np.repeat(np.arange(len(ids)), [len(f) for f in found])
        keys, counts = np.unique(doc[words >= 0] << 32 | words[words >= 0], return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(ids) + 1) << 32).astype(np.int32)
        lists = (
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
            for values in (keys & 0xFFFFFFFF, counts)
        )
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        ids, found, lengths = [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_terms(text.as_py())
                if not words:
                    continue
                ids.append(doc_id)
                lengths.append(len(words))
                found.append(np.fromiter(map(number, words, repeat(-1)), np.int64, len(words)))
                if sum(lengths[-64:]) > _BATCH_WORDS or len(ids) == 2048:
                    yield rows(ids, found, lengths)
                    ids, found, lengths = [], [], []
        if ids:
            yield rows(ids, found, lengths)

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


def document_counts(counted: DataFrame, size: int) -> np.ndarray:
    """For each of the ``size`` terms the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "docs"])

    found = np.zeros(size, np.int64)
    for row in counted.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toLocalIterator():
        found[row.term] = row.docs
    return found


@dataclass
class Queries:
    """A block of queries: their terms as rows of the grid, and what scores depend on."""

    terms: dict[int | None, np.ndarray]
    weights: np.ndarray
    n_docs: int
    all_terms: int

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        relative = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.n_docs // self.all_terms
        return SCALE * counts // (COUNT_WEIGHT * counts + LENGTH_WEIGHT * relative)


def search(counted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``(item_id, doc_id, score)`` with at least the best ``k`` documents of each query."""
    shared = counted.sparkSession.sparkContext.broadcast(queries)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        none = np.zeros(0, np.int64)
        tops = {item: (none, none) for item in asked.terms}

        def answer(parts: list[tuple[np.ndarray, ...]]) -> None:
            ids, lengths, sizes = (np.concatenate([p[i] for p in parts]) for i in range(3))
            terms, counts = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in (3, 4))
            if not len(terms):
                return
            # Documents with the same commonest term lie side by side, the shorter ones first, so
            # that those in one language and with like impacts share ranges.
            by_count = terms[np.lexsort((counts, np.repeat(np.arange(len(ids)), sizes)))]
            commonest = np.where(sizes > 0, by_count[np.maximum(np.cumsum(sizes) - 1, 0)], -1)
            order = np.lexsort((lengths, commonest))
            column = np.empty(len(ids), np.int64)
            column[order] = np.arange(len(ids))
            tree = ImpactTree(terms, np.repeat(column, sizes), asked.impacts(counts, np.repeat(lengths, sizes)))
            for item, rows in asked.terms.items():
                docs, scores = tops[item]
                least = int(scores[-1]) if len(scores) == k else 1
                columns, sums = tree.best(rows, asked.weights[rows], k, least)
                docs, scores = np.append(docs, ids[order[columns]]), np.append(scores, sums)
                first = np.lexsort((docs, -scores))[:k]
                tops[item] = docs[first], scores[first]

        parts, points = [], 0
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            lists = (batch.column(i).flatten().to_numpy() for i in (2, 3))
            parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), sizes, *lists))
            points += int(sizes.sum())
            if points >= _TREE_POINTS:
                answer(parts)
                parts, points = [], 0
        if parts:
            answer(parts)
        for item, (docs, scores) in tops.items():
            if len(docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(docs), pa.int64()), pa.array(docs), pa.array(scores)], ["item_id", "doc_id", "score"]
                )

    return counted.select("doc_id", "length", "terms", "counts").mapInArrow(best, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, folder: str, k: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the best ``k`` of ``docs`` for each of ``items``.

    Equal scores rank by ``doc_id``.  Work tables go to the new folder ``folder``.
    """
    asked = stored(query_terms(items.select(F.col("item_id").cast("long"), "text")), f"{folder}/queries")
    blocks = max(-(-asked.count() // block_terms), 1)
    answers = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").toArrow()
        vocabulary: dict[bytes, int] = {}
        terms: dict[int | None, list[int]] = {}
        for item, term in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            terms.setdefault(item, []).append(vocabulary.setdefault(term.encode(), len(vocabulary)))
        counted = stored(count_terms(docs, vocabulary), f"{folder}/documents-{block}")
        n_docs, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = document_counts(counted, len(vocabulary))
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
        useful = {item: np.array([t for t in own if holding[t] and weights[t] > 0], np.int64) for item, own in terms.items()}
        queries = Queries({item: own for item, own in useful.items() if len(own)}, weights, n_docs, max(all_terms, 1))
        answers.append(stored(search(counted, queries, k), f"{folder}/best-{block}"))
    ranked = top_per_group(
        reduce(DataFrame.unionByName, answers), ["item_id"], [F.col("score").desc(), F.col("doc_id").asc()], k, "rank"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    docs, items = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return rank_documents(docs, items, work_folder(spark, "ranked-search"))
