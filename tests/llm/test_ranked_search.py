"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cadence.llm import ranked_search
from cadence.llm.common import work_folder
from cadence.llm.impact_tree import ImpactTree

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, score string, rank long"


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(bags), sum(sum(b.values()) for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    found = set()
    for item in {i for i, _ in items}:
        scores = []
        for doc, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in {t for i, text in items if i == item for t in terms(text)} if t in bag
            ), doc))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return found


def test_ranks_like_scoring_every_document(spark):
    """Odd rows: null, empty, very long and equal texts, null ids, a query id on two rows."""
    random = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)] + ["Élan", "élan", "x", "X", "日本", "a_b"]
    common = 1 / np.arange(1, len(words) + 1)
    texts = [", ".join(random.choice(words, random.integers(1, 40), p=common / common.sum())) for _ in range(150)]
    texts += [texts[0], texts[0], None, "", "...", "w1 " * 60_000 + "w40", "W1 w2\x00w3"]
    docs = [*enumerate(texts), (None, texts[1])]
    items = [(1, texts[0]), (2, "w3 w3 W40!"), (2, "élan"), (3, None), (4, "unseen"), (5, " ".join(words)), (None, "w7")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    for k, block in ((7, 200_000), (1000, 20)):
        rows = ranked_search.rank_documents(table, asked, work_folder(spark, "search"), k, block).collect()
        assert {tuple(r) for r in rows} == by_hand(docs, items, k) and len({(r.item_id, r.rank) for r in rows}) == len(rows)


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    for asked in (items, some):
        assert ranked_search.rank_documents(docs, asked, work_folder(spark, "search")).collect() == []


@given(st.dictionaries(st.tuples(st.integers(0, 40), st.integers(0, 70)), st.integers(1, 2**32 - 1), min_size=1), st.integers(1, 5))
def test_tree_finds_the_best_columns(points, k):
    rows, columns = (np.array(x) for x in zip(*points))
    tree = ImpactTree(rows, columns, np.array(list(points.values())))
    asked = np.unique(rows)[::2]
    sums = Counter()
    for (row, column), impact in points.items():
        if row in asked:
            sums[column] += int(row + 1) * impact
    found = dict(zip(*(a.tolist() for a in tree.best(asked, asked + 1, k))))
    least = sorted(sums.values(), reverse=True)[: k][-1]
    assert found == {c: s for c, s in sums.items() if s >= least}
