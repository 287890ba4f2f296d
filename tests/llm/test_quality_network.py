"""The quality network on made-up texts: held-out accuracy, word hashing and odd rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadence.llm import quality_network as network

WORDS = "the of and river stone light under green cloud seven paper table morning winter letter a in".split()
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB1é .,!\n\t", max_size=30)), max_size=8), st.integers(0, 3))
def test_words_are_hashed_alike_wherever_they_stand(texts, skip):
    hasher = network.WordHasher()
    buckets, ends = hasher(pa.array(texts, pa.string())[skip:])
    want = [TOKEN.findall((t or "").encode()) for t in texts[skip:]]
    assert ends.tolist() == np.cumsum([len(w) for w in want]).tolist()
    alone = {w: hasher(pa.array([w.decode()]))[0].tolist() for text in want for w in text}
    assert buckets.tolist() == [b for text in want for w in text for b in alone[w]]


def test_very_long_texts_and_words_count_whole():
    hasher = network.WordHasher()
    long = "ab " * 600_000
    buckets, ends = hasher(pa.array([long, "c" * 3_000_000 + " ab", "x"]))
    assert ends.tolist() == [600_000, 600_002, 600_003] and len(set(buckets[:600_000].tolist() + [buckets[-2]])) == 1
    vectors = np.random.default_rng(1).normal(size=(network.BUCKETS, network.SIZE)).astype(np.float32)
    rows = network.pooled(pa.array([long, "", "ab"]), hasher, vectors)
    assert np.allclose(rows[0, : 2 * network.SIZE], rows[2, : 2 * network.SIZE], atol=1e-3) and not rows[1].any()


def made_up_texts(spark, n=600):
    """Made-up texts; every third is marked bad and is noise or one word again and again."""
    random = np.random.default_rng(6)
    rows = []
    for i in range(n):
        words = random.choice(WORDS, random.integers(20, 60))
        bad = i % 3 == 0
        text = " ".join(w + "#$" for w in words) if bad and i % 2 else " ".join([words[0]] * len(words)) if bad else " ".join(words) + "."
        rows.append((i, text, int(not bad)))
    docs = spark.createDataFrame([(i, t, 0.5, 1) for i, t, _ in rows] + [(None, "the", 0.1, 1), (n, None, 0.1, 1), (n + 1, "", 0.1, 1)], "doc_id long, text string, score double, label long")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows] + [(None, 1, 0), (1, None, 0), (5, rows[5][2], 0)], "doc_id long, quality int, toxic int")
    return docs.repartition(3), labels, rows


def test_held_out_texts_are_told_apart(spark):
    docs, labels, rows = made_up_texts(spark)
    vectors = network.word_vectors(docs)
    assert np.array_equal(vectors, network.word_vectors(docs.repartition(5)))
    net = network.train(docs, labels, F.col("doc_id") % 4 != 1, vectors)
    scores = {r.doc_id: r.score for r in network.score(docs, vectors, net).collect()}
    assert len(scores) == len(rows) + 3 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i % 4 == 1]
    assert np.mean(right) > 0.97
    # Calibrated: the mean probability is near the share of good texts.
    assert abs(np.mean([scores[i] for i, *_ in rows]) - 2 / 3) < 0.05


def test_without_labels_or_texts(spark):
    docs, labels, _ = made_up_texts(spark, 6)
    vectors = network.word_vectors(docs)
    for known, want in ((labels.limit(0), 0.5), (labels.where("quality = 1"), 0.99)):
        net = network.train(docs, known, F.lit(True), vectors)
        assert {round(r.score, 6) for r in network.score(docs, vectors, net).collect()} == {want}
    empty = docs.limit(0)
    assert network.score(empty, network.word_vectors(empty), net).collect() == []
