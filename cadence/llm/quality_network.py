"""Quality scores from random-indexing word vectors and a two-layer network.

A word is a run of letters, digits and non-ASCII characters, or a run of other signs.
Each word has a fixed random index vector; its word vector is the sum of the index
vectors of its neighbours in all texts, labelled or not.  A text is represented by the
mean and the spread of its words' vectors and by how alike neighbours are.  A small network learns labels from these,
and a temperature fitted on rows it has not seen turns its output into probabilities.

Words share ``BUCKETS`` vectors by hash, so the table of vectors has one size whatever
the corpus.  The network learns from at most ``SAMPLE`` labelled rows, picked by hash.

Null texts count as empty.  Rows with a null id are scored but never learnt from;
repeated rows get equal scores.  Without labels of both kinds the share of good
labels (one half without any) is the score of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, stored, work_folder

BUCKETS = 1 << 16
SIZE = 32
REACH = 2
SAMPLE = 10_000
WIDTH = 2 * SIZE + 1
GOOD = 0.3

_BLOCK = 1 << 20
_SLAB = 8
_HIDDEN = 24

_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_VALUE = np.where(_KIND == 0, 0, np.arange(256) + 1).astype(np.uint64)
_FACTOR = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class WordHasher:
    """Turns a column of texts into the buckets of its words."""

    def __init__(self) -> None:
        # The inverse powers make a word's hash independent of where it starts.
        self.up, self.down = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(buckets, ends)``: all words in order, and the number of words up to each text's end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        if data is None or edges[-1] == edges[0]:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        raw = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        kind = _KIND[raw]
        first = np.empty(len(raw), bool)
        first[0] = True
        np.not_equal(kind[1:], kind[:-1], out=first[1:])
        first[edges[:-1][edges[:-1] < len(raw)]] = True
        starts = np.flatnonzero(first & (kind > 0))
        buckets = np.empty(len(starts), np.int64)
        at = 0
        while at < len(starts):
            # Words up to a block's length, or one word that is longer than a block.
            to = max(int(np.searchsorted(starts, starts[at] + _BLOCK, "right")) - 1, at + 1)
            end = starts[to] if to < len(starts) else len(raw)
            part, own = raw[starts[at] : end], starts[at:to] - starts[at]
            up = self.up[: len(part)] if len(part) <= _BLOCK else np.resize(self.up, len(part))
            hashed = np.add.reduceat(_VALUE[part] * up, own) * self.down[own]
            hashed ^= hashed >> np.uint64(31)
            buckets[at:to] = (hashed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
            at = to
        return buckets, np.searchsorted(starts, edges[1:], "left")


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket the places of the one +1 and the one -1 in its index vector."""
    random = np.random.default_rng(11)
    plus = random.integers(0, SIZE, BUCKETS)
    return plus, (plus + random.integers(1, SIZE, BUCKETS)) % SIZE


def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' index vectors in these texts, as slabs of ``_SLAB`` buckets."""
    hasher, (plus, minus) = WordHasher(), _index_vectors()
    sums = np.zeros(BUCKETS * SIZE)
    for batch in batches:
        words, ends = hasher(batch.column(0))
        for step in range(1, REACH + 1):
            together = np.ones(max(len(words) - step, 0), bool)
            for back in range(1, step + 1):
                cut = ends - back
                together[cut[(cut >= 0) & (cut < len(together))]] = False
            for at in range(0, len(together), _BLOCK):
                same = together[at : at + _BLOCK]
                left = words[at : at + len(same)][same]
                right = words[at + step : at + step + len(same)][same]
                for word, other in ((left, right), (right, left)):
                    sums += np.bincount(word * SIZE + plus[other], minlength=len(sums))
                    sums -= np.bincount(word * SIZE + minus[other], minlength=len(sums))
    slabs = sums.reshape(-1, _SLAB * SIZE)
    used = np.flatnonzero(slabs.any(axis=1))
    for at in range(0, len(used), 1024):
        part = used[at : at + 1024]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([slabs[i].tobytes() for i in part])], ["slab", "sums"])


def _add_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for slab, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            part = np.frombuffer(sums)
            total[slab] = total[slab] + part if slab in total else part
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()])], ["slab", "sums"]
        )


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The ``BUCKETS`` word vectors of the texts, each of length one (or zero if unused)."""
    kind = "slab long, sums binary"
    # Sums are whole numbers, so their order does not matter; slabs spread them over all tasks.
    parts = docs.select("text").mapInArrow(count_neighbours, kind).repartition("slab").mapInArrow(_add_slabs, kind)
    vectors = np.zeros((BUCKETS // _SLAB, _SLAB * SIZE))
    for row in parts.toLocalIterator():
        vectors[row.slab] = np.frombuffer(row.sums)
    vectors = vectors.reshape(BUCKETS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, hasher: WordHasher, vectors: np.ndarray) -> np.ndarray:
    """``WIDTH`` numbers for each text, all zero without words.

    The mean and the spread of its word vectors, and how alike neighbouring ones are,
    which tells texts that repeat a word again and again.
    """
    words, ends = hasher(texts)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    last = np.zeros(len(words) + 1, bool)
    last[ends - 1] = True
    sums = np.zeros((len(ends), WIDTH))
    for at in range(0, len(words), _BLOCK // 8):
        to = min(at + _BLOCK // 8, len(words))
        part, following = vectors[words[at:to]], vectors[words[np.minimum(np.arange(at + 1, to + 1), len(words) - 1)]]
        alike = np.where(last[at:to], 0, np.einsum("ij,ij->i", part, following))
        inside = np.flatnonzero((ends > at) & (starts < to) & (ends > starts))
        cuts = np.maximum(starts[inside] - at, 0)
        for column, values in ((slice(0, SIZE), part), (slice(SIZE, 2 * SIZE), part * part), (slice(2 * SIZE, WIDTH), alike[:, None])):
            sums[inside, column] += np.add.reduceat(values, cuts, axis=0, dtype=np.float64)
    sums /= np.maximum(ends - starts, 1)[:, None]
    sums[:, SIZE : 2 * SIZE] = np.sqrt(np.maximum(sums[:, SIZE : 2 * SIZE] - sums[:, :SIZE] ** 2, 0))
    return sums


@dataclass
class Network:
    """Standardised inputs, one hidden layer, one output divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.hidden(x) @ self.w2 + self.b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margin(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _loss(margin: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(y == 1, -margin, margin))))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 400, rate: float = 0.02) -> Network:
    """A network for labels 0 and 1; every fifth row only sets the temperature."""
    random = np.random.default_rng(3)
    width = x.shape[1]
    aside = np.arange(len(y)) % 5 == 0
    if len(set(y[~aside])) < 2 or not aside.any():
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.log([share / (1 - share)]))
    seen, target = x[~aside], y[~aside].astype(float)
    net = Network(
        seen.mean(0), seen.std(0) + 1e-3, random.normal(0, width**-0.5, (width, _HIDDEN)),
        np.zeros(_HIDDEN), random.normal(0, _HIDDEN**-0.5, _HIDDEN), np.zeros(1),
    )
    inputs = (seen - net.centre) / net.scale
    weights = [net.w1, net.b1, net.w2, net.b2]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        hidden = np.tanh(inputs @ net.w1 + net.b1)
        error = (_sigmoid(hidden @ net.w2 + net.b2[0]) - target) / len(target)
        back = np.outer(error, net.w2) * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * net.w1, back.sum(0), hidden.T @ error + 1e-4 * net.w2, np.array([error.sum()])]
        for weight, slope, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    margin = net.margin(x[aside])
    temperatures = np.geomspace(0.25, 16, 121)
    net.temperature = float(temperatures[np.argmin([_loss(margin / t, y[aside]) for t in temperatures])])
    return net


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, vectors: np.ndarray, sample: int = SAMPLE) -> Network:
    """A network fitted on at most ``sample`` rows of ``labels`` (``doc_id``, ``quality``) that may be learnt from."""
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)").where(may_learn)
        .groupBy("doc_id").agg(F.min("quality").cast("long").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            rows = pooled(batch.column(2), hasher, shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary())], ["doc_id", "label", "features"]
            )

    # The chosen rows are few by their limit; each label counts once however often its text is repeated.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        .mapInArrow(features, "doc_id long, label long, features binary").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    )
    x = np.array([np.frombuffer(r.features) for r in rows]).reshape(-1, WIDTH)
    return fit(x, np.array([r.label for r in rows], int))


def score(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((vectors, network))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (table, net) = WordHasher(), shared.value
        for batch in batches:
            chance = net.probability(pooled(batch.column(1), hasher, table))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt without the fifth of them that is held out."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    vectors = word_vectors(docs)
    network = train(docs, labels, ~held_out, vectors)
    scores = stored(score(docs, vectors, network), f"{work_folder(spark, 'quality-network')}/scores")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
