"""Labels the language of every word with a linear-chain conditional random field.

Each word is scored by its letter n-grams (those with a word boundary are its
affixes) and by the word itself as a lexicon entry; learned transitions tie
neighbours together, so code-switched text gets a language for each stretch.  A
text's language is the one with the largest mean word probability.

The model is fitted on a bounded sample of labelled texts (``SAMPLE_TEXTS`` excerpts
of ``SAMPLE_CHARS`` characters per language), joined in short stretches of changing
language so that transitions can be learnt.  Prediction reads whole texts and nothing
but the text; texts over a megabyte are labelled in pieces.

Texts that are null or have no letter get ``und`` with score 0.  Without any
labelled text every document gets that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.chain import posteriors
from cadence.llm.common import draw, read_table
from cadence.llm.words import hash_runs, mix, text_bytes
from cadence.operators.relational import top_per_group

SAMPLE_TEXTS = 300
SAMPLE_CHARS = 600
FEATURE_BITS = 16
ROUNDS = 60
UNKNOWN = "und"
_PIECE = 1 << 19

# Letters are ASCII letters and all bytes of characters beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = np.where(_LETTER, np.arange(256), 0).astype(np.uint64)
_FOLD[65:91] += 32


def features(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each word, features in text order, and each word's first feature.

    Texts must begin and end with a space, so that no n-gram spans two of them.
    """
    start, _, lexicon = hash_runs(data, breaks, ~_LETTER)
    if not len(start):
        return start, start, start
    code, size = _FOLD[data], np.uint64(64 - FEATURE_BITS)
    letter = code > 0
    pair = code[:-2] * np.uint64(257) + code[1:-1]
    triple = pair * np.uint64(257) + code[2:]
    # N-grams begin in a word or on the boundary right before it.
    at = np.flatnonzero(letter[:-2] | letter[1:-1])
    odd = np.uint64(0x9E3779B97F4A7C15)
    grams = np.stack([(pair[at] + np.uint64(1 << 40)) * odd >> size, triple[at] * odd >> size], 1)
    # A word's features: its own hash, then its n-grams up to the next word.
    begin = np.searchsorted(at, start - 1) * 2 + np.arange(len(start))
    out = np.empty(grams.size + len(start), np.int64)
    own = np.zeros(len(out), bool)
    own[begin] = True
    out[own] = mix(lexicon) >> size
    out[~own] = grams.reshape(-1)
    return start, out, begin


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray

    def label(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each word and its probability of being in each language."""
        start, found, begin = features(data, breaks)
        if not len(start):
            return start, np.zeros((0, len(self.languages)))
        scores = np.add.reduceat(self.weights[found], begin).astype(np.float64)
        first = np.zeros(len(start), bool)
        first[np.searchsorted(start, breaks[:-1])[np.diff(np.searchsorted(start, breaks)) > 0]] = True
        return start, posteriors(scores, first, self.transition)[0]


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Fits weights and transitions by gradient steps on the log-likelihood."""
    languages = sorted(set(labels))
    column = pa.array([f" {t} " for t in texts])
    bounds, data = text_bytes(column)
    breaks = bounds - bounds[0]
    start, found, begin = features(data[bounds[0] : bounds[-1]], breaks)
    owner = np.searchsorted(breaks, start, "right") - 1
    truth = np.array([languages.index(x) for x in labels])[owner]
    # Stretches of about twelve words in random order make up the training chain.
    random = np.random.default_rng(seed)
    stretch = np.cumsum((random.random(len(start)) < 1 / 12) | np.concatenate([[True], owner[1:] != owner[:-1]]))
    chain = np.lexsort((np.arange(len(start)), random.permutation(stretch.max() + 1)[stretch]))
    truth_chain = truth[chain]
    pairs = np.zeros((len(languages), len(languages)))
    np.add.at(pairs, (truth_chain[:-1], truth_chain[1:]), 1)
    first = np.zeros(len(start), bool)
    first[0] = True
    word = np.repeat(np.arange(len(start)), np.diff(np.concatenate([begin, [len(found)]])))
    target = np.eye(len(languages))[truth]
    weights = np.zeros((1 << FEATURE_BITS, len(languages)))
    transition = np.zeros_like(pairs)
    seen, seen_pairs = np.full_like(weights, 1e-8), np.full_like(pairs, 1e-8)
    for _ in range(ROUNDS):
        scores = np.add.reduceat(weights[found], begin)
        chance = np.empty_like(scores)
        chance[chain], expected = posteriors(scores[chain], first, transition)
        miss = (target - chance)[word]
        slope = np.stack([np.bincount(found, m, len(weights)) for m in miss.T], 1) - 0.01 * weights
        seen += slope**2
        weights += 0.2 * slope / np.sqrt(seen)
        slope = pairs - expected - 0.01 * transition
        seen_pairs += slope**2
        transition += 0.2 * slope / np.sqrt(seen_pairs)
    return LanguageModel(languages, weights.astype(np.float32), transition)


def learn(docs: DataFrame) -> LanguageModel | None:
    """Fits the model on a bounded sample of ``docs``; None if none is labelled."""
    counts = {r["lang"]: r["count"] for r in docs.where("lang is not null").groupBy("lang").count().collect()}
    if not counts:
        return None
    # A few more rows than needed are drawn by chance; the first of each language are taken.
    few = F.lit(False)
    for language, count in counts.items():
        few |= (F.col("lang") == language) & (F.col("draw") < 3 * SAMPLE_TEXTS / count)
    labelled = docs.where("lang is not null and text rlike '[^\\x00-@]'").select("lang", "text", draw("doc_id", "text").alias("draw"))
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    excerpts = labelled.where(few).select(
        "lang", "draw", F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    )
    sample = top_per_group(excerpts, ["lang"], [F.col("draw").asc(), F.col("text").asc()], SAMPLE_TEXTS).toPandas()
    sample = sample.sort_values(["lang", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` instead of ``text``.

    Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [f for f in docs.schema.fields if f.name not in ("text", "lang_pred", "score")]
    kept = len(others)
    kind = docs.select(*(docs[f.name] for f in others)).withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    names = kind.names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts = batch.column(kept)
            total = np.zeros((batch.num_rows, len(own.languages) if own else 1))
            words = np.zeros(batch.num_rows, np.int64)
            bounds, data = text_bytes(texts)
            row = 0
            while own and row < batch.num_rows:
                until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _PIECE, "right")) - 1)
                at, end = int(bounds[row]), int(bounds[until])
                while at < end:
                    stop = end
                    if end - at > 2 * _PIECE:  # one long text: cut it before a space
                        gaps = np.flatnonzero(data[at + _PIECE : end] == 32)
                        stop = at + _PIECE + int(gaps[0]) if len(gaps) else end
                    breaks = np.clip(bounds[row : until + 1], at, stop) - at
                    start, chance = own.label(data[at:stop], breaks)
                    place = row + np.searchsorted(bounds[row : until + 1] - at, start, "right") - 1
                    words += np.bincount(place, minlength=batch.num_rows)
                    for i, column in enumerate(chance.T):
                        total[:, i] += np.bincount(place, column, batch.num_rows)
                    at = stop
                row = until
            best, known = total.argmax(1), words > 0
            for i in np.flatnonzero(known):  # beyond ASCII not every character is a letter
                if not _has_ascii_letter(data[bounds[i] : bounds[i + 1]]):
                    known[i] = any(map(str.isalpha, texts[i].as_py()))
            score = np.where(known, total[np.arange(len(best)), best] / np.maximum(words, 1), 0.0)
            found = [own.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array(found, pa.string()), pa.array(np.minimum(score, 1.0))], names
            )

    padded = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")).alias("text")
    return docs.select(*(docs[f.name] for f in others), padded).mapInArrow(scan, kind)


def _has_ascii_letter(data: np.ndarray) -> bool:
    """Whether one of the first bytes, or else any byte, is an ASCII letter."""
    return bool((_LETTER & (np.arange(256) < 128))[data[:64]].any() or (_LETTER & (np.arange(256) < 128))[data].any())


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs.where(~F.coalesce(held_out, F.lit(False))))
    return predict(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model)
