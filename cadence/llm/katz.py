"""Scores texts with a Katz back-off model of word pairs.

Counts of words and word pairs are gathered from all training texts.  Good-Turing
discounts take mass from rarely seen pairs, also from those seen once, and each word's
back-off weight makes its follow-up probabilities sum to one exactly.

The model is kept in two stored tables: words with ``log10`` probability and back-off
weight, and pairs with what they change about the backed-off value.  Scoring adds up
table entries for every token.  The most frequent ``CACHED`` entries of each table are
sent to all tasks; tokens that may need others are looked up by a join.

Each text ends with an end token, which also stands before its first word.  Null
texts are empty.  Words never seen in training share the mass that discounts free.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cadence.llm.common import read_table, remove, stored, work_folder
from cadence.llm.words import windows, word_hashes

CACHED = 1 << 18
SHARES = 4  # look-ups are joined in so many shares, one after another, to bound the disk for shuffles
DISCOUNTED = 5  # counts above this are reliable and keep their full weight
END = np.uint64(0x5851F42D4C957F2D)


def token_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row of a slice, each token's row in it, tokens, and the pair ending there."""
    row = 0
    for counts, words in word_hashes(texts):
        ends = np.cumsum(counts)
        tokens = np.insert(words, ends, END)
        owner = np.repeat(np.arange(len(counts)), counts + 1)
        yield row, owner, tokens, windows(np.concatenate([[END], tokens]), 2)
        row += len(counts)


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` are in the ascending ``keys``, and whether they are."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def gram_counts(texts: DataFrame, pairs: bool) -> DataFrame:
    """``(gram, n)`` of all words, or ``(first, second, n)`` of all word pairs; counted in each task first."""
    keys = ["first", "second"] if pairs else ["gram"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for _, _, tokens, couples in token_slices(batch.column(0)):
                held.append((couples, np.concatenate([[END], tokens[:-1]]), tokens) if pairs else (tokens, tokens))
                size += len(tokens)
                if size > 1_000_000:
                    yield tally(held)
                    held, size = [], 0
            if held:
                yield tally(held)

    def tally(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        grams, *parts = (np.concatenate(x) for x in zip(*held))
        _, at, n = np.unique(grams, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*(pa.array(x[at].view(np.int64)) for x in parts), pa.array(n)], [*keys, "n"])

    return texts.select("text").mapInArrow(
        scan, ", ".join(f"{c} long" for c in [*keys, "n"])
    ).groupBy(*keys).agg(F.sum("n").alias("n"))


def good_turing(frequencies: dict[int, int]) -> dict[int, float]:
    """Discount factors for counts up to ``DISCOUNTED``, from how many grams have each count.

    Where the counts are too irregular for a factor between 0 and 1, half a count is taken.
    """
    def many(r: int) -> int:
        return frequencies.get(r, 0)

    common = (DISCOUNTED + 1) * many(DISCOUNTED + 1) / max(many(1), 1)
    factors = {}
    for r in range(1, DISCOUNTED + 1):
        kept = (r + 1) * many(r + 1) / (r * max(many(r), 1))
        factor = (kept - common) / (1 - common) if common < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def _discount(factors: dict[int, float], count: str) -> str:
    cases = " ".join(f"WHEN {r} THEN {f!r}D" for r, f in factors.items())
    return f"{count} * CASE {count} {cases} ELSE 1D END"


def _frequencies(observed: dict) -> dict[int, int]:
    return {r: observed[f"n{r}"] or 0 for r in range(1, DISCOUNTED + 2)}


def _counted(counts: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Counts as a stored table, and facts about them."""
    seen = Observation()
    facts = [F.count_if(F.col("n") == r).alias(f"n{r}") for r in range(1, DISCOUNTED + 2)]
    facts += [F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")]
    table = stored(counts.observe(seen, *facts), path)
    return table, {k: v or 0 for k, v in seen.get.items()}


def _named(pairs: DataFrame) -> DataFrame:
    """``(gram, n, change)`` with the hash of each pair for its two words."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.stack([batch.column(i).to_numpy().view(np.uint64) for i in (0, 1)], 1).reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows(both, 2)[::2].view(np.int64)), batch.column(2), batch.column(3)], ["gram", "n", "change"]
            )

    return pairs.select("first", "second", "n", "change").mapInArrow(scan, "gram long, n long, change double")


def train(texts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, dict]:
    """The tables of words ``(gram, n, log_p, log_b)`` and pairs ``(gram, n, change)``, and totals."""
    counts, facts = _counted(gram_counts(texts, pairs=False), f"{folder}/word-counts")
    total = max(facts["total"], 1)
    factors = good_turing(_frequencies(facts))
    freed = sum(r * (1 - f) * facts[f"n{r}"] for r, f in factors.items())
    # Where all counts are high, one more than the total leaves mass for unseen words.
    total, freed = (total, freed / total) if freed else (total + 1, 1 / (total + 1))
    words = counts.withColumn("p", F.expr(f"{_discount(factors, 'n')} / {total}"))
    pairs, seen = _counted(gram_counts(texts, pairs=True), f"{folder}/pair-counts")
    kept = F.expr(_discount(good_turing(_frequencies(seen)), "n"))
    follow = stored(
        pairs.join(words.select(F.col("gram").alias("second"), F.col("p").alias("second_p")), "second"), f"{folder}/pairs"
    )
    remove(texts.sparkSession, f"{folder}/pair-counts")
    # What the pairs leave is spread over the words that follow in none of them.
    # A word with high counts alone would leave nothing; its pairs give up a share.
    sums = follow.groupBy("first").agg(
        F.sum("n").alias("first_n"), (F.sum(kept) / F.sum("n")).alias("p"), F.sum("second_p").alias("second_p")
    ).withColumn("share", F.when(F.col("p") > 1 - 1e-9, F.col("first_n") / (F.col("first_n") + 1)).otherwise(1.0))
    backoff = stored(
        sums.select(
            "first", F.log10(F.col("share") / F.col("first_n")).alias("log_share"),
            F.log10((1 - F.col("p") * F.col("share")) / (1 - F.col("second_p"))).alias("log_b"),
        ),
        f"{folder}/backoff",
    )
    words = stored(
        words.join(backoff.select(F.col("first").alias("gram"), "log_b"), "gram", "left")
        .select("gram", "n", F.log10("p").alias("log_p"), F.coalesce("log_b", F.lit(0.0)).alias("log_b")),
        f"{folder}/words",
    )
    changes = stored(
        _named(follow.join(backoff, "first").withColumn(
            "change", F.log10(kept) + F.col("log_share") - F.log10("second_p") - F.col("log_b")
        )),
        f"{folder}/changes",
    )
    for done in ("pairs", "backoff", "word-counts"):
        remove(texts.sparkSession, f"{folder}/{done}")
    return words, changes, facts | {"unseen": float(np.log10(freed))}


def _cached(table: DataFrame, columns: list[str]) -> tuple[np.ndarray, ...]:
    """The columns of the most frequent entries, ascending by hash; at most ``CACHED`` rows."""
    histogram = table.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    fits = histogram["count"].cumsum() <= CACHED
    least = int(histogram["n"][fits].min()) if fits.any() else np.iinfo(np.int64).max
    rows = table.where(F.col("n") >= least).select("gram", *columns).toPandas()
    rows["gram"] = rows["gram"].to_numpy(np.int64).view(np.uint64)
    rows = rows.sort_values("gram")
    return tuple(rows[c].to_numpy() for c in ("gram", *columns))


def score(docs: DataFrame, words: DataFrame, changes: DataFrame, facts: dict, folder: str) -> DataFrame:
    """``docs`` without ``text``, with token counts, ``base_score`` and ``score``.

    A word adds its own value and, for the token after it, its back-off weight; a
    pair of the model adds what it changes.
    """
    total, distinct = facts["total"], facts["distinct"]
    base_of = np.log10(total + 0.5 * (distinct + 1))
    unseen = facts["unseen"]
    shared = docs.sparkSession.sparkContext.broadcast(
        (_cached(words, ["n", "log_p", "log_b"]), _cached(changes, ["change"]))
    )
    others = [docs[c].alias(c) for c in docs.columns if c != "text"]
    # The other columns travel with the counts, so the texts are read and numbered once.
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"), F.struct(*others).alias("doc")
    )
    kind = StructType.fromDDL("row long, kind long, gram long, tokens long, known long, base double, value double")
    kind = kind.add(StructField("doc", numbered.schema["doc"].dataType))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (grams, n, log_p, log_b), (couples, change) = shared.value
        log_n = np.log10(n + 0.5)
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for start, owner, tokens, pairs in token_slices(batch.column(1)):
                size = int(owner[-1]) + 1
                at, found = _lookup(grams, tokens)
                at, own = at[found], owner[found]
                # The end token stands before the first word as well, so every token
                # of a text is the word before another one exactly once.
                value = np.bincount(own, log_p[at] + log_b[at], size) if len(at) else np.zeros(size)
                base = np.bincount(own, log_n[at], size) if len(at) else np.zeros(size)
                known = np.bincount(own, minlength=size)
                spot, hit = _lookup(couples, pairs)
                if hit.any():
                    value += np.bincount(owner[hit], change[spot[hit]], size)
                far, maybe = np.flatnonzero(~found), np.flatnonzero(~hit)
                nothing = np.zeros(len(far) + len(maybe))
                place = np.concatenate([start + np.arange(size), np.full(len(nothing), -1)])
                yield pa.RecordBatch.from_arrays([
                    pa.array(rows[start + np.concatenate([np.arange(size), owner[far], owner[maybe]])]),
                    pa.array(np.repeat([0, 1, 2], [size, len(far), len(maybe)])),
                    pa.array(np.concatenate([np.zeros(size, np.uint64), tokens[far], pairs[maybe]]).view(np.int64)),
                    pa.array(np.concatenate([np.bincount(owner, minlength=size), nothing.astype(np.int64)])),
                    pa.array(np.concatenate([known, nothing.astype(np.int64)])),
                    pa.array(np.concatenate([base, nothing])),
                    pa.array(np.concatenate([value, nothing])),
                    batch.column(2).take(pa.array(place, mask=place < 0)),
                ], kind.names)

    parts = stored(numbered.mapInArrow(scan, kind), f"{folder}/parts")
    sums = []
    for share in range(SHARES):
        def own(table: DataFrame) -> DataFrame:
            return table.where(F.pmod("gram", F.lit(SHARES)) == share)

        rare = own(parts.where("kind = 1")).select("row", "gram").join(own(words), "gram", "left").select(
            "row", F.col("n").isNotNull().cast("long").alias("known"),
            F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("base"),
            F.coalesce(F.col("log_p") + F.col("log_b"), F.lit(unseen)).alias("value"),
        )
        pairs = own(parts.where("kind = 2")).select("row", "gram").join(own(changes), "gram").select(
            "row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.col("change").alias("value")
        )
        found = rare.union(pairs).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "base", "value")))
        sums.append(stored(found, f"{folder}/sums-{share}"))
    more = functools.reduce(DataFrame.union, sums).groupBy("row").agg(
        *(F.sum(c).alias(f"more_{c}") for c in ("known", "base", "value"))
    )
    known, base, value = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "base", "value"))
    return parts.where("kind = 0").join(more, "row", "left").select(
        "doc.*", F.col("tokens").alias("n_tokens"), known.alias("n_known"), F.lit(total).alias("train_tokens"),
        (base - F.col("tokens") * float(base_of)).alias("base_score"), value.alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores all documents with a model of four fifths of them."""
    docs, folder = read_table(spark, source_dir, "documents"), work_folder(spark, "katz")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    words, changes, facts = train(docs.where(~held_out), folder)
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), words, changes, facts, folder)
