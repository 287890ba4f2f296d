"""Quality rules whose cut-offs are proven to reject few good documents.

Each rule compares a share (symbols, repeated lines, repeated passages, capitals)
with a cut-off.  Labelled documents decide the cut-off for each stratum: a cut-off is
allowed only if an exact binomial test shows, for the good documents rejected by it,
that the true rate is below ``FALSE_REJECTION`` divided among the rules.  Cut-offs are
tested from the mildest to the strictest and the first failure ends the series, so
only the number of series (strata times rules) has to be corrected for.  Of the
allowed ones, that which best separates bad from good documents is taken.

Everything is an SQL expression.  Null texts have no words.  Strata with too few
labels to prove anything keep the base rule alone.  Null strata form one stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import SPACES, read_table, stored, work_folder

FALSE_REJECTION = 0.04
ERROR = 0.05
WINDOW = 8
RULES = {
    "symbols": "100 * n_symbols div greatest(n_words, 1)",
    "repeated_lines": "100 * n_dup_lines div greatest(n_lines, 1)",
    "repeated_words": "100 * n_repeat_words div greatest(n_words, 1)",
    "capitals": "100 * n_capitals div greatest(word_chars, 1)",
}


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, symbols, capitals and repeats instead of ``text``."""
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *others, text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    grams = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
            lambda at: F.xxhash64(F.slice("words", at, WINDOW)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = split.select(
        *others,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        grams.alias("grams"),
    )
    # Most texts repeat no window; only the others are sorted to find where.
    ordered = counted.withColumn("sorted", F.expr(
        "CASE WHEN size(array_distinct(grams)) < size(grams) "
        "THEN array_sort(transform(grams, (gram, at) -> struct(gram, at))) END"
    )).drop("grams")
    covered = f"""coalesce(aggregate(
        array_sort(transform(
            filter(sorted, (x, i) -> (i > 0 AND sorted[greatest(i - 1, 0)].gram = x.gram)
                OR (i < size(sorted) - 1 AND sorted[least(i + 1, size(sorted) - 1)].gram = x.gram)),
            x -> x.at)),
        named_struct('words', 0L, 'last', -{WINDOW}),
        (sum, at) -> named_struct('words', sum.words + least({WINDOW}, at - sum.last), 'last', at),
        sum -> sum.words), 0L)"""
    return ordered.withColumn("n_repeat_words", F.expr(covered)).drop("sorted")


def allowed_rejections(good: str, rate: float, error: str) -> str:
    """SQL: the most rejections among ``good`` that still prove a rate below ``rate``.

    The largest k with P(X <= k) <= ``error`` for a binomial X; -1 if there is none.
    """
    odds = rate / (1 - rate)
    step = (f"sum.log_p + CASE WHEN k = 0 THEN 0D ELSE ln(greatest({good} - k + 1, 1) / greatest(k, 1) * {odds!r}D) END")
    return f"""aggregate(
        sequence(0L, cast(ceil({good} * {rate!r}D) as bigint)),
        named_struct('log_p', {good} * ln({1 - rate!r}D), 'p', 0D, 'most', -1L),
        (sum, k) -> named_struct(
            'log_p', {step}, 'p', sum.p + exp({step}),
            'most', CASE WHEN sum.p + exp({step}) <= {error} THEN k ELSE sum.most END),
        sum -> sum.most)"""


def cutoffs(labelled: DataFrame, rate: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """``(stratum, cutoffs)`` from rows of ``stratum``, ``good`` and the rules' shares.

    ``cutoffs`` maps a rule to the share, in percent, from which it rejects.
    """
    long = labelled.select(
        "stratum", "good",
        F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.least(F.col(r), F.lit(100)))))).alias("rule", "share"),
    )
    shares = long.groupBy("stratum", "rule", "share").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    series = Window.partitionBy("stratum", "rule")
    above = series.orderBy(F.col("share").desc())
    counted = shares.select(
        "stratum", "rule", "share", F.sum("good").over(series).alias("all_good"),
        F.sum("good").over(above).alias("good_lost"), F.sum("bad").over(above).alias("bad_lost"),
    )
    tests = shares.select("stratum", "rule").distinct().count() or 1
    tested = counted.withColumn(
        "allowed", F.expr(allowed_rejections("all_good", rate / len(RULES), f"{error / tests!r}D"))
    )
    gain = F.col("bad_lost") - 10 * F.col("good_lost")
    best = (
        tested.where("share > 0 AND good_lost <= allowed").where(gain > 0)
        .groupBy("stratum", "rule").agg(F.max(F.struct(gain.alias("gain"), "share")).alias("best"))
    )
    return best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "best.share"))).alias("cutoffs")
    )


def judge(docs: DataFrame, labels: DataFrame, folder: str, stratum: str = "lang") -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``."""
    measures = text_measures(docs.select("doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), "text"))
    measures = stored(
        measures.withColumns({name: F.expr(rule) for name, rule in RULES.items()})
        .withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")),
        f"{folder}/measures",
    )
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    limits = stored(cutoffs(measures.join(good, "doc_id")), f"{folder}/cutoffs")
    fails = " OR ".join(f"coalesce({name} >= cutoffs['{name}'], false)" for name in RULES)
    return (
        measures.join(limits, "stratum", "left")
        .withColumn("kept", F.expr(f"NOT (base_failed OR {fails})"))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for every document, with cut-offs by language."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    return judge(docs, labels, work_folder(spark, "quality"))
