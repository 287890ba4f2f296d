"""Joins documents whose sets of word n-grams are almost equal, and groups them.

Two documents link when the Jaccard similarity of their sets is at least ``p``
percent.  Candidates come from combinations of n-grams: the range of n-gram hashes is
cut into parts, and the n-grams of a set within one part are one combination.  Similar
sets differ in so few n-grams that some part is the same in both.  The combinations
of a set are ordered, longest first, and indexed up to the number of parts in which a
similar set can differ, and one more: two similar sets always share an indexed one.
A passage that many otherwise different documents hold makes no large groups of
candidates, as the other n-grams of a document change most of its combinations.

Documents with equal sets are one class from the start.  In each group of
candidates every class is first compared with the one that shares most with the
others.  Groups that still hold several components after that are searched by
differences: two sets that are similar, but not both similar to a third, must differ
from the third in the same n-grams to about one half.  So every member is compared
with one centre, and only members whose rarest differences from it agree are compared
with each other.  A group of near copies costs about as many comparisons as it has
members, and no link between components is missed.  Sets are left out early only where
n-grams that no other compared set has prove that they differ too much.

Texts without words have an empty set and link with nothing.  Null ids are allowed
and rank last.  Extra columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, remove, stored, work_folder
from cadence.llm.hash_filter import hash_filter, passes
from cadence.llm.words import mix, windows, word_hashes
from cadence.operators.graph import connected_components
from cadence.session import new_run_folder

# Sets of LEVEL ** i n-grams and more, but less than LEVEL ** (i + 1), cut the hashes into equally many parts.
LEVEL = 4
# Unsettled groups of up to this many members compare all pairs at once, without a centre.
PAIRED = 4


def most_apart(size: int, other: int, percent: int) -> int:
    """In how many n-grams similar sets of these sizes can differ, both sides counted."""
    return (100 - percent) * (size + other) // (100 + percent)


@functools.cache
def parts_of_level(level: int, percent: int) -> int:
    """Into how many parts sets of a level cut the hashes: enough that the fullest sets use more than can differ."""
    size = LEVEL ** (level + 1)
    apart = most_apart(size, 100 * size // percent, percent)
    parts = apart + 1
    while parts * -math.expm1(-size / parts) < apart + 1 + math.sqrt(apart) / 2:
        parts += 1 + parts // 32
    return parts


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The ascending distinct n-gram hashes of each text."""
    for counts, hashes in word_hashes(texts):
        grams = windows(hashes, n)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            if end - start >= n:
                yield np.unique(grams[start : end - n + 1].view(np.int64))
            elif end > start:  # too short: the whole sequence is the only member
                short = windows(hashes[start:end], int(end - start)) + np.uint64(end - start)
                yield mix(short).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def combinations(grams: np.ndarray, percent: int) -> np.ndarray:
    """The indexed combinations of an ascending set; similar but unequal sets have one in common.

    A set is indexed at its own level and at those of smaller sets similar to it.  Where
    its n-grams fill too few parts, single ones are indexed as well.
    """
    size = len(grams)
    if not size:
        return grams
    least = -(-percent * size // 100)
    level, own = (next(i for i in range(64) if n < LEVEL ** (i + 1)) for n in (least, size))
    high = (grams.view(np.uint64) + np.uint64(1 << 63)) >> np.uint64(32)
    mixed, found = mix(grams.view(np.uint64) + np.uint64(1)), []
    for i in range(level, own + 1):
        other = 100 * size // percent if i == own else LEVEL ** (i + 1) - 1
        apart = most_apart(size, other, percent)
        if not apart:
            continue  # only equal sets are similar
        part = (high * np.uint64(parts_of_level(i, percent))) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(part[1:] != part[:-1]) + 1])
        made = mix(np.add.reduceat(mixed, starts))
        if len(made) > apart:
            lengths = np.diff(starts, append=size)
            made = made[np.lexsort((made, -lengths))[: apart + 1]]
        else:
            found.append(grams[: size - least + 1])
        found.append(made.view(np.int64))
    return np.concatenate(found) if found else grams[:0]


def _scan(
    docs: DataFrame, n: int, name: str, values: Callable[[np.ndarray], np.ndarray], owners: DataFrame | None = None
) -> DataFrame:
    """``(doc_id, size, mark)`` of each document, and what ``values`` makes of its set.

    ``size`` and ``mark`` (a hash of the set) identify a class of equal sets.  With
    ``owners``, only at least the documents in it; the same Python process that reads
    the texts picks them, so a task needs no second one.
    """
    wanted = None
    if owners is not None:
        wanted = docs.sparkSession.sparkContext.broadcast(
            hash_filter(owners.select(F.xxhash64("doc_id").alias("id")), "id")
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if wanted is not None:
                batch = batch.filter(pa.array(passes(wanted.value, batch.column(2).to_numpy().view(np.uint64))))
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column(1), n))
                size = np.array([len(s) for s in sets], np.int64)
                mark = np.array([mix(s.view(np.uint64) + np.uint64(1)).sum(dtype=np.uint64) for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size), pa.array(mark.view(np.int64)), _lists([values(s) for s in sets])],
                    ["doc_id", "size", "mark", name],
                )

    return docs.select("doc_id", "text", F.xxhash64("doc_id")).mapInArrow(
        scan, f"doc_id long, size long, mark long, {name} array<long>"
    )


def signatures(marks: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``(signature, node)`` rows; with the bitmap ``wanted``, only signatures that may be in it."""
    kept = marks.select("signatures", "size", "mark")
    if wanted is not None:
        picked = marks.sparkSession.sparkContext.broadcast(wanted)

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column(0)
                flat = lists.flatten().to_numpy()
                hit = passes(picked.value, flat.view(np.uint64))
                at = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[hit]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(flat[hit]), batch.column(1).take(pa.array(at)), batch.column(2).take(pa.array(at))],
                    ["signature", "size", "mark"],
                )

        rows = kept.mapInArrow(pick, "signature long, size long, mark long")
    else:
        rows = kept.select(F.explode("signatures").alias("signature"), "size", "mark")
    return rows.select("signature", F.struct("size", "mark").alias("node"))


def _with_grams(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("a_grams"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("b_grams"))
    return pairs.join(left, "a").join(right, "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar, by exact comparison."""
    shared = F.size(F.array_intersect("a_grams", "b_grams"))
    return (
        _with_grams(pairs, sets).select("a", "b", shared.alias("shared"))
        .where(F.expr(f"100 * shared >= {percent} * (a.size + b.size - shared)"))
        .select("a", "b")
    )


def _alone(sets: DataFrame, percent: int) -> DataFrame:
    """The sets with so many n-grams that no other of ``sets`` has that none is similar."""
    single = (
        sets.select("node.mark", F.explode("grams").alias("gram"))
        .groupBy("gram").agg(F.min("mark").alias("mark"), F.count(F.lit(1)).alias("n")).where("n = 1")
    )
    own = single.groupBy("mark").agg(F.count(F.lit(1)).alias("own"))
    return (
        sets.select("node", "node.mark").join(own, "mark")
        .where(f"own > node.size * {100 - percent} div 100").select("node")
    )


def _could_match(percent: int) -> str:
    return f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size)"


def _centres(apart: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component, centre)``: members of groups, each with its group's centre.

    The centre stands for the group's largest component, the one of the smallest sets
    among equals: it is the set there with the most links.  Groups with the same
    largest component share it.
    """
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("links")
    )
    hearts = apart.select("component", "node").distinct().join(linked, "node", "left").groupBy("component").agg(
        F.min(F.struct(-F.coalesce("links", F.lit(0)), "node")).getField("node").alias("centre")
    )
    largest = (
        apart.groupBy("signature", "component").count()
        .groupBy("signature").agg(F.min(F.struct(-F.col("count"), "component")).getField("component").alias("component"))
    )
    centres = largest.join(hearts, "component").select("signature", "centre")
    return apart.join(centres, "signature").select("node", "component", "centre").distinct()


def _differences(centred: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds to ``centred`` the n-grams in which each set and its centre differ.

    ``far`` tells that the two are not similar.
    """
    centres = sets.select(F.col("node").alias("centre"), F.col("grams").alias("centre_grams"))
    return centred.join(sets, "node").join(centres, "centre").select(
        "node", "component", "centre",
        F.concat(F.array_except("grams", "centre_grams"), F.array_except("centre_grams", "grams")).alias("differs"),
    ).withColumn(
        "far", F.expr(f"{100 + percent} * size(differs) > {100 - percent} * (node.size + centre.size)")
    )


def _agreeing(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that may be similar, by their differences.

    Similar sets ``x`` and ``y`` differ in at most ``(100 - p) / (100 + p)`` of their
    joint size, and that is what their differences from the centre do not share.  If
    ``y`` is far from the centre, more than ``p / (100 + p)`` of the differences of
    ``x`` are shared.  Both lists are put in the same order, rarest first, so the
    shared ones cannot all come after the first few of either list.  Before the first
    shared one, neither list has anything of the other; its places in the two lists
    therefore tell how much the sets differ at least.
    """
    each = differences.select("centre", "node", F.explode("differs").alias("gram"))
    often = each.groupBy("centre", "gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    known = each.join(often, ["centre", "gram"]).groupBy("centre", "node").agg(
        F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("known")
    )
    most = f"node.size * {100 - percent} div {percent}"  # by which a similar set can differ
    half = f"total - total * {percent} div {100 + percent}"
    sides = differences.select("centre", "node", "component", "far", F.size("differs").alias("total")).join(
        known, ["centre", "node"]
    ).withColumn("common", F.size("known"))

    def first(length: str, side: str) -> DataFrame:
        # Differences that nobody shares come before the known ones.
        reach = f"cast(greatest(0, {length} - (total - common)) as int)"
        return sides.select(
            "*", F.expr(f"posexplode(slice(known, 1, {reach}).gram)").alias("place", "gram")
        ).select(
            "centre", "gram",
            F.struct("node", "component", "far", "total", F.expr("common - place").alias("left")).alias(side),
        )

    x = first(f"if(far, least({half}, {most} div 2 + 1), {half})", "x")
    y = first(f"{most} + 1", "y").where("y.far")
    unshared = "(x.total + y.total - 2 * least(x.left, y.left))"
    return (
        x.join(y, ["centre", "gram"]).where("x.component != y.component")
        .where("not x.far or struct(x.total, x.node) < struct(y.total, y.node)")
        .where(f"{100 + percent} * {unshared} <= {100 - percent} * (x.node.size + y.node.size)")
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .where(_could_match(percent)).distinct()
    )


def jaccard_components(
    docs: DataFrame, folder: str, n: int = 3, percent: int = 90
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    steps = new_run_folder(folder, "steps")
    # Only the search for candidates reads the signatures; their table is removed after it.
    signed = stored(_scan(docs, n, "signatures", lambda s: combinations(s, percent)), f"{steps}/signed")
    marks = stored(signed.drop("signatures"), f"{steps}/marks")
    groups = stored(
        signatures(signed).groupBy("signature").agg(
            F.min("node.mark").alias("low"), F.max("node.mark").alias("high"), F.count(F.lit(1)).alias("members")
        ).where("low < high").select("signature", "members"),
        f"{steps}/groups",
    )
    # Most signatures belong to one set only; they are left out before the join.
    keyed = signatures(signed, hash_filter(groups, "signature"))
    shared = stored(keyed.join(groups, "signature").distinct(), f"{steps}/shared")
    remove(docs.sparkSession, f"{steps}/signed")
    weights = stored(shared.groupBy("node").agg(F.sum("members").alias("weight")), f"{steps}/weights")
    weighted = shared.join(weights, "node")
    leads = stored(
        weighted.groupBy("signature").agg(F.max(F.struct("weight", "node")).alias("most"))
        .select("signature", F.col("most.node").alias("lead")),
        f"{steps}/leads",
    )
    members = stored(shared.join(leads, "signature").drop("members"), f"{steps}/members")

    def whole_sets(nodes: DataFrame, name: str) -> DataFrame:
        owners = (
            marks.select(F.struct("size", "mark").alias("node"), "doc_id").join(nodes, "node", "left_semi")
            .groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        )
        return stored(
            _scan(docs, n, "grams", lambda s: s, owners)
            .select(F.struct("size", "mark").alias("node"), "grams")
            .join(nodes, "node", "left_semi")
            .groupBy("node").agg(F.first("grams").alias("grams")),
            f"{steps}/{name}",
        )

    first = (
        members.where("node != lead").select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b"))
        .where(_could_match(percent)).distinct()
    )
    pairs = stored(first, f"{steps}/lead-pairs")
    sets = whole_sets(_ends(pairs), "lead-sets")
    links = stored(_similar(pairs, sets, percent), f"{steps}/lead-links")
    labels = _components(links)

    # Members of candidate groups that still hold several components.
    placed = members.join(labels, "node", "left").select(
        "signature", "node", "lead", F.coalesce("component", "node").alias("component")
    )
    split = placed.groupBy("signature").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members")
    ).where("low < high").select("signature", "members")
    apart = stored(placed.join(split, "signature"), f"{steps}/apart")

    few = apart.where(F.col("members") <= PAIRED)
    a = few.select("signature", "lead", F.col("node").alias("a"), F.col("component").alias("a_in"))
    b = few.select("signature", F.col("node").alias("b"), F.col("component").alias("b_in"))
    rest = (
        a.join(b, "signature").where("a < b and a_in != b_in and a != lead and b != lead")
        .where(_could_match(percent)).select("a", "b").distinct()
    )
    pairs = stored(rest, f"{steps}/other-pairs")
    centred = stored(_centres(apart.where(F.col("members") > PAIRED), links), f"{steps}/centred")
    nodes = _ends(pairs).union(centred.select("node")).union(centred.select("centre")).distinct()
    sets = sets.unionByName(whole_sets(nodes.join(sets, "node", "left_anti"), "other-sets"))
    alone = stored(_alone(sets, percent), f"{steps}/alone")
    differences = stored(
        _differences(centred.join(alone, "node", "left_anti"), sets, percent), f"{steps}/differences"
    )
    near = differences.where("not far and node != centre").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")
    )
    agreeing = stored(_agreeing(differences, percent), f"{steps}/agreeing")
    more = stored(
        _similar(pairs.union(agreeing).distinct(), sets, percent).union(near).distinct(), f"{steps}/other-links"
    )
    if not more.isEmpty():
        labels = _components(links.unionByName(more))

    classes = marks.where("size > 0").groupBy(F.struct("size", "mark").alias("node")).agg(
        F.min("doc_id").alias("first_id")
    ).join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = stored(classes, f"{steps}/classes")
    smallest = stored(
        classes.groupBy("component").agg(F.min("first_id").alias("component_id")),
        f"{steps}/smallest",
    )
    named = stored(classes.join(smallest, "component").select("node", "component_id"), f"{steps}/named")
    result = stored(
        marks.select("doc_id", "size", F.struct("size", "mark").alias("node"))
        .join(named, "node", "left")
        .select(
            "doc_id", F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
        ),
        f"{folder}/components",
    )
    remove(docs.sparkSession, steps)
    return result


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()


def _components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link."""
    ends = links.select(F.col("a").alias("hub"), F.col("b").alias("node")).union(
        links.select("a", "a")
    )
    return connected_components(ends, "hub", "node")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    docs = read_table(spark, source_dir, "documents")
    return jaccard_components(docs, work_folder(spark, "jaccard"))
