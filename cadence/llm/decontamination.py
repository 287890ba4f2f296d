"""Finds documents that hold benchmark questions, also re-parameterised ones.

Texts become templates: numbers, names and units of measure turn into typed
placeholders, punctuation and case are dropped.  Windows of template words of the
documents are hash-joined with those of the benchmark.  A document holds an item if
it has at least ``share`` of the item's windows and the placeholders are filled
consistently: the same value of the item always stands for the same value of the
document.  Where windows repeat, every place a copy may start from is judged by the
values found there, and the best one counts.

Items with fewer words than a window can't be told from chance and match nothing;
null and empty texts hold no windows.  Repeated items are reported under each id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import read_table, stored, work_folder
from cadence.llm.hash_filter import hash_filter, passes
from cadence.llm.words import hash_runs, text_bytes, windows

WINDOW = 5
SHARE = 0.8

# Units of measure and currency that may change between versions of a question.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg lb lbs pound pounds ounce
ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours
day days week weeks month months year years dollar dollars cent cents euro euros percent degrees""".split()

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in "\n.!?:;\"("]] = True
_PLACEHOLDERS = np.array([0, 1, 2, 3], np.uint64)  # none, number, name, unit


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return np.sort(hash_runs(data, np.zeros(0, np.int64), _BETWEEN)[2])


_UNIT_HASHES = _unit_hashes()


def template(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, template hash and slot value (0 for plain words) of every word."""
    start, end, value = hash_runs(data, breaks, _BETWEEN)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    kind = np.zeros(len(start), np.int64)
    at = np.minimum(np.searchsorted(_UNIT_HASHES, value), len(_UNIT_HASHES) - 1)
    kind[_UNIT_HASHES[at] == value] = 3
    # A capital counts as a name only where no sentence begins and the word is not all capitals.
    capital = _UPPER[data[start]] if len(start) else np.zeros(0, bool)
    inner = np.zeros(len(start), bool)
    inner[1:] = (stops[start[1:]] == stops[end[:-1]]) & ~np.isin(start[1:], breaks)
    second = data[np.minimum(start + 1, len(data) - 1)] if len(start) else data[:0]
    kind[capital & inner & (end - start > 1) & ~_UPPER[second]] = 2
    kind[digits[end] > digits[start]] = 1
    return start, np.where(kind > 0, _PLACEHOLDERS[kind], value), np.where(kind > 0, value, np.uint64(0))


def template_windows(table: DataFrame, key: str, size: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``(key, place, window, slots)`` for each window; with ``wanted``, those in the filter.

    ``wanted`` is a bitmap of window hashes: what it lets through by chance finds no
    partner in the join.  Windows of placeholders alone are left out.
    """
    filter_ = table.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_.value
        for batch in batches:
            bounds, data = text_bytes(batch.column(1))
            row = 0
            while row < batch.num_rows:
                until = max(row + 1, int(np.searchsorted(bounds, bounds[row] + (1 << 20), "right")) - 1)
                own = bounds[row : until + 1] - bounds[row]
                start, words, slots = template(data[bounds[row] : bounds[until]], own)
                owner = np.searchsorted(own, start, "right") - 1
                first = np.cumsum(np.bincount(owner, minlength=until - row)) if len(owner) else own[1:]
                hashes = windows(words, size)
                plain = np.concatenate([[0], np.cumsum(slots == 0)])
                keep = (plain[size:] > plain[: -size])[: len(hashes)] if len(hashes) else np.zeros(0, bool)
                keep &= owner[: len(hashes)] == owner[size - 1 : size - 1 + len(hashes)]
                if bits is not None:
                    keep &= passes(bits, hashes)
                at = np.flatnonzero(keep)
                if len(at):
                    begins = np.concatenate([[0], first[:-1]])[owner[at]]
                    filled = np.stack([slots[at + i] for i in range(size)], 1).view(np.int64)
                    ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * size)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row + owner[at])), pa.array(at - begins),
                        pa.array(hashes[at].view(np.int64)),
                        pa.ListArray.from_arrays(ends, pa.array(filled.reshape(-1))),
                    ], [key, "place", "window", "slots"])
                row = until

    return table.select(key, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, f"{key} long, place long, window long, slots array<long>"
    )


def consistency(here: list[list], there: list[list], share: float) -> float:
    """The best share of an item's values that a copy in one document fills consistently.

    ``here`` and ``there`` hold, for each common window, its ``(place, slots)`` in the item
    and in the document.  A copy is told by the offset between the two; words added or left
    out shift its later windows, so each window of the item takes the place nearest to the
    expected one.  Windows further off than the copy reaches count only where the nearer
    ones are too few.
    """
    item = [(w, place, slots) for w, spots in enumerate(here) for place, slots in spots]
    found = sorted((w, place, slots) for w, spots in enumerate(there) for place, slots in spots)
    owner, place = (np.array([x[i] for x in item]) for i in (0, 1))
    in_window, at = (np.array([x[i] for x in found]) for i in (0, 1))
    filled = np.array([x[2] for x in found])
    values = np.array([x[2] for x in item])
    spot, slot = np.nonzero(values)
    if not len(spot):
        return 1.0
    order = np.argsort(values[spot, slot], kind="stable")
    spot, slot = spot[order], slot[order]
    groups = np.flatnonzero(np.diff(values[spot, slot], prepend=values[spot[0], slot[0]] - 1))
    low, high = np.searchsorted(in_window, owner), np.searchsorted(in_window, owner, "right")
    # Offsets that more windows agree on come first.  The last one lies before the
    # document, where every window takes its first place.
    base, length = int(at.min()), int(place.max()) + 1
    votes = np.zeros(int(at.max()) - base + length + 1, np.int64)
    for i, start, end in zip(place, low, high):
        votes[at[start:end] - base - i + length] += 1
    offsets = np.flatnonzero(votes)
    offsets = [*(offsets[np.argsort(-votes[offsets], kind="stable")] + base - length), base - length]
    step = int(at.max()) + 2 * length + 2
    keys = in_window * step + at + length
    best, least, most = 0.0, np.iinfo(np.int64).min, np.iinfo(np.int64).max
    many = max(1, 1_000_000 // len(spot))
    for first in range(0, len(offsets), many):
        want = np.array(offsets[first : first + many])[:, None] + place
        after = np.searchsorted(keys, owner * step + want + length)
        left, right = np.clip(after - 1, low, high - 1), np.clip(after, low, high - 1)
        near = np.where(np.abs(at[left] - want) <= np.abs(at[right] - want), left, right)
        away = np.abs(at[near] - want)
        for reach in (0, length // 2, most):
            inside = away <= reach
            # The windows of an item are numbered from 0 without gaps.
            covered = np.zeros((len(want), len(here)), bool)
            rows, columns = np.nonzero(inside)
            covered[rows, owner[columns]] = True
            enough = covered.sum(1) >= share
            if reach == most:
                enough[:] = True
            if not enough.any():
                continue
            got, counts = filled[near[enough][:, spot], slot], inside[enough][:, spot]
            lowest = np.minimum.reduceat(np.where(counts, got, most), groups, axis=1)
            highest = np.maximum.reduceat(np.where(counts, got, least), groups, axis=1)
            used = np.logical_or.reduceat(counts, groups, axis=1)
            same = (used & (lowest == highest)).sum(1) / np.maximum(used.sum(1), 1)
            best = max(best, float(np.where(used.any(1), same, 1.0).max()))
            if best == 1:
                return best
    return best


def contaminated(
    docs: DataFrame, benchmark: DataFrame, folder: str, size: int = WINDOW, share: float = SHARE
) -> DataFrame:
    """``(doc_id, item_id, matched, item_windows, consistent)`` of each item found."""
    items = stored(template_windows(benchmark, "item_id", size), f"{folder}/items")
    totals = items.groupBy("item_id").agg(F.countDistinct("window").alias("item_windows"))
    found = template_windows(docs, "doc_id", size, hash_filter(items, "window"))
    spots = F.collect_list(F.struct("place", "slots"))
    pairs = stored(
        found.groupBy("doc_id", "window").agg(spots.alias("there"))
        .join(items.groupBy("item_id", "window").agg(spots.alias("here")), "window")
        .select("doc_id", "item_id", "here", "there"),
        f"{folder}/pairs",
    )
    matched = pairs.groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("matched"))
    enough = stored(
        matched.join(totals, "item_id").where(F.col("matched") >= share * F.col("item_windows")),
        f"{folder}/enough",
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for total, spots in zip(batch.column(3).to_pylist(), batch.column(4)):
                here, there = (
                    [[(s["place"], s["slots"]) for s in w[side]] for w in spots.as_py()] for side in ("here", "there")
                )
                best.append(consistency(here, there, share * total))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(best, pa.float64())],
                ["doc_id", "item_id", "matched", "item_windows", "consistent"],
            )

    return (
        pairs.join(enough, ["doc_id", "item_id"])
        .groupBy("doc_id", "item_id", "matched", "item_windows")
        .agg(F.collect_list(F.struct("here", "there")).alias("spots"))
        .mapInArrow(judge, "doc_id long, item_id long, matched long, item_windows long, consistent double")
        .where(F.col("consistent") >= share)
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    docs, items = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return contaminated(docs, items, work_folder(spark, "decontamination"))
