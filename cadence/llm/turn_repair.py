"""Finds faults in logged conversations and repairs them with the cheapest edits.

A turn is blank, or repeats an earlier one, or is cut off before its sentence ends; the
first of these that holds counts.  Roles have to alternate between user and assistant,
after at most one system turn, and end with the assistant.  ``edit_lattice`` says what
edits cost and how the cheapest are found.

Conversations are cut into blocks of at most ``BLOCK`` turns, so one of any length is
spread over tasks: each block is summed up by the cost of crossing it from state to
state, these few numbers give the prices at its end, and each block is then edited alone.

Turns are ordered by number, null first, then by role and text.  A null role or text is
read as one space.  Repeated rows are repeated turns.  Turns without a conversation id
belong to no conversation and are left out.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.llm import edit_lattice as lattice
from cadence.llm.common import stored
from cadence.llm.ordering import running_total

BLOCK = 4096


@dataclass
class Repaired:
    """``summary``: faults and cost of each conversation.  ``edits``: one text for each block.

    ``turns``: the repaired conversations, ordered by ``block`` and ``place``.
    """

    summary: DataFrame
    edits: DataFrame
    turns: DataFrame


def _by_row(df: DataFrame, schema: str, convert: Callable[[dict[str, Any]], list[dict[str, Any]]]) -> DataFrame:
    """Rows that ``convert`` makes of each row of a narrow table."""
    kind = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(kind)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = [new for row in batch.slice(at, 512).to_pylist() for new in convert(row)]
                yield pa.RecordBatch.from_pylist(rows, target)

    return df.mapInArrow(run, kind)


def ordered_turns(turns: DataFrame, folder: str) -> DataFrame:
    """The turns with their ``row`` in a common order of all conversations."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), F.lit(1).alias("one"),
    )
    # The start of a text orders it; samples of these columns go to the driver.
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.substring("text", 1, 64), F.xxhash64("text")]
    return running_total(rows, "one", order, f"{folder}/turns").withColumnRenamed("before", "row").drop("one")


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn's faults, and its ``code`` for the lattice."""
    last_sign = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    marked = turns.select(
        "conv_id", "turn", "row", F.xxhash64("role", "text").alias("content"),
        (last_sign == "").alias("blank"), (~last_sign.isin(".", "!", "?")).alias("cut"),
        F.coalesce(*(F.when(F.substring("role", 1, 1) == r, i) for i, r in enumerate(lattice.ROLES) if r), F.lit(0)).alias("role"),
    )
    # Rows are unique, so neither a long conversation nor a common turn makes a hot key here.
    first = marked.where("not blank").groupBy("conv_id", "content").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    faults = marked.join(first, "row", "left").withColumn("duplicate", F.expr("not blank and first is null"))
    return faults.withColumn("truncated", F.expr("cut and not blank and not duplicate")).select(
        "conv_id", "turn", "row", "blank", "duplicate", "truncated",
        (F.col("role") + F.when(F.expr("blank or duplicate"), lattice.MUST_GO).otherwise(0)
         + F.when(F.col("truncated"), lattice.CUT_OFF).otherwise(0)).alias("code"),
    )


def _cross(row: dict[str, Any]) -> list[dict[str, Any]]:
    return [row | {"costs": lattice.crossing_costs(row["codes"])}]


def _price_ends(row: dict[str, Any]) -> list[dict[str, Any]]:
    ends, found = list(lattice.END_PRICES), []
    for block in reversed(row["blocks"]):
        found.append({"conv_id": row["conv_id"], "block": block["block"], "ends": ends})
        costs = block["costs"]
        ends = [min(costs[4 * s + e] + ends[e] for e in lattice.STATES) for s in lattice.STATES]
    return [f | {"cost": ends[lattice.START]} for f in found]


def _edit(row: dict[str, Any]) -> list[dict[str, Any]]:
    ways = lattice.first_edits(row["codes"], row["ends"])
    return [row | {"edits": [e for e, _ in ways], "after": [s for _, s in ways]}]


def _enter(row: dict[str, Any]) -> list[dict[str, Any]]:
    state, role, found = lattice.START, None, []
    for block in row["blocks"]:
        clash = role is not None and not _may_follow(role, block["first"])
        found.append({"conv_id": row["conv_id"], "block": block["block"], "state": state, "clash": int(clash), "last": False})
        state, role = block["after"][state], block["final"]
    found[-1]["last"] = True
    return found


def _may_follow(role: int, following: int) -> bool:
    return lattice.ROLES[role & 3] + lattice.ROLES[following & 3] in ("su", "ua", "au")


def _rebuild(row: dict[str, Any]) -> list[dict[str, Any]]:
    """The repaired turns of a block; the first one also carries the block's edits and clashes."""
    codes, edits = row["codes"], row["edits"][row["state"]]
    if row["last"]:
        edits += lattice.END_EDITS[row["after"][row["state"]]]
    clashes = row["clash"] + sum(not _may_follow(a, b) for a, b in zip(codes, codes[1:]))
    key = {"conv_id": row["conv_id"], "block": row["block"]}
    turns = [
        key | {"place": place, "row": None if at is None else row["start"] + at, "role": role}
        for place, (at, role) in enumerate(lattice.replay(codes, edits, row["state"]))
    ]
    return [key | {"place": -1, "edits": edits, "clashes": clashes}, *turns]


def repair(turns: DataFrame, folder: str, block: int = BLOCK) -> Repaired:
    """Repairs all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``)."""
    ordered = ordered_turns(turns, folder)
    marked = stored(marked_turns(ordered), f"{folder}/marked")
    sorted_codes = F.array_sort(F.collect_list(F.struct("row", "code")))
    codes = marked.groupBy("conv_id", F.floor(F.col("row") / block).alias("block")).agg(
        F.min("row").alias("start"), F.transform(sorted_codes, lambda x: x["code"]).alias("codes")
    )
    base = "conv_id long, block long, start long, codes array<int>"
    blocks = stored(_by_row(codes, f"{base}, costs array<long>", _cross), f"{folder}/blocks")

    def each_conversation(df: DataFrame, *columns: str) -> DataFrame:
        """A conversation's blocks in one row, a few numbers for every ``block`` turns."""
        return df.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", *columns))).alias("blocks"))

    ends = _by_row(each_conversation(blocks, "costs"), "conv_id long, block long, ends array<long>, cost long", _price_ends)
    edited = stored(
        _by_row(blocks.drop("costs").join(ends, ["conv_id", "block"]), f"{base}, ends array<long>, cost long, edits array<string>, after array<int>", _edit),
        f"{folder}/edited",
    )
    states = _by_row(
        each_conversation(
            edited.withColumns({"first": F.element_at("codes", 1), "final": F.element_at("codes", -1)}), "after", "first", "final"
        ),
        "conv_id long, block long, state int, clash int, last boolean", _enter,
    )
    rebuilt = stored(
        _by_row(
            edited.join(states, ["conv_id", "block"]),
            "conv_id long, block long, place long, row long, role string, edits string, clashes long", _rebuild,
        ),
        f"{folder}/rebuilt",
    )
    edits = rebuilt.where("place < 0").select("conv_id", "block", "edits")
    number = F.count("turn") > 0
    summary = (
        marked.groupBy("conv_id").agg(
            F.when(number, F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).otherwise(0).alias("gaps"),
            *(F.count_if(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        )
        .join(rebuilt.where("place < 0").groupBy("conv_id").agg(F.sum("clashes").alias("illegal")), "conv_id")
        .join(edited.groupBy("conv_id").agg(F.min("cost").alias("cost")), "conv_id")
    )
    there = rebuilt.where("place >= 0")
    own = ordered.select("row", F.col("role").alias("own"), "text")
    kept = there.where("row is not null").join(own, "row").select("conv_id", "block", "place", F.coalesce("role", "own").alias("role"), "text")
    added = there.where("row is null").select("conv_id", "block", "place", "role", F.lit("").alias("text"))
    return Repaired(summary, edits, kept.unionByName(added))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each repaired conversation's turns as ``role:text`` lines.

    Such a hash can only be taken from start to end, so the texts of a conversation pass
    through one task, one at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest = None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            for conv_id, role, text in zip(batch.column(0).to_pylist(), batch.column(3), batch.column(4)):
                if digest is not None and conv_id == conversation:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        yield finished()
                    conversation, digest = conv_id, hashlib.sha256()
                digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield finished()

    order = ["conv_id", "block", "place"]
    rows = turns.select(*order, "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return rows.mapInArrow(run, "conv_id long, sha256 string")
