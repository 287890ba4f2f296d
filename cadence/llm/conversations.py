"""Collapses logged snapshots of growing conversations and renders what is left.

Chat logs often hold a conversation again after every turn.  Each turn gets the hash
of all turns up to it; a conversation whose last hash is an inner hash of a longer one
is a snapshot of it and goes.  Of equal conversations the one with the smallest id stays.

Hashes are built in blocks of ``BLOCK`` turns and combined, so a conversation of any
length is spread over tasks; it is rendered in as many parts.  Repeated rows count
once; turns with equal numbers are ordered by their content.  Rows without a
conversation id belong to no conversation and are left out.  A null role is rendered
as ``user``, a null text as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.llm.common import read_table, stored, work_folder

BLOCK = 64


def turn_prefixes(turns: DataFrame, folder: str) -> DataFrame:
    """Every turn with its ``place``, the hashes ``a`` and ``b`` up to it, and the ``total`` of turns."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    # Equal turns would cancel out in an exclusive or, so repeated rows go first.
    hashed = rows.select(
        "conv_id", "turn", F.xxhash64("turn", "role", "text").alias("a"),
        F.xxhash64("text", F.lit("b"), "role", "turn").alias("b"),
    ).distinct().withColumn("block", F.floor(F.col("turn") / BLOCK))
    hashed = stored(hashed, f"{folder}/turns")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    blocks = hashed.groupBy("conv_id", "block").agg(
        F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"), F.count(F.lit(1)).alias("n")
    ).select(
        "conv_id", "block", F.sum("n").over(whole).alias("total"),
        *(F.coalesce(f.over(before), F.lit(0)).alias(name) for f, name in (
            (F.bit_xor("xa"), "from_a"), (F.bit_xor("xb"), "from_b"), (F.sum("n"), "from_n"))),
    )
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn", "a", "b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hashed.select(
        "conv_id", "block",
        F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"),
        F.count(F.lit(1)).over(so_far).alias("n"),
    ).join(blocks, ["conv_id", "block"]).select(
        "conv_id", (F.col("n") + F.col("from_n")).alias("place"), "total",
        F.col("a").bitwiseXOR(F.col("from_a")).alias("a"), F.col("b").bitwiseXOR(F.col("from_b")).alias("b"),
    )


def maximal_conversations(turns: DataFrame, folder: str) -> DataFrame:
    """``(conv_id, n_turns, copies)`` of conversations that no other one continues."""
    prefixes = stored(turn_prefixes(turns, folder), f"{folder}/prefixes")
    key = ["place", "a", "b"]
    inner = prefixes.where("place < total").select(*key).distinct()
    whole = prefixes.where("place = total").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")
    )
    return whole.join(inner, key, "left_anti").select("conv_id", F.col("place").alias("n_turns"), "copies")


def render(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept conversations as chat markup, in parts of ``BLOCK`` turn numbers."""
    clean = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    marked = F.concat(
        F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), clean, F.lit("<|im_end|>\n")
    )
    turn = F.coalesce("turn", F.lit(-1)).cast("long")
    return (
        turns.join(kept, "conv_id")
        .select("conv_id", "n_turns", "copies", F.floor(turn / BLOCK).alias("part"), turn.alias("turn"), marked.alias("text"))
        .groupBy("conv_id", "n_turns", "copies", "part")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "text"))).alias("turns"))
        .select("conv_id", "part", "n_turns", "copies", F.array_join("turns.text", "").alias("text"))
    )


def training_chats(spark: SparkSession, source_dir: str) -> DataFrame:
    """All maximal conversations, rendered."""
    turns = read_table(spark, source_dir, "conversations").select("conv_id", "turn", "role", "text")
    folder = work_folder(spark, "chats")
    return render(turns, stored(maximal_conversations(turns, folder), f"{folder}/kept"))
