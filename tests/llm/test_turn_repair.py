"""Conversation repair against a plain search of all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.llm import edit_lattice, turn_repair
from cadence.llm.common import work_folder

KEPT = {(0, 1): 1, (0, 2): 2, (1, 2): 2, (3, 2): 2, (2, 3): 3}


def cheapest(codes):
    """Cost, edits and repaired turns, by always following the cheapest open edits."""
    open_, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, at, state, made = heapq.heappop(open_)
        if at == len(codes) and state in (0, 3):
            return cost, edits, list(made)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        then = 3 if state == 2 else 2
        role = "user" if then == 2 else "assistant"
        heapq.heappush(open_, (cost + 3, edits + "I", at, then, (*made, (-1, role))))
        if at < len(codes):
            heapq.heappush(open_, (cost + 4, edits + "D", at + 1, state, made))
            if not codes[at] & 4:
                cut = 3 if codes[at] & 8 else 0
                heapq.heappush(open_, (cost + 3 + cut, edits + "R", at + 1, then, (*made, (at, role))))
                if (state, codes[at] & 3) in KEPT:
                    heapq.heappush(open_, (cost + cut, edits + "K", at + 1, KEPT[state, codes[at] & 3], (*made, (at, ""))))


@settings(deadline=None)
@given(st.lists(st.integers(0, 15), max_size=14))
def test_edits_are_the_cheapest_and_sort_first(codes):
    ends = edit_lattice.END_PRICES
    cost, edits, _ = cheapest(codes)
    found, state = edit_lattice.first_edits(codes, ends)[0]
    assert found + edit_lattice.END_EDITS[state] == edits and edit_lattice.prices(codes, ends)[0][0] == cost
    ways = edit_lattice.crossing_costs(codes)
    assert min(ways[e] + ends[e] for e in range(4)) == cost


def made_up_turns():
    """Made-up turns: roles in disorder, repeats, blanks, cut-off and null texts, null numbers."""
    random = np.random.default_rng(4)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why? ", "日本", None, "a" * 100_000 + "."]
    roles = ["user", "assistant", "system", "tool", None, ""]
    rows = [
        (conv, None if random.random() < 0.1 else int(random.integers(0, 9)), str(random.choice(roles[:2])) if random.random() < 0.8 else roles[random.integers(6)],
         texts[random.integers(len(texts))] if random.random() < 0.5 else f"Turn {i}.")
        for conv in range(25) for i in range(random.integers(1, 12))
    ]
    return [*rows, *[(99, i, "user", f"Turn {i}.") for i in range(60)], (None, 1, "user", "Lost.")]


def by_hand(rows):
    found = {}
    rows = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c is not None]
    rows.sort(key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2].encode(), r[3].encode()))
    for conv, turns in groupby(rows, lambda r: r[0]):
        turns, seen, codes, counts = list(turns), set(), [], [0, 0, 0]
        for _, _, role, text in turns:
            end = text.rstrip(" \t\n\v\f\r")[-1:]
            fault = 0 if not end else 1 if (role, text) in seen else 2 if end not in ".!?" else None
            seen.add((role, text))
            codes.append({"s": 1, "u": 2, "a": 3}.get(role[:1], 0) + {None: 0, 2: 8}.get(fault, 4))
            if fault is not None:
                counts[fault] += 1
        numbers = {t[1] for t in turns if t[1] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, edits, made = cheapest(codes)
        text = "\n".join(f"{role or turns[at][2]}:{turns[at][3] if at >= 0 else ''}" for at, role in made)
        found[conv] = (gaps, *counts, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest() if made else None)
    return found


def test_repairs_in_blocks_of_any_length(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, row long, code string")
    want = by_hand(rows)
    for block in (3, 4096):
        found = turn_repair.repair(turns, work_folder(spark, "repair"), block)
        hashes = {r.conv_id: r.sha256 for r in turn_repair.conversation_hashes(found.turns).collect()}
        edits = {}
        for r in found.edits.orderBy("conv_id", "block").collect():
            edits[r.conv_id] = edits.get(r.conv_id, "") + r.edits
        got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, edits[r.conv_id], hashes.get(r.conv_id)) for r in found.summary.collect()}
        assert got == want


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = turn_repair.repair(turns, work_folder(spark, "repair"))
    assert found.summary.collect() == [] and turn_repair.conversation_hashes(found.turns).collect() == []
