"""Cheapest edits that give a conversation a proper order of roles.

Layer ``i`` of the lattice stands before turn ``i`` and has a node for each state of the
repaired conversation so far: nothing yet, a system turn, last a user's turn, last an
assistant's.  Arcs delete (D), keep (K) or re-role (R) the turn, or insert an empty one
(I).  An auction finds the distances: a path grows from its origin along the cheapest
arc, and where going on costs more than a node's price, the price is raised and the path
steps back.  Prices never exceed distances and equal them once a path gets through.
Then exactly the arcs without slack lie on cheapest paths, and the edits that sort first
among these are read off from left to right.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)

# A turn's code: its role (another one, system, user, assistant), whether it has to go,
# and whether it is cut off.
ROLES = ("", "s", "u", "a")
MUST_GO, CUT_OFF = 4, 8

DELETE, INSERT, CHANGE_ROLE, LEAVE_CUT = 4, 3, 3, 3

FAR = 1 << 60

# What is left to do after the last turn in each state: the price and the edits.
END_PRICES = (0, 2 * INSERT, INSERT, 0)
END_EDITS = ("", "II", "I", "")

_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {(START, 1): SYSTEM, (START, 2): USER, (SYSTEM, 2): USER, (ASSISTANT, 2): USER, (USER, 3): ASSISTANT}

Arc = tuple[str, int, int, int]


def _arcs(code: int, state: int) -> list[Arc]:
    """``(edit, cost, layers ahead, state)`` of all arcs, in the order of their letters."""
    found = [("D", DELETE, 1, state), ("I", INSERT, 0, _NEXT[state])]
    if not code & MUST_GO:
        cut = LEAVE_CUT if code & CUT_OFF else 0
        if (state, code & 3) in _KEPT:
            found.append(("K", cut, 1, _KEPT[state, code & 3]))
        found.append(("R", CHANGE_ROLE + cut, 1, _NEXT[state]))
    return found


ARCS = [[_arcs(code, state) for state in STATES] for code in range(16)]

# The states from which each state can still be reached.
_BEFORE = ((START,), (START, SYSTEM), STATES, STATES)


def prices(codes: Sequence[int], ends: Sequence[int], states: Sequence[int] = STATES) -> list[list[int]]:
    """Distances from every node to the end, where leaving in a state costs ``ends[state]``.

    Only nodes of ``states`` are used.  ``FAR`` stands for nodes without a way.
    """
    price = [[0 if s in states else FAR for s in STATES] for _ in codes] + [list(ends)]
    final = [[s not in states for s in STATES] for _ in codes] + [[True] * 4]
    for layer in range(len(codes) - 1, -1, -1):
        for origin in states:
            path = [(layer, origin)]
            while not final[path[-1][0]][path[-1][1]]:
                at, state = path[-1]
                least, ahead, to = min((price[at + d][s] + cost, d, s) for _, cost, d, s in ARCS[codes[at]][state])
                least = min(least, FAR)
                if price[at][state] < least:
                    price[at][state] = least
                    if len(path) > 1:
                        path.pop()
                elif least == FAR:
                    final[at][state] = True
                else:
                    path.append((at + ahead, to))
            if price[layer][origin] < FAR:
                for at, state in path:
                    final[at][state] = True
    return price


def crossing_costs(codes: Sequence[int]) -> list[int]:
    """The cheapest way through these turns for each pair of states, row by row."""
    ways = [prices(codes, [0 if s == end else FAR for s in STATES], _BEFORE[end])[0] for end in STATES]
    return [ways[end][start] for start in STATES for end in STATES]


def first_edits(codes: Sequence[int], ends: Sequence[int]) -> list[tuple[str, int]]:
    """For each state before these turns the cheapest edits that sort first, and the state after them."""
    price, found = prices(codes, ends), []
    for state in STATES:
        at, edits = 0, []
        while at < len(codes):
            edit, _, ahead, to = next(
                arc for arc in ARCS[codes[at]][state] if price[at][state] == arc[1] + price[at + arc[2]][arc[3]]
            )
            edits.append(edit)
            at, state = at + ahead, to
        found.append(("".join(edits), state))
    return found


def replay(codes: Sequence[int], edits: str, state: int) -> Iterator[tuple[int | None, str | None]]:
    """The repaired turns: which of these turns each is (None: an inserted one), and its new role (None: its own)."""
    at = 0
    for edit in edits:
        if edit == "K":
            state = _KEPT[state, codes[at] & 3]
            yield at, None
        elif edit != "D":
            state = _NEXT[state]
            yield (at if edit == "R" else None), ("user" if state == USER else "assistant")
        at += edit != "I"
