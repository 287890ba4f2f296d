"""How many repeats of personal data are found in other forms, and how many look-alikes with them."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.llm import personal_data

FORMS = {
    "phone": ["{0} {1} {2}", "{0}.{1}.{2}", "({0}) {1}-{2}", "{1}-{2}", "{0}{1}{2}", "{1} {2}"],
    "card": ["{0}/{1}/{2}/{3}", "{0}_{1}_{2}_{3}", "{0}.{1}.{2}.{3}"],
    "email": ["{0}@{1}", "{0}@", "<{0}@{1}>,"],
}
FILL = "the order of room 12 came in 2024 with 3 parts and then we asked for 40 more by 9:30".split()


def contact(random, kind):
    """The parts of made-up personal data and its full form."""
    if kind == "phone":
        parts = [f"{random.integers(100, 1000)}", f"{random.integers(100, 1000)}", f"{random.integers(1000, 10000)}"]
        return parts, "+1 ({}) {}-{}".format(*parts)
    if kind == "email":
        parts = [f"n{random.integers(1 << 30)}", f"mail{random.integers(100)}"]
        return parts, "{}@{}.example.com".format(*parts)
    digits = "4" + "".join(map(str, random.integers(0, 10, 14)))
    digits += next(d for d in "0123456789" if personal_data._luhn(digits + d))
    return [digits[i : i + 4] for i in range(0, 16, 4)], digits


def made_up_text(random, kind):
    """A made-up text; the places of its repeats and of its look-alikes."""
    words = lambda: " ".join(random.choice(FILL, random.integers(3, 12)))
    parts, full = contact(random, kind)
    others = contact(random, kind)[0]
    pieces = [(full, None)]
    for form in random.choice(FORMS[kind], 2):
        pieces += [(form.format(*parts), True), (form.format(*others), False)]
    text, places = words(), {True: [], False: []}
    for at in random.permutation(len(pieces)):
        piece, same = pieces[at]
        if same is not None:
            places[same].append((len(text) + 4, len(text) + 4 + len(piece)))
        text += f" is {piece} so {words()}"
    return text, places


@pytest.mark.parametrize("kind", ["phone", "card", "email"])
def test_repeats_are_found_and_look_alikes_are_not(kind):
    random = np.random.default_rng(5)
    kinds = ["phone", "card", "email"]
    # The field learns from the full forms alone.
    field = personal_data.fit([f"{' '.join(random.choice(FILL, 20))} {contact(random, kinds[i % 3])[1]} is new" for i in range(600)])
    hits = {True: 0, False: 0}
    for _ in range(200):
        text, places = made_up_text(random, kind)
        own = personal_data.nodes(text, personal_data.pattern_spans(text))
        belief = field.beliefs(*personal_data.graph([(text, own)]))
        wanted = personal_data.KINDS.index(kind) + 1
        found = [(a, b) for (a, b, k), chance in zip(own, belief) if k < 0 and chance[wanted] >= personal_data.SURE]
        for same, spans in places.items():
            hits[same] += sum(any(a <= start and end <= b for a, b in found) for start, end in spans)
    assert hits[True] >= 0.9 * 400 and hits[False] <= 0.02 * 400, hits
