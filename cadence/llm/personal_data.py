"""Finds personal data with patterns and a skip-chain conditional random field.

Patterns find e-mail and network addresses, card and phone numbers.  Personal data is
often repeated in a form that no pattern accepts, such as a phone number without its
country code.  So every word with a digit or an ``@`` is a node of a random field: it has
features of its shape and is tied to its neighbours.  All nodes of a text with the same
last digits or the same mailbox are tied to one hub, which is certain if a pattern found
one of them, so evidence reaches every repeat at once.  Loopy message passing makes
the labels of a document agree; nodes that it labels with at least ``SURE`` are added to
what the patterns found.  Pattern matches always stay.

The field is fitted on the pattern matches of a bounded sample (``SAMPLE`` texts, of
each its first ``SAMPLE_CHARS`` characters); the search reads whole texts.  To each text, short forms of its own matches are added as personal data and the same forms
with other characters as none, so that links and not shapes decide.  Null texts are empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.common import draw, read_table

KINDS = ("email", "ip", "card", "phone")
SURE = 0.7
SAMPLE = 6000
SAMPLE_CHARS = 20_000
ROUNDS = 10
KEY_DIGITS = 7

# A run of mailbox characters is tried from its start only: a later start would need
# the same @ and domain.
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_MAILBOX = r"[A-Za-z0-9._%+-]++"
_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_MAILBOX}{_DOMAIN}")
_EMAIL_HERE = re.compile(_MAILBOX + _DOMAIN)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_GAP = re.compile(r"[\x20\x09-\x0D]")
_OTHER = re.compile(r"[^0-9]+")
# Groups of digits as people write long numbers, such as "017 555 7713".
_GROUPS = re.compile(r"\(?[0-9]{2,4}\)?(?:[ .-]\(?[0-9]{2,4}\)?)+(?![0-9])")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all pattern matches, by kind and start."""
    found = []
    at = 0 if "@" in text else len(text)
    while at < len(text):
        match = (_EMAIL_HERE.match(text, at) if at else None) or _EMAIL.search(text, at)
        if not match:
            break
        found.append((0, *match.span()))
        at = match.end()
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_OTHER.sub("", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def nodes(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of pattern matches and other words with a digit or ``@``.

    Neighbouring groups of two to four digits are one word.
    The kind is -1 for words that are in no match.
    """
    taken, covered = [], 0
    for kind, start, end in sorted(found, key=lambda s: (s[1], -s[2])):
        if start >= covered:
            taken.append((start, end, kind))
            covered = end
    out, at, free = [], 0, 0
    for start, end, kind in [*taken, (len(text), len(text), None)]:
        while (mark := _MARK.search(text, max(at, free), start)) is not None:
            left = mark.start()
            while left > free and not _GAP.match(text[left - 1]):
                left -= 1
            groups = _GROUPS.match(text, left, start)
            gap = _GAP.search(text, groups.end() if groups else mark.end(), start)
            right = gap.start() if gap else start
            out.append((left, right, -1))
            at = right
        if kind is not None:
            out.append((start, end, kind))
            at = free = end
    return out


def _shape(word: str, kind: int) -> list[float]:
    digits = len(_OTHER.sub("", word))
    return [
        1.0, "@" in word, word.count(".") == 3, digits < 5, 5 <= digits < 9, 9 <= digits < 13, 13 <= digits < 20,
        digits >= 20, "+" in word, "-" in word or "(" in word, any(map(str.isalpha, word)), *(kind == k for k in range(4)),
    ]


def _key(word: str) -> str | None:
    """What distant nodes must share to be tied to one hub."""
    if "@" in word:
        return word.strip(".,;:<>()").partition("@")[0].lower() or None
    digits = _OTHER.sub("", word)
    return digits[-KEY_DIGITS:] if len(digits) >= KEY_DIGITS else None


def graph(texts: list[tuple[str, list]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shapes of all nodes, neighbouring pairs, and ``(hub, node)`` of all repeats; hubs count from 0."""
    shapes, chain, skip, hubs = [], [], [], 0
    for text, own in texts:
        mentions: dict[str, list[int]] = {}
        for i, (start, end, kind) in enumerate(own):
            here, word = len(shapes), text[start:end]
            shapes.append(_shape(word, kind))
            if i:
                chain.append((here - 1, here))
            key = _key(word)
            if key is not None:
                mentions.setdefault(key, []).append(here)
        for repeats in mentions.values():
            if len(repeats) > 1:
                skip += [(hubs, node) for node in repeats]
                hubs += 1
    return (
        np.array(shapes, float).reshape(-1, 15), np.array(chain, int).reshape(-1, 2), np.array(skip, int).reshape(-1, 2)
    )


@dataclass
class Field:
    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    hub: np.ndarray  # chances of each label for repeats of which no pattern found one

    def beliefs(self, shapes: np.ndarray, chain: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Label probabilities of all nodes after ``ROUNDS`` rounds of messages."""
        own = np.exp(np.clip(shapes @ self.shape, -30, 30))
        matched = shapes[:, 11:].any(1)  # what a pattern found is certain
        own[matched] = 1e-9
        own[matched, shapes[matched, 11:].argmax(1) + 1] = 1
        # Hubs follow the nodes; one with several kinds of matches takes that of the first.
        hubs = np.tile(self.hub, (skip[:, 0].max(initial=-1) + 1, 1))
        sure = skip[matched[skip[:, 1]]][::-1]
        hubs[sure[:, 0]] = own[sure[:, 1]]
        own, count = np.concatenate([own, hubs]), len(own)
        certain = np.concatenate([np.flatnonzero(matched), count + sure[:, 0]])
        skip = skip + [count, 0]
        ends = np.concatenate([chain, skip, chain[:, ::-1], skip[:, ::-1]])
        tie = np.exp(np.stack([self.chain, self.skip]))
        tie = np.concatenate([tie, tie.transpose(0, 2, 1)])
        sort = np.repeat([0, 1, 2, 3], [len(chain), len(skip)] * 2)
        messages = np.full((len(ends), own.shape[1]), 1 / own.shape[1])
        half = len(ends) // 2
        back = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
        for _ in range(ROUNDS + 1):
            logs = np.log(own)
            np.add.at(logs, ends[:, 1], np.log(messages + 1e-30))
            belief = np.exp(logs - logs.max(1, keepdims=True))
            belief /= belief.sum(1, keepdims=True)
            belief[certain] = own[certain]  # however many others speak against it
            if not len(ends):
                break
            out = belief[ends[:, 0]] / (messages[back] + 1e-30)
            new = np.einsum("mi,mij->mj", out, tie[sort])
            messages = 0.5 * messages + 0.5 * new / new.sum(1, keepdims=True)
        return belief[:count]


def short_forms(text: str, found: list[tuple[int, int, int]], random: np.random.Generator) -> list[tuple[str, int]]:
    """Words that repeat a match in a form no pattern accepts, and look-alikes, with their labels."""
    forms = []
    for kind, start, end in found:
        word = text[start:end]
        if kind == 0:
            form = word.partition("@")[0] + "@" + word.partition("@")[2].partition(".")[0]
        elif kind == 2:
            digits = _OTHER.sub("", word)
            form = "/".join(digits[i : i + 4] for i in range(0, len(digits), 4))
        elif kind == 3:
            # The last groups of digits, enough of them to be told from other numbers.
            groups = _OTHER.sub(" ", word).split()
            first = next((i for i in range(len(groups) - 1, -1, -1) if len("".join(groups[i:])) >= KEY_DIGITS), 0)
            form = random.choice([" ", "-", ".", ""]).join(groups[random.integers(min(first, 1), first + 1) :])
        else:
            continue
        other = "".join(str(random.integers(10)) if c.isdigit() else c for c in form)
        # Look-alikes repeat as well, so that a repeat alone is no sign.
        look_alike = f"{random.integers(1 << 30)}{other}" if kind == 0 else other
        forms += [(form, kind + 1), *[(look_alike, 0)] * random.integers(1, 4)]
    return forms


def fit(texts: list[str], seed: int = 3) -> Field:
    """Pseudo-likelihood fit: each node given its shape and the labels of its neighbours and hub."""
    random, own, truths = np.random.default_rng(seed), [], []
    for text in texts:
        found, added = pattern_spans(text), {}
        for form, label in short_forms(text, found, random):
            added[len(text) + 1] = label
            text = f"{text} {form} and"
        own.append((text, nodes(text, found)))
        truths += [added.get(start, kind + 1) for start, _, kind in own[-1][1]]
    shapes, chain, skip = graph(own)
    labels = np.array(truths, int)
    hubs = np.zeros(skip[:, 0].max(initial=-1) + 1, int)
    np.maximum.at(hubs, skip[:, 0], labels[skip[:, 1]])
    unmatched = np.ones(len(hubs), bool)
    unmatched[skip[shapes[skip[:, 1], 11:].any(1), 0]] = False
    chances = np.bincount(hubs[unmatched], minlength=5) + 1.0
    truth, field = np.eye(5)[labels], Field(np.zeros((15, 5)), np.zeros((5, 5)), np.zeros((5, 5)), chances / chances.sum())
    seen = [np.full_like(w, 1e-6) for w in (field.shape, field.chain, field.skip)]
    for _ in range(500 if len(labels) else 0):
        scores = shapes @ field.shape
        np.add.at(scores, chain[:, 1], field.chain[labels[chain[:, 0]]])
        np.add.at(scores, chain[:, 0], field.chain[:, labels[chain[:, 1]]].T)
        np.add.at(scores, skip[:, 1], field.skip[hubs[skip[:, 0]]])
        chance = np.exp(scores - scores.max(1, keepdims=True))
        miss = truth - chance / chance.sum(1, keepdims=True)
        slopes = [
            shapes.T @ miss,
            truth[chain[:, 0]].T @ miss[chain[:, 1]] + miss[chain[:, 0]].T @ truth[chain[:, 1]],
            np.eye(5)[hubs[skip[:, 0]]].T @ miss[skip[:, 1]],
        ]
        for weights, slope, sums in zip((field.shape, field.chain, field.skip), slopes, seen):
            slope = slope - 0.1 * weights
            sums += slope**2
            weights += 0.5 * slope / np.sqrt(sums)
    return field


def learn(docs: DataFrame) -> Field:
    """Fits the field on a bounded sample of texts with a digit or ``@``."""
    rows = docs.where(draw("doc_id", "text") < SAMPLE / max(docs.count(), 1)).where("text rlike '[0-9@]'").select(
        F.substring("text", 1, SAMPLE_CHARS).alias("text")
    ).toPandas()
    return fit(sorted(rows["text"]))


def _write(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Counts and digest of pattern matches, and all spans, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = batch.column(1).to_pylist()
                found = [pattern_spans(t) if _MARK.search(t) else [] for t in texts]
                own = [(t, nodes(t, f) if _MARK.search(t) else []) for t, f in zip(texts, found)]
                belief = shared.value.beliefs(*graph(own))
                best, start, spans = belief.argmax(1), 0, []
                for (_, places), base in zip(own, found):
                    more = [
                        (int(best[start + i]) - 1, a, b) for i, (a, b, kind) in enumerate(places)
                        if kind < 0 and best[start + i] and belief[start + i, best[start + i]] >= SURE
                    ]
                    start += len(places)
                    spans.append(_write(sorted([*base, *more])))
                counts = [[sum(k == kind for k, _, _ in f) for f in found] for kind in range(4)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                    pa.array([hashlib.sha256(_write(f).encode()).hexdigest() for f in found]), pa.array(spans, pa.string()),
                ], names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scan, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    )


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, source_dir, "documents")
    return find_personal_data(docs, learn(docs))
