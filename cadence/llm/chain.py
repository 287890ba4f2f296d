"""Exact forward-backward sums over long label chains, vectorised with NumPy.

A chain is cut into pieces of equal length.  The pieces are first multiplied
through side by side, which gives what enters each of them, and then walked once
more with the right start.  Several texts form one chain with a reset before each.
"""

from __future__ import annotations

import numpy as np


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(-1, keepdims=True)


def _walk(potential: np.ndarray, reset: np.ndarray, move: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each step the scaled sum over all ways to get there, its own potential included."""
    steps, labels = potential.shape
    length = max(1, int(np.sqrt(steps)))
    pieces = -(-steps // length)
    spare = pieces * length - steps
    held = np.concatenate([potential, np.ones((spare, labels))]).reshape(pieces, length, labels)
    fresh = np.concatenate([reset, np.zeros(spare, bool)]).reshape(pieces, length)
    through = np.broadcast_to(np.eye(labels), (pieces, labels, labels))
    for t in range(length):
        onward = through @ move
        again = fresh[:, t]
        if again.any():
            onward[again] = through[again].sum(2, keepdims=True) * start
        through = onward * held[:, None, t]
        through = through / through.sum((1, 2), keepdims=True)
    enter = np.empty((pieces, labels))
    now = np.full(labels, 1 / labels)
    for piece in range(pieces):
        enter[piece] = now
        now = now @ through[piece]
        now = now / now.sum()
    out = np.empty_like(held)
    for t in range(length):
        onward = enter @ move
        again = fresh[:, t]
        if again.any():
            onward[again] = start
        enter = out[:, t] = _scaled(onward * held[:, t])
    return out.reshape(-1, labels)[:steps]


def posteriors(
    scores: np.ndarray, first: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each step, and expected counts of label pairs.

    ``scores`` are log potentials, ``first`` marks where a text begins, and
    ``transition`` holds the log potentials of neighbouring labels.
    """
    steps, labels = scores.shape
    if not steps:
        return scores, np.zeros((labels, labels))
    potential = np.exp(scores - scores.max(1, keepdims=True)) + 1e-30
    move, even = np.exp(transition), np.full(labels, 1 / labels)
    ahead = _walk(potential, first, move, even)
    last = np.concatenate([first[1:], [True]])
    behind = _walk(potential[::-1], last[::-1], move.T, even)[::-1]
    both = _scaled(ahead * behind / potential)
    inner = np.flatnonzero(~first[1:])
    a, b = ahead[inner], behind[inner + 1]
    weight = 1 / np.einsum("ti,ij,tj->t", a, move, b, optimize=True)
    return both, (a * weight[:, None]).T @ b * move
