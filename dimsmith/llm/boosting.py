"""Gradient-boosted trees for small feature tables, such as spans of text."""

from __future__ import annotations

import numpy as np


def _grow(x: np.ndarray, cuts: list[np.ndarray], g: np.ndarray, h: np.ndarray, depth: int) -> tuple | float:
    """A tree as (feature, cut, lower, upper), or a leaf's step."""
    leaf = -g.sum() / (h.sum() + 1.0)
    if depth == 0 or len(x) < 8:
        return float(leaf)
    gain = lambda a, b: a * a / (b + 1.0)
    best = (1e-6, None, None)
    for f, values in enumerate(cuts):
        for c in values:
            low = x[:, f] <= c
            gl, hl = g[low].sum(), h[low].sum()
            better = gain(gl, hl) + gain(g.sum() - gl, h.sum() - hl) - gain(g.sum(), h.sum())
            if better > best[0] and 0 < low.sum() < len(x):
                best = (better, f, c)
    if best[1] is None:
        return float(leaf)
    low = x[:, best[1]] <= best[2]
    return (best[1], float(best[2]), _grow(x[low], cuts, g[low], h[low], depth - 1),
            _grow(x[~low], cuts, g[~low], h[~low], depth - 1))


def tree_value(tree: tuple | float, row) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def margin(trees: list, row) -> float:
    return sum(tree_value(t, row) for t in trees)


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 30, depth: int = 3, rate: float = 0.3) -> list:
    """Newton boosting of the logistic loss."""
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, 12)))[:-1] for f in range(x.shape[1])]
    scores, trees = np.zeros(len(x)), []
    scale = lambda t: (t[0], t[1], scale(t[2]), scale(t[3])) if isinstance(t, tuple) else t * rate
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-scores))
        tree = scale(_grow(x, cuts, p - y, p * (1 - p), depth))
        trees.append(tree)
        scores += [tree_value(tree, row) for row in x]
    return trees


def precise_threshold(scores: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest score from which on ``precision`` of held-back cases are
    right; infinite if there is none."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    # Cases of equal score are accepted together.
    last = np.append(np.diff(scores[order]) != 0, True) if len(y) else np.zeros(0, bool)
    good = np.flatnonzero((right >= precision) & last)
    return float(scores[order][good[-1]]) if len(good) else float("inf")
