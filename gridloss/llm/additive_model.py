"""Generalised additive models with pairwise interactions, fitted by cyclic boosting.

Every feature gets a lookup table over its bins, and so does each of the chosen
pairs of features.  Boosting visits the tables in turn; each visit adds a shallow
tree's answer to the present errors.  A score is the sum of one entry per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``score`` gives the probability of label 1."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, features[:, i], "right")]
        for i, j, table in self.pairs:
            a, b = (np.searchsorted(self.pair_edges[k], features[:, k], "right") for k in (i, j))
            total += table[a, b]
        return 1 / (1 + np.exp(-total))


def _split(errors: np.ndarray, weights: np.ndarray, smooth: float) -> tuple[float, int]:
    """The best cut of a row of bins, and what it gains."""
    if len(errors) < 2:
        return 0.0, 0
    e, w = np.cumsum(errors), np.cumsum(weights)
    gain = e[:-1] ** 2 / (w[:-1] + smooth) + (e[-1] - e[:-1]) ** 2 / (w[-1] - w[:-1] + smooth) - e[-1] ** 2 / (w[-1] + smooth)
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1


def shallow_tree(errors: np.ndarray, weights: np.ndarray, leaves: int = 4, smooth: float = 5.0) -> np.ndarray:
    """A regression tree over one feature's bins: its answer for each bin."""
    parts = [(*_split(errors, weights, smooth), 0, len(errors))]
    while len(parts) < leaves:
        gain, at, a, b = max(parts)
        if gain <= 0:
            break
        parts.remove((gain, at, a, b))
        for c, d in ((a, a + at), (a + at, b)):
            parts.append((*_split(errors[c:d], weights[c:d], smooth), c, d))
    out = np.empty(len(errors))
    for _, _, a, b in parts:
        out[a:b] = errors[a:b].sum() / (weights[a:b].sum() + smooth)
    return out


def pair_tree(errors: np.ndarray, weights: np.ndarray, smooth: float = 5.0) -> tuple[np.ndarray, float]:
    """A tree over two features' bins that cuts the first once and each side along the second."""
    best, answer = -1.0, np.zeros_like(errors)
    for cut in range(1, len(errors)):
        gain, sides = 0.0, []
        for part in (slice(0, cut), slice(cut, None)):
            e, w = errors[part].sum(0), weights[part].sum(0)
            g, at = _split(e, w, smooth)
            gain += g + e.sum() ** 2 / (w.sum() + smooth)
            sides.append((part, at, e, w))
        if gain > best:
            best, answer = gain, np.zeros_like(errors)
            for part, at, e, w in sides:
                for side in (slice(0, at), slice(at, None)):
                    answer[part, side] = e[side].sum() / (w[side].sum() + smooth)
    return answer, best


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48, pairs: int = 6, pair_bins: int = 8) -> AdditiveModel:
    """Fit single features first, then the ``pairs`` interactions that explain most of the rest."""
    positive = labels.sum()
    model = AdditiveModel(float(np.log((positive + 1) / (len(labels) - positive + 1))))
    if positive in (0, len(labels)):
        return model
    columns = range(features.shape[1])
    cuts = lambda n: [np.unique(np.quantile(features[:, i], np.linspace(0, 1, n + 1)[1:-1])) for i in columns]
    model.edges, model.pair_edges = cuts(bins), cuts(pair_bins)
    binned = [np.searchsorted(model.edges[i], features[:, i], "right") for i in columns]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.start)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(rounds):
        for i in columns:
            step = rate * shallow_tree(*sums(binned[i], len(model.tables[i])))
            model.tables[i] += step
            total += step[binned[i]]
    coarse = [np.searchsorted(model.pair_edges[i], features[:, i], "right") for i in columns]

    def grid(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1)
        return coarse[i] * shape[1] + coarse[j], shape

    def answer(i: int, j: int) -> tuple[np.ndarray, float]:
        place, shape = grid(i, j)
        return pair_tree(*(s.reshape(shape) for s in sums(place, shape[0] * shape[1])))

    chosen = sorted(combinations(columns, 2), key=lambda ij: -answer(*ij)[1])[:pairs]
    tables = {ij: np.zeros(grid(*ij)[1]) for ij in chosen}
    for _ in range(rounds // 5):
        for ij in chosen:
            step = rate * answer(*ij)[0]
            tables[ij] += step
            total += step.ravel()[grid(*ij)[0]]
    model.pairs = [(i, j, t) for (i, j), t in tables.items()]
    return model
