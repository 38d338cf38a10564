"""Suffix arrays with longest-previous-factor lengths."""

from __future__ import annotations

import numpy as np

from gridloss.llm.windows import common_length, prefix_names


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each place, -1 where there is none.

    Every place first points at its neighbour.  Those pointing at a larger value
    take over its pointer, which skips only larger values, until none is left.
    """
    points = np.arange(-1, len(values) - 1)
    active = np.flatnonzero((points >= 0) & (values[points] > values))
    while len(active):
        points[active] = points[points[active]]
        target = points[active]
        active = active[(target >= 0) & (values[target] > values[active])]
    return points


def previous_factors(tokens: np.ndarray, at: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in ``at`` (ascending): length and index of its longest earlier match.

    Of all earlier suffixes, the longest common prefix is held by the nearest one
    before or after it in suffix order.  Lengths stop at ``window``; an index of
    -1 means that nothing earlier starts with the same token.
    """
    levels, order, _ = prefix_names(tokens, window, at)
    before = previous_smaller(order)
    after = previous_smaller(order[::-1])[::-1]
    after = np.where(after < 0, -1, len(order) - 1 - after)
    length = np.zeros(len(at), np.int64)
    match = np.full(len(at), -1, np.int64)
    for near in (before, after):
        have = np.flatnonzero(near >= 0)
        own, other = order[have], order[near[have]]
        common = common_length(levels, window, at[own], at[other])
        longer = common > length[own]
        length[own[longer]] = common[longer]
        match[own[longer]] = other[longer]
    return length, match


def first_equal(tokens: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """For each window start in ``at`` (ascending) the index of the first equal window."""
    length, match = previous_factors(tokens, at, window)
    first = np.where(length >= window, match, np.arange(len(at)))
    while True:
        further = first[first]
        if np.array_equal(further, first):
            return first
        first = further
