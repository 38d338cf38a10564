"""Suffix trees in groups against a plain dictionary of windows."""

import tracemalloc

import numpy as np
import pytest

from gridloss.llm.suffix_tree import first_equal, prefix_groups, subtree


def passages(rng, dtype, size):
    """Random tokens in which passages come back, some of them very often."""
    base = rng.integers(0, np.iinfo(dtype).max, 300, dtype)
    parts = [base[a : a + n] for a, n in zip(rng.integers(0, 250, size), rng.integers(1, 50, size), strict=True)]
    return np.concatenate([*parts, np.repeat(base[:1], 400), *[base[:30]] * 40])


@pytest.mark.parametrize("most", [1, 7, 100, 1 << 15])
@pytest.mark.parametrize("dtype, window", [(np.uint64, 12), (np.uint64, 1), (np.uint8, 20)])
def test_first_equal_window(most, dtype, window):
    rng = np.random.default_rng(most)
    tokens = passages(rng, dtype, 60)
    at = np.flatnonzero(rng.random(len(tokens) - window + 1) < 0.8)
    seen, expected = {}, []
    for i, a in enumerate(at.tolist()):
        expected.append(seen.setdefault(tokens[a : a + window].tobytes(), i))
    assert first_equal(tokens, at, window, most).tolist() == expected
    assert first_equal(tokens, at[:0], window, most).tolist() == []


def test_groups_fit_and_hold_every_suffix_once():
    tokens = passages(np.random.default_rng(1), np.uint64, 200)
    at = np.arange(len(tokens) - 11)
    groups = list(prefix_groups(tokens, at, 12, 50))
    assert sorted(np.concatenate(groups).tolist()) == at.tolist()
    for members in groups:
        assert len(members) <= 50 or len({tokens[a : a + 12].tobytes() for a in members.tolist()}) == 1


def test_neighbours_share_as_many_tokens_as_told():
    tokens = np.array([5, 1, 2, 3, 1, 2, 4, 1, 2, 3, 9], np.uint8)
    leaves, shared = subtree(tokens, np.arange(9), 3)
    assert leaves.tolist() == [1, 7, 4, 2, 8, 5, 3, 6, 0] and shared.tolist() == [3, 2, 0, 2, 1, 0, 0, 0]


def test_memory_follows_the_group():
    tokens, peaks = np.random.default_rng(2).integers(0, 1 << 63, 60_000, np.uint64), []
    for most in (1000, 60_000):
        tracemalloc.start()
        first_equal(tokens, np.arange(59_951), 50, most)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[0] * 5 < peaks[1]
