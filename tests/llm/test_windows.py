"""Window anchors and the two structures that find equal windows, against plain dictionaries."""

import numpy as np
import pytest

from gridloss.llm import suffix_array, suffix_tree, windows


@pytest.mark.parametrize("letters, window, gram", [(2, 7, 3), (3, 9, 8), (3, 50, 10), (200, 20, 5), (1, 6, 2)])
@pytest.mark.parametrize("kind", [np.uint8, np.uint64])
def test_equal_windows_share_an_anchor_and_none_crosses_a_bound(letters, window, gram, kind):
    rng = np.random.default_rng(letters)
    sizes = [0, 1, window - 1, window, 0, window + 1, 900, 40000 if letters == 3 else 300]
    tokens = rng.integers(0, letters, sum(sizes)).astype(kind)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    starts, counts, keys, inner = windows.stretches(tokens, bounds, window, gram)
    at = np.concatenate([np.arange(s, s + c) for s, c in zip(starts, counts, strict=True)])
    expected = [i for a, b in zip(bounds, bounds[1:], strict=False) for i in range(a, b - window + 1)]
    assert at.tolist() == expected
    for s, c, may in zip(starts.tolist(), counts.tolist(), inner.tolist(), strict=True):
        assert may or len({tokens[i : i + window].tobytes() for i in range(s, s + c)}) == c
    anchor, seen = np.repeat(keys, counts), {}
    for i, key in zip(at.tolist(), anchor.tolist(), strict=True):
        assert seen.setdefault(tokens[i : i + window].tobytes(), key) == key


@pytest.mark.parametrize("letters, n, window", [(1, 300, 9), (2, 3000, 12), (4, 2000, 5), (255, 500, 3), (3, 10, 10)])
def test_first_equal_window(letters, n, window):
    rng = np.random.default_rng(n)
    tokens = rng.integers(0, letters, n).astype(np.uint64)
    tokens[n // 2 : n // 2 + n // 4] = tokens[: n // 4]
    at = np.flatnonzero(rng.random(n - window + 1) < 0.8)
    seen: dict[bytes, int] = {}
    expected = [seen.setdefault(tokens[i : i + window].tobytes(), k) for k, i in enumerate(at)]
    assert suffix_array.first_equal(tokens, at, window).tolist() == expected
    for most in (1, 40, 1 << 18):
        assert suffix_tree.first_equal(tokens, at, window, most).tolist() == expected


def test_previous_factors():
    text = b"abracadabra-abracadabra"
    tokens = np.frombuffer(text, np.uint8)
    length, match = suffix_array.previous_factors(tokens, np.arange(len(text) - 7), 8)
    for i in range(len(text) - 7):
        best = max((next((k for k in range(8) if text[i + k] != text[j + k]), 8) for j in range(i)), default=0)
        assert length[i] == best
        assert best == 0 or text[match[i] : match[i] + best] == text[i : i + best]
