"""Suffix trees of token stretches, built one memory-sized group of suffixes at a time.

The suffixes are first split by prefixes of variable length: a prefix shared by
more than ``most`` suffixes is lengthened until its groups fit.  Only then is each
group sorted, by itself.  Its suffixes in order, with the lengths that neighbours
have in common, are its subtree: a row of neighbours that share at least ``depth``
tokens hangs below one internal node of that depth or more, a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def prefix_groups(tokens: np.ndarray, at: np.ndarray, window: int, most: int) -> Iterator[np.ndarray]:
    """Indexes into ``at`` by prefix; a group exceeds ``most`` only if it shares ``window`` tokens.

    Prefixes grow a byte at a time, so that splitting counts and never sorts.
    Neighbouring prefixes stay together while they fit into one group.
    """
    size = tokens.itemsize
    raw = tokens.astype(tokens.dtype.newbyteorder(">")).view(np.uint8)
    waiting = [(0, np.arange(len(at)))]
    while waiting:
        depth, members = waiting.pop()
        if len(members) <= most or depth == window * size:
            yield members
            continue
        following = raw[at[members] * size + depth]
        groups, group, held = np.zeros(256, np.int64), 0, 0
        for byte, count in enumerate(np.bincount(following, minlength=256).tolist()):
            if held and held + count > most:
                group, held = group + 1, 0
            groups[byte] = group
            held += count
        chosen = groups[following]
        waiting += [(depth + 1, members[chosen == g]) for g in range(group + 1)]


def subtree(tokens: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``starts`` in order, and how many tokens, at most ``window``, each shares with the next."""
    prefixes = sliding_window_view(tokens, window)[starts]
    keys = prefixes.astype(tokens.dtype.newbyteorder(">")).view(f"S{window * tokens.itemsize}")
    leaves = np.argsort(keys.ravel(), kind="stable")
    prefixes = prefixes[leaves]
    differ = prefixes[1:] != prefixes[:-1]
    return leaves, np.where(differ.any(1), differ.argmax(1), window)


def deep_nodes(shared: np.ndarray, depth: int) -> np.ndarray:
    """Where the leaves of each uppermost node of at least ``depth`` begin; other leaves stand alone."""
    return np.flatnonzero(np.concatenate(([True], shared < depth)))


def first_equal(tokens: np.ndarray, at: np.ndarray, window: int, most: int = 1 << 15) -> np.ndarray:
    """For each window start in ``at`` (ascending) the index of the first equal window.

    Memory beyond the tokens follows ``most``; suffixes that all share one window are
    settled without sorting.
    """
    first = np.empty(len(at), np.int64)
    for members in prefix_groups(tokens, at, window, most):
        if len(members) > most:
            first[members] = members.min()
        elif len(members):
            leaves, shared = subtree(tokens, at[members], window)
            nodes, leaves = deep_nodes(shared, window), members[leaves]
            first[leaves] = np.repeat(np.minimum.reduceat(leaves, nodes), np.diff(np.append(nodes, len(leaves))))
    return first
