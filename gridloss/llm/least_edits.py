"""The cheapest edits that make conversations alternate, found for many of them at once.

A conversation may open with a system turn and then alternates between user and
assistant, the assistant last.  Every turn is kept, given another role or deleted,
and empty turns may be inserted.  A node is a turn together with the role that
came before it, an arc one edit.

1. Joining the costs of ever longer rows of turns gives every node its cost to the end.
2. Only arcs on cheapest ways remain.  They are ranked by the letters of their first
   edit, then of two, four, eight and so on: an arc's rank and that of the arc where it
   leads after so many edits give the rank for twice as many.
3. The start takes its arc of least rank, and the doubled pointers reach the rest of the way.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: The role before a turn; the last three are also the codes of a turn's own role, 0 any other.
START, SYSTEM, USER, ASSISTANT = range(4)
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.array(["D", "I", "K", "R"])
#: The role that must follow, system turns apart.
FOLLOWS = np.array([USER, USER, ASSISTANT, USER])
DELETED, INSERTED, CUT_OFF = 2, 5, 5
_FAR = 1 << 28
#: Costs to a proper end after each role.
END = np.array([0, 2 * INSERTED, INSERTED, 0])


class Turns(NamedTuple):
    """Turns of consecutive conversations, or parts of them; ``bounds`` has where each begins, then the end."""

    role: np.ndarray
    worthless: np.ndarray
    cut_off: np.ndarray
    bounds: np.ndarray


class Edits(NamedTuple):
    """Edits in order: the turn each belongs to, its kind, the role it leaves behind, and the last role of each part."""

    turn: np.ndarray
    kind: np.ndarray
    role: np.ndarray
    exits: np.ndarray


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least costs over two rows of turns, from those over each, for every role before and after."""
    ways = [left[..., k, None] + right[..., k, None, :] for k in range(4)]
    return np.minimum(np.minimum.reduce(ways), _FAR)


def costs(turns: Turns) -> np.ndarray:
    """For each turn the least cost from it to the end of its part, by the role before it and the last role."""
    edit = np.full((len(turns.role), 4, 4), _FAR)
    own = np.where(turns.worthless, _FAR, CUT_OFF * turns.cut_off)
    for before, role in enumerate(FOLLOWS):
        edit[:, before, before] = DELETED
        edit[:, before, role] = own + (turns.role != role)
    edit[:, START, SYSTEM] = np.where(turns.role == SYSTEM, own, _FAR)
    inserted = np.full((4, 4), _FAR)
    for before, role in enumerate(FOLLOWS):
        inserted[before, FOLLOWS[role]] = 2 * INSERTED
        inserted[before, role] = INSERTED
    np.fill_diagonal(inserted, 0)
    found, reach = _joined(inserted, edit), 1
    left = np.repeat(turns.bounds[1:], np.diff(turns.bounds)) - np.arange(len(turns.role))
    while reach < left.max(initial=0):
        more = np.flatnonzero(left > reach)
        found[more] = _joined(found[more], found[more + reach])
        reach *= 2
    return found


def least_edits(turns: Turns, ends: np.ndarray, last: np.ndarray, starts: np.ndarray) -> Edits:
    """The cheapest edits of each part, among equally cheap ones those whose letters come first.

    ``ends`` has the costs after each part by its last role, ``last`` tells which
    parts end their conversation, ``starts`` the role before each part.
    """
    rows, parts = len(turns.role), len(ends)
    part = np.repeat(np.arange(parts), np.diff(turns.bounds))
    # a layer of four nodes for each turn, and one for the end of each part
    layer, end = np.arange(rows) + part, turns.bounds[1:] + np.arange(parts)
    rest = np.empty((rows + parts, 4), np.int64)
    rest[layer] = (costs(turns) + ends[part][:, None]).min(2)
    rest[end] = ends
    rest = rest.ravel()

    own = np.where(turns.worthless, _FAR, CUT_OFF * turns.cut_off)
    arcs = []
    for before, role in enumerate(FOLLOWS):
        here, below = 4 * layer + before, 4 * layer + 4
        arcs.append((here, below + before, DELETE, np.full(rows, DELETED)))
        arcs.append((here, below + role, KEEP, np.where(turns.role == role, own, _FAR)))
        arcs.append((here, below + role, REROLE, own + 1))
        more = 4 * np.concatenate([layer, end[last]])
        arcs.append((more + before, more + role, INSERT, np.full(len(more), INSERTED)))
    arcs.append((4 * layer + START, 4 * layer + 4 + SYSTEM, KEEP, np.where(turns.role == SYSTEM, own, _FAR)))
    source, target, cost = (np.concatenate([a[i] for a in arcs]) for i in (0, 1, 3))
    kind = np.repeat([a[2] for a in arcs], [len(a[0]) for a in arcs])
    cheapest = np.flatnonzero((rest[source] == cost + rest[target]) & (rest[source] < _FAR))
    source, target, kind = source[cheapest], target[cheapest], kind[cheapest]

    none = len(source)  # stands for the end of the way

    def least(rank: np.ndarray) -> np.ndarray:
        """For each node its outgoing arc of least rank."""
        order = np.lexsort((rank, source))
        first = np.full(len(rest), none)
        first[source[order][::-1]] = order[::-1]
        return first

    rank = kind + 1
    pointers = [np.append(least(rank)[target], none)]
    while (pointers[-1] != none).any():
        ranks = np.append(rank, 0)
        rank = np.unique(rank * (ranks.max() + 1) + ranks[pointers[-1][:-1]], return_inverse=True)[1] + 1
        pointers.append(pointers[-1][pointers[-1]])
    taken = np.zeros(none + 1, bool)
    taken[least(rank)[4 * layer[turns.bounds[:-1]] + starts]] = True
    for pointer in reversed(pointers):
        taken[pointer[taken]] = True
    taken = np.flatnonzero(taken[:-1])
    taken = taken[np.lexsort((source[taken] % 4, kind[taken] != INSERT, source[taken] // 4))]
    at = np.searchsorted(end, source[taken] // 4)  # the part of each edit
    final = np.searchsorted(at, np.arange(parts), "right") - 1
    turn = np.minimum(source[taken] // 4 - at, turns.bounds[at + 1] - 1)
    return Edits(turn, kind[taken], target[taken] % 4, target[taken][final] % 4)
