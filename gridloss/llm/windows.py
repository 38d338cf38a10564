"""Where fixed-length windows of token sequences can meet equal windows elsewhere.

Every window of ``window`` tokens is filed under the smallest hash among the runs
of ``gram`` tokens inside it, its anchor.  The choice depends on the window's
content alone, so equal windows have equal anchors wherever they stand.
Neighbouring windows mostly share an anchor; such a row of windows is a *stretch*
and is handled as one row instead of hundreds.
"""

from __future__ import annotations

import numpy as np

#: Tokens looked at together; keeps the temporary arrays inside the CPU cache.
SEGMENT = 1 << 15
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> _HALF
    v *= _MIX
    v ^= v >> _HALF
    v *= _MIX
    v ^= v >> _HALF
    return v


_BYTES = mixed(np.arange(1, 257))


def gram_hashes(tokens: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` tokens from each position that has them."""
    n = len(tokens) - gram + 1
    level = _BYTES[tokens] if tokens.dtype == np.uint8 else mixed(tokens)
    out, size, done, factor = None, 1, 0, _ODD
    while True:
        if gram & size:
            part = level[done : done + n]
            out = part.copy() if out is None else out * factor + part
            done += size
        size *= 2
        if size > gram:
            return mixed(out)
        level = level[: len(level) - size // 2] * factor + level[size // 2 :]
        factor = np.uint64((int(factor) * int(factor) + 2) % (1 << 64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(tokens: np.ndarray, bounds: np.ndarray, window: int, gram: int):
    """Start, number of windows and anchor of each stretch of the sequences in ``tokens``.

    ``bounds`` holds where each sequence starts, then the end of the last; no
    window crosses a bound, and each window lies in exactly one stretch.  The
    fourth array tells which stretches may hold equal windows themselves: those
    that keep their anchor beyond its first place.
    """
    n = len(tokens) - window + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    anchors = np.empty(n, np.uint64)
    reached = np.zeros(n + 1, np.int64)
    for at in range(0, n, SEGMENT):
        part = tokens[at : min(at + SEGMENT, n) + window - 1]
        hashes = gram_hashes(part, gram)
        least = sliding_min(hashes, window - gram + 1)
        anchors[at : at + SEGMENT] = least
        reached[at + 1 : at + 1 + len(least)] = hashes[: len(least)] == least
    reached = np.cumsum(reached)
    long = np.diff(bounds) >= window
    inside = np.zeros(n + 1, np.int8)
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - window + 1, -1)
    inside = np.cumsum(inside[:n], dtype=np.int8).astype(bool)
    cut = np.ones(n + 1, bool)
    cut[1:n] = anchors[1:] != anchors[:-1]
    cut[bounds[:-1][long]] = True
    cut[bounds[1:][long] - window + 1] = True
    starts = np.flatnonzero(cut)
    counts = np.diff(starts)
    starts = starts[:-1]
    keep = inside[starts]
    starts, counts = starts[keep], counts[keep]
    most = 4 * window  # bounds a stretch; only text that repeats itself has longer ones
    pieces = -(-counts // most)
    step = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * most
    starts, counts = np.repeat(starts, pieces) + step, np.minimum(most, np.repeat(counts, pieces) - step)
    return starts, counts, anchors[starts].view(np.int64), reached[starts + counts - 1] > reached[starts]


def ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable sorting order of ``keys`` and each key's dense rank."""
    order = np.argsort(keys, kind="stable")
    inorder = keys[order]
    step = np.empty(len(keys), np.int64)
    step[:1] = 0
    step[1:] = inorder[1:] != inorder[:-1]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(step)
    return order, out


def prefix_names(tokens: np.ndarray, window: int, at: np.ndarray):
    """Order-preserving names of ever longer prefixes of every suffix.

    Returns the levels as (length, names of all positions), the last for the
    suffixes ``at`` only and cut to ``window`` tokens, with their sorting order.
    Each level packs as many shorter names into one 64-bit key as fit.
    """
    names = tokens if tokens.dtype == np.uint8 else ranks(tokens)[1]
    width, levels = 1, [(1, names)]
    while width < window:
        bits = max(1, int(names.max(initial=0)).bit_length())
        target = min(window, width * (64 // bits))
        places = at if target == window else np.arange(len(tokens))
        key = np.zeros(len(places), np.uint64)
        for i in range(-(-target // width)):
            step = min(i * width, target - width)
            key = (key << np.uint64(bits)) | names[np.minimum(places + step, len(tokens) - 1)].astype(np.uint64)
        order, names = ranks(key)
        width = target
        if width < window:
            levels.append((width, names))
    if window == 1:
        order, names = ranks(names[at])
    return levels, order, names


def common_length(levels, window: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at two arrays of places, at most ``window``."""
    last = len(levels[0][1]) - 1
    done = np.zeros(len(left), np.int64)
    for width, names in reversed(levels):
        while True:
            fits = done + width <= window
            same = fits & (names[np.minimum(left + done, last)] == names[np.minimum(right + done, last)])
            if not same.any():
                break
            done[same] += width
    return done
