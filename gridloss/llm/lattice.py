"""The E8 lattice: the densest packing of spheres in eight dimensions.

Its points are the integer vectors with an even sum, and those shifted by a half
in every coordinate.  Doubled coordinates keep all of them whole numbers.
"""

from __future__ import annotations

import numpy as np


def _even_sum(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest integer vectors with an even sum, and the squared distance to them."""
    near = np.rint(points)
    gap = points - near
    worst = np.abs(gap).argmax(-1)[..., None]
    odd = (near.sum(-1) % 2 != 0)[..., None]
    away = np.take_along_axis(gap, worst, -1)
    step = np.where(odd, np.where(away >= 0, 1.0, -1.0), 0.0)
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + step, -1)
    return near, ((points - near) ** 2).sum(-1)


def nearest(points: np.ndarray) -> np.ndarray:
    """The nearest lattice point of each row of eight numbers, in doubled coordinates."""
    whole, a = _even_sum(points)
    half, b = _even_sum(points - 0.5)
    return np.where((a <= b)[..., None], 2 * whole, 2 * half + 1).astype(np.int8)


def shortest() -> np.ndarray:
    """The 240 shortest steps between lattice points, in doubled coordinates."""
    steps = []
    for i in range(8):
        for j in range(i):
            for a in (-2, 2):
                for b in (-2, 2):
                    step = np.zeros(8, np.int8)
                    step[i], step[j] = a, b
                    steps.append(step)
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.concatenate((steps, signs[(signs < 0).sum(1) % 2 == 0])).astype(np.int8)
