"""Embedding vectors as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(name: str = "embedding") -> Column:
    """Whether a vector has a direction: not null, zero or empty, all components finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    vector = F.col(name)
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrices(column: pa.ListArray):
    """(rows, their vectors in double precision) for each length in a column of usable vectors."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    begins = np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, values[begins[rows][:, None] + np.arange(size)]


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaled first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def rotation(size: int, columns: int, seed: int) -> np.ndarray:
    """``columns`` random directions at right angles, the same everywhere for one seed."""
    drawn = np.random.default_rng([size, seed]).normal(size=(size, max(size, columns)))
    return np.linalg.qr(drawn.T if size < columns else drawn)[0][:, :columns].reshape(-1, columns)[:size]
