"""Near-duplicate embeddings by hashing to points of the E8 lattice."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.blocks import dealt
from gridloss.llm.components import connected_components, merge
from gridloss.llm.corpus import read, saved
from gridloss.llm.lattice import nearest, shortest
from gridloss.llm.repeats import whole_groups
from gridloss.llm.vectors import matrices, units, usable

#: Lattice scales, with the tables that over 99% of pairs at a cosine of 0.9 need to meet in
#: some cell, and the chance that two unrelated vectors meet in one table; both measured.
LATTICES = ((3.2, 6, 4.7e-3), (3.6, 9, 6.5e-4), (4.0, 12, 1.3e-4), (4.5, 18, 2.4e-5), (5.0, 28, 5.6e-6), (5.6, 56, 1.5e-6))
_UNIT = 32767  # what 1 becomes in a vector's code
_MIX = np.random.default_rng(8).integers(-(1 << 62), 1 << 62, 17) * 2 + 1


@lru_cache(256)
def _directions(size: int, table: int) -> np.ndarray:
    """Sixteen random directions for one table, as whole numbers."""
    turn = np.random.default_rng([size, table]).normal(size=(size, 16))
    if size >= 16:  # directions at right angles keep distances most evenly
        turn = np.linalg.qr(turn)[0] * np.sqrt(size)
    return np.rint(turn * 65536)


def cells(vectors: np.ndarray, table: int, scale: float, probes: int) -> np.ndarray:
    """Keys of the lattice cell of each unit vector in one table, then of its nearest neighbouring cells.

    Sixteen random directions give two lattice points.  A neighbouring cell is one
    shortest lattice step from one of them, towards the vector.  All sums are of whole
    multiples of a small step, hence exact: a vector has the same cells in every batch.
    """
    size = vectors.shape[1]
    turned = np.rint(vectors * _UNIT).astype(float) @ _directions(size, table)
    places = np.rint(turned * (scale / 8 / _UNIT)) / 65536
    points = np.concatenate((nearest(places[:, :8]), nearest(places[:, 8:])), 1)
    home = (points.astype(np.int64) @ _MIX[:16] + _MIX[16:] * (table * 10_007 + size))[:, None]
    if not probes:
        return home
    steps = shortest()
    away = places - points / 2
    towards = np.concatenate((away[:, :8] @ steps.T, away[:, 8:] @ steps.T), 1)
    best = np.argpartition(-towards, probes, axis=1)[:, :probes]
    moves = np.concatenate((steps.astype(np.int64) @ _MIX[:8], steps.astype(np.int64) @ _MIX[8:16]))
    return np.concatenate((home, home + moves[best]), 1)


def work(rows: int, lattice: tuple[float, int, float], probes: int = 8, visit: int = 1000) -> float:
    """Estimated comparisons for each of ``rows`` vectors; sending one to a cell costs as much as ``visit``."""
    _, tables, chance = lattice
    return tables * ((probes + 1) * visit + rows * chance)


def lattice_for(rows: int) -> tuple[float, int]:
    """Scale and tables with the least work.  Larger tables get finer cells, so that cells don't fill up."""
    return min(LATTICES, key=lambda lattice: work(rows, lattice))[:2]


def _decoded(codes: pa.Array) -> np.ndarray:
    """Vectors of one length from their codes of two bytes a component."""
    raw = np.frombuffer(b"".join(codes.to_pylist()), "<i2").reshape(len(codes), -1)
    return raw.astype("f4") / np.float32(_UNIT)


def _met_before(vectors: np.ndarray, x: np.ndarray, y: np.ndarray, table: np.ndarray, scale: float, probes: int) -> np.ndarray:
    """Whether each pair also meets in an earlier cell than that where row ``y`` visits the cell of row ``x``.

    Cells count by table, and in one table the cell of the smaller row comes first.
    """
    met = np.zeros(len(x), bool)
    for t in range(int(table.max(initial=-1)) + 1):
        for visits in (0, probes):  # most pairs share a cell of their own, which is cheap to find
            i = np.flatnonzero(~met & ((t < table) | ((t == table) & (x > y))))
            used, at = np.unique(np.concatenate((x[i], y[i])), return_inverse=True)
            keys = cells(vectors[used], t, scale, visits)
            a, b = keys[at[: len(i)]], keys[at[len(i) :]]
            met[i] = (a == b[:, :1]).any(1) | ((b == a[:, :1]).any(1) & (t < table[i]))
    return met


def link_counts(vectors: DataFrame, least: float, lattice: tuple[float, int] | None = None, probes: int = 8, cell_rows: int = 10_000) -> DataFrame:
    """Count the links between vectors with a cosine of ``least`` or more, without listing them.

    ``vectors`` has ``node``, ``embedding`` and ``copies`` (rows with that vector).
    They meet in lattice cells as short codes.  A pair counts in the first cell where
    it meets.  The few pairs that the codes leave in doubt are measured on the
    original vectors.  ``lattice`` is a scale and a number of tables, by default what
    suits the number of vectors (``lattice_for``): over 99% of pairs at a cosine of
    0.9 meet, and nearly all closer ones.

    Returns rows of ``node``, ``other`` (a node of the same group, perhaps itself) and
    ``links`` (linked rows, to be added up for each node).  Links between ``node`` and
    ``other`` connect the whole group.
    """
    scale, tables = lattice or lattice_for(vectors.count())
    columns = "node long, other long, links long"

    def route(batches):
        for batch in batches:
            nodes, copies = batch.column("node"), batch.column("copies")
            for rows, part in matrices(batch.column("embedding")):
                for begin in range(0, len(rows), 1000):
                    whole = np.rint(units(part[begin : begin + 1000]) * _UNIT)
                    codes = pa.array([v.tobytes() for v in whole.astype("<i2")], pa.binary())
                    owner = np.repeat(np.arange(len(whole)), probes + 1)
                    stored = pa.array(np.tile(np.arange(probes + 1) == 0, len(whole)))
                    row = pa.array(rows[begin + owner])
                    for table in range(tables):
                        keys = pa.array(cells(whole / _UNIT, table, scale, probes).ravel())
                        place = pa.array(np.full(len(owner), table, np.int32))
                        data = [keys, nodes.take(row), copies.take(row), stored, place, codes.take(pa.array(owner))]
                        yield pa.RecordBatch.from_arrays(data, ["key", "node", "copies", "stored", "place", "code"])

    def compare(batches):
        for group in whole_groups(batches, "block", 1 << 24):
            block, stored, place, copies = (group.column(c).to_numpy() for c in ("block", "stored", "place", "copies"))
            nodes, row, at = np.unique(group.column("node").to_numpy(), return_index=True, return_inverse=True)
            code, copies = group.column("code").combine_chunks(), copies[row]
            links, roots = np.zeros(len(nodes), np.int64), np.arange(len(nodes))

            def count(found):
                """Add up new links, and return the pairs in doubt."""
                x, y, table, sure = (np.concatenate(v) for v in zip(*found, strict=True))
                merge(roots, x[sure], y[sure])
                used, local = np.unique(np.concatenate((x, y)), return_inverse=True)
                new = ~_met_before(_decoded(code.take(pa.array(row[used]))), local[: len(x)], local[len(x) :], table, scale, probes)
                for a, b in ((x, y), (y, x)):
                    np.add.at(links, a[new & sure], copies[b[new & sure]])
                doubt = new & ~sure
                data = [pa.array(nodes[x[doubt]]), pa.array(nodes[y[doubt]]), pa.nulls(int(doubt.sum()), pa.int64())]
                return pa.RecordBatch.from_arrays(data, ["node", "other", "links"])

            edges = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(block)]))
            homes, sizes = np.add.reduceat(stored.astype(np.int64), edges[:-1]), np.diff(edges)
            found, waiting = {}, 0
            for i in np.flatnonzero((homes > 0) & (sizes > homes) & (sizes > 2)).tolist():
                a, b = int(edges[i]), int(edges[i + 1])
                value, here = _decoded(code[a:b]), at[a:b]
                size = value.shape[1]
                slack = 1.01 * np.sqrt(size) / _UNIT + size * 2.0**-23  # of the codes, then of the sums
                have, ask = np.flatnonzero(stored[a:b]), np.flatnonzero(~stored[a:b])
                for h in range(0, len(have), 1024):
                    for q in range(0, len(ask), 1024):
                        left, right = have[h : h + 1024], ask[q : q + 1024]
                        cosine = value[left] @ value[right].T
                        x, y = np.nonzero((cosine >= least - slack) & (here[left][:, None] != here[right]))
                        if len(x):
                            sure = cosine[x, y] >= least + slack
                            found.setdefault(size, []).append((here[left[x]], here[right[y]], np.full(len(x), place[a]), sure))
                            waiting += len(x)
                        if waiting > 1 << 20:
                            yield from map(count, found.values())
                            found, waiting = {}, 0
            yield from map(count, found.values())
            some = np.flatnonzero((links > 0) | (roots != np.arange(len(nodes))))
            yield pa.RecordBatch.from_arrays([pa.array(v[some]) for v in (nodes, nodes[roots], links)], ["node", "other", "links"])

    def measure(batches):
        for batch in batches:
            for rows, a in matrices(batch.column("a")):
                b = np.stack(batch.column("b").take(pa.array(rows)).to_pylist()).astype(float)
                good = pa.array(rows[(units(a) * units(b)).sum(1) >= least])
                for names in (("node", "other", "copies_b"), ("other", "node", "copies_a")):
                    yield pa.RecordBatch.from_arrays([batch.column(c).take(good) for c in names], ["node", "other", "links"])

    visits = vectors.select("node", "copies", "embedding").mapInArrow(route, "key long, node long, copies long, stored boolean, place int, code binary")
    met = saved(dealt(visits.withColumn("asks", F.lit(True)), "node", cell_rows).mapInArrow(compare, columns), "met-vectors")
    a, b = (vectors.select(F.col("node").alias(n), F.col("embedding").alias(v), F.col("copies").alias(f"copies_{v}")) for n, v in (("node", "a"), ("other", "b")))
    doubtful = met.where("links is null").drop("links").join(a, "node").join(b, "other")
    return met.where("links is not null").union(doubtful.mapInArrow(measure, columns))


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more, and group them by links.

    ``vectors`` has ``vec_id`` and ``embedding``.  Equal vectors are linked too, but
    compared once.  Vectors without a direction (null, zero, or with null or
    non-finite components) link with nothing, nor do vectors of different lengths.

    Returns, for every row, ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` of its group) and ``kept`` (whether it has that id).
    """
    rows = vectors.select("vec_id", F.when(usable(), F.col("embedding")).alias("embedding"))
    groups = rows.where("embedding is not null").groupBy("embedding")
    distinct = groups.agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    distinct = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = saved(link_counts(distinct, least), "linked-vectors")
    groups = connected_components(links.select(F.col("node").alias("left"), F.col("other").alias("right")))
    found = distinct.join(links.groupBy("node").agg(F.sum("links").alias("more")), "node", "left").join(groups, "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    least_id = found.groupBy("component").agg(F.min("first").alias("component_id"))
    found = found.join(least_id, "component").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return near_duplicates(read(spark, root, "embeddings", "vec_id", "embedding"))
