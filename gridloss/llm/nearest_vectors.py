"""Approximate nearest neighbours: inverted lists scanned a few dimensions at a time."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloss.llm.blocks import dealt
from gridloss.llm.corpus import read, saved
from gridloss.llm.repeats import whole_groups
from gridloss.llm.vectors import matrices, units, usable

#: Columns of the rotated vectors that are looked at together.
STEP = 16


def turned(size: int) -> np.ndarray:
    """A random rotation, the same everywhere: after it, any columns hold a fair share of a distance."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of unit vectors."""
    found = sample[np.random.default_rng(5).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        near = (sample @ found.T).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, sample)
        some = np.abs(sums).max(1) > 0
        found[some] = units(sums[some])
    return found


def adaptive_scan(stored: np.ndarray, query: np.ndarray, k: int, doubt: float = 2.1) -> np.ndarray:
    """Rows of ``stored`` that may be among the ``k`` nearest to ``query`` (all rotated unit vectors).

    The first rows set a limit.  For the others the squared distance over the columns
    seen so far estimates the whole; a row is abandoned once the hypothesis that it
    lies within the limit is rejected, with ``doubt`` standard errors to spare.  Without
    end (``inf``), only whole distances decide.
    """
    size = len(query)
    first = min(len(stored), max(4 * k, 64))
    whole = ((stored[:first] - query) ** 2).sum(1)
    if first == len(stored):
        return np.arange(first)
    limit = np.partition(whole, k - 1)[k - 1]
    alive = np.arange(first, len(stored))
    part = np.zeros(len(alive))
    for at in range(0, size, STEP):
        seen = min(at + STEP, size)
        part += ((stored[alive, at:seen] - query[at:seen]) ** 2).sum(1)
        bound = (limit + 1e-9) * seen / size * (1 + doubt / np.sqrt(seen)) ** 2 if seen < size else limit * (1 + 1e-5) + 1e-9
        near = part <= bound
        alive, part = alive[near], part[near]
    return np.concatenate((np.flatnonzero(whole <= limit * (1 + 1e-5) + 1e-9), alive))


def distinct(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Indices that leave one of each row whose id and vector both repeat."""
    names, number = np.unique(ids, return_inverse=True)
    if len(names) == len(ids):
        return np.arange(len(ids))
    return np.sort(np.unique(np.column_stack((number, vectors)), axis=0, return_index=True)[1])


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    sample_rows: int = 20_000,
    probed: float = 0.8,
    list_rows: int = 20_000,
    doubt: float = 2.1,
) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, other than the query's own row.

    Both tables have ``vec_id``, which names a vector, and ``embedding``; a row that
    repeats counts once.  Centres are fitted to at most
    ``sample_rows`` vectors, chosen by a hash; every vector is indexed.  A query visits
    the share ``probed`` of the lists, nearest first, and more if those hold too few
    rows.  In a list, vectors are abandoned early with ``doubt`` (see ``adaptive_scan``).
    With ``probed=1`` and ``doubt=inf`` the result is exact.  A list with more than ``list_rows`` rows is searched in blocks.  Vectors
    without a direction take no part; others are compared with those of their length.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine in
    double precision), ties by smaller ``vec_id``.
    """
    vectors = vectors.where(usable()).select("vec_id", "embedding")
    queries = queries.where(usable()).select("vec_id", "embedding")
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow().column("embedding").combine_chunks()
    index = {}
    for _, part in matrices(chosen if isinstance(chosen, pa.ListArray) else chosen.cast(pa.list_(pa.float64()))):
        index[part.shape[1]] = centres(units(part), int(np.clip(np.sqrt(len(part)) / 2, 1, 256)))
    number = {size: i << 32 for i, size in enumerate(sorted(index))}

    def place(batches):
        for batch in batches:
            ids, own = batch.column("vec_id").to_numpy(), batch.column("embedding")
            for rows, part in matrices(own):
                size = part.shape[1]  # a length that the sample lacks has one list
                near = (units(part) @ index[size].T).argmax(1) + number[size] if size in index else np.full(len(rows), -size)
                yield pa.RecordBatch.from_arrays([pa.array(near), pa.array(ids[rows]), own.take(pa.array(rows))], ["key", "vec_id", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = saved(vectors.mapInArrow(place, f"key long, vec_id long, embedding {kind}"), "listed-vectors")
    held_ids = placed.where("key >= 0").groupBy("key").agg(F.count_distinct("vec_id").alias("ids"))
    counts = {r["key"]: r["ids"] for r in held_ids.collect()}  # one per list

    def ask(batches):
        for batch in batches:
            ids, own = batch.column("vec_id").to_numpy(), batch.column("embedding")
            for rows, part in matrices(own):
                size = part.shape[1]
                if size in index:
                    order = np.argsort(-(units(part) @ index[size].T), axis=1)
                    held = np.array([counts.get(number[size] + i, 0) for i in range(len(index[size]))])
                    before = np.cumsum(held[order], 1) - held[order]
                    visit = (np.arange(order.shape[1]) < probed * order.shape[1]) | (before <= k)
                    who, where = np.nonzero(visit)
                    keys = order[who, where] + number[size]
                else:
                    who, keys = np.arange(len(rows)), np.full(len(rows), -size)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[rows[who]]), own.take(pa.array(rows[who]))], ["key", "vec_id", "embedding"])

    asked = queries.mapInArrow(ask, f"key long, vec_id long, embedding {kind}")
    visits = placed.withColumns({"stored": F.lit(True), "asks": F.lit(False)}).unionByName(
        asked.withColumns({"stored": F.lit(False), "asks": F.lit(True)})
    )

    def scan(batches):
        for table in whole_groups(batches, "block", 1 << 24):
            block, is_stored, ids = (table.column(c).to_numpy() for c in ("block", "stored", "vec_id"))
            edges = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(block)])).tolist()
            every, out = table.column("embedding").combine_chunks(), []
            for a, b in pairwise(edges):
                have, asking = a + np.flatnonzero(is_stored[a:b]), a + np.flatnonzero(~is_stored[a:b])
                if not len(have) or not len(asking):
                    continue
                (_, original), = matrices(every.take(pa.array(have)))
                (_, wanted), = matrices(every.take(pa.array(asking)))
                # copies of a row share their id and list, so they always meet in one block
                once, asked_once = distinct(ids[have], original), distinct(ids[asking], wanted)
                have, original, asking, wanted = have[once], original[once], asking[asked_once], wanted[asked_once]
                stored, turn = units(original), turned(original.shape[1])
                wanted = units(wanted)
                fast, queries_ = (stored @ turn).astype("f4"), (wanted @ turn).astype("f4")
                for i, q in enumerate(asking.tolist()):
                    near = adaptive_scan(fast, queries_[i], k + 1, doubt)  # one more for the query's own row
                    near = near[ids[have[near]] != ids[q]]
                    score = (stored[near] * wanted[i]).sum(1)
                    best = np.lexsort((ids[have[near]], -score))[:k]
                    out.append((np.full(len(best), ids[q]), ids[have[near[best]]], score[best]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["query_id", "vec_id", "score"])

    found = dealt(visits, "vec_id", list_rows).mapInArrow(scan, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth vector among all vectors."""
    vectors = read(spark, root, "embeddings", "vec_id", "embedding")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
