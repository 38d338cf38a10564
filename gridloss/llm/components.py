"""Connected components of links, inside one task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloss.llm.corpus import saved


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the trees in ``roots`` that the links connect; each root is its tree's smallest place."""
    while len(left):
        a, b = roots[left], roots[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = roots[roots]
            if np.array_equal(further, roots):
                break
            roots[:] = further


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``links`` (``left``, ``right``), by its smallest node.

    Alternates two steps until nothing changes: hang the larger neighbours of each
    node below its smallest neighbour, then the smaller ones.  Every pass is stored,
    and a node with very many links is only ever aggregated or joined, never gathered.
    """
    two = links.where("left != right").select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("up"))
    edges, before = saved(two.distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.least("node", F.min("up")).alias("least"))
        edges = both.where("up > node").join(least, "node").select(F.col("up").alias("node"), F.col("least").alias("up")).distinct()
        edges = saved(edges, "larger-neighbours")
        least = edges.groupBy("node").agg(F.min("up").alias("least"))
        smaller = edges.join(least, "node").where("up > least").select(F.col("up").alias("node"), F.col("least").alias("up"))
        edges = saved(smaller.union(least).distinct(), "smaller-neighbours")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("up").alias("node")).distinct()
    return edges.withColumnRenamed("up", "component").union(roots.select("node", F.col("node").alias("component")))
