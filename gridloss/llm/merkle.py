"""Merkle trees that show which records of a dataset changed, and prove that one belongs to it.

Each group of records has a tree of its own, and the tops of these trees are the
leaves of a last one, whose top stands for the whole dataset.  A level is cut into
runs of consecutive nodes.  Within a run, windows with fixed offsets fetch a node's
siblings; the first child hashes its run into the parent.  A run is all that ever
meets in a task, so a group with a third of all records is spread like any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.llm.corpus import saved
from gridloss.llm.order import in_order, positions

_PATH = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256, in hexadecimal, of a record: each field as text after its number of bytes and a colon, a null as a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The top of the tree, computed from one leaf and the siblings on its way up."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def _siblings(run: int) -> tuple[Column, Column]:
    """The digests before and after each node in its run, concatenated."""
    slot = F.pmod("position", F.lit(run))
    length = F.least(F.lit(run), F.col("size") - F.col("position") + slot)
    inside = Window.partitionBy("tree", "run").orderBy("position")
    before = [F.when(slot >= i, F.lag("digest", i).over(inside)) for i in reversed(range(1, run))]
    after = [F.when(slot + i < length, F.lead("digest", i).over(inside)) for i in range(1, run)]
    return F.concat_ws("", *before), F.concat_ws("", *after)


def _in_runs(nodes: DataFrame, run: int) -> DataFrame:
    return nodes.where("size > 1").withColumn("run", F.floor(F.col("position") / run))


def _levels(leaves: DataFrame, run: int) -> list[DataFrame]:
    """The nodes of all trees, level by level, until each has one left."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        nodes = _in_runs(levels[-1].select("tree", "size", "position", "digest"), run)
        parent = F.sha2(F.concat("digest", _siblings(run)[1]), 256)
        first = nodes.withColumn("digest", parent).where(F.pmod("position", F.lit(run)) == 0)
        levels.append(saved(first.select("tree", F.ceil(F.col("size") / run).alias("size"), F.col("run").alias("position"), "digest"), "nodes"))
        most = -(-most // run)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [nodes.where("size = 1").select("tree", "digest") for nodes in levels])


def _paths(levels: list[DataFrame], tops: DataFrame, run: int) -> DataFrame:
    """The leaves with ``path``, their siblings on every level, and the columns of ``tops``, which has the rest of the path."""
    columns, found = [c for c in tops.columns if c not in ("tree", "path")], None
    for nodes in reversed(levels):
        alone = nodes.where("size = 1").join(tops, "tree").select(*nodes.columns, *columns, "path")
        if found is None:
            found = alone
            continue
        before, after = _siblings(run)
        own = _in_runs(nodes, run).withColumns({"left": before, "right": after})
        above = found.select("tree", F.col("position").alias("run"), *columns, F.col("path").alias("above"))
        path = F.concat(F.array(F.struct("left", "right")), "above").alias("path")
        found = own.join(above, ["tree", "run"]).select(*nodes.columns, *columns, path).union(alone)
    return found


def merkle_proofs(records: DataFrame, leaf: Column | str, group: str, order: str, run: int = 16) -> DataFrame:
    """Build the trees over ``records`` and return what proves each record.

    ``leaf`` is a record's digest, ``record_digest`` for instance.  Leaves ascend
    by ``order`` within their ``group`` (nulls first; equal ones by digest), and
    the groups' tops ascend by group.  While a tree has more than one node,
    every ``run`` consecutive ones become the SHA-256 of their joined digests; the
    last may be fewer.  A group with one record has its leaf as top.

    Returns ``record`` (all columns of ``records``), ``leaf``, ``subroot`` (the top
    of the group), ``root`` and ``path``: for each level the digests ``left`` and
    ``right`` of the node.  ``folded(leaf, path)`` is ``root`` for the same record
    and differs for a changed one.  Without records the result is empty.
    """
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    leaves = records.select(F.struct("*").alias("record"), leaf.alias("digest"), F.col(group).alias("group"), F.col(order).alias("nth"))
    leaves = saved(positions(in_order(leaves, [F.col("group"), F.col("nth"), F.col("digest")]), "group"), "leaves")
    levels = _levels(leaves, run)
    subroots = in_order(_tops(levels), [F.col("tree")]).withColumn("all", F.lit(0))  # trees are numbered in the order of groups
    subroots = positions(subroots.withColumnRenamed("tree", "below"), "all")
    last = _levels(subroots, run)
    root = last[-1].where("size = 1").select("digest").first()
    end = subroots.where("position = 0").select("tree", F.lit(root and root[0]).alias("root"), F.array().cast(_PATH).alias("path"))
    tops = _paths(last, end, run).select(F.col("below").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _paths(levels, tops, run).select("record", F.col("digest").alias("leaf"), "subroot", "root", "path")
