"""Putting rows in one order across tasks, so that a hot group is spread like any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.llm.corpus import saved


def in_order(rows: DataFrame, order: list[Column], tasks: int | None = None) -> DataFrame:
    """Sort and store ``rows`` with ``block``, the task that sorted them, and ``place``, which ascends over all rows.

    Rows that agree in ``order`` are told apart by where they were read, so that
    many equal rows don't end up in one block.
    """
    rows = rows.withColumn("place", F.monotonically_increasing_id())
    dealt = rows.repartitionByRange(*([tasks] if tasks else []), *order, "place").sortWithinPartitions(*order, "place")
    return saved(dealt.withColumns({"block": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "in-order")


def positions(rows: DataFrame, group: str) -> DataFrame:
    """Add ``tree`` (a number for each ``group``), ``size`` (its rows) and ``position`` (from 0) to rows ``in_order`` of it.

    Counts rows by group and block, so no group is gathered.  There are at most as
    many counts as groups and blocks together.
    """
    counts = rows.groupBy(F.col(group).alias("_group"), F.col("block").alias("_block")).agg(
        F.min("place").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        "_group",
        "_block",
        F.min("_first").over(whole).alias("tree"),
        F.sum("_rows").over(whole).alias("size"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
    )
    found = rows.join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))
    return found.withColumn("position", F.col("place") + F.col("_shift")).drop("_group", "_block", "_shift", "block", "place")
