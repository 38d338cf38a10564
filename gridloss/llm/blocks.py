"""Comparing rows that share a key, with no key too large for a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloss.llm.corpus import saved


def dealt(visits: DataFrame, identity: str, most: int) -> DataFrame:
    """Deal the rows of each ``key`` over a grid of blocks, so that each stored row meets each asking row once.

    ``visits`` has ``key`` (long) and the booleans ``stored`` and ``asks``.  A key
    with more than ``most`` stored or asking rows gets several rows or columns of
    blocks: a stored row goes to all blocks of its grid row, an asking one to all of
    its column.  Returns the rows with ``block`` and ``stored`` (else the row asks),
    sorted by block within partitions.
    """
    visits = saved(visits, "visits")
    part = lambda flag: F.ceil(F.count_if(flag) / most).cast("int")
    sizes = visits.groupBy("key").agg(part(F.col("stored")).alias("down"), part(F.col("asks")).alias("across"))
    rows = visits.join(sizes.where("down > 1 or across > 1"), "key", "left")
    down, across = (F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)) for c in ("down", "across"))
    every = lambda n: F.sequence(F.lit(0), n - 1)
    own = lambda n: F.pmod(F.hash(identity), n)
    block = lambda r, c: F.xxhash64("key", r.cast("int"), c.cast("int"))
    stored = F.transform(every(across), lambda c: F.struct(F.lit(True).alias("stored"), block(own(down), c).alias("block")))
    asking = F.transform(every(down), lambda r: F.struct(F.lit(False).alias("stored"), block(r, own(across)).alias("block")))
    none = F.array().cast("array<struct<stored:boolean,block:long>>")
    places = F.concat(F.when(F.col("stored"), stored).otherwise(none), F.when(F.col("asks"), asking).otherwise(none))
    rest = [c for c in visits.columns if c not in ("key", "stored", "asks")]
    return rows.select(*rest, F.inline(places)).repartition("block").sortWithinPartitions("block")
