"""Ordered per-entity windows that stay balanced when one entity is huge.

Row-count windows ("the last 168 readings") need every row of an entity in
time order.  Partitioning by entity alone would put a hot entity - a bulk
meter or substation that holds a large share of all rows - into a single task.
``series_frame`` therefore:

1. counts rows per entity (a partial aggregate) and keeps the entities above
   ``split_rows`` - at most ``total / split_rows`` of them, so that list has a
   proven size bound and is broadcast;
2. counts their rows per fixed time bucket, and cuts the buckets into
   consecutive parts of roughly ``split_rows`` rows, again a bounded list;
3. sends each row to the part that its time falls into, and the last
   ``lookback - 1`` rows of a part to the next part too, as read-only "halo" rows;
4. evaluates the windows over (entity, part) and drops the halo rows.

Other entities have one part.  The plan is the same whether any entity is
split or not, and building it runs no job.  Every part but the last holds at
least ``lookback - 1`` rows, so each real row sees exactly the frame (and lag)
it would see over the whole entity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridloss.config import WEEK_ROWS

DEFAULT_SPLIT_ROWS = 4_000_000
DEFAULT_BUCKET_SECONDS = 60
SPLIT_ROWS_CONF = "gridloss.series.splitRows"

Builder = Callable[[WindowSpec], dict[str, Column]]


def _apply(rows: DataFrame, build: Builder | list[Builder], w: WindowSpec) -> DataFrame:
    """Apply one builder, or several in turn when later columns window over earlier ones."""
    for b in build if isinstance(build, list) else [build]:
        rows = rows.withColumns(b(w))
    return rows


def _split_rows(df: DataFrame, split_rows: int | None) -> int:
    if split_rows:
        return int(split_rows)
    return int(df.sparkSession.conf.get(SPLIT_ROWS_CONF, str(DEFAULT_SPLIT_ROWS)))


def _bucket(order: str, seconds: int) -> Column:
    """The time bucket of a row; rows without a time come first, as in a window."""
    return F.coalesce(F.floor(F.unix_micros(order) / (seconds * 1_000_000)), F.lit(-(1 << 62)))


def _parts(
    rows: DataFrame, entity: str, bucket: Column, split: int, lookback: int, whole: dict[str, Column]
) -> DataFrame:
    """Per entity: ``_parts``, each with its first bucket, the first it reads, and
    the next part's first bucket; and the sums of ``whole``."""
    totals = [f"_t_{name}" for name in whole]
    counts = rows.groupBy(entity, bucket.alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(expr).alias(t) for t, expr in zip(totals, whole.values())]
    )
    earlier = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # a part must be able to hold its largest bucket plus a full look-back
    size = F.greatest(F.lit(split), F.max("_n").over(Window.partitionBy(entity)) + lookback)
    counts = counts.withColumn("_part", F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / size))
    later = Window.partitionBy(entity, "_part").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_after", F.coalesce(F.sum("_n").over(later), F.lit(0)))
    parts = counts.groupBy(entity, "_part").agg(
        F.min("_bucket").alias("_start"),
        F.min(F.when(F.col("_after") < lookback - 1, F.col("_bucket"))).alias("_tail"),
        *[F.sum(t).alias(t) for t in totals],
    )
    by_part = Window.partitionBy(entity).orderBy("_part")
    parts = parts.withColumns(
        {
            "_from": F.coalesce(F.lag("_tail").over(by_part), F.col("_start")),
            "_end": F.lead("_start").over(by_part),
        }
    )
    return parts.groupBy(entity).agg(
        F.collect_list(F.struct("_part", "_from", "_start", "_end")).alias("_parts"), *[F.sum(t).alias(t) for t in totals]
    )


def series_frame(
    df: DataFrame,
    entity: str,
    build: Builder | list[Builder],
    order: str = "timestamp",
    lookback: int = WEEK_ROWS,
    split_rows: int | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    whole: dict[str, Column] | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add the columns ``build(w)`` returns, with ``w`` ordered by ``order`` per ``entity``.

    ``sizes`` is a cheaper frame whose rows per entity bound those of ``df``
    (for example the raw table before a collapse or join); the hot-entity test
    counts it instead of computing ``df`` twice.

    ``whole`` maps names to expressions summed over all rows of the entity
    (use ``when(cond, 1).otherwise(0)`` for counts).  They come out of the
    same window stage - a whole-part frame - and, for split entities, with the
    broadcast list of parts, so no second shuffle of the rows is needed.

    ``lookback`` is the longest frame or lag the builders use, in rows; a
    later builder that windows over an earlier builder's columns adds its own
    frame to that reach.  Rows must be unique per (entity, order).
    """
    split, whole = _split_rows(df, split_rows), whole or {}
    counts = (df if sizes is None else sizes).groupBy(entity).agg(F.count(F.lit(1)).alias("_rows"))
    # at most total_rows / split entities qualify: a proven bound for a broadcast
    hot = counts.where(F.col("_rows") > split).select(entity)
    bucket = _bucket(order, bucket_seconds)
    parts = _parts(df.join(F.broadcast(hot), entity, "left_semi"), entity, bucket, split, lookback, whole)
    inside = F.filter(
        "_parts", lambda p: (p["_from"] <= bucket) & (p["_end"].isNull() | (bucket < p["_end"]))
    )
    places = F.transform(
        inside, lambda p: F.struct(p["_part"].alias("_part"), (bucket < p["_start"]).alias("_halo"))
    )
    only = F.array(F.struct(F.lit(0).cast("long").alias("_part"), F.lit(False).alias("_halo")))
    totals = {name: F.col(f"_t_{name}") for name in whole}
    rows = df.join(F.broadcast(parts), entity, "left").select(
        *df.columns, *totals.values(), F.inline(F.when(F.col("_parts").isNull(), only).otherwise(places))
    )
    out = _apply(rows, build, Window.partitionBy(entity, "_part").orderBy(order))
    part = Window.partitionBy(entity, "_part")
    sums = {
        name: F.coalesce(totals[name], F.sum(F.when(~F.col("_halo"), expr)).over(part))
        for name, expr in whole.items()
    }
    return out.withColumns(sums).where(~F.col("_halo")).drop("_part", "_halo", *[f"_t_{name}" for name in whole])
