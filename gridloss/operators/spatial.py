"""Where incidents crowd together on the map, whatever the district borders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloss.config import AS_OF
from gridloss.functions.labels import has_coordinates

EARTH_KM = 6371.0


def _position(latitude: str | Column, longitude: str | Column) -> list[Column]:
    """A place in kilometres from the earth's centre, so that cells have one size everywhere."""
    lat, lng = F.radians(latitude), F.radians(longitude)
    return [EARTH_KM * F.cos(lat) * F.cos(lng), EARTH_KM * F.cos(lat) * F.sin(lng), EARTH_KM * F.sin(lat)]


def _distance(a: list[Column], b: list[Column]) -> Column:
    """Great-circle distance from the straight line between two positions."""
    line = F.sqrt(sum(((x - y) * (x - y) for x, y in zip(a, b)), F.lit(0.0)))
    return 2 * EARTH_KM * F.asin(F.least(line / (2 * EARTH_KM), F.lit(1.0)))


def near_sites(sites: DataFrame, distance_km: float) -> DataFrame:
    """Pairs (``site``, ``other``) at most ``distance_km`` apart, each site with itself too, and the other's ``incidents``.

    Space is cut into cells as wide as the distance; a site only meets those of its own and the neighbouring cells.
    """
    at = lambda p: [F.col(f"{p}.{c}") for c in "xyz"]
    cell = [F.floor(F.col(c) / distance_km) for c in "xyz"]
    around = F.array(*[F.struct(*[(c + step).alias(n) for c, step, n in zip(cell, steps, "abc")]) for steps in _STEPS])
    asking = sites.select(F.col("transformer_id").alias("site"), "x", "y", "z", F.inline(around)).alias("s")
    stored = sites.select(F.col("transformer_id").alias("other"), "incidents", "x", "y", "z", *[c.alias(n) for c, n in zip(cell, "abc")]).alias("o")
    return asking.join(stored, ["a", "b", "c"]).where(_distance(at("s"), at("o")) <= distance_km).select("site", "other", "incidents")


_STEPS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def _chained(links: DataFrame) -> DataFrame:
    """``site`` and the smallest site it is chained to; links go both ways and from each site to itself.

    Every pass takes the smallest name among neighbours and then that site's own, so chains shorten quickly.
    """
    names = links.groupBy("site").agg(F.min("other").alias("hotspot_id")).checkpoint()
    while True:
        near = links.join(names.withColumnRenamed("site", "other"), "other").groupBy("site").agg(F.min("hotspot_id").alias("near"))
        ahead = names.select(F.col("site").alias("near"), F.col("hotspot_id").alias("ahead"))
        new = near.join(ahead, "near").select("site", F.least("near", "ahead").alias("hotspot_id")).checkpoint()
        if new.join(names, ["site", "hotspot_id"], "left_anti").isEmpty():
            return new
        names = new


def spatial_hotspots(
    incidents: DataFrame, as_of: datetime = AS_OF, days: int = 30, distance_km: float = 5.0, min_incidents: int = 10
) -> DataFrame:
    """Groups of recent incidents that lie densely, with their centre and radius.

    An incident is dense if at least ``min_incidents``, itself included, are within
    ``distance_km``.  Dense ones near each other share a hotspot, also through chains.
    Incidents are summed by transformer first, as they share its place.
    """
    recent = incidents.where(has_coordinates() & (F.col("incident_date") >= F.lit(as_of - timedelta(days=days))))
    place = [F.col(c).cast("double").alias(c) for c in ("latitude", "longitude")]
    sites = recent.groupBy("transformer_id", *place).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(F.coalesce("estimated_loss_usd", F.lit(0.0))).alias("loss")
    )
    position = dict(zip("xyz", _position("latitude", "longitude")))
    sites = sites.withColumns(position).checkpoint()
    near = near_sites(sites, distance_km).checkpoint()
    dense = near.groupBy("site").agg(F.sum("incidents").alias("n")).where(F.col("n") >= min_incidents).select("site")
    links = near.join(dense, "site").join(dense.withColumnRenamed("site", "other"), "other").select("site", "other")
    members = sites.withColumnRenamed("transformer_id", "site").join(_chained(links.checkpoint()), "site").checkpoint()
    mean = lambda c: F.sum(F.col(c) * F.col("incidents")) / F.sum("incidents")
    hotspots = members.groupBy("hotspot_id").agg(
        F.count(F.lit(1)).alias("transformer_count"),
        F.sum("incidents").alias("incident_count"),
        F.sum("loss").alias("total_estimated_loss_usd"),
        mean("latitude").alias("center_latitude"),
        mean("longitude").alias("center_longitude"),
    )
    reach = _distance([F.col(c) for c in "xyz"], _position("center_latitude", "center_longitude"))
    radius = members.join(hotspots, "hotspot_id").groupBy("hotspot_id").agg(F.round(F.max(reach), 3).alias("radius_km"))
    return hotspots.join(radius, "hotspot_id")
