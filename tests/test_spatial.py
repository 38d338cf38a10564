"""Hotspots on the map, over stored incidents and made-up places."""

import pytest
from pyspark.sql import functions as F

from gridloss.operators.spatial import spatial_hotspots
from gridloss.session import checkpoint_dir


@pytest.mark.parametrize("latitude, longitude", [(0.0, 179.99), (60.0, 10.0), (89.99, 0.0)])
def test_chains_join_and_gaps_part(spark, latitude, longitude):
    """A chain of 30 places 4 km apart, then a gap of 12 km; also across the date line and near a pole."""
    checkpoint_dir(spark)
    km = 180 / (3.141592653589793 * 6371)
    rows = []
    for i in range(40):
        up = i * 4 + (8 if i >= 30 else 0)
        east = longitude + (up * km if latitude == 0 else 0)
        north = latitude - (up * km if latitude else 0)
        rows += [(f"t{i:02d}", north, (east + 180) % 360 - 180, 10.0, 4)]
    made = spark.createDataFrame(rows, "transformer_id string, latitude double, longitude double, estimated_loss_usd double, times int")
    incidents = made.withColumn("x", F.explode(F.sequence(F.lit(1), "times"))).withColumn("incident_date", F.lit("2025-03-30").cast("timestamp"))
    found = spatial_hotspots(incidents).orderBy("hotspot_id").collect()
    # the ends of a chain have eight incidents near them and are not dense
    assert [(r.hotspot_id, r.transformer_count, r.incident_count, r.total_estimated_loss_usd) for r in found] == [
        ("t01", 28, 112, 1120.0), ("t31", 8, 32, 320.0),
    ]
    if latitude:
        assert found[0].radius_km == pytest.approx(54.0, abs=0.002)
    assert spatial_hotspots(incidents, min_incidents=1000).count() == 0
