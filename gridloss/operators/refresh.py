"""Bringing stored loss scores up to date after rows that came late or were restated."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["transformer_id", "timestamp"]
#: Scores that a refresh shows before and after.
SHOWN = ["energy_supplied_kwh", "energy_consumed_kwh", "theft_probability", "theft_detected", "risk_assessment"]


def affected_hours(telemetry: DataFrame, readings: DataFrame, meters: DataFrame, since: datetime) -> DataFrame:
    """The transformer hours for which telemetry, or a reading of a known meter, was stored at ``since`` or later."""
    late = F.col("created_at") >= F.lit(since)
    owners = meters.select("meter_id", "transformer_id").where(F.col("transformer_id").isNotNull())
    by_meters = readings.where(late).select("meter_id", "timestamp").join(owners, "meter_id").select(*KEY)
    return telemetry.where(late).select(*KEY).union(by_meters).distinct()


def latest_scores(stored: DataFrame) -> DataFrame:
    """One row per hour of a table to which refreshed scores are appended: the one stored last."""
    rest = [c for c in stored.columns if c not in KEY]
    last = stored.groupBy(*KEY).agg(F.max_by(F.struct(*rest), "created_at").alias("_last"))
    return last.select(*KEY, "_last.*")


def beside_old(now: DataFrame, stored: DataFrame) -> DataFrame:
    """New scores with the stored ones of the same hour as ``old_`` columns, NULL for an hour not scored before."""
    old = latest_scores(stored).select(*KEY, *[F.col(c).alias(f"old_{c}") for c in SHOWN])
    return now.join(old, KEY, "left")


def changed() -> Column:
    """Whether a score differs from the stored one; sums may differ in their last digits without a change."""

    def same(c: str) -> Column:
        new, old = F.col(c), F.col(f"old_{c}")
        close = F.abs(new - old) <= 1e-9 * F.greatest(F.abs(old), F.lit(1.0)) if c.endswith("_kwh") else F.lit(False)
        return new.eqNullSafe(old) | F.coalesce(close, F.lit(False))

    is_same = same(SHOWN[0])
    for c in SHOWN[1:]:
        is_same = is_same & same(c)
    return ~is_same
