"""How far a meter's stored readings can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloss.config import METER_LIMITS, MeterLimits
from gridloss.operators.meters import electrical_flag_columns

COUNTS = [
    "reading_count", "manual_readings", "unrealistic_voltage", "inconsistent_current", "unusual_power_factor",
    "missing_measurements",
]


def meter_data_quality(
    readings: DataFrame, meters: DataFrame, limits: MeterLimits = METER_LIMITS, part: str = "day"
) -> DataFrame:
    """Per meter: counts of doubtful readings and the longest time without one.

    Readings are summed up by meter and ``part``, a unit of time, each with its first and last
    time and longest gap.  These summaries merge: the gap between two parts lies between the
    last time of one and the first of the next.  So a meter with very many readings is spread over
    tasks, and only one row per part meets in the end.
    """
    v, i, pf = F.col("voltage_v"), F.col("current_a"), F.col("power_factor")
    flags = electrical_flag_columns(limits)
    counted = {
        "reading_count": F.lit(True),
        "manual_readings": F.col("reading_source") == "manual",
        "unrealistic_voltage": flags["voltage_anomaly"] == 1,
        "inconsistent_current": (F.col("energy_consumed_kwh") > limits.zero_kwh) & (i < limits.current_low),
        "unusual_power_factor": flags["pf_anomaly"] == 1,
        "missing_measurements": v.isNull() | i.isNull() | pf.isNull(),
    }
    time = F.unix_micros("timestamp")
    rows = readings.select("meter_id", F.date_trunc(part, "timestamp").alias("part"), time.alias("time"), *[c.alias(n) for n, c in counted.items()])
    inside = Window.partitionBy("meter_id", "part").orderBy("time")
    parts = (
        rows.withColumn("gap", F.col("time") - F.lag("time").over(inside))
        .groupBy("meter_id", "part")
        .agg(
            F.min("time").alias("first"), F.max("time").alias("last"), F.max("gap").alias("gap"), *[F.count_if(c).alias(c) for c in COUNTS]
        )
    )
    between = F.col("first") - F.lag("last").over(Window.partitionBy("meter_id").orderBy("part"))
    whole = (
        parts.withColumn("gap", F.greatest("gap", between))
        .groupBy("meter_id")
        .agg(F.max("gap").alias("gap"), *[F.sum(c).alias(c) for c in COUNTS])
    )
    known = meters.select("meter_id", F.lit(True).alias("is_known"))
    return whole.join(known, "meter_id", "full_outer").select(
        "meter_id",
        F.coalesce("is_known", F.lit(False)).alias("is_known"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS],
        (F.col("gap") / 3_600_000_000).alias("longest_gap_hours"),
    )
