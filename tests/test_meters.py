import pytest

from gridloss.operators.series import series_frame
from gridloss.functions.rolling import full_mean, full_std
from gridloss.plans import meter
from gridloss.sources.tables import Tables
from pyspark.sql import Window
from pyspark.sql import functions as F

QUERIES = [
    "calendar_features", "reading_deviation", "consumption_baselines", "consumption_deviation",
    "electrical_flags", "consumption_change", "usage_flags", "weekend_weekday_ratio",
    "telemetry_presence", "meter_features", "meter_findings", "score_meter_theft",
    "meter_weak_labels", "meter_rule_score", "raise_meter_alerts",
]


def test_split_series_equals_whole_series(spark, sf01):
    """Splitting hot meters into parts with a halo gives the same windows."""
    readings = Tables(spark, sf01).meter_readings.select("meter_id", "timestamp", "energy_consumed_kwh")

    def build(w):
        return {
            "m24": full_mean("energy_consumed_kwh", w, 24),
            "m168": full_mean("energy_consumed_kwh", w, 168),
            "s24": full_std("energy_consumed_kwh", w, 24),
            "l24": F.lag("energy_consumed_kwh", 24).over(w),
        }

    sums = {"total": F.col("energy_consumed_kwh"), "rows": F.lit(1)}
    split = series_frame(readings, "meter_id", build, split_rows=400, whole=sums)
    meter = Window.partitionBy("meter_id")
    whole = readings.withColumns(build(meter.orderBy("timestamp")))
    whole = whole.withColumns({name: F.sum(x).over(meter) for name, x in sums.items()})
    split = split.withColumn("total", F.round("total", 6))
    whole = whole.withColumn("total", F.round("total", 6))
    diff = split.exceptAll(whole).count() + whole.exceptAll(split).count()
    assert split.count() == readings.count()
    assert diff == 0
