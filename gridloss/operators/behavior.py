"""Transformer behaviour: has current or voltage left its own baseline?

Per-row features come from windows over each transformer's telemetry in time
order (see ``series_frame``).  Whole-history values - the mean current
outside off-peak hours - are hash aggregates joined back on the transformer,
so they never depend on how the series was split.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.config import DAY_ROWS, WEEK_ROWS
from gridloss.functions.calendar import calendar_columns, is_off_peak
from gridloss.functions.rolling import full_mean, full_std, full_var, week_mean
from gridloss.operators.series import series_frame

KEY = ["transformer_id", "timestamp"]
I, V = "output_current_a", "output_voltage_v"
SQRT3 = math.sqrt(3.0)
# a window over the deviation, which itself needs a 24-row mean
STABILITY_REACH = 2 * DAY_ROWS

ANOMALY_TYPES = [
    "load_spike", "off_peak_load", "instability", "voltage_anomaly", "current_anomaly", "normal",
]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def baseline_columns(w) -> dict[str, Column]:
    return {
        "current_24h_avg": full_mean(I, w, DAY_ROWS),
        "voltage_24h_avg": full_mean(V, w, DAY_ROWS),
    }


def week_columns(w) -> dict[str, Column]:
    return {
        "current_7d_avg": week_mean("current_24h_avg", w),
        "voltage_7d_avg": week_mean("voltage_24h_avg", w),
    }


def variance_columns(w) -> dict[str, Column]:
    return {
        "current_variance_24h": full_var(I, w, DAY_ROWS),
        "voltage_variance_24h": full_var(V, w, DAY_ROWS),
    }


def rate_columns(w) -> dict[str, Column]:
    return {
        "current_rate_of_change": F.coalesce(F.col(I) - F.lag(I).over(w), F.lit(0.0)),
        "voltage_rate_of_change": F.coalesce(F.col(V) - F.lag(V).over(w), F.lit(0.0)),
    }


def deviation_pct(x: str | Column, mean: str | Column) -> Column:
    """Signed % from the mean; 0 when the mean is 0 or anything is missing."""
    x, m = _c(x), _c(mean)
    return F.coalesce(F.when(m != 0, (x - m) / m * 100.0), F.lit(0.0))


def zscore(x: str | Column, mean: str | Column, var: str | Column) -> Column:
    """(x - mean) / sqrt(var); 0 when the variance is 0 or anything is missing."""
    x, m, v = _c(x), _c(mean), _c(var)
    return F.coalesce(F.when(v != 0, (x - m) / F.sqrt(v)), F.lit(0.0))


def load_columns(capacity: str = "capacity_kva") -> dict[str, Column]:
    kva = F.col(capacity)
    pct = F.when(kva != 0, F.col(I) * F.col(V) * SQRT3 / (kva * 1000.0) * 100.0)
    return {"load_percentage": pct, "current_per_unit": pct / 100.0}


def _first_stage(w) -> dict[str, Column]:
    cols = baseline_columns(w)
    cols.update(variance_columns(w))
    cols.update(rate_columns(w))
    return cols


def _second_stage(w) -> dict[str, Column]:
    return {
        "current_deviation_pct": deviation_pct(I, "current_24h_avg"),
        "voltage_deviation_pct": deviation_pct(V, "voltage_24h_avg"),
        "current_zscore": zscore(I, "current_7d_avg", "current_variance_24h"),
        "voltage_zscore": zscore(V, "voltage_7d_avg", "voltage_variance_24h"),
    }


def _third_stage(w) -> dict[str, Column]:
    return {"load_pattern_stability": full_std("current_deviation_pct", w, DAY_ROWS)}


def electrical_series(
    telemetry: DataFrame, with_off_peak_mean: bool = False, sizes: DataFrame | None = None
) -> DataFrame:
    """Every windowed behaviour column of every collapsed telemetry row; optionally
    also the whole-history mean current outside off-peak hours, from the same stage."""
    base = telemetry.select(*KEY, I, V)
    whole = None
    if with_off_peak_mean:
        day = ~is_off_peak("timestamp")
        whole = {
            "_op_sum": F.when(day, F.col(I)),
            "_op_n": F.when(day & F.col(I).isNotNull(), 1).otherwise(0),
        }
    out = series_frame(
        base,
        "transformer_id",
        [_first_stage, week_columns, _second_stage, _third_stage],
        lookback=WEEK_ROWS + STABILITY_REACH,
        whole=whole,
        sizes=sizes,
    )
    if with_off_peak_mean:
        out = out.withColumn(
            "_off_peak_mean", F.when(F.col("_op_n") > 0, F.col("_op_sum") / F.col("_op_n"))
        ).drop("_op_sum", "_op_n")
    return out


def off_peak_mean(telemetry: DataFrame) -> DataFrame:
    """Per transformer, the whole-history mean current outside off-peak hours."""
    return telemetry.groupBy("transformer_id").agg(
        F.avg(F.when(~is_off_peak("timestamp"), F.col(I))).alias("_off_peak_mean")
    )


def off_peak_ratio_column(mean: str = "_off_peak_mean") -> Column:
    m = F.col(mean)
    return F.when(m != 0, F.col(I) / m)


def recent_telemetry(telemetry: DataFrame, since: datetime) -> DataFrame:
    """Rows from ``since`` on, and as many before them as their windows reach back to.

    Each task drops older rows before anything is shuffled.
    """
    newest = Window.partitionBy("transformer_id").orderBy(F.desc("timestamp"))
    before = telemetry.where(F.col("timestamp") < F.lit(since)).withColumn("_n", F.row_number().over(newest))
    lead = before.where(F.col("_n") < WEEK_ROWS + STABILITY_REACH).drop("_n")
    return telemetry.where(F.col("timestamp") >= F.lit(since)).union(lead)


def behavior_features(
    telemetry: DataFrame, transformers: DataFrame, sizes: DataFrame | None = None, since: datetime | None = None
) -> DataFrame:
    """The full behaviour feature table; rows without both 24-row means are dropped last.

    With ``since``, only rows from then on: windows are computed for them alone, and
    of the earlier history only the mean current outside off-peak hours.
    """
    cal = calendar_columns("timestamp")
    if since is None:
        series = electrical_series(telemetry, with_off_peak_mean=True, sizes=sizes)
    else:
        series = electrical_series(recent_telemetry(telemetry.select(*KEY, I, V), since), sizes=sizes)
        series = series.where(F.col("timestamp") >= F.lit(since)).join(off_peak_mean(telemetry), "transformer_id")
    capacity = transformers.select("transformer_id", "capacity_kva")
    df = (
        series.join(capacity, "transformer_id", "left")
        .withColumns({n: cal[n] for n in ("hour", "weekday", "is_peak_hour", "is_off_peak")})
        .withColumns(load_columns())
        .withColumn("off_peak_current_ratio", off_peak_ratio_column())
    )
    stability = F.coalesce(F.col("load_pattern_stability"), F.lit(0.0))
    df = df.withColumns(
        {
            "behavioral_change_score": F.abs("current_zscore") * 0.4
            + F.abs("voltage_zscore") * 0.3
            + F.abs("current_rate_of_change") * 0.2
            + stability * 0.1,
            "behavioral_change_magnitude": F.sqrt(
                F.col("current_deviation_pct") * F.col("current_deviation_pct")
                + F.col("voltage_deviation_pct") * F.col("voltage_deviation_pct")
            ),
        }
    )
    return df.where(
        F.col("current_24h_avg").isNotNull() & F.col("voltage_24h_avg").isNotNull()
    ).select(*BEHAVIOR_FEATURE_COLUMNS)


BEHAVIOR_FEATURE_COLUMNS = [
    "transformer_id", "timestamp", "output_current_a", "output_voltage_v", "hour", "weekday",
    "is_peak_hour", "is_off_peak", "current_24h_avg", "current_7d_avg", "voltage_24h_avg",
    "voltage_7d_avg", "current_variance_24h", "voltage_variance_24h", "current_rate_of_change",
    "voltage_rate_of_change", "current_deviation_pct", "voltage_deviation_pct", "capacity_kva",
    "current_per_unit", "load_percentage", "load_pattern_stability", "off_peak_current_ratio",
    "current_zscore", "voltage_zscore", "behavioral_change_score", "behavioral_change_magnitude",
]


# ---- verdicts ----------------------------------------------------------------


def anomaly_type() -> Column:
    """First-match class of a behaviour feature row."""
    zi, zv = F.abs("current_zscore"), F.abs("voltage_zscore")
    di = F.abs("current_rate_of_change")
    stab = F.col("load_pattern_stability")
    return (
        F.when((zi > 2.5) & (di > 10), "load_spike")
        .when((F.col("is_off_peak") == 1) & (zi > 1.5) & (F.col("off_peak_current_ratio") > 0.3),
              "off_peak_load")
        .when((stab > 50) | ((zi > 1.5) & (zv > 1.5)), "instability")
        .when(zv > 2, "voltage_anomaly")
        .when(zi > 2, "current_anomaly")
        .otherwise("normal")
    )


def anomaly_score() -> Column:
    """0-100 score: capped change score plus one bonus and a stability bonus."""
    zi, zv = F.abs("current_zscore"), F.abs("voltage_zscore")
    di, dv = F.abs("current_rate_of_change"), F.abs("voltage_rate_of_change")
    base = F.least(F.col("behavioral_change_score") * 10.0, F.lit(80.0))
    bonus = (
        F.when(zi > 3, 10.0).when(zv > 3, 10.0).when(di > 20, 5.0).when(dv > 10, 5.0).otherwise(0.0)
    )
    stable = F.when(F.col("load_pattern_stability") > 100, 10.0).otherwise(0.0)
    return F.least(base + bonus + stable, F.lit(100.0))


def confidence_level() -> Column:
    """Data presence, size of deviation and length of history, capped at 1."""
    def present(*cols: str) -> Column:
        return sum((F.col(c).isNotNull().cast("double") for c in cols), F.lit(0.0)) / len(cols)

    q = present(I, V)
    s = F.least(
        (F.abs("current_deviation_pct") + F.abs("voltage_deviation_pct")) / 50.0, F.lit(1.0)
    )
    a = present("current_24h_avg", "current_7d_avg")
    return F.least(q * 0.3 + s * 0.4 + a * 0.3, F.lit(1.0))


def detect_behavior_anomalies(features: DataFrame) -> DataFrame:
    """Score and classify every feature row, normal rows included, as alert rows."""
    return features.select(
        *KEY,
        anomaly_type().alias("anomaly_type"),
        anomaly_score().alias("anomaly_score"),
        confidence_level().alias("confidence_level"),
        F.col("current_deviation_pct").alias("current_deviation"),
        F.col("voltage_deviation_pct").alias("voltage_deviation"),
        "behavioral_change_magnitude",
        F.lit(False).alias("is_resolved"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("notes"),
    )
