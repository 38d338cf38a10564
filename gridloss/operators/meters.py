"""Customer-meter features, findings, scores and alerts.

Per-reading features come from windows over each meter's readings in time
order; they all share one window partitioning, so the whole feature table
costs one shuffle and one sort.  Per-meter findings and scores are hash
aggregates with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloss.config import (
    ALERT_BANDS,
    DAY_ROWS,
    FINDING_THRESHOLDS,
    FINDING_WEIGHTS,
    METER_LIMITS,
    AlertBands,
    FindingThresholds,
    FindingWeights,
    MeterLimits,
)
from gridloss.functions import rules
from gridloss.functions.calendar import calendar_columns, is_off_peak
from gridloss.functions.rolling import full_mean, full_std, week_mean
from gridloss.operators.series import series_frame

KEY = ["meter_id", "timestamp"]
KWH = "energy_consumed_kwh"
EXPECTED = "expected_consumption_kwh"


# ---- per-reading columns -------------------------------------------------


def deviation_columns() -> dict[str, Column]:
    """Signed shortfall and its percentage of expected consumption."""
    e, k = F.col(EXPECTED), F.col(KWH)
    dev = e - k
    return {
        "consumption_deviation": dev,
        "deviation_percentage": F.when(e > 0, dev / e * 100.0),
    }


def calendar_feature_columns() -> dict[str, Column]:
    return calendar_columns("timestamp")


def baseline_columns(w) -> dict[str, Column]:
    return {
        "consumption_24h_avg": full_mean(KWH, w, DAY_ROWS),
        "consumption_stability_24h": full_std(KWH, w, DAY_ROWS),
    }


def week_columns(w) -> dict[str, Column]:
    return {"consumption_7d_avg": week_mean("consumption_24h_avg", w)}


def absolute_deviation_columns() -> dict[str, Column]:
    e, k = F.col(EXPECTED), F.col(KWH)
    dev_abs = F.abs(e - k)
    return {
        "consumption_deviation_abs": dev_abs,
        "consumption_deviation_pct": F.coalesce(
            F.when(e != 0, dev_abs / e * 100.0), F.lit(0.0)
        ),
    }


def electrical_flag_columns(limits: MeterLimits = METER_LIMITS) -> dict[str, Column]:
    v, i, pf = F.col("voltage_v"), F.col("current_a"), F.col("power_factor")

    def flag(c: Column, low: float, high: float) -> Column:
        return F.when((c < low) | (c > high), 1).otherwise(0)

    return {
        "apparent_power_va": v * i,
        "voltage_anomaly": flag(v, limits.voltage_low, limits.voltage_high),
        "current_anomaly": flag(i, limits.current_low, limits.current_high),
        "pf_anomaly": flag(pf, limits.pf_low, limits.pf_high),
    }


def change_column(w, k: int) -> Column:
    """kwh / kwh k rows back - 1; 0 with no such row or 0 -> 0; NULL for a rise from 0."""
    cur = F.col(KWH)
    prev = F.lag(KWH, k).over(w)
    return (
        F.when(prev.isNull(), F.lit(0.0))
        .when(prev == 0, F.when(cur == 0, F.lit(0.0)))
        .otherwise(cur / prev - 1.0)
    )


def change_columns(w) -> dict[str, Column]:
    return {
        "consumption_change_1h": change_column(w, 1),
        "consumption_change_24h": change_column(w, DAY_ROWS),
    }


def usage_flag_columns(limits: MeterLimits = METER_LIMITS) -> dict[str, Column]:
    k = F.col(KWH)
    return {
        "is_zero_consumption": F.when(k <= limits.zero_kwh, 1).otherwise(0),
        "unusual_hour_consumption": F.when((k > 0) & is_off_peak("timestamp"), 1).otherwise(0),
    }


def presence_columns() -> dict[str, Column]:
    return {
        "has_voltage_data": F.col("voltage_v").isNotNull().cast("int"),
        "has_current_data": F.col("current_a").isNotNull().cast("int"),
        "has_pf_data": F.col("power_factor").isNotNull().cast("int"),
    }


def _ratio(weekend_avg: Column, weekday_avg: Column) -> Column:
    ok = weekend_avg.isNotNull() & weekday_avg.isNotNull() & (weekday_avg != 0)
    return F.when(ok, weekend_avg / weekday_avg).otherwise(F.lit(1.0))


def _weekend() -> Column:
    return calendar_columns("timestamp")["is_weekend"] == 1


# ---- operators -----------------------------------------------------------


def reading_deviation(readings: DataFrame) -> DataFrame:
    return readings.select(*KEY, *[c.alias(n) for n, c in deviation_columns().items()])


def calendar_features(readings: DataFrame) -> DataFrame:
    return readings.select(*KEY, *[c.alias(n) for n, c in calendar_feature_columns().items()])


def consumption_baselines(readings: DataFrame) -> DataFrame:
    found = series_frame(readings.select(*KEY, KWH), "meter_id", [baseline_columns, week_columns])
    return found.select(*KEY, "consumption_24h_avg", "consumption_7d_avg", "consumption_stability_24h")


def consumption_deviation(readings: DataFrame) -> DataFrame:
    def build(w):
        return {"deviation_24h_avg": full_mean("consumption_deviation_pct", w, DAY_ROWS)}

    base = readings.select(*KEY, *[c.alias(n) for n, c in absolute_deviation_columns().items()])
    return series_frame(base, "meter_id", build)


def electrical_flags(readings: DataFrame, limits: MeterLimits = METER_LIMITS) -> DataFrame:
    return readings.select(*KEY, *[c.alias(n) for n, c in electrical_flag_columns(limits).items()])


def consumption_change(readings: DataFrame) -> DataFrame:
    return series_frame(readings.select(*KEY, KWH), "meter_id", change_columns).drop(KWH)


def usage_flags(readings: DataFrame, limits: MeterLimits = METER_LIMITS) -> DataFrame:
    return readings.select(*KEY, *[c.alias(n) for n, c in usage_flag_columns(limits).items()])


def telemetry_presence(readings: DataFrame) -> DataFrame:
    return readings.select(*KEY, *[c.alias(n) for n, c in presence_columns().items()])


def weekend_weekday_ratio(readings: DataFrame) -> DataFrame:
    """Per meter, mean weekend over mean weekday consumption; 1.0 when undefined."""
    k = F.col(KWH)
    agg = readings.groupBy("meter_id").agg(
        F.avg(F.when(_weekend(), k)).alias("_we"),
        F.avg(F.when(~_weekend(), k)).alias("_wd"),
    )
    return agg.select("meter_id", _ratio(F.col("_we"), F.col("_wd")).alias("weekend_weekday_ratio"))


METER_FEATURE_COLUMNS = [
    "meter_id", "timestamp", "energy_consumed_kwh", "expected_consumption_kwh", "voltage_v",
    "current_a", "power_factor", "hour", "weekday", "is_weekend", "is_peak_hour", "is_off_peak",
    "consumption_24h_avg", "consumption_7d_avg", "consumption_stability_24h",
    "consumption_deviation_abs", "consumption_deviation_pct", "deviation_24h_avg",
    "apparent_power_va", "voltage_anomaly", "current_anomaly", "pf_anomaly",
    "consumption_change_1h", "consumption_change_24h", "is_zero_consumption",
    "unusual_hour_consumption", "weekend_weekday_ratio", "has_voltage_data", "has_current_data",
    "has_pf_data",
]


def meter_features(
    readings: DataFrame, limits: MeterLimits = METER_LIMITS, keep_warmup: bool = False
) -> DataFrame:
    """Full per-reading feature table; readings without a 24-row mean are dropped last
    (``keep_warmup=True`` keeps them, for jobs that score every reading).

    Whole-history and window values see the dropped rows.  The weekend ratio
    comes out of the same window stage as the rolling columns.
    """
    cal = calendar_feature_columns()
    base = readings.select(
        *KEY, KWH, EXPECTED, "voltage_v", "current_a", "power_factor",
        *[cal[n].alias(n) for n in ("hour", "weekday", "is_weekend", "is_peak_hour", "is_off_peak")],
        *[c.alias(n) for n, c in absolute_deviation_columns().items()],
        *[c.alias(n) for n, c in electrical_flag_columns(limits).items()],
        *[c.alias(n) for n, c in usage_flag_columns(limits).items()],
        *[c.alias(n) for n, c in presence_columns().items()],
    )

    def build(w):
        cols = baseline_columns(w)
        cols["deviation_24h_avg"] = full_mean("consumption_deviation_pct", w, DAY_ROWS)
        cols.update(change_columns(w))
        return cols

    k = F.col(KWH)
    weekend = F.col("is_weekend") == 1
    whole = {
        "_we_sum": F.when(weekend, k),
        "_we_n": F.when(weekend & k.isNotNull(), 1).otherwise(0),
        "_wd_sum": F.when(~weekend, k),
        "_wd_n": F.when(~weekend & k.isNotNull(), 1).otherwise(0),
    }
    featured = series_frame(base, "meter_id", [build, week_columns], whole=whole)
    ratio = _ratio(
        F.when(F.col("_we_n") > 0, F.col("_we_sum") / F.col("_we_n")),
        F.when(F.col("_wd_n") > 0, F.col("_wd_sum") / F.col("_wd_n")),
    )
    featured = featured.withColumn("weekend_weekday_ratio", ratio)
    if not keep_warmup:
        featured = featured.where(F.col("consumption_24h_avg").isNotNull())
    return featured.select(*METER_FEATURE_COLUMNS)


# ---- findings and scores ---------------------------------------------------

# feature columns the findings read
FINDING_INPUTS = [
    "meter_id", "timestamp", "energy_consumed_kwh", "consumption_deviation_pct",
    "voltage_anomaly", "consumption_change_24h",
]


def _finding_aggregate(features: DataFrame, th: FindingThresholds) -> DataFrame:
    k, pct = F.col(KWH), F.col("consumption_deviation_pct")
    ch, ts = F.col("consumption_change_24h"), F.col("timestamp")
    zero = k <= METER_LIMITS.zero_kwh
    dev = pct > th.deviation_pct
    volt = F.col("voltage_anomaly") == 1
    drop = ch < th.sudden_drop
    return features.groupBy("meter_id").agg(
        F.count_if(zero).alias("zero_n"),
        F.max(F.when(zero, ts)).alias("zero_last"),
        F.count_if(dev).alias("dev_n"),
        F.max(F.when(dev, ts)).alias("dev_last"),
        F.max(pct).alias("dev_max"),
        F.count_if(volt).alias("volt_n"),
        F.max(F.when(volt, ts)).alias("volt_last"),
        F.count_if(drop).alias("drop_n"),
        F.max(F.when(drop, ts)).alias("drop_last"),
        F.min(ch).alias("drop_min"),
    )


def _finding_structs(th: FindingThresholds) -> list[tuple[Column, Column]]:
    """(fires, struct) per finding type, in scoring order."""
    n = F.col

    def finding(kind, severity, count, last, max_dev, max_drop):
        return F.struct(
            F.lit(kind).alias("anomaly_type"),
            severity.alias("severity"),
            count.cast("bigint").alias("count"),
            last.alias("latest_timestamp"),
            max_dev.cast("double").alias("max_deviation"),
            max_drop.cast("double").alias("max_drop"),
        )

    none = F.lit(None).cast("double")
    return [
        (
            n("zero_n") >= th.zero_min_count,
            finding(
                "zero_consumption",
                F.when(n("zero_n") >= th.zero_high_count, "high").otherwise("medium"),
                n("zero_n"), n("zero_last"), none, none,
            ),
        ),
        (
            n("dev_n") >= 1,
            finding(
                "consumption_deviation",
                F.when(n("dev_max") > th.deviation_high_pct, "high").otherwise("medium"),
                n("dev_n"), n("dev_last"), n("dev_max"), none,
            ),
        ),
        (
            n("volt_n") >= 1,
            finding("voltage_anomaly", F.lit("medium"), n("volt_n"), n("volt_last"), none, none),
        ),
        (
            n("drop_n") >= 1,
            finding(
                "sudden_consumption_drop", F.lit("high"), n("drop_n"), n("drop_last"), none,
                n("drop_min"),
            ),
        ),
    ]


def meter_findings(features: DataFrame, th: FindingThresholds = FINDING_THRESHOLDS) -> DataFrame:
    """Zero to four findings per meter: one per rule that fires on its history."""
    agg = _finding_aggregate(features, th)
    fired = F.filter(
        F.array(*[F.when(fires, s) for fires, s in _finding_structs(th)]),
        lambda x: x.isNotNull(),
    )
    return agg.select("meter_id", F.inline(fired))


def score_meter_theft(
    features: DataFrame,
    th: FindingThresholds = FINDING_THRESHOLDS,
    weights: FindingWeights = FINDING_WEIGHTS,
) -> DataFrame:
    """Capped weighted sum of each meter's findings; 0.0 for a meter with none."""
    agg = _finding_aggregate(features, th)
    structs = _finding_structs(th)
    n = F.col
    parts = [
        F.when(structs[0][0], F.when(n("zero_n") >= th.zero_high_count, weights.zero_high)
               .otherwise(weights.zero_medium)).otherwise(0.0),
        F.when(structs[1][0], F.when(n("dev_max") > th.deviation_high_pct, weights.deviation_high)
               .otherwise(weights.deviation_medium)).otherwise(0.0),
        F.when(structs[2][0], F.lit(weights.voltage)).otherwise(0.0),
        F.when(structs[3][0], F.lit(weights.sudden_drop)).otherwise(0.0),
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    count = sum((F.when(fires, 1).otherwise(0) for fires, _ in structs), F.lit(0))
    return agg.select(
        "meter_id",
        F.least(total, F.lit(1.0)).alias("theft_score"),
        count.cast("int").alias("finding_count"),
    )


def meter_weak_labels(
    features: DataFrame,
    scores: DataFrame,
    weights: FindingWeights = FINDING_WEIGHTS,
) -> DataFrame:
    """Every feature row labelled with its meter's rule verdict (score > 0.5)."""
    return features.select(*KEY).join(scores.select("meter_id", "theft_score"), "meter_id").select(
        *KEY,
        "theft_score",
        F.when(F.col("theft_score") > weights.label_above, 1).otherwise(0).cast("int").alias("label"),
    )


# ---- rule scoring and alerts -------------------------------------------------


def rule_scored_readings(
    readings: DataFrame, limits: MeterLimits = METER_LIMITS, keep: list[str] | None = None
) -> DataFrame:
    """Readings with the meter rule's probability and verdicts, consumption
    (and any ``keep`` columns) kept."""
    keep = [c for c in (keep or []) if c not in KEY + [KWH]]
    s = rules.meter_rule(KWH, EXPECTED, "voltage_v", "current_a", limits)
    return readings.select(*KEY, KWH, *keep, s.alias("_s")).select(*KEY, KWH, *keep, "_s.*")


def meter_rule_score(readings: DataFrame, limits: MeterLimits = METER_LIMITS) -> DataFrame:
    return rule_scored_readings(readings, limits).drop(KWH)


def alert_columns(
    p: Column, kwh: Column, limits: MeterLimits = METER_LIMITS, bands: AlertBands = ALERT_BANDS
) -> dict[str, Column]:
    alert_type = F.when(kwh <= limits.zero_kwh, "zero_consumption").otherwise("consumption_anomaly")
    return {
        "alert_type": alert_type,
        "severity": F.when(p > bands.high_above, "high").otherwise("medium"),
        "confidence_score": p,
        "description": F.format_string(
            "Theft detected: %s with probability %.2f", alert_type, F.round(p, 2)
        ),
    }


def raise_meter_alerts(
    scored: DataFrame,
    meters: DataFrame,
    limits: MeterLimits = METER_LIMITS,
    bands: AlertBands = ALERT_BANDS,
    carry: list[str] | None = None,
) -> DataFrame:
    """One alert per reading whose rule verdict is theft.

    ``scored`` carries meter_id, timestamp, energy_consumed_kwh,
    theft_probability and theft_detected.  The meter's transformer is looked
    up by exact meter_id; an unknown meter leaves it NULL.  ``carry`` names
    reading columns to keep on the alert, so reports need no join back to
    the readings.
    """
    carry = carry or []
    cols = alert_columns(F.col("theft_probability"), F.col(KWH), limits, bands)
    alerts = scored.where(F.col("theft_detected")).select(
        *KEY, *[c.alias(n) for n, c in cols.items()], *carry,
    )
    owners = meters.select("meter_id", "transformer_id")
    return alerts.join(owners, "meter_id", "left").select(
        *KEY,
        "transformer_id",
        "alert_type",
        "severity",
        "confidence_score",
        "description",
        F.lit(False).alias("is_resolved"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolution_notes"),
        *carry,
    )
