"""Monitoring reports over loss predictions, meters, readings and alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloss.config import AS_OF
from gridloss.operators.ranking import top_ranked


def _since(as_of: datetime, **span) -> F.Column:
    return F.lit(as_of - timedelta(**span))


def dashboard_stats(transformers: DataFrame, predictions: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """One row of counts.  ``high_risk_transformers`` counts predictions, not
    distinct transformers, as the monitoring screen always has."""
    # both tables in one aggregate: one row out, no join
    rows = transformers.select(
        F.lit(True).alias("_t"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("double").alias("theft_probability"),
        F.lit(None).cast("boolean").alias("theft_detected"),
    ).unionByName(
        predictions.select(
            F.lit(False).alias("_t"), "timestamp", "theft_probability", "theft_detected"
        )
    )
    ts, p, pred = F.col("timestamp"), F.col("theft_probability"), ~F.col("_t")
    return rows.agg(
        F.count_if(F.col("_t")).alias("total_transformers"),
        F.count_if(pred).alias("total_predictions"),
        F.count_if(pred & F.col("theft_detected") & (ts >= _since(as_of, days=7))).alias("recent_thefts"),
        F.count_if(pred & (p >= 0.8) & (ts >= _since(as_of, days=1))).alias("high_risk_transformers"),
    )


def search_predictions(
    predictions: DataFrame,
    transformer_id: str | None = None,
    start_date: datetime | None = None,
    end_date: datetime | None = None,
    theft_detected: bool | None = None,
    limit: int = 100,
) -> DataFrame:
    cond = F.lit(True)
    if transformer_id is not None:
        cond = cond & (F.col("transformer_id") == transformer_id)
    if start_date is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start_date))
    if end_date is not None:
        cond = cond & (F.col("timestamp") <= F.lit(end_date))
    if theft_detected is not None:
        cond = cond & (F.col("theft_detected") == F.lit(bool(theft_detected)))
    top = top_ranked(predictions.where(cond), [F.desc("timestamp"), F.asc("transformer_id")], limit)
    return top.select(
        "rank", "transformer_id", "timestamp", "loss_ratio", "theft_probability", "theft_detected"
    )


def transformer_status(transformers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every transformer with its latest prediction (NULLs without one)."""
    latest = predictions.groupBy("transformer_id").agg(
        F.max(F.struct("timestamp", "theft_probability", "theft_detected", "risk_assessment")).alias("_p")
    )
    return transformers.select("transformer_id", "capacity_kva", "status").join(
        latest, "transformer_id", "left"
    ).select(
        "transformer_id", "capacity_kva", "status",
        F.col("_p.timestamp").alias("latest_timestamp"),
        F.col("_p.theft_probability").alias("theft_probability"),
        F.col("_p.theft_detected").alias("theft_detected"),
        F.col("_p.risk_assessment").alias("risk_assessment"),
    )


def high_risk_alerts(predictions: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    p = F.col("theft_probability")
    return (
        predictions.where((F.col("timestamp") >= _since(as_of, hours=24)) & (p >= 0.7))
        .select(
            "transformer_id", "timestamp", "theft_probability", "loss_ratio",
            F.when(p >= 0.9, "Critical").otherwise("High").alias("risk_level"),
        )
        .orderBy(F.desc("theft_probability"), "transformer_id", "timestamp")
    )


def meter_status(meters: DataFrame, readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every meter with its latest reading and count of unresolved alerts."""
    # plain numbers can be updated in a hash table, a struct would have all readings sorted
    latest = readings.groupBy("meter_id").agg(
        F.max("timestamp").alias("latest_timestamp"),
        *[F.max_by(c, "timestamp").alias(c) for c in ("energy_consumed_kwh", "voltage_v")],
    )
    open_alerts = alerts.groupBy("meter_id").agg(F.count_if(~F.col("is_resolved")).alias("_n"))
    return (
        meters.select("meter_id", "transformer_id", "is_active")
        .join(latest, "meter_id", "left")
        .join(open_alerts, "meter_id", "left")
        .select(
            "meter_id", "transformer_id", "is_active",
            "latest_timestamp",
            F.col("energy_consumed_kwh").alias("latest_consumption_kwh"),
            F.col("voltage_v").alias("latest_voltage_v"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("unresolved_alerts"),
        )
    )


def meter_history(
    readings: DataFrame,
    meter_id: str,
    start_date: datetime | None = None,
    end_date: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """One meter's stored readings in an inclusive range, newest first."""
    if meter_id is None:
        raise ValueError("meter_id is required")
    cond = F.col("meter_id") == meter_id
    if start_date is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start_date))
    if end_date is not None:
        cond = cond & (F.col("timestamp") <= F.lit(end_date))
    top = top_ranked(readings.where(cond), [F.desc("timestamp")], limit)
    return top.select(
        "rank", "meter_id", "timestamp", "energy_consumed_kwh", "expected_consumption_kwh",
        "voltage_v", "current_a", "power_factor", "reading_source",
    )


def newest_readings(
    readings: DataFrame,
    start_date: datetime | None = None,
    end_date: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """The newest ``limit`` stored readings of every meter in an inclusive range, newest first.

    Each task drops what can't be among a meter's newest before anything is
    shuffled, so a meter with very many readings sends few.
    """
    if start_date is not None:
        readings = readings.where(F.col("timestamp") >= F.lit(start_date))
    if end_date is not None:
        readings = readings.where(F.col("timestamp") <= F.lit(end_date))
    newest = Window.partitionBy("meter_id").orderBy(F.desc("timestamp"))
    return readings.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= limit).select(
        "rank", "meter_id", "timestamp", "energy_consumed_kwh", "expected_consumption_kwh",
        "voltage_v", "current_a", "power_factor", "reading_source",
    )


def search_meter_alerts(
    alerts: DataFrame,
    meters: DataFrame,
    meter_id: str | None = None,
    severity: str | None = None,
    is_resolved: bool | None = None,
    limit: int = 50,
) -> DataFrame:
    """Filter alerts, newest reading-creation first, with transformer and consumption.

    ``alerts`` carry their reading's created_at and energy_consumed_kwh, so
    only the top ``limit`` rows meet the meter table.
    """
    cond = F.lit(True)
    if meter_id is not None:
        cond = cond & (F.col("meter_id") == meter_id)
    if severity is not None:
        cond = cond & (F.col("severity") == severity)
    if is_resolved is not None:
        cond = cond & (F.col("is_resolved") == F.lit(bool(is_resolved)))
    top = top_ranked(alerts.where(cond), [F.desc("created_at"), F.asc("meter_id"), F.asc("timestamp")], limit)
    owners = meters.select("meter_id", "transformer_id")
    return top.join(owners, "meter_id", "left").select(
        "rank", "meter_id", "timestamp", "transformer_id", "alert_type", "severity",
        "confidence_score", "is_resolved", "resolved_at", "created_at", "energy_consumed_kwh",
    )


def search_transformer_readings(
    readings: DataFrame, theft_flag: bool | None = None, transformer_id: str | None = None
) -> DataFrame:
    cond = F.lit(True)
    if theft_flag is not None:
        cond = cond & (F.col("theft_flag") == F.lit(bool(theft_flag)))
    if transformer_id is not None:
        cond = cond & (F.col("transformer_id") == transformer_id)
    return readings.where(cond).select(
        "transformer_id", "timestamp", "energy_supplied_kwh", "total_meter_consumption_kwh",
        "output_current_a", "output_voltage_v", "loss_ratio", "theft_flag", "created_at",
    )
