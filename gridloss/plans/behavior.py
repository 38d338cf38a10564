"""Transformer behaviour jobs: electrical baselines, deviations, load against
rating, and the rule verdicts stored as behaviour alerts."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.operators import behavior as bo
from gridloss.operators.telemetry import collapse_telemetry
from gridloss.session import run_dir
from gridloss.sources import sinks
from gridloss.sources.tables import Tables

KEY = bo.KEY


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Collapsed telemetry with the electrical columns the behaviour features use."""
    return collapse_telemetry(Tables(spark, root).transformer_readings, [bo.I, bo.V])


def raw_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Raw telemetry keys: rows per transformer bound the collapsed rows."""
    return Tables(spark, root).transformer_readings.select("transformer_id")


def _series(spark: SparkSession, root: str) -> DataFrame:
    return bo.electrical_series(telemetry(spark, root), sizes=raw_sizes(spark, root))


def electrical_baselines(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).select(
        *KEY, "current_24h_avg", "current_7d_avg", "voltage_24h_avg", "voltage_7d_avg"
    )


def electrical_variance(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).select(*KEY, "current_variance_24h", "voltage_variance_24h")


def rate_of_change(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).select(*KEY, "current_rate_of_change", "voltage_rate_of_change")


def baseline_deviation(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).select(*KEY, "current_deviation_pct", "voltage_deviation_pct")


def load_stability(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).select(*KEY, "load_pattern_stability")


def electrical_zscores(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).select(*KEY, "current_zscore", "voltage_zscore")


def rated_load(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cap = t.transformers.select("transformer_id", "capacity_kva")
    return (
        telemetry(spark, root)
        .join(cap, "transformer_id", "left")
        .select(*KEY, "capacity_kva", bo.I, bo.V)
        .withColumns(bo.load_columns())
        .select(*KEY, "capacity_kva", "current_per_unit", "load_percentage")
    )


def off_peak_ratio(spark: SparkSession, root: str) -> DataFrame:
    tel = telemetry(spark, root)
    return tel.join(bo.off_peak_mean(tel), "transformer_id", "left").select(
        *KEY, bo.off_peak_ratio_column().alias("off_peak_current_ratio")
    )


def behavior_features(spark: SparkSession, root: str, since: datetime | None = None) -> DataFrame:
    return bo.behavior_features(
        telemetry(spark, root), Tables(spark, root).transformers, sizes=raw_sizes(spark, root), since=since
    )


def behavior_anomaly_type(spark: SparkSession, root: str) -> DataFrame:
    return behavior_features(spark, root).select(*KEY, bo.anomaly_type().alias("anomaly_type"))


def behavior_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    return behavior_features(spark, root).select(*KEY, bo.anomaly_score().alias("anomaly_score"))


def behavior_confidence(spark: SparkSession, root: str) -> DataFrame:
    return behavior_features(spark, root).select(
        *KEY, bo.confidence_level().alias("confidence_level")
    )


def behavior_alerts(spark: SparkSession, root: str, since: datetime | None = None) -> DataFrame:
    """Scored behaviour rows (those from ``since`` on), without writing them anywhere."""
    return bo.detect_behavior_anomalies(behavior_features(spark, root, since))


def detect_behavior_anomalies(
    spark: SparkSession, root: str, store: str | None = None
) -> DataFrame:
    """Score every telemetry row and append all of them to the behaviour alerts table.

    The rows are written once under ``store/behavior_alerts`` (partitioned by
    date, with ``created_at`` the write time) and read back from there.
    """
    store = store or run_dir(spark, "behavior-alerts")
    path = os.path.join(store, "behavior_alerts")
    alerts = behavior_alerts(spark, root)
    run = sinks.append_by_date(alerts.withColumn("created_at", F.current_timestamp()), path)
    return sinks.read_appended(spark, path, run).select(*alerts.columns)
