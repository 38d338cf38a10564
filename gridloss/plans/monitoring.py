"""Monitoring report jobs over loss predictions, meters and meter alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridloss.config import AS_OF
from gridloss.operators import reports as ro
from gridloss.plans.ingest import resolved_alerts
from gridloss.plans.loss import transformer_loss_scores
from gridloss.sources.tables import Tables


def dashboard_stats(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return ro.dashboard_stats(Tables(spark, root).transformers, transformer_loss_scores(spark, root), as_of)


def search_predictions(spark: SparkSession, root: str, **filters) -> DataFrame:
    return ro.search_predictions(transformer_loss_scores(spark, root), **filters)


def transformer_status(spark: SparkSession, root: str) -> DataFrame:
    return ro.transformer_status(Tables(spark, root).transformers, transformer_loss_scores(spark, root))


def high_risk_alerts(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return ro.high_risk_alerts(transformer_loss_scores(spark, root), as_of)


def meter_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ro.meter_status(t.meters, t.meter_readings, resolved_alerts(spark, root))


def meter_history(spark: SparkSession, root: str, meter_id: str | None = None, **filters) -> DataFrame:
    return ro.meter_history(Tables(spark, root).meter_readings, meter_id, **filters)


def newest_readings(spark: SparkSession, root: str, **filters) -> DataFrame:
    return ro.newest_readings(Tables(spark, root).meter_readings, **filters)


def search_meter_alerts(spark: SparkSession, root: str, **filters) -> DataFrame:
    t = Tables(spark, root)
    alerts = resolved_alerts(spark, root, carry=["created_at", "energy_consumed_kwh"])
    return ro.search_meter_alerts(alerts, t.meters, **filters)


def search_transformer_readings(spark: SparkSession, root: str, **filters) -> DataFrame:
    readings = Tables(spark, root, nan_as_null=False).transformer_readings
    return ro.search_transformer_readings(readings, **filters)
