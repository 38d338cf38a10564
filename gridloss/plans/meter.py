"""Customer-meter jobs: per-reading features, per-meter findings and scores,
weak labels for the meter model, rule scoring and theft alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridloss.operators import data_quality
from gridloss.operators import meters as mo
from gridloss.session import checkpoint_dir
from gridloss.sources.tables import Tables


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).meter_readings


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return mo.calendar_features(_readings(spark, root))


def reading_deviation(spark: SparkSession, root: str) -> DataFrame:
    return mo.reading_deviation(_readings(spark, root))


def consumption_baselines(spark: SparkSession, root: str) -> DataFrame:
    return mo.consumption_baselines(_readings(spark, root))


def consumption_deviation(spark: SparkSession, root: str) -> DataFrame:
    return mo.consumption_deviation(_readings(spark, root))


def electrical_flags(spark: SparkSession, root: str) -> DataFrame:
    return mo.electrical_flags(_readings(spark, root))


def consumption_change(spark: SparkSession, root: str) -> DataFrame:
    return mo.consumption_change(_readings(spark, root))


def usage_flags(spark: SparkSession, root: str) -> DataFrame:
    return mo.usage_flags(_readings(spark, root))


def weekend_weekday_ratio(spark: SparkSession, root: str) -> DataFrame:
    return mo.weekend_weekday_ratio(_readings(spark, root))


def telemetry_presence(spark: SparkSession, root: str) -> DataFrame:
    return mo.telemetry_presence(_readings(spark, root))


def meter_features(spark: SparkSession, root: str) -> DataFrame:
    return mo.meter_features(_readings(spark, root))


def meter_findings(spark: SparkSession, root: str) -> DataFrame:
    return mo.meter_findings(meter_features(spark, root))


def score_meter_theft(spark: SparkSession, root: str) -> DataFrame:
    """Findings are aggregated once per meter over the feature table."""
    return mo.score_meter_theft(meter_features(spark, root))


def meter_weak_labels(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows feed both the per-meter scores and the labelled rows, so
    the columns the findings read are checkpointed once instead of being
    windowed twice."""
    checkpoint_dir(spark)
    features = meter_features(spark, root).select(*mo.FINDING_INPUTS).checkpoint()
    return mo.meter_weak_labels(features, mo.score_meter_theft(features))


def meter_rule_score(spark: SparkSession, root: str) -> DataFrame:
    return mo.meter_rule_score(_readings(spark, root))


def raise_meter_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mo.raise_meter_alerts(mo.rule_scored_readings(t.meter_readings), t.meters)


def meter_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return data_quality.meter_data_quality(_readings(spark, root), Tables(spark, root).meters)
