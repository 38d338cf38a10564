"""Jobs that bring the evidence of all detectors together: where to inspect, and how areas develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.config import FINDING_WEIGHTS
from gridloss.operators import evaluation, evidence
from gridloss.plans import behavior, ingest, location, loss, meter
from gridloss.session import checkpoint_dir
from gridloss.sources.tables import Tables


def inspection_list(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    t = Tables(spark, root)
    return evidence.inspection_list(
        t.transformers,
        loss.transformer_loss_scores(spark, root),
        behavior.behavior_alerts(spark, root),
        t.meters,
        meter.score_meter_theft(spark, root),
        location.incidents(spark, root),
        FINDING_WEIGHTS.label_above,
    )


def area_loss_trend(spark: SparkSession, root: str) -> DataFrame:
    return evidence.area_loss_trend(
        Tables(spark, root).transformers,
        loss.transformer_loss_scores(spark, root),
        behavior.behavior_alerts(spark, root),
        ingest.meter_alerts(spark, root),
        location.incidents(spark, root),
    )


def evaluate_detectors(spark: SparkSession, root: str) -> DataFrame:
    """How well the balance rule, the telemetry rule and the behaviour score find confirmed theft."""
    score = lambda rows, column: rows.select(*evaluation.KEY, column.alias("score"))
    return evaluation.evaluate_detectors(
        Tables(spark, root).transformer_readings,
        {
            "energy_balance": score(loss.transformer_loss_scores(spark, root), F.col("theft_probability")),
            "telemetry": score(loss.loss_rule_score(spark, root), F.col("theft_probability")),
            "behavior": score(behavior.behavior_alerts(spark, root), F.col("anomaly_score") / 100),
        },
    )


def incident_outcomes(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    return evaluation.incident_outcomes(location.incidents(spark, root), loss.energy_balance(spark, root), days)
