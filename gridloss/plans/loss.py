"""Energy-balance jobs: roll meters up to transformers, balance against
telemetry, label and score the losses, and build the loss model's features."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.config import REFRESH_SINCE
from gridloss.operators import balance as bal
from gridloss.operators import evidence, refresh
from gridloss.operators.telemetry import collapse_telemetry
from gridloss.session import checkpoint_dir, run_dir
from gridloss.sources import sinks
from gridloss.sources.tables import Tables

RULE_MODEL_VERSION = "loss_rule_v1"


def telemetry(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Collapsed telemetry carrying only ``columns`` besides the keys."""
    return collapse_telemetry(Tables(spark, root).transformer_readings, columns)


def meter_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return bal.meter_rollup(t.meter_readings, t.meters)


def energy_balance(spark: SparkSession, root: str) -> DataFrame:
    return bal.energy_balance(telemetry(spark, root, ["loss_ratio"]), meter_rollup(spark, root))


def loss_labels(spark: SparkSession, root: str) -> DataFrame:
    return bal.loss_labels(energy_balance(spark, root))


def raw_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Raw telemetry keys: rows per transformer bound the balanced rows."""
    return Tables(spark, root).transformer_readings.select("transformer_id")


def loss_features(spark: SparkSession, root: str) -> DataFrame:
    return bal.loss_features(energy_balance(spark, root), sizes=raw_sizes(spark, root))


def loss_rule_score(spark: SparkSession, root: str) -> DataFrame:
    return bal.loss_rule_score(telemetry(spark, root, ["total_meter_consumption_kwh"]))


def transformer_loss_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rule-scored balanced hours, without writing them anywhere."""
    return bal.score_transformer_losses(energy_balance(spark, root))


def score_transformer_losses(
    spark: SparkSession, root: str, store: str | None = None
) -> DataFrame:
    """Score every balanced transformer hour and append it to the predictions table.

    The scored rows are written once under ``store/predictions`` (partitioned
    by date) and the result is read back from there, so callers never
    recompute the balance.
    """
    store = store or run_dir(spark, "loss-scores")
    scored = transformer_loss_scores(spark, root)
    run = _append_scores(scored, store)
    return sinks.read_appended(spark, os.path.join(store, "predictions"), run).select(*scored.columns)


def _append_scores(scored: DataFrame, store: str) -> str:
    stamped = scored.withColumns({"model_version": F.lit(RULE_MODEL_VERSION), "created_at": F.current_timestamp()})
    return sinks.append_by_date(stamped, os.path.join(store, "predictions"))


def _balanced(telemetry: DataFrame, readings: DataFrame, meters: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    return bal.energy_balance(collapse_telemetry(telemetry, ["loss_ratio"]), bal.meter_rollup(readings, meters, hours))


def refresh_loss_scores(
    spark: SparkSession, root: str, store: str | None = None, since: datetime = REFRESH_SINCE
) -> DataFrame:
    """Score again the hours for which rows were stored at ``since`` or later, beside their old scores.

    ``store`` holds the predictions to bring up to date; without one, what was known before
    ``since`` is scored first.  Scores that changed are appended, and the latest row of an hour counts
    (``current_loss_scores``), so other hours are not written again, a job that stopped halfway can
    be run once more, and a second refresh adds nothing.
    """
    t = Tables(spark, root)
    if store is None:
        store = run_dir(spark, "loss-scores")
        telemetry, readings = (x.where(F.col("created_at") < F.lit(since)) for x in (t.transformer_readings, t.meter_readings))
        _append_scores(bal.score_transformer_losses(_balanced(telemetry, readings, t.meters)), store)
    checkpoint_dir(spark)
    hours = refresh.affected_hours(t.transformer_readings, t.meter_readings, t.meters, since).checkpoint()
    first = F.lit(hours.agg(F.min("timestamp")).first()[0]).cast("timestamp")
    # no affected hour is earlier, so scans can skip what is
    telemetry, readings = (x.where(F.col("timestamp") >= first) for x in (t.transformer_readings, t.meter_readings))
    balance = _balanced(telemetry.join(hours, bal.KEY, "left_semi"), readings, t.meters, hours)
    stored = spark.read.parquet(os.path.join(store, "predictions")).where(F.col("date") >= F.to_date(first))
    now = bal.score_transformer_losses(balance)
    both = refresh.beside_old(now, stored).checkpoint()
    _append_scores(both.where(refresh.changed()).select(*now.columns), store)
    return both.select(*bal.KEY, *refresh.SHOWN, *[f"old_{c}" for c in refresh.SHOWN])


def current_loss_scores(spark: SparkSession, store: str) -> DataFrame:
    """The stored scores with every refresh applied."""
    return refresh.latest_scores(sinks.read_appended(spark, os.path.join(store, "predictions")))


def trace_losses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return evidence.trace_losses(transformer_loss_scores(spark, root), t.meter_readings, t.meters)


def theft_episodes(spark: SparkSession, root: str, max_gap_hours: float = 1.0) -> DataFrame:
    return evidence.theft_episodes(transformer_loss_scores(spark, root), max_gap_hours)
