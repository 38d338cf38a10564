"""Energy balance: what a transformer supplied against what its meters recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloss.config import DAY_ROWS, LOSS_RULE, LossRule
from gridloss.functions import rules
from gridloss.functions.calendar import calendar_columns
from gridloss.functions.rolling import full_mean, week_mean
from gridloss.operators.series import series_frame

KEY = ["transformer_id", "timestamp"]


def meter_rollup(readings: DataFrame, meters: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """Sum consumption and purchases of known meters per transformer and exact time.

    Readings whose ``meter_id`` matches no meter are dropped.  Sums skip NULLs
    and give 0 when every value is missing.  The aggregate is partial per task,
    so a transformer with many meters ships one partial sum per task.  With
    ``hours`` (transformer_id, timestamp), only those are summed.
    """
    owners = meters.select("meter_id", "transformer_id").where(F.col("transformer_id").isNotNull())
    joined = readings.select(
        "meter_id", "timestamp", "energy_consumed_kwh", "energy_purchased_kwh"
    ).join(owners, "meter_id")
    if hours is not None:
        joined = joined.join(hours, KEY, "left_semi")
    return joined.groupBy(*KEY).agg(
        F.coalesce(F.sum("energy_consumed_kwh"), F.lit(0.0)).alias("energy_consumed_kwh"),
        F.coalesce(F.sum("energy_purchased_kwh"), F.lit(0.0)).alias("energy_purchased_kwh"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def loss_metrics(
    df: DataFrame,
    supplied: str = "energy_supplied_kwh",
    consumed: str = "energy_consumed_kwh",
    rule: LossRule = LOSS_RULE,
) -> DataFrame:
    """Add loss_kwh, loss_ratio and excess_loss_ratio (unrounded)."""
    return df.withColumns(
        {
            "loss_kwh": F.col(supplied) - F.col(consumed),
            "loss_ratio": rules.loss_ratio(supplied, consumed),
        }
    ).withColumn("excess_loss_ratio", rules.excess_loss("loss_ratio", rule))


def energy_balance(telemetry: DataFrame, rollup: DataFrame) -> DataFrame:
    """Join collapsed telemetry to the meter rollup on exact (transformer, time).

    ``reported_loss_ratio`` keeps telemetry's own loss ratio; ``loss_ratio`` is
    recomputed from the rollup.
    """
    t = telemetry.select(
        *KEY, "energy_supplied_kwh", F.col("loss_ratio").alias("reported_loss_ratio")
    )
    joined = t.join(rollup.select(*KEY, "energy_consumed_kwh", "energy_purchased_kwh"), KEY)
    return loss_metrics(joined).select(
        *KEY,
        "energy_supplied_kwh",
        "energy_consumed_kwh",
        "energy_purchased_kwh",
        "reported_loss_ratio",
        "loss_kwh",
        "loss_ratio",
        "excess_loss_ratio",
    )


def loss_labels(balance: DataFrame, rule: LossRule = LOSS_RULE) -> DataFrame:
    """Label a balanced hour 1 when telemetry's own loss ratio is above the threshold."""
    return balance.select(
        *KEY,
        F.col("reported_loss_ratio").alias("loss_ratio"),
        rules.loss_label("reported_loss_ratio", rule).alias("loss_label"),
    )


def score_losses(df: DataFrame, ratio: str = "loss_ratio", rule: LossRule = LOSS_RULE) -> DataFrame:
    """Add the rule's theft_probability (3 decimals), theft_detected (on the
    unrounded value) and risk_assessment; round the ratio columns to 4 decimals."""
    p = rules.loss_probability(ratio, "timestamp", rule)
    return df.withColumns(
        {
            "theft_probability": F.round(p, 3),
            "theft_detected": p > rule.detect_above,
            "risk_assessment": rules.loss_risk_band(ratio, rule),
        }
    ).withColumns(
        {
            ratio: F.round(ratio, 4),
            "excess_loss_ratio": F.round(rules.excess_loss(ratio, rule), 4),
        }
    )


def score_transformer_losses(
    balance: DataFrame, rule: LossRule = LOSS_RULE, keep: list[str] | None = None
) -> DataFrame:
    """Score every balanced hour by the loss rule and its risk band; ``keep`` names further columns to carry."""
    scored = score_losses(balance.drop("excess_loss_ratio"), "loss_ratio", rule)
    return scored.select(
        *KEY,
        "energy_supplied_kwh",
        "energy_consumed_kwh",
        "loss_kwh",
        "loss_ratio",
        "excess_loss_ratio",
        "theft_probability",
        "theft_detected",
        "risk_assessment",
        *(keep or []),
    )


def loss_rule_score(telemetry: DataFrame, rule: LossRule = LOSS_RULE) -> DataFrame:
    """Score collapsed telemetry by the loss rule on telemetry's own consumption figure."""
    df = telemetry.select(
        *KEY,
        rules.loss_ratio("energy_supplied_kwh", "total_meter_consumption_kwh").alias("loss_ratio"),
    )
    return score_losses(df, "loss_ratio", rule).select(
        *KEY, "loss_ratio", "excess_loss_ratio", "theft_probability", "theft_detected",
        "risk_assessment",
    )


LOSS_FEATURES = [
    "energy_supplied_kwh",
    "energy_consumed_kwh",
    "loss_ratio",
    "hour",
    "weekday",
    "is_peak_hour",
    "loss_ratio_24h_avg",
    "loss_ratio_7d_avg",
    "supply_24h_avg",
]


def loss_features(
    balance: DataFrame,
    rule: LossRule = LOSS_RULE,
    keep_incomplete: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Feature rows of the loss model.

    Calendar fields plus 24- and 168-row rolling means per transformer of the
    telemetry's own loss ratio and of supply.  Rows without full windows are
    dropped last, so a transformer's first 167 rows never appear; with
    ``keep_incomplete=True`` they stay, flagged by ``complete``.  ``sizes``
    bounds the rows per transformer (the raw telemetry) for the split test.
    """
    cal = calendar_columns("timestamp")
    df = balance.select(
        *KEY,
        "energy_supplied_kwh",
        "energy_consumed_kwh",
        F.col("reported_loss_ratio").alias("loss_ratio"),
    ).withColumns(
        {
            "hour": cal["hour"],
            "weekday": cal["weekday"],
            "is_peak_hour": cal["is_peak_hour"],
            "loss_label": rules.loss_label("loss_ratio", rule),
        }
    )

    def build(w):
        return {
            "loss_ratio_24h_avg": full_mean("loss_ratio", w, DAY_ROWS),
            "supply_24h_avg": full_mean("energy_supplied_kwh", w, DAY_ROWS),
        }

    def build_week(w):
        return {"loss_ratio_7d_avg": week_mean("loss_ratio_24h_avg", w)}

    df = series_frame(df, "transformer_id", [build, build_week], sizes=sizes).select(
        *KEY, "energy_supplied_kwh", "energy_consumed_kwh", "loss_ratio", "hour", "weekday",
        "is_peak_hour", "loss_ratio_24h_avg", "loss_ratio_7d_avg", "supply_24h_avg", "loss_label",
    )
    complete = (
        F.col("loss_ratio_24h_avg").isNotNull()
        & F.col("loss_ratio_7d_avg").isNotNull()
        & F.col("supply_24h_avg").isNotNull()
    )
    if keep_incomplete:
        return df.withColumn("complete", complete)
    return df.where(complete)


def balance_from_exports(
    meter_readings: DataFrame, transformer_readings: DataFrame, rule: LossRule = LOSS_RULE
) -> DataFrame:
    """Labelled energy balance from CSV exports whose meter readings already
    carry their transformer: consumption and purchases summed per transformer
    and exact time (rows without a key dropped, 0 when all values are
    missing), joined to the transformer rows on exact (transformer, time),
    and labelled from the transformer's own loss ratio."""
    rollup = (
        meter_readings.where(F.col("transformer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*KEY)
        .agg(
            F.coalesce(F.sum("energy_consumed_kwh"), F.lit(0.0)).alias("energy_consumed_kwh"),
            F.coalesce(F.sum("energy_purchased_kwh"), F.lit(0.0)).alias("energy_purchased_kwh"),
        )
    )
    return transformer_readings.join(rollup, KEY).select(
        *KEY,
        "energy_supplied_kwh",
        "energy_consumed_kwh",
        "energy_purchased_kwh",
        "loss_ratio",
        rules.loss_label("loss_ratio", rule).alias("loss_label"),
    )
