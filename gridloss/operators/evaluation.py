"""What detectors and inspections are worth, measured against what was confirmed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["transformer_id", "timestamp"]


def _highest_threshold(score: str) -> Column:
    """The largest whole percentage that a score reaches, by the same division that defines an alarm."""
    near = F.floor(F.col(score) * 100)
    return F.when((near + 1) / 100 <= F.col(score), near + 1).when(near / 100 > F.col(score), near - 1).otherwise(near)


def evaluate_detectors(telemetry: DataFrame, scores: dict[str, DataFrame]) -> DataFrame:
    """Each detector against field-confirmed theft at every alarm threshold from 0 to 100%.

    ``scores`` maps a detector's name to hours with a ``score`` from 0 to 1.  An hour is confirmed
    if any of its latest telemetry rows says so.  Hours are counted by the highest threshold they reach,
    so all 101 thresholds come out of one aggregate, summed from the top.
    """
    none = F.lit(None).cast("double")
    flag = F.struct("created_at", "theft_flag").alias("flag")
    empty = F.lit(None).cast("struct<created_at:timestamp,theft_flag:boolean>").alias("flag")
    rows = telemetry.select(*KEY, flag, *[none.alias(d) for d in scores])
    for name, scored in scores.items():
        rows = rows.union(scored.select(*KEY, empty, *[(F.col("score") if d == name else none).alias(d) for d in scores]))
    hours = rows.groupBy(*KEY).agg(F.max("flag").alias("flag"), *[F.max(d).alias(d) for d in scores])
    reached = F.explode(F.array(*[F.struct(F.lit(d).alias("detector"), _highest_threshold(d).alias("threshold")) for d in scores]))
    counts = (
        hours.select(F.coalesce("flag.theft_flag", F.lit(False)).alias("confirmed"), reached.alias("r"))
        .groupBy("r.detector", F.coalesce("r.threshold", F.lit(-1)).alias("threshold"))
        .agg(F.count(F.lit(1)).alias("hours"), F.count_if("confirmed").alias("confirmed"))
    )
    grid = telemetry.sparkSession.range(-1, 101).select(
        F.explode(F.array(*map(F.lit, scores))).alias("detector"), F.col("id").alias("threshold")
    )
    detector = Window.partitionBy("detector")
    above = detector.orderBy(F.desc("threshold"))
    summed = grid.join(counts, ["detector", "threshold"], "left").fillna(0).select(
        "detector",
        F.col("threshold").cast("int").alias("threshold"),
        F.sum("hours").over(above).alias("flagged_hours"),
        F.sum("confirmed").over(above).alias("true_positives"),
        F.sum("confirmed").over(detector).alias("_confirmed"),
    )
    hit, flagged, confirmed = F.col("true_positives"), F.col("flagged_hours"), F.col("_confirmed")
    return summed.where("threshold >= 0").select(
        "detector",
        "threshold",
        "flagged_hours",
        "true_positives",
        (confirmed - hit).alias("missed_hours"),
        F.when(flagged > 0, hit / flagged).otherwise(0.0).alias("precision"),
        F.when(confirmed > 0, hit / confirmed).otherwise(0.0).alias("recall"),
        F.when(flagged + confirmed > 0, 2 * hit / (flagged + confirmed)).otherwise(0.0).alias("f1_score"),
    )


def incident_outcomes(incidents: DataFrame, balance: DataFrame, days: int = 7) -> DataFrame:
    """A transformer's energy loss in the days before and after each of its incidents.

    Incidents meet hours by transformer and calendar day, so each reads only the
    days around it, however long the history of its transformer is.
    """
    span, date = F.expr(f"INTERVAL {days} DAYS"), F.col("incident_date")
    kept = ["report_id", "transformer_id", "incident_date", "theft_type", "detection_method"]
    around = F.explode(F.sequence(F.to_date(date - span), F.to_date(date + span))).alias("day")
    hours = balance.where("loss_kwh is not null").select(
        "transformer_id", "timestamp", F.to_date("timestamp").alias("day"), "loss_kwh", "energy_supplied_kwh"
    )
    time = F.col("timestamp")
    parts = {"before": (time >= date - span) & (time < date), "after": (time >= date) & (time < date + span)}

    def ratio(inside: Column) -> Column:
        supplied = F.sum(F.when(inside, F.col("energy_supplied_kwh")))
        return F.when(supplied > 0, F.sum(F.when(inside, F.col("loss_kwh"))) / supplied)

    return incidents.select(*kept, around).join(hours, ["transformer_id", "day"], "left").groupBy(*kept).agg(
        *[F.count_if(inside).alias(f"hours_{name}") for name, inside in parts.items()],
        *[ratio(inside).alias(f"loss_ratio_{name}") for name, inside in parts.items()],
    )
