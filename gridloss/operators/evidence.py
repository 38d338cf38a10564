"""From scores to cases: whose meters explain a loss, how long a theft lasted, where to send inspectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.functions import labels
from gridloss.operators.ranking import global_position

KEY = ["transformer_id", "timestamp"]


def trace_losses(scores: DataFrame, readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Every hour scored as theft with the meters that recorded less than expected, largest shortfall first.

    ``loss_share`` is a meter's part of the hour's loss and may exceed 1.  An hour
    that no meter explains keeps one row without a meter: energy was tapped before the meters.
    """
    theft = scores.where("theft_detected").select(*KEY, "loss_kwh")
    owners = meters.select("meter_id", "transformer_id")
    shortfall = F.col("expected_consumption_kwh") - F.col("energy_consumed_kwh")
    short = readings.select("meter_id", "timestamp", shortfall.alias("shortfall_kwh")).where("shortfall_kwh > 0")
    hour = Window.partitionBy(*KEY)
    found = F.coalesce("shortfall_kwh", F.lit(0.0))
    return theft.join(short.join(owners, "meter_id"), KEY, "left").select(
        *KEY,
        F.row_number().over(hour.orderBy(F.desc("shortfall_kwh"), "meter_id")).alias("rank"),
        "meter_id",
        "loss_kwh",
        found.alias("shortfall_kwh"),
        (found / F.col("loss_kwh")).alias("loss_share"),
        F.sum(found).over(hour).alias("hour_shortfall_kwh"),
    )


def theft_episodes(scores: DataFrame, max_gap_hours: float = 1.0) -> DataFrame:
    """Hours of suspected theft joined into episodes, so that one theft raises one case.

    An hour continues the episode of the theft hour before it if it is at most
    ``max_gap_hours`` later.  Only hours with theft are sorted, by transformer.
    """
    series = Window.partitionBy("transformer_id").orderBy("timestamp")
    gap = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(series))
    starts = F.coalesce((gap > max_gap_hours * 3_600_000_000).cast("int"), F.lit(1))
    hours = scores.where("theft_detected").select(*KEY, "loss_kwh", "energy_supplied_kwh", starts.alias("_starts"))
    numbered = hours.withColumn("episode", F.sum("_starts").over(series).cast("int"))
    lost, supplied = F.sum("loss_kwh"), F.sum("energy_supplied_kwh")
    return numbered.groupBy("transformer_id", "episode").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("theft_hours"),
        lost.alias("lost_kwh"),
        (lost / supplied).alias("loss_ratio"),
    )


def _counted(found: DataFrame, keys: list[Column], counters: dict[str, str], **given: Column) -> DataFrame:
    """Rows with all ``counters`` (name and type), those not given at zero, so that evidence of any kind adds up."""
    values = [given.get(c, F.lit(0)).cast(kind).alias(c) for c, kind in counters.items()]
    return found.select(*keys, *values)


def _sums(parts: list[DataFrame], keys: list[str], counters: dict[str, str]) -> DataFrame:
    return reduce(DataFrame.union, parts).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counters])


def inspection_list(
    transformers: DataFrame,
    scores: DataFrame,
    alerts: DataFrame,
    meters: DataFrame,
    meter_scores: DataFrame,
    incidents: DataFrame,
    suspected_above: float,
) -> DataFrame:
    """Every transformer with its location and what speaks for theft there, most lost energy first.

    All evidence is turned into rows of the same counters and summed in one
    aggregate per transformer, which each task begins on its own rows.
    """
    counters = {
        "theft_hours": "long", "lost_kwh": "double", "anomalous_hours": "long", "suspected_meters": "long", "incident_count": "long",
    }
    key, one = [F.col("transformer_id")], F.lit(1)
    suspected = meters.join(meter_scores.where(F.col("theft_score") > suspected_above).select("meter_id"), "meter_id")
    evidence = [
        _counted(scores.where("theft_detected"), key, counters, theft_hours=one, lost_kwh=F.col("loss_kwh")),
        _counted(alerts.where("anomaly_type != 'normal'"), key, counters, anomalous_hours=one),
        _counted(suspected, key, counters, suspected_meters=one),
        _counted(incidents, key, counters, incident_count=one),
    ]
    sites = transformers.select("transformer_id", labels.full_location().alias("full_location"), "latitude", "longitude")
    listed = sites.join(_sums(evidence, ["transformer_id"], counters), "transformer_id", "left").fillna(0, list(counters))
    # stored first, as the sort reads its input twice
    ranked = global_position(listed.checkpoint(), [F.desc("lost_kwh"), F.asc("transformer_id")], "rank")
    return ranked.select("rank", *sites.columns, *counters)


def area_loss_trend(
    transformers: DataFrame, scores: DataFrame, alerts: DataFrame, meter_alerts: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Lost energy, alerts of every kind and incidents per day and district.

    Evidence is summed by transformer and day first, so that little is left to look up districts for.
    """
    counters = {
        "energy_supplied_kwh": "double", "lost_kwh": "double", "theft_hours": "long", "anomalous_hours": "long",
        "meter_alerts": "long", "incident_count": "long",
    }
    one = F.lit(1)

    def key(time: str) -> list[Column]:
        return [F.col("transformer_id"), F.to_date(time).alias("day")]

    evidence = [
        _counted(
            scores, key("timestamp"), counters,
            energy_supplied_kwh=F.col("energy_supplied_kwh"), lost_kwh=F.col("loss_kwh"), theft_hours=F.col("theft_detected"),
        ),
        _counted(alerts, key("timestamp"), counters, anomalous_hours=F.col("anomaly_type") != "normal"),
        _counted(meter_alerts, key("timestamp"), counters, meter_alerts=one),
        _counted(incidents, key("incident_date"), counters, incident_count=one),
    ]
    places = transformers.select("transformer_id", "province", "district")
    daily = _sums(evidence, ["transformer_id", "day"], counters).join(places, "transformer_id", "left")
    area = _sums([daily], ["day", "province", "district"], counters)
    ratio = F.when(F.col("energy_supplied_kwh") > 0, F.col("lost_kwh") / F.col("energy_supplied_kwh")).otherwise(0.0)
    columns = ["energy_supplied_kwh", "lost_kwh", "loss_ratio", "theft_hours", "anomalous_hours", "meter_alerts", "incident_count"]
    return area.withColumn("loss_ratio", ratio).select("day", "province", "district", *columns)
