"""Accept posted readings, keep the stored tables in step, resolve alerts and
maintain the asset tables.

Stored tables are Parquet and never updated in place: every operator here
returns a new snapshot (or the rows to append) and the job writes it to a new
folder.  Repeats are refused by anti-joins on business keys, so replaying the
same input is harmless.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloss.config import AS_OF
from gridloss.functions import rules
from gridloss.sources.records import OPTIONAL_NUMBERS, READING_COLUMNS

KEY = ["meter_id", "timestamp"]
STORED_READING_COLUMNS = [
    "meter_id", "timestamp", "energy_consumed_kwh", "expected_consumption_kwh", "voltage_v",
    "current_a", "power_factor", "energy_purchased_kwh", "reading_source", "data_quality_flag",
    "created_at",
]
DETECTION_COLUMNS = [
    "post_id", *READING_COLUMNS, "consumption_deviation", "deviation_percentage",
    "theft_probability", "theft_detected", "anomaly_detected", "model_used",
]


def screen_posts(validated: DataFrame, meters: DataFrame, stored: DataFrame) -> DataFrame:
    """Every validated post with its final ``reject_reason`` (NULL when accepted).

    Valid posts are refused as ``unknown_meter`` when no meter matches exactly,
    and as ``duplicate`` when their (meter, time) is stored or was taken by an
    earlier post (by received_at, then post_id).
    """
    known = meters.select("meter_id", F.lit(True).alias("_known"))
    # look up only the posted keys in the stored table: the semi-join keeps the
    # big side streaming and the result is bounded by the number of posts
    posted = validated.where(F.col("reject_reason").isNull()).select(*KEY)
    seen = (
        stored.select(*KEY).join(posted, KEY, "left_semi").distinct()
        .withColumn("_stored", F.lit(True))
    )
    df = validated.join(known, "meter_id", "left").join(seen, KEY, "left")
    valid = F.col("reject_reason").isNull()
    candidate = valid & F.col("_known").isNotNull() & F.col("_stored").isNull()
    # the earliest candidate per (meter, time) wins; every other post gets a key
    # of its own, so rejected posts (whose keys may be NULL) never pile into one group
    own = F.concat(F.lit("#"), F.col("post_id").cast("string"))
    group_meter = F.when(candidate, F.col("meter_id")).otherwise(own)
    group_time = F.when(candidate, F.col("timestamp"))
    first = Window.partitionBy(group_meter, group_time).orderBy("received_at", "post_id")
    df = df.withColumn("_first", F.row_number().over(first) == 1)
    reason = (
        F.when(~valid, F.col("reject_reason"))
        .when(F.col("_known").isNull(), "unknown_meter")
        .when(F.col("_stored").isNotNull() | ~F.col("_first"), "duplicate")
    )
    return df.withColumn("reject_reason", reason).drop("_known", "_stored", "_first")


def score_accepted(accepted: DataFrame) -> DataFrame:
    """Rule scores and stored deviations of accepted posted readings."""
    s = rules.meter_rule("energy_consumed_kwh", "expected_consumption_kwh", "voltage_v", "current_a")
    e, k = F.col("expected_consumption_kwh"), F.col("energy_consumed_kwh")
    return accepted.select(
        "post_id", "received_at", *READING_COLUMNS,
        (e - k).alias("consumption_deviation"),
        F.when(e > 0, (e - k) / e * 100.0).alias("deviation_percentage"),
        s.alias("_s"),
    ).select(
        "*", "_s.theft_probability", "_s.theft_detected", "_s.anomaly_detected",
        F.lit("rule_based").alias("model_used"),
    ).drop("_s")


def as_stored_readings(scored: DataFrame) -> DataFrame:
    """Accepted posts in the stored meter-reading layout."""
    return scored.select(
        "meter_id", "timestamp", "energy_consumed_kwh", *OPTIONAL_NUMBERS,
        F.lit(None).cast("double").alias("energy_purchased_kwh"),
        "reading_source",
        F.lit(True).alias("data_quality_flag"),
        F.col("received_at").alias("created_at"),
    ).select(*STORED_READING_COLUMNS)


def append_readings(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The stored table plus new rows, which ``screen_posts`` has freed of stored keys."""
    return stored.select(*STORED_READING_COLUMNS).unionByName(new_rows.select(*STORED_READING_COLUMNS))


def resolve_alerts(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Mark each alert named by a request resolved with the latest request's time and notes."""
    latest = (
        requests.groupBy("meter_id", F.col("reading_timestamp").alias("timestamp"))
        .agg(F.max(F.struct("requested_at", "request_id", "resolution_notes")).alias("_r"))
    )
    j = alerts.drop("is_resolved", "resolved_at", "resolution_notes").join(latest, KEY, "left")
    hit = F.col("_r").isNotNull()
    standard = KEY + ["alert_type", "severity", "confidence_score"]
    carried = [c for c in alerts.columns if c not in standard + ["is_resolved", "resolved_at", "resolution_notes"]]
    return j.select(
        *standard,
        hit.alias("is_resolved"),
        F.col("_r.requested_at").alias("resolved_at"),
        F.when(hit, F.coalesce(F.col("_r.resolution_notes"), F.lit(""))).alias("resolution_notes"),
        *carried,
    )


def unknown_alert_requests(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that name no alert, reported as errors."""
    return (
        requests.join(
            alerts.select(*KEY), (requests.meter_id == alerts.meter_id)
            & (requests.reading_timestamp == alerts.timestamp), "left_anti",
        )
        .select("request_id", "meter_id", "reading_timestamp", F.lit("unknown_alert").alias("error"))
    )


def register_assets(
    transformers: DataFrame, readings: DataFrame, meters: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Existing transformers unchanged, with all their columns, plus a default row for
    every id that telemetry or meters name but the asset table lacks."""
    mentioned = (
        readings.select("transformer_id")
        .unionByName(meters.select("transformer_id"))
        .where(F.col("transformer_id").isNotNull())
        .distinct()
    )
    new = mentioned.join(transformers.select("transformer_id"), "transformer_id", "left_anti")
    now = F.lit(as_of)
    added = new.select(
        "transformer_id",
        F.lit(100.0).alias("capacity_kva"),
        F.lit("active").alias("status"),
        now.alias("created_at"),
        now.alias("updated_at"),
    )
    return transformers.unionByName(added, allowMissingColumns=True)


def purge_plan(tables: dict[str, DataFrame], removed_ids: DataFrame) -> dict[str, DataFrame]:
    """Snapshots of each table without the removed transformers and all that depends on them."""
    ids = removed_ids.select("transformer_id").distinct()
    gone_meters = tables["meters"].join(ids, "transformer_id", "left_semi").select("meter_id")
    return {
        "transformers": tables["transformers"].join(ids, "transformer_id", "left_anti"),
        "meters": tables["meters"].join(ids, "transformer_id", "left_anti"),
        "meter_readings": tables["meter_readings"].join(gone_meters, "meter_id", "left_anti"),
        "transformer_readings": tables["transformer_readings"].join(ids, "transformer_id", "left_anti"),
        "incident_reports": tables["incident_reports"].join(ids, "transformer_id", "left_anti"),
        "alert_resolutions": tables["alert_resolutions"].join(gone_meters, "meter_id", "left_anti"),
    }


def purge_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows before, removed and after (repeated rows counted each time).

    Every table contributes one marker row per stored row to a single
    aggregate; the markers carry no columns, so only row counts are read.
    """
    parts = []
    for name in before:
        parts.append(before[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_b"), F.lit(0).alias("_a")))
        parts.append(after[name].select(F.lit(name).alias("table_name"), F.lit(0).alias("_b"), F.lit(1).alias("_a")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("table_name").agg(
        F.sum("_b").cast("long").alias("rows_before"), F.sum("_a").cast("long").alias("rows_after")
    )
    return counts.select(
        "table_name",
        "rows_before",
        (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        "rows_after",
    )
