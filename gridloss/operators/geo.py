"""Location labels, search, dashboards and analytics over incidents and alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloss.config import AS_OF
from gridloss.functions import labels
from gridloss.operators.ranking import global_position, top_ranked

RECENT_DAYS = 7
RECENT_LIMIT = 20
RECENT_ALERT_SCORE = 50.0
MAP_ALERT_SCORE = 30.0


def _since(as_of: datetime, days: float) -> F.Column:
    return F.lit(as_of - timedelta(days=days))


def location_labels(transformers: DataFrame) -> DataFrame:
    return transformers.select(
        "transformer_id",
        labels.full_location().alias("full_location"),
        labels.location_summary().alias("location_summary"),
        labels.coordinates().alias("coordinates"),
    )


def location_summary_stats(transformers: DataFrame, hotspots: DataFrame) -> DataFrame:
    """One row: coordinate coverage of transformers and hotspots by stored risk level."""
    # both tables in one aggregate: one row out, no join
    rows = transformers.select(
        F.lit(True).alias("_t"),
        labels.has_coordinates().alias("_located"),
        F.lit(None).cast("string").alias("_risk"),
    ).unionByName(
        hotspots.select(
            F.lit(False).alias("_t"), F.lit(False).alias("_located"), F.col("risk_level").alias("_risk")
        )
    )
    t = rows.agg(
        F.count_if(F.col("_t")).alias("total_transformers"),
        F.count_if(F.col("_t") & F.col("_located")).alias("transformers_with_coordinates"),
        F.count_if(~F.col("_t")).alias("total_hotspots"),
        F.count_if(~F.col("_t") & (F.col("_risk") == "critical")).alias("critical_hotspots"),
        F.count_if(~F.col("_t") & (F.col("_risk") == "high")).alias("high_risk_hotspots"),
    )
    coverage = F.when(
        F.col("total_transformers") > 0,
        F.round(
            F.col("transformers_with_coordinates").cast("decimal(20,0)")
            / F.col("total_transformers").cast("decimal(20,0)") * 100,
            1,
        ).cast("double"),
    ).otherwise(F.lit(0.0))
    return t.select(
        "total_transformers",
        "transformers_with_coordinates",
        coverage.alias("coverage_percentage"),
        "total_hotspots",
        "critical_hotspots",
        "high_risk_hotspots",
    )


def incidents_by_district(incidents: DataFrame) -> DataFrame:
    return (
        incidents.groupBy("district", "province")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.sum("estimated_loss_usd").alias("total_loss"),
        )
        .orderBy(F.desc("incident_count"), "district", "province")
    )


def hotspot_ranking(hotspots: DataFrame) -> DataFrame:
    order = [
        F.desc("incidents_last_30_days"), F.asc("district"), F.asc("province"), F.asc("area_name"),
    ]
    ranked = global_position(hotspots, order, "rank")
    return ranked.select(
        "rank", "district", "province", "area_name", "center_latitude", "center_longitude",
        "total_incidents", "incidents_last_30_days", "risk_level", "total_estimated_loss_usd",
        "last_incident_date",
    )


def recent_incidents(incidents: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    recent = incidents.where(F.col("incident_date") >= _since(as_of, RECENT_DAYS))
    top = top_ranked(recent, [F.desc("incident_date"), F.desc("report_id")], RECENT_LIMIT)
    return top.select(
        "rank", "report_id", "transformer_id", "theft_type", "incident_date",
        "estimated_loss_usd", "status", labels.location_summary().alias("location_summary"),
    )


def recent_behavior_alerts(
    alerts: DataFrame, transformers: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    recent = alerts.where(
        (F.col("timestamp") >= _since(as_of, RECENT_DAYS))
        & (F.col("anomaly_score") >= RECENT_ALERT_SCORE)
    )
    top = top_ranked(recent, [F.desc("timestamp"), F.asc("transformer_id")], RECENT_LIMIT)
    sites = transformers.select(
        "transformer_id", "latitude", "longitude",
        labels.location_summary().alias("location_summary"),
    )
    return top.join(sites, "transformer_id", "left").select(
        "rank", "transformer_id", "timestamp", "anomaly_type", "anomaly_score",
        "confidence_level", "latitude", "longitude", "location_summary",
    )


def search_transformers(
    transformers: DataFrame,
    district: str | None = None,
    province: str | None = None,
    lat_min: float | None = None,
    lat_max: float | None = None,
    lng_min: float | None = None,
    lng_max: float | None = None,
) -> DataFrame:
    """Located transformers matching district/province text and, with all four
    bounds given, an inclusive latitude/longitude box."""
    cond = labels.has_coordinates()
    if district is not None:
        cond = cond & F.lower("district").contains(district.lower())
    if province is not None:
        cond = cond & F.lower("province").contains(province.lower())
    bounds = (lat_min, lat_max, lng_min, lng_max)
    if all(b is not None for b in bounds):
        cond = (
            cond
            & F.col("latitude").between(F.lit(lat_min), F.lit(lat_max))
            & F.col("longitude").between(F.lit(lng_min), F.lit(lng_max))
        )
    return transformers.where(cond).select(
        "transformer_id", "latitude", "longitude", "district", "province", "capacity_kva",
        "status", labels.full_location().alias("full_location"),
    )


def transformer_site_status(
    found: DataFrame, alerts: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Latest behaviour verdict and all-time incident count of each found transformer."""
    latest = alerts.groupBy("transformer_id").agg(
        F.max(F.struct("timestamp", "anomaly_type", "anomaly_score")).alias("_l")
    )
    counts = incidents.groupBy("transformer_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        found.select("transformer_id", "latitude", "longitude")
        .join(latest, "transformer_id", "left")
        .join(counts, "transformer_id", "left")
        .select(
            "transformer_id", "latitude", "longitude",
            F.col("_l.timestamp").alias("latest_alert_time"),
            F.col("_l.anomaly_type").alias("latest_anomaly_type"),
            F.col("_l.anomaly_score").alias("latest_anomaly_score"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("incident_count"),
        )
    )


def incident_map_points(incidents: DataFrame, days: int = 30, as_of: datetime = AS_OF) -> DataFrame:
    summary = labels.location_summary()
    pts = incidents.where(
        (F.col("incident_date") >= _since(as_of, days)) & labels.has_coordinates()
    )
    return pts.select(
        "report_id",
        F.lit("incident").alias("type"),
        "transformer_id", "latitude", "longitude",
        F.col("incident_date").alias("date"),
        F.concat(F.lit("Theft Incident: "), F.col("theft_type")).alias("title"),
        F.concat(F.col("theft_type"), F.lit(" detected at "), summary).alias("description"),
        F.when(F.col("estimated_loss_usd") > 1000, "high").otherwise("medium").alias("severity"),
        "estimated_loss_usd",
        "status",
        F.struct(
            F.col("report_id").alias("incident_id"),
            "theft_type", "detection_method", "confidence_score",
            summary.alias("location"),
        ).alias("popup"),
    )


def alert_map_points(
    alerts: DataFrame, transformers: DataFrame, days: int = 30, as_of: datetime = AS_OF
) -> DataFrame:
    sites = transformers.where(labels.has_coordinates()).select(
        "transformer_id", "latitude", "longitude", labels.full_location().alias("_where")
    )
    recent = alerts.where(
        (F.col("timestamp") >= _since(as_of, days)) & (F.col("anomaly_score") >= MAP_ALERT_SCORE)
    )
    s = F.col("anomaly_score")
    return recent.join(sites, "transformer_id").select(
        "transformer_id",
        F.col("timestamp").alias("date"),
        F.lit("alert").alias("type"),
        "latitude", "longitude",
        F.concat(F.lit("Behavioral Alert: "), F.col("anomaly_type")).alias("title"),
        F.format_string("%s detected with score %.1f", F.col("anomaly_type"), F.round(s, 1)).alias(
            "description"
        ),
        F.when(s >= 80, "critical").when(s >= 60, "high").otherwise("medium").alias("severity"),
        "anomaly_score", "confidence_level",
        F.struct(
            "anomaly_type", "anomaly_score", "confidence_level",
            F.col("_where").alias("location"), "behavioral_change_magnitude",
        ).alias("popup"),
    )


def map_feed(incident_points: DataFrame, alert_points: DataFrame) -> DataFrame:
    """Incident and alert points in one newest-first list, with a count of each kind."""
    shared = [
        "type", "report_id", "transformer_id", "latitude", "longitude", "date", "title",
        "description", "severity",
    ]
    both = incident_points.select(*shared).unionByName(
        alert_points.withColumn("report_id", F.lit(None).cast("long")).select(*shared)
    )
    # both inputs are whole jobs; write their union once instead of recomputing it
    both = both.checkpoint()
    kind = F.when(F.col("type") == "incident", 0).otherwise(1)
    order = [F.desc("date"), kind.asc(), F.asc("report_id"), F.asc("transformer_id")]
    totals = {
        "incident_count": F.when(F.col("type") == "incident", 1).otherwise(0).cast("long"),
        "alert_count": F.when(F.col("type") == "alert", 1).otherwise(0).cast("long"),
    }
    ranked = global_position(both, order, "position", totals)
    return ranked.select("position", *shared, "incident_count", "alert_count")


def search_map_points(
    incident_points: DataFrame, alert_points: DataFrame, severity: str | None = None, theft_type: str | None = None
) -> DataFrame:
    """Map points of one severity or theft type, newest first; alerts have no theft type."""
    shared = ["type", "report_id", "transformer_id", "latitude", "longitude", "date", "title", "description", "severity"]
    no_report, no_type = F.lit(None).cast("long").alias("report_id"), F.lit(None).cast("string").alias("theft_type")
    alerts = alert_points.select(*[no_report if c == "report_id" else c for c in shared], no_type)
    points = incident_points.select(*shared, "popup.theft_type").union(alerts)
    if severity is not None:
        points = points.where(F.col("severity") == severity)
    if theft_type is not None:
        points = points.where(F.col("theft_type") == theft_type)
    order = [F.desc("date"), F.desc("type"), F.asc("report_id"), F.asc("transformer_id")]  # incidents before alerts
    return global_position(points.checkpoint(), order, "position").select("position", *shared, "theft_type")


def incidents_since(incidents: DataFrame, days: int | None, as_of: datetime) -> DataFrame:
    """Incidents dated at or after ``as_of - days``; ``days=None`` means already filtered."""
    if days is None:
        return incidents
    return incidents.where(F.col("incident_date") >= _since(as_of, days))


def district_stats(incidents: DataFrame, days: int | None = 90, as_of: datetime = AS_OF) -> DataFrame:
    return (
        incidents_since(incidents, days, as_of)
        .groupBy("district", "province")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.sum("estimated_loss_usd").alias("total_loss"),
            F.avg("confidence_score").alias("avg_confidence"),
        )
        .orderBy(F.desc("incident_count"), "district", "province")
    )


def monthly_trend(
    incidents: DataFrame, days: int | None = 90, as_of: datetime = AS_OF, by: tuple[str, ...] = ()
) -> DataFrame:
    """Incidents and losses per month; ``by`` splits them further, e.g. by district and province."""
    return (
        incidents_since(incidents, days, as_of)
        .groupBy(*by, F.date_trunc("month", "incident_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.sum("estimated_loss_usd").alias("total_loss"),
        )
        .orderBy("month", *by)
    )


def theft_type_stats(incidents: DataFrame, days: int | None = 90, as_of: datetime = AS_OF) -> DataFrame:
    return (
        incidents_since(incidents, days, as_of)
        .groupBy("theft_type")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("estimated_loss_usd").alias("total_loss"))
        .orderBy(F.desc("count"), "theft_type")
    )


def detection_method_stats(
    incidents: DataFrame, days: int | None = 90, as_of: datetime = AS_OF, by: tuple[str, ...] = ()
) -> DataFrame:
    """Incidents and their confidence per detection method; ``by`` splits them further."""
    return (
        incidents_since(incidents, days, as_of)
        .groupBy(*by, "detection_method")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("confidence_score").alias("avg_confidence"))
        .orderBy(F.desc("count"), "detection_method", *by)
    )


def district_patterns(incidents: DataFrame, days: int | None = 90, as_of: datetime = AS_OF) -> DataFrame:
    """Each district's incidents by month, by theft type and by detection method.

    One aggregate over three grouping sets.  In a breakdown the other two columns are
    NULL because they are absent, which ``breakdown`` tells from a NULL that was reported.
    """
    place, parts = ["district", "province"], ["month", "theft_type", "detection_method"]
    rows = incidents_since(incidents, days, as_of).withColumn("month", F.date_trunc("month", "incident_date"))
    grouped = rows.groupingSets([[*place, part] for part in parts], *place, *parts)
    present = F.coalesce(*[F.when(F.grouping(part) == 0, part) for part in parts])
    return grouped.agg(
        present.alias("breakdown"),
        F.count(F.lit(1)).alias("incident_count"),
        F.sum("estimated_loss_usd").alias("total_loss"),
        F.avg("confidence_score").alias("avg_confidence"),
    ).select("breakdown", *place, *parts, "incident_count", "total_loss", "avg_confidence")


def report_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Several report parts as one long table: section and a JSON row."""
    parts = []
    for name, df in sections.items():
        parts.append(
            df.select(
                F.lit(name).alias("section"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
