"""Incident and geography jobs: triage field reports, keep district hotspots,
and build the location dashboard, map feed and incident analytics."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.config import AS_OF
from gridloss.operators import geo, spatial
from gridloss.operators import incidents as inc
from gridloss.plans.behavior import behavior_alerts
from gridloss.session import checkpoint_dir, run_dir
from gridloss.sources import sinks
from gridloss.sources.tables import Tables


def triaged_reports(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return inc.triage_reports(t.incident_reports, t.transformers)


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """Accepted incidents, computed from the stored reports without writing them."""
    return inc.accepted_incidents(triaged_reports(spark, root))


def report_incidents(
    spark: SparkSession, root: str, store: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Triage the reports once, then add the accepted incidents and the
    quarantined rejects to the tables under ``store``, with updated hotspots.

    A report accepted by an earlier run into the same ``store`` is passed over, so the
    same reports can come again.  Hotspots continue from the last run's.  If a run
    stops halfway, nothing it wrote counts, and the next one does its work.
    Returns the incidents this run accepted.
    """
    store = store or run_dir(spark, "incidents")
    run, t = sinks.new_run(), Tables(spark, root)
    triaged = triaged_reports(spark, root)
    known = sinks.finished_rows(spark, store, "incidents", inc.accepted_incidents(triaged).schema)
    triaged = sinks.add_rows(triaged.join(known, "report_id", "left_anti"), store, "incident_triage", run)
    accepted = sinks.add_rows(inc.accepted_incidents(triaged), store, "incidents", run)
    sinks.add_rows(inc.rejected_reports(triaged), store, "incident_rejects", run)
    hotspots = t.hotspots.select(*inc.HOTSPOT_COLUMNS)
    if sinks.exists(spark, os.path.join(store, "finished_runs")):
        hotspots = sinks.finished_rows(spark, store, "hotspots", hotspots.schema, latest=True)
    sinks.add_rows(inc.update_hotspots(hotspots, accepted, as_of).select(*inc.HOTSPOT_COLUMNS), store, "hotspots", run)
    sinks.finish_run(spark, store, run)
    return accepted


def update_hotspots(
    spark: SparkSession, root: str, store: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the stored hotspots with all accepted reports; the new snapshot is
    written to a new folder and read back."""
    store = store or run_dir(spark, "hotspots")
    path = os.path.join(store, "hotspots")
    hot = inc.update_hotspots(Tables(spark, root).hotspots, incidents(spark, root), as_of)
    sinks.write_snapshot(hot, path)
    return spark.read.parquet(path).select(*inc.HOTSPOT_COLUMNS)


def build_hotspots(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return inc.build_hotspots(incidents(spark, root), Tables(spark, root).transformers, as_of)


def spatial_hotspots(spark: SparkSession, root: str, **options) -> DataFrame:
    checkpoint_dir(spark)
    return spatial.spatial_hotspots(incidents(spark, root), **options)


def hotspot_risk(spark: SparkSession, root: str) -> DataFrame:
    return inc.hotspot_risk(Tables(spark, root).hotspots)


def district_centroids(spark: SparkSession, root: str) -> DataFrame:
    return inc.district_centroids(Tables(spark, root).transformers)


def location_labels(spark: SparkSession, root: str) -> DataFrame:
    return geo.location_labels(Tables(spark, root).transformers)


def location_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return geo.location_summary_stats(t.transformers, t.hotspots)


def incidents_by_district(spark: SparkSession, root: str) -> DataFrame:
    return geo.incidents_by_district(incidents(spark, root))


def hotspot_ranking(spark: SparkSession, root: str) -> DataFrame:
    return geo.hotspot_ranking(Tables(spark, root).hotspots)


def recent_incidents(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return geo.recent_incidents(incidents(spark, root), as_of)


def recent_behavior_alerts(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    recent = behavior_alerts(spark, root, as_of - timedelta(days=geo.RECENT_DAYS))
    return geo.recent_behavior_alerts(recent, Tables(spark, root).transformers, as_of)


def search_transformers(spark: SparkSession, root: str, **filters) -> DataFrame:
    return geo.search_transformers(Tables(spark, root).transformers, **filters)


def transformer_site_status(spark: SparkSession, root: str, **filters) -> DataFrame:
    found = search_transformers(spark, root, **filters)
    return geo.transformer_site_status(found, behavior_alerts(spark, root), incidents(spark, root))


def incident_map_points(
    spark: SparkSession, root: str, days: int = 30, as_of: datetime = AS_OF
) -> DataFrame:
    return geo.incident_map_points(incidents(spark, root), days, as_of)


def alert_map_points(
    spark: SparkSession, root: str, days: int = 30, as_of: datetime = AS_OF
) -> DataFrame:
    recent = behavior_alerts(spark, root, as_of - timedelta(days=days))
    return geo.alert_map_points(recent, Tables(spark, root).transformers, days, as_of)


def map_feed(
    spark: SparkSession, root: str, days: int = 30, as_of: datetime = AS_OF,
    severity: str | None = None, theft_type: str | None = None,
) -> DataFrame:
    """Recent incidents and alerts for the map; ``severity`` keeps points of that
    severity, ``theft_type`` incidents of that type and no alerts, which have none."""
    checkpoint_dir(spark)
    found = incidents(spark, root)
    alerts = alert_map_points(spark, root, days, as_of)
    if theft_type is not None:
        found, alerts = found.where(F.col("theft_type") == theft_type), alerts.limit(0)
    points = geo.incident_map_points(found, days, as_of)
    if severity is not None:
        points, alerts = (p.where(F.col("severity") == severity) for p in (points, alerts))
    return geo.map_feed(points, alerts)


def search_map_points(
    spark: SparkSession, root: str, days: int = 30, as_of: datetime = AS_OF,
    severity: str | None = None, theft_type: str | None = None,
) -> DataFrame:
    checkpoint_dir(spark)
    points = geo.incident_map_points(incidents(spark, root), days, as_of)
    return geo.search_map_points(points, alert_map_points(spark, root, days, as_of), severity, theft_type)


def district_patterns(spark: SparkSession, root: str, days: int = 90, as_of: datetime = AS_OF) -> DataFrame:
    return geo.district_patterns(incidents(spark, root), days, as_of)


def district_stats(spark: SparkSession, root: str, days: int = 90, as_of: datetime = AS_OF) -> DataFrame:
    return geo.district_stats(incidents(spark, root), days, as_of)


def monthly_trend(
    spark: SparkSession, root: str, days: int = 90, as_of: datetime = AS_OF, by: tuple[str, ...] = ()
) -> DataFrame:
    return geo.monthly_trend(incidents(spark, root), days, as_of, by)


def theft_type_stats(spark: SparkSession, root: str, days: int = 90, as_of: datetime = AS_OF) -> DataFrame:
    return geo.theft_type_stats(incidents(spark, root), days, as_of)


def detection_method_stats(
    spark: SparkSession, root: str, days: int = 90, as_of: datetime = AS_OF, by: tuple[str, ...] = ()
) -> DataFrame:
    return geo.detection_method_stats(incidents(spark, root), days, as_of, by)


def location_dashboard(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The five dashboard parts at one ``as_of``, one JSON row per part row.

    The accepted incidents feed two parts, so they are checkpointed once.
    """
    t = Tables(spark, root)
    checkpoint_dir(spark)
    accepted = incidents(spark, root).checkpoint()
    return geo.report_sections(
        {
            "summary": geo.location_summary_stats(t.transformers, t.hotspots),
            "incidents_by_district": geo.incidents_by_district(accepted),
            "hotspots": geo.hotspot_ranking(t.hotspots),
            "recent_incidents": geo.recent_incidents(accepted, as_of),
            "recent_alerts": recent_behavior_alerts(spark, root, as_of),
        }
    )


def grid_analytics(spark: SparkSession, root: str, days: int = 90, as_of: datetime = AS_OF) -> DataFrame:
    """District, monthly, theft-type and detection-method statistics over one look-back.

    The look-back filter runs once; its rows are checkpointed for the four groupings.
    """
    checkpoint_dir(spark)
    window = geo.incidents_since(incidents(spark, root), days, as_of).checkpoint()
    return geo.report_sections(
        {
            "district_stats": geo.district_stats(window, None),
            "monthly_trend": geo.monthly_trend(window, None),
            "theft_type_stats": geo.theft_type_stats(window, None),
            "detection_method_stats": geo.detection_method_stats(window, None),
        }
    )
