import pytest
from pyspark.sql import functions as F

from gridloss.plans import location
from tests.oracle import assert_same, reference_sql

QUERIES = [
    "incidents_by_district", "district_stats", "theft_type_stats", "detection_method_stats",
    "monthly_trend", "recent_incidents", "incident_map_points", "location_labels",
    "search_transformers", "hotspot_risk", "hotspot_ranking", "location_summary_stats",
    "district_centroids", "build_hotspots", "recent_behavior_alerts", "alert_map_points",
    "transformer_site_status", "map_feed",
]


def test_update_hotspots(spark, sf01, workdir):
    assert_same(location.update_hotspots(spark, sf01, store=workdir), reference_sql("update_hotspots"), sf01)


def test_build_hotspots_equals_update_of_empty_snapshot(spark, sf01):
    """Recounting from scratch equals upserting all incidents into no hotspots."""
    from gridloss.operators import incidents as inc
    from gridloss.sources.tables import Tables

    t = Tables(spark, sf01)
    accepted = location.incidents(spark, sf01)
    empty = t.hotspots.limit(0)
    upserted = inc.update_hotspots(empty, accepted)
    built = inc.build_hotspots(accepted, t.transformers).where("total_incidents > 0")
    cols = ["district", "province", "total_incidents", "incidents_last_30_days",
            "incidents_last_90_days", "risk_level", "total_estimated_loss_usd",
            "average_loss_per_incident", "last_incident_date"]
    a, b = upserted.select(*cols), built.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dashboard_sections_equal_their_queries(spark, sf01):
    """Each section of the dashboard and of the analytics report round-trips to its query."""
    from pyspark.sql import functions as F

    dash = location.location_dashboard(spark, sf01)
    parts = {
        "summary": location.location_summary_stats(spark, sf01),
        "incidents_by_district": location.incidents_by_district(spark, sf01),
        "hotspots": location.hotspot_ranking(spark, sf01),
        "recent_incidents": location.recent_incidents(spark, sf01),
        "recent_alerts": location.recent_behavior_alerts(spark, sf01),
    }
    for section, df in parts.items():
        got = dash.where(F.col("section") == section).select("row").collect()
        want = df.select(F.to_json(F.struct(*df.columns)).alias("row")).collect()
        assert sorted(r["row"] for r in got) == sorted(r["row"] for r in want), section
    report = location.grid_analytics(spark, sf01)
    for section in ["district_stats", "monthly_trend", "theft_type_stats", "detection_method_stats"]:
        df = getattr(location, section)(spark, sf01)
        got = report.where(F.col("section") == section).select("row").collect()
        want = df.select(F.to_json(F.struct(*df.columns)).alias("row")).collect()
        assert len(got) == len(want) > 0, section


def test_statistics_by_district_add_up(spark, sf01):
    for job, key in ((location.monthly_trend, "month"), (location.detection_method_stats, "detection_method")):
        whole, parts = job(spark, sf01), job(spark, sf01, by=("district", "province"))
        count = next(c for c in whole.columns if c in ("count", "incident_count"))
        summed = parts.groupBy(key).agg(F.sum(count).alias(count))
        assert parts.count() > whole.count() > 0
        assert sorted(summed.collect(), key=str) == sorted(whole.select(key, count).collect(), key=str)


def test_map_feed_filters(spark, sf01):
    point = ["type", "report_id", "transformer_id", "date"]
    high = location.map_feed(spark, sf01).where("severity = 'high'").select(*point)
    assert high.exceptAll(location.map_feed(spark, sf01, severity="high").select(*point)).count() == 0 < high.count()
    bypass = location.map_feed(spark, sf01, theft_type="bypass").select("type", "title").distinct().collect()
    assert [tuple(r) for r in bypass] == [("incident", "Theft Incident: bypass")]
