"""Queries that bring evidence together, filter it or break it down."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridloss.operators import ml
from gridloss.plans import cases, location, models, monitoring
from gridloss.sources.sinks import finished_rows
from gridloss.sources.tables import Tables
from tests.oracle import assert_same, reference_sql

QUERIES = [
    location.district_patterns, location.search_map_points, monitoring.newest_readings, cases.inspection_list, cases.area_loss_trend,
    cases.evaluate_detectors, cases.incident_outcomes,
]


def test_map_search_filters(spark, sf01):
    every = location.search_map_points(spark, sf01)
    one = every.where("theft_type is not null").first()
    found = location.search_map_points(spark, sf01, severity=one.severity, theft_type=one.theft_type)
    wanted = every.where((F.col("severity") == one.severity) & (F.col("theft_type") == one.theft_type))
    assert found.drop("position").exceptAll(wanted.drop("position")).count() == 0 < found.count() == wanted.count()
    assert [r[0] for r in found.orderBy("position").select("position").collect()] == list(range(1, found.count() + 1))


def test_newest_readings_are_each_meters_history(spark, sf01):
    span = {"start_date": datetime(2025, 3, 10, tzinfo=timezone.utc), "end_date": datetime(2025, 3, 20, tzinfo=timezone.utc), "limit": 7}
    found = monitoring.newest_readings(spark, sf01, **span)
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()  # cut before the shuffle
    for meter in ("CPM-BULK-0001", found.first().meter_id):
        one = monitoring.meter_history(spark, sf01, meter, **span)
        assert sorted(found.where(F.col("meter_id") == meter).collect()) == sorted(one.collect())


def test_later_runs_pass_over_accepted_reports(spark, sf001, workdir):
    first = location.report_incidents(spark, sf001, workdir)
    assert location.report_incidents(spark, sf001, workdir).count() == 0 < first.count()
    stored = finished_rows(spark, workdir, "incidents", first.schema)
    assert stored.count() == stored.select("report_id").distinct().count() == first.count()
    hotspots = finished_rows(spark, workdir, "hotspots", Tables(spark, sf001).hotspots.schema, latest=True)
    assert_same(hotspots.select(*location.inc.HOTSPOT_COLUMNS), reference_sql("update_hotspots"), sf001)


def test_folds_balance_labels(spark):
    items = spark.range(103).select(F.concat(F.lit("m"), "id").alias("meter"), (F.col("id") % 10 == 0).cast("int").alias("label"))
    folds = ml.balanced_folds(items, "label", "meter", 5)
    for label in (0, 1):
        sizes = [r["count"] for r in folds.where(F.col("label") == label).groupBy("fold").count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("only", [None, 1])
def test_cross_validation_counts_every_row(spark, sf001, workdir, only):
    root = sf001
    if only:  # readings of one meter: no fold has another to learn from
        root = os.path.join(workdir, "one")
        readings = spark.read.parquet(os.path.join(sf001, "meter_readings.parquet"))
        readings.where(F.col("meter_id") == readings.first().meter_id).write.parquet(os.path.join(root, "meter_readings.parquet"))
    found = models.cross_validate_meter_model(spark, root, 3, os.path.join(workdir, "store")).orderBy("fold").collect()
    labels = models.meter_plans.meter_weak_labels(spark, root)
    assert [r.fold for r in found] == [1, 2, 3]
    assert sum(r.true_positives + r.false_positives + r.false_negatives + r.true_negatives for r in found) == labels.count()
    assert sum(r.true_positives + r.false_negatives for r in found) == labels.where("label = 1").count()
    assert sum(r.positive_meters + r.negative_meters for r in found) == labels.select("meter_id").distinct().count()
    for r in found:
        assert r.recall == (r.true_positives / (r.true_positives + r.false_negatives) if r.true_positives + r.false_negatives else 0)
