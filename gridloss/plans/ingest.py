"""Ingestion and table-maintenance jobs: validate posted readings, detect
theft on them, append them to the stored readings, resolve alerts, register
and purge assets."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.config import AS_OF
from gridloss.operators import ingest as ig
from gridloss.operators import meters as mo
from gridloss.session import hashed_lookups, run_dir
from gridloss.sources import sinks
from gridloss.sources.records import validate_records as validate
from gridloss.sources.tables import Tables


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    return validate(Tables(spark, root).reading_posts)


def screened_posts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ig.screen_posts(validate(t.reading_posts), t.meters, t.meter_readings)


def detections(spark: SparkSession, root: str) -> DataFrame:
    """Scored accepted posts, without writing anything."""
    screened = screened_posts(spark, root)
    return ig.score_accepted(screened.where(F.col("reject_reason").isNull()))


def stored_readings(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The stored readings and those that earlier detection runs added under ``store``."""
    stored = Tables(spark, root).meter_readings.select(*ig.STORED_READING_COLUMNS)
    return stored.unionByName(sinks.finished_rows(spark, store, "accepted_readings", stored.schema))


def detect_meter_readings(
    spark: SparkSession, root: str, store: str | None = None
) -> DataFrame:
    """Screen and score the posted readings, then add rejects, accepted readings
    and the alerts of accepted readings to the tables under ``store``.

    The screened posts are written once (partitioned by outcome) and every
    output is derived from that table.  Stored readings are only looked up,
    never copied, so a run costs what its posts do.  A later run into the same
    ``store`` knows what this one accepted and refuses it as repeated.  If a run
    stops halfway, nothing it wrote counts, and the next one does its work.
    """
    store = store or run_dir(spark, "meter-detection")
    t = Tables(spark, root)
    run = sinks.new_run()
    screened = ig.screen_posts(validate(t.reading_posts, ("body",)), t.meters, stored_readings(spark, root, store))
    with hashed_lookups(spark):
        screened = sinks.add_rows(screened, store, "screened_posts", run)
    scored = sinks.add_rows(ig.score_accepted(screened.where("reject_reason is null")), store, "detections", run)
    rejects = screened.where("reject_reason is not null").select("post_id", "reject_reason", "body")
    sinks.add_rows(rejects, store, "post_rejects", run)
    sinks.append_by_date(mo.raise_meter_alerts(scored, t.meters), os.path.join(store, "meter_alerts"), run=run)
    sinks.append_by_date(ig.as_stored_readings(scored), os.path.join(store, "accepted_readings"), run=run)
    sinks.finish_run(spark, store, run)
    return scored.select(*ig.DETECTION_COLUMNS)


def append_readings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the stored readings plus the accepted posts as a new snapshot and read it back."""
    store = store or run_dir(spark, "meter-readings")
    path = os.path.join(store, "meter_readings")
    t = Tables(spark, root)
    new_rows = ig.as_stored_readings(detections(spark, root))
    with hashed_lookups(spark):
        sinks.write_snapshot(ig.append_readings(t.meter_readings, new_rows), path)
    return spark.read.parquet(path)


def meter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised on the stored readings by the meter rule."""
    t = Tables(spark, root)
    return mo.raise_meter_alerts(mo.rule_scored_readings(t.meter_readings), t.meters)


def resolved_alerts(spark: SparkSession, root: str, carry: list[str] | None = None) -> DataFrame:
    """Alerts with resolution requests applied, without writing them; ``carry``
    keeps reading columns on each alert."""
    t = Tables(spark, root)
    scored = mo.rule_scored_readings(t.meter_readings, keep=carry)
    alerts = mo.raise_meter_alerts(scored, t.meters, carry=carry)
    return ig.resolve_alerts(alerts, t.alert_resolutions).drop(*ALERT_DETAILS)


#: Stored with each alert, and not part of the resolution report.
ALERT_DETAILS = ["transformer_id", "description"]


def resolve_alerts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Apply the resolution requests; write the new alert snapshot and the
    requests naming no alert, and return the snapshot."""
    store = store or run_dir(spark, "alert-resolution")
    t = Tables(spark, root)
    alerts = meter_alerts(spark, root)
    sinks.write_snapshot(
        ig.unknown_alert_requests(alerts, t.alert_resolutions),
        os.path.join(store, "resolution_errors"),
    )
    path = os.path.join(store, "meter_alerts")
    sinks.write_snapshot(ig.resolve_alerts(alerts, t.alert_resolutions), path)
    return spark.read.parquet(path).drop(*ALERT_DETAILS)


def register_assets(
    spark: SparkSession, root: str, store: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    store = store or run_dir(spark, "assets")
    path = os.path.join(store, "transformers")
    t = Tables(spark, root)
    sinks.write_snapshot(
        ig.register_assets(t.transformers, t.transformer_readings, t.meters, as_of), path
    )
    return spark.read.parquet(path).select(
        "transformer_id", "capacity_kva", "status", "district", "province", "created_at", "updated_at"
    )


PURGED_TABLES = [
    "transformers", "meters", "meter_readings", "transformer_readings", "incident_reports",
    "alert_resolutions",
]


def purge_assets(
    spark: SparkSession,
    root: str,
    transformer_ids: list[str] | None = None,
    store: str | None = None,
) -> DataFrame:
    """Remove the chosen transformers (default: decommissioned ones) and all
    that depends on them; write a new snapshot of each table and report the
    row counts before and after."""
    store = store or run_dir(spark, "purge")
    t = Tables(spark, root, nan_as_null=False)
    before = {name: getattr(t, name) for name in PURGED_TABLES}
    if transformer_ids is None:
        removed = before["transformers"].where(F.col("status") == "decommissioned")
    else:
        removed = spark.createDataFrame([(i,) for i in transformer_ids], "transformer_id string")
    kept = ig.purge_plan(before, removed.select("transformer_id"))
    after = {}
    for name, df in kept.items():
        path = os.path.join(store, name)
        sinks.write_snapshot(df, path)
        after[name] = spark.read.parquet(path)
    return ig.purge_report(before, after)
