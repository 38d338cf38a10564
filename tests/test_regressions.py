"""Cases that need large, rerun, malformed or empty inputs."""

import os

import pytest
from pyspark.sql import functions as F

from gridloss.operators.incidents import judged_reports
from gridloss.plans import behavior, ingest, loss
from gridloss.sources.records import validate_records
from gridloss.sources.sinks import exists
from gridloss.sources.tables import Tables
from gridloss.streaming import hotspots, meter_detection


@pytest.mark.parametrize("job", [loss.score_transformer_losses, behavior.detect_behavior_anomalies])
def test_a_second_run_into_one_store_repeats_no_key(spark, sf001, workdir, job):
    first = job(spark, sf001, workdir).count()
    again = job(spark, sf001, workdir)
    assert again.count() == first == again.select("transformer_id", "timestamp").distinct().count()


def test_stored_snapshots_keep_all_columns(spark, sf001, workdir):
    ingest.register_assets(spark, sf001, workdir)
    stored, given = spark.read.parquet(os.path.join(workdir, "transformers")), Tables(spark, sf001).transformers
    assert stored.columns == given.columns and given.exceptAll(stored).count() == 0
    assert exists(spark, os.path.join(workdir, "transformers")) and not exists(spark, os.path.join(workdir, "none"))
    ingest.resolve_alerts(spark, sf001, workdir)
    assert {"transformer_id", "description"} <= set(spark.read.parquet(os.path.join(workdir, "meter_alerts")).columns)


def test_bodies_that_are_no_single_json_object(spark):
    good = '{"meter_id": "m", "energy_consumed_kwh": 1, "timestamp": "2025-03-29T14:00:00Z"}'
    # deliberately malformed bodies, made up for the test
    bodies = [good, f" {good}\n", good + " trailing", good + "}", good.replace('"', "'"), good + "," + good, good + "]", "[]", "", None]
    posts = spark.createDataFrame(list(enumerate(bodies)), "post_id long, body string").withColumn("received_at", F.current_timestamp())
    reasons = [r.reject_reason for r in validate_records(posts).orderBy("post_id").collect()]
    assert reasons == [None, None] + ["invalid_json"] * 8


def test_batches_that_accept_nothing(spark, sf001, workdir):
    t = Tables(spark, sf001)
    posts = t.reading_posts.withColumn("refused", F.lit("duplicate"))
    reports = judged_reports(t.incident_reports.dropDuplicates(["report_id"]), t.transformers)
    for stream, rows in ((meter_detection, posts), (hotspots, reports)):
        store = os.path.join(workdir, stream.__name__)
        for batch, part in enumerate([rows.limit(0), rows, rows.limit(0)]):
            stream.process_batch(spark, sf001, store, part, batch)
        found = stream.results(spark, sf001, store)
        assert (found.count() > 0) == (stream is hotspots)
