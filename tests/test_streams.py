import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridloss.plans import ingest, location, streams
from gridloss.streaming import hotspots as hotspot_stream
from gridloss.streaming import meter_detection
from tests.oracle import assert_same, reference_sql


def _split_into_files(spark, root, name, order, parts, dest):
    """Write a table as several files in arrival order, one micro-batch each."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    step = n // parts + 1
    for i in range(parts):
        chunk = ranked.where((F.col("_r") > i * step) & (F.col("_r") <= (i + 1) * step)).drop("_r")
        chunk.coalesce(1).write.parquet(os.path.join(dest, f"part{i}"))
    return dest


def _rounded(df):
    """Doubles rounded to 6 decimals: sums over different batchings differ in the last bits."""
    return df.select(
        [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    )


def _same(a, b):
    a, b = _rounded(a), _rounded(b)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_meter_stream_equals_batch_across_batches_and_restart(spark, sf01, workdir):
    posts = _split_into_files(spark, sf01, "reading_posts", ["received_at", "post_id"], 4,
                              os.path.join(workdir, "posts_in"))
    store = os.path.join(workdir, "stream")
    # first run sees only two files, the restart picks up the rest from the checkpoint
    staged = os.path.join(workdir, "posts_live")
    os.makedirs(staged)
    for i in range(2):
        os.rename(os.path.join(posts, f"part{i}"), os.path.join(staged, f"part{i}"))
    meter_detection.run(spark, sf01, store, posts_path=os.path.join(staged, "*"))
    for i in range(2, 4):
        os.rename(os.path.join(posts, f"part{i}"), os.path.join(staged, f"part{i}"))
    # later batches must not need what earlier ones wrote
    away = os.path.join(workdir, "away")
    os.rename(os.path.join(store, "accepted"), away)
    meter_detection.run(spark, sf01, store, posts_path=os.path.join(staged, "*"))
    for batch in os.listdir(away):
        if batch.startswith("batch_id="):
            os.rename(os.path.join(away, batch), os.path.join(store, "accepted", batch))
    got = meter_detection.results(spark, sf01, store)
    want = ingest.detections(spark, sf01).select(*meter_detection.OUTPUT_COLUMNS)
    assert got.count() > 0
    assert _same(got, want)
    rejected = meter_detection.rejects(spark, store)
    total = spark.read.parquet(os.path.join(sf01, "reading_posts.parquet")).count()
    assert got.count() + rejected.count() == total


def test_hotspot_stream_equals_one_batch(spark, sf01, workdir):
    src = _split_into_files(spark, sf01, "incident_reports", ["reported_at", "report_id"], 3,
                            os.path.join(workdir, "reports_in"))
    store = os.path.join(workdir, "stream")
    live = os.path.join(workdir, "reports_live")
    os.makedirs(live)
    for i in range(3):  # every batch may read counters, but no earlier incidents
        os.rename(os.path.join(src, f"part{i}"), os.path.join(live, f"part{i}"))
        hotspot_stream.run(spark, sf01, store, reports_path=os.path.join(live, "*"))
        os.rename(os.path.join(store, "incidents"), os.path.join(workdir, f"incidents{i}"))
    got = hotspot_stream.results(spark, sf01, store)
    want = location.update_hotspots(spark, sf01, store=os.path.join(workdir, "batch")).select(
        *hotspot_stream.OUTPUT_COLUMNS
    )
    assert _same(got, want)


def test_registered_stream_queries_run(spark, sf001, workdir):
    assert streams.stream_meter_detection(spark, sf001, store=os.path.join(workdir, "a")).count() > 0
    assert streams.stream_hotspots(spark, sf001, store=os.path.join(workdir, "b")).count() > 0


@pytest.mark.parametrize(
    "name, query, output",
    [
        ("transformer_readings", streams.streamed_loss_history, "predictions"),
        ("incident_reports", streams.stream_hotspots, "hotspots"),
        ("reading_posts", streams.stream_meter_detection, "accepted"),
    ],
)
def test_small_files_share_a_batch(spark, sf001, workdir, name, query, output):
    root = os.path.join(workdir, "in")
    os.makedirs(root)
    for table in os.listdir(sf001):
        if table != f"{name}.parquet":
            os.symlink(os.path.join(sf001, table), os.path.join(root, table))
    spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(5).write.parquet(os.path.join(root, f"{name}.parquet"))
    store = os.path.join(workdir, "out")
    assert _same(query(spark, root, store), query(spark, sf001, os.path.join(workdir, "one-file")))
    assert [d for d in os.listdir(os.path.join(store, output)) if d.startswith("batch_id=")] == ["batch_id=0"]


def test_streamed_history_in_any_row_order(spark, sf01, workdir):
    sql = reference_sql("streamed_loss_history")
    assert assert_same(streams.streamed_loss_history(spark, sf01, os.path.join(workdir, "stored")), sql, sf01) > 0
    # made up: rows that were stored at once for one hour, with different figures
    rows = spark.read.parquet(os.path.join(sf01, "transformer_readings.parquet")).limit(3000)
    ties = rows.union(rows.withColumns({"energy_supplied_kwh": F.col("energy_supplied_kwh") + 1, "loss_ratio": F.lit(0.5)}))
    found = []
    for name, order in (("up", F.col("energy_supplied_kwh")), ("down", F.desc("energy_supplied_kwh"))):
        root = os.path.join(workdir, name)
        ties.coalesce(1).sortWithinPartitions(order).write.parquet(os.path.join(root, "transformer_readings.parquet"))
        found.append(streams.streamed_loss_history(spark, root, os.path.join(root, "store")))
    assert found[0].count() == 6000 and _same(*found)


def test_loss_stream_same_for_any_batching_and_restart(spark, sf01, workdir):
    from gridloss.plans.models import fit_loss_model
    from gridloss.streaming import loss_scoring

    fit_loss_model(spark, sf01, workdir)
    model_path = os.path.join(workdir, "models", "loss_forest")
    one = os.path.join(workdir, "one")
    loss_scoring.run(spark, sf01, one, model_path)
    whole = loss_scoring.results(spark, one)

    src = _split_into_files(spark, sf01, "transformer_readings", ["created_at", "timestamp", "transformer_id"], 3,
                            os.path.join(workdir, "tel_in"))
    live = os.path.join(workdir, "tel_live")
    os.makedirs(live)
    many = os.path.join(workdir, "many")
    os.rename(os.path.join(src, "part0"), os.path.join(live, "part0"))
    loss_scoring.run(spark, sf01, many, model_path, readings_path=os.path.join(live, "*"))
    for i in (1, 2):
        os.rename(os.path.join(src, f"part{i}"), os.path.join(live, f"part{i}"))
    loss_scoring.run(spark, sf01, many, model_path, readings_path=os.path.join(live, "*"))
    split = loss_scoring.results(spark, many)

    total = spark.read.parquet(os.path.join(sf01, "transformer_readings.parquet")).count()
    assert whole.count() == total
    assert _same(whole, split)
    used = {r[0] for r in whole.select("model_used").distinct().collect()}
    assert used == {"trained_random_forest", "rule_based_fallback"}
    # repeats are late and never scored by the model
    assert whole.where("is_late AND model_used = 'trained_random_forest'").count() == 0
    assert whole.where("is_late").count() > 0
