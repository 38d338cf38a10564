import os

import pytest
from pyspark.sql import functions as F

from gridloss.operators import meters as mo
from gridloss.operators import ml
from gridloss.plans import models


def test_stratified_split_keeps_label_shares(spark, sf01):
    df = models.stratified_split(spark, sf01)
    rows = df.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")
    ).collect()
    assert rows
    for r in rows:
        assert abs(r["t"] - 0.2 * r["n"]) <= 1
    again = models.stratified_split(spark, sf01).repartition(3)
    assert df.exceptAll(again).count() == 0


def test_split_is_independent_of_row_order(spark):
    rows = [(f"m{i % 7}", i, i % 3) for i in range(500)]
    df = spark.createDataFrame(rows, "meter_id string, timestamp long, label int")
    a = ml.stratified_split(df, "label", ["meter_id", "timestamp"], buckets=8)
    b = ml.stratified_split(df.repartition(5).orderBy(F.rand(1)), "label", ["meter_id", "timestamp"], buckets=8)
    assert a.exceptAll(b).count() == 0
    for r in a.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) <= 1


def test_impute_and_standardize_laws(spark, sf01):
    filled = models.impute_mean(spark, sf01)
    nulls = filled.select([F.count_if(F.col(c).isNull()).alias(c) for c in ml.METER_ADVANCED]).first()
    assert all(v == 0 for v in nulls)
    std = models.standardize_features(spark, sf01)
    stats = std.select(
        *[F.avg(c).alias(f"m_{c}") for c in ml.METER_ADVANCED],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in ml.METER_ADVANCED],
    ).first()
    for c in ml.METER_ADVANCED:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert abs(stats[f"s_{c}"] - 1) < 1e-9 or abs(stats[f"s_{c}"]) < 1e-12


def test_class_weights_law(spark, sf01):
    rows = models.class_weights(spark, sf01).collect()
    total = sum(r["row_count"] for r in rows)
    assert abs(sum(r["row_count"] * r["weight"] for r in rows) - total) < 1e-6


def test_loss_model_trains_predicts_and_round_trips(spark, sf01, workdir):
    out = models.train_loss_model(spark, sf01, store=workdir)
    n = out.count()
    agree = out.where(F.col("theft_detected") == (F.col("loss_label") == 1)).count()
    assert n > 0 and agree >= 0.95 * n
    pred = models.predict_loss(spark, sf01, store=workdir)
    used = {r[0] for r in pred.select("model_used").distinct().collect()}
    assert used == {"trained_random_forest", "rule_based_fallback"}
    again = models.predict_loss(spark, sf01, store=workdir)
    assert pred.exceptAll(again).count() == 0
    rt = models.model_roundtrip(spark, sf01, store=workdir)
    assert rt.where(~F.col("same")).count() == 0 and rt.count() > 0


def test_meter_models(spark, sf01, workdir):
    out = models.train_meter_model(spark, sf01, store=workdir)
    assert out.count() > 0
    assert out.where((F.col("theft_probability") < 0) | (F.col("theft_probability") > 1)).count() == 0
    imp = models.feature_importance(spark, sf01, store=workdir).collect()
    assert [r["rank"] for r in imp] == list(range(1, 11))
    assert all(a["importance"] >= b["importance"] for a, b in zip(imp, imp[1:]))
    assert sum(r["importance"] for r in imp) <= 1 + 1e-9
    pm = models.predict_meter(spark, sf01, store=workdir)
    assert pm.count() == spark.read.parquet(f"{sf01}/meter_readings.parquet").count()
    lr1 = models.train_meter_logistic(spark, sf01, store=workdir + "/a")
    lr2 = models.train_meter_logistic(spark, sf01, store=workdir + "/b")
    j = lr1.join(lr2.withColumnRenamed("theft_probability", "p2"), ["meter_id", "timestamp"])
    assert j.where(F.abs(F.col("theft_probability") - F.col("p2")) > 1e-4).count() == 0


def test_behavior_model(spark, sf01, workdir):
    out = models.train_behavior_model(spark, sf01, store=workdir)
    n = out.count()
    assert n > 0
    assert out.where(F.col("anomaly_type") == F.col("predicted_type")).count() >= 0.85 * n
    pred = models.predict_behavior(spark, sf01, store=workdir)
    bad = pred.where((F.col("confidence_level") < 1 / 6 - 1e-12) | (F.col("confidence_level") > 1))
    assert bad.count() == 0


def test_meter_isolation_forest(spark, sf01, workdir):
    out = models.meter_isolation_forest(spark, sf01, store=workdir)
    n = out.count()
    assert n == models.impute_mean(spark, sf01).count()
    assert out.where((F.col("anomaly_score") <= 0) | (F.col("anomaly_score") >= 1)).count() == 0
    assert abs(out.where("is_outlier").count() / n - 0.1) <= 0.005


def test_model_inputs_are_computed_once(spark, sf001):
    for query in (models.impute_mean, models.standardize_features):
        assert "Window" not in query(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def test_training_stores_only_what_is_read(spark, sf001, workdir):
    rows = models.meter_training_rows(spark, sf001, workdir)
    assert set(rows.columns) == {*models.METER_KEY, *ml.METER_ADVANCED, "label", "split"}
    stored = [d for d in os.listdir(workdir) if d.startswith("meter_features")]
    assert set(spark.read.parquet(os.path.join(workdir, stored[0])).columns) == {*models.METER_KEY, *ml.METER_ADVANCED, *mo.FINDING_INPUTS}


def test_report_scores_test_rows_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(ml, "print_report", lambda title, report, matrix, importances: seen.append(matrix))
    pairs = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0)], "label int, pred int")
    models._report(spark, "made up", pairs, "label", "pred", models._binary_classes(spark))
    assert sorted(map(tuple, seen[0].collect())) == [(0, 0, 2), (0, 1, 0), (1, 0, 1), (1, 1, 1)]
    assert "Aggregate" not in seen[0]._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query, first", [("predict_loss", "energy_balance"), ("predict_behavior", "telemetry")])
def test_scored_features_are_computed_once_and_learnt_from(spark, sf001, workdir, monkeypatch, query, first):
    stored, write = {}, models.materialize

    def noted(spark, df, store, name):
        assert name not in stored
        stored[name] = df
        return write(spark, df, store, name)

    def stop(*args, **kwargs):
        raise InterruptedError

    monkeypatch.setattr(models, "materialize", noted)
    monkeypatch.setattr(ml, "fit_forest", stop)
    with pytest.raises(InterruptedError):
        getattr(models, query)(spark, sf001, workdir)
    _, *later = stored.values()
    assert list(stored)[0] == first and len(later) == 2
    # all that follows reads stored rows, not the readings once more
    assert {os.path.basename(f) for df in later for f in df.inputFiles() if sf001 in f} <= {"transformers.parquet"}
