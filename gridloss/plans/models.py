"""Model jobs: prepare features, train and evaluate the three forests and the
logistic alternative, store models, and score with them or with the rules.

Training rows are written once to the job's folder and read back, so the
several passes a fit makes never recompute the feature windows and survive a
lost executor.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.config import FINDING_WEIGHTS
from gridloss.functions import rules
from gridloss.operators import balance as bal
from gridloss.operators import behavior as bo
from gridloss.operators import ml
from gridloss.operators import meters as mo
from gridloss.operators.forest import ForestModel
from gridloss.plans import behavior as behavior_plans
from gridloss.plans import loss as loss_plans
from gridloss.plans import meter as meter_plans
from gridloss.session import run_dir
from gridloss.sources import sinks
from gridloss.sources.tables import Tables

LOSS_KEY = ["transformer_id", "timestamp"]
METER_KEY = ["meter_id", "timestamp"]
LOSS_MODEL_VERSION = "rf_v1"


def materialize(spark: SparkSession, df: DataFrame, store: str, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``store`` and read it back."""
    path = os.path.join(store, f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _binary_classes(spark: SparkSession) -> DataFrame:
    return spark.range(2).select(F.col("id").cast("int").alias("cls"))


def _report(spark, title, scored: DataFrame, actual: str, predicted: str, classes: DataFrame,
            model: ForestModel | None = None) -> None:
    pairs = scored.select(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
    counts = ml.confusion_matrix(pairs, classes)
    # a few counts that are read several times; each time would score the test rows again
    matrix = spark.createDataFrame(counts.collect(), counts.schema)
    imp = ml.feature_importance(model, spark) if model is not None else None
    ml.print_report(title, ml.classification_report(matrix), matrix, imp)


# ---- preparation queries ------------------------------------------------------------


def select_features(spark: SparkSession, root: str, set_name: str = "meter_full") -> DataFrame:
    """The available columns of a named feature set; meter sets read the meter
    feature table, behaviour sets the behaviour table, ``loss`` the loss rows."""
    if set_name.startswith("meter"):
        return ml.select_features(meter_plans.meter_features(spark, root), set_name, METER_KEY)
    if set_name.startswith("behavior"):
        return ml.select_features(behavior_plans.behavior_features(spark, root), set_name, LOSS_KEY)
    return ml.select_features(loss_plans.loss_features(spark, root), set_name, LOSS_KEY)


def _model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The meter model's features, stored: their statistics and their rows are both read."""
    features = ml.select_features(meter_plans.meter_features(spark, root), "meter_advanced", METER_KEY)
    return materialize(spark, features, run_dir(spark, "meter-inputs"), "features")


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    return ml.impute_mean(_model_inputs(spark, root), ml.METER_ADVANCED, METER_KEY)


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return ml.standardize(_model_inputs(spark, root), ml.METER_ADVANCED, METER_KEY)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    labels = meter_plans.meter_weak_labels(spark, root).select(*METER_KEY, "label")
    labels = materialize(spark, labels, run_dir(spark, "split"), "labels")
    return ml.stratified_split(labels, "label", METER_KEY).select(*METER_KEY, "label", "split")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return ml.class_weights(meter_plans.meter_weak_labels(spark, root), "label")


# ---- meter model ----------------------------------------------------------------------


def _weak_label() -> Column:
    """A meter's label, which all its rows share, from its findings."""
    return (F.col("theft_score") > FINDING_WEIGHTS.label_above).cast("int").alias("label")


def _trained_features(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The meter features that the model or the findings read, stored."""
    read = dict.fromkeys([*METER_KEY, *ml.METER_ADVANCED, *mo.FINDING_INPUTS])
    return materialize(spark, meter_plans.meter_features(spark, root).select(*read), store, "meter_features")


def meter_training_rows(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The model's features of every row with its weak label and split.

    Stored are the columns that the model or the findings read, then one label a meter.
    """
    features = _trained_features(spark, root, store)
    labels = materialize(spark, mo.score_meter_theft(features).select("meter_id", _weak_label()), store, "meter_labels")
    rows = features.select(*METER_KEY, *ml.METER_ADVANCED).join(labels, "meter_id")
    rows = ml.stratified_split(rows, "label", METER_KEY)
    out = materialize(spark, rows, store, "meter_training_rows")
    if out.limit(1).count() == 0:
        raise ValueError("no labelled meter rows to train on")
    return out


def train_meter_model(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fit the meter forest on training rows, report on test rows, save it."""
    store = store or run_dir(spark, "meter-model")
    rows = meter_training_rows(spark, root, store)
    train = rows.where(F.col("split") == "train")
    model = ml.fit_forest(train, ml.METER_ADVANCED, "label", num_trees=100, max_depth=10,
                          min_instances=2)
    model.save(spark, os.path.join(store, "models", "meter_forest"))
    scored = model.transform(rows.where(F.col("split") == "test")).select(
        *METER_KEY, "label", ml.prob_of().alias("theft_probability")
    ).withColumn("theft_detected", F.col("theft_probability") > 0.5)
    _report(spark, "meter forest", scored.withColumn("pred", F.col("theft_detected").cast("int")),
            "label", "pred", _binary_classes(spark), model)
    return scored


def cross_validate_meter_model(spark: SparkSession, root: str, k: int = 5, store: str | None = None) -> DataFrame:
    """Test the meter forest on meters it has not seen: one row of counts and scores per fold.

    All rows of a meter lie in one fold, as they share a label and a history.  Each fold
    is scored by a forest fitted on the others alone; where those hold one label only, that
    label is the answer, and without any other rows it is 0.
    """
    store = store or run_dir(spark, "meter-folds")
    features = _trained_features(spark, root, store)
    scores = materialize(spark, mo.score_meter_theft(features), store, "meter_scores")
    meters = materialize(spark, ml.balanced_folds(scores.select("meter_id", _weak_label()), "label", "meter_id", k), store, "folds")
    rows = features.select(*METER_KEY, *ml.METER_ADVANCED).join(meters, "meter_id")
    rows = materialize(spark, rows, store, "fold_rows")
    labels = {(r.fold, r.label) for r in meters.select("fold", "label").distinct().collect()}  # at most 2 k pairs
    scored = []
    for fold in range(1, k + 1):
        known = sorted({label for f, label in labels if f != fold})
        tested = rows.where(F.col("fold") == fold)
        if len(known) == 2:
            train = rows.where(F.col("fold") != fold)
            model = ml.fit_forest(train, ml.METER_ADVANCED, "label", num_trees=100, max_depth=10, min_instances=2)
            detected = (ml.prob_of() > 0.5).cast("int")
            tested = model.transform(tested)
        else:
            detected = F.lit(known[0] if known else 0)
        scored.append(tested.select("fold", "label", detected.alias("detected")))
    return ml.fold_report(reduce(DataFrame.union, scored), meters, spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold")))


def train_meter_logistic(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or run_dir(spark, "meter-logistic")
    rows = meter_training_rows(spark, root, store)
    model = ml.fit_logistic(rows.where(F.col("split") == "train"), ml.METER_ADVANCED, "label")
    model.write().overwrite().save(os.path.join(store, "models", "meter_logistic"))
    return model.transform(rows.where(F.col("split") == "test")).select(
        *METER_KEY, "label", ml.prob_of().alias("theft_probability")
    ).withColumn("theft_detected", F.col("theft_probability") > 0.5)


def feature_importance(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The ten most important features of a freshly trained meter forest."""
    store = store or run_dir(spark, "meter-model")
    train_meter_model(spark, root, store)
    model = ForestModel.load(spark, os.path.join(store, "models", "meter_forest"))
    return ml.feature_importance(model, spark)


def predict_meter(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Model scores where a reading has full history, the rule elsewhere.

    One pass: the feature table keeps its warm-up rows, the model and the rule
    both score it, and each row takes the answer its history allows.
    """
    store = store or run_dir(spark, "meter-model")
    path = os.path.join(store, "models", "meter_forest")
    if not sinks.exists(spark, path):
        train_meter_model(spark, root, store)
    model = ForestModel.load(spark, path)
    features = mo.meter_features(meter_plans._readings(spark, root), keep_warmup=True)
    rule = rules.meter_rule("energy_consumed_kwh", "expected_consumption_kwh", "voltage_v", "current_a")
    p = ml.prob_of()
    scored = model.transform(features.withColumn("_rule", rule))
    use_model = F.col("consumption_24h_avg").isNotNull()
    return scored.select(
        *METER_KEY,
        F.when(use_model, F.round(p, 3)).otherwise(F.col("_rule.theft_probability")).alias("theft_probability"),
        F.when(use_model, p > 0.5).otherwise(F.col("_rule.theft_detected")).alias("theft_detected"),
        F.when(use_model, p > 0.3).otherwise(F.col("_rule.anomaly_detected")).alias("anomaly_detected"),
        F.round("consumption_deviation_pct", 2).alias("consumption_deviation_pct"),
        F.when(use_model, "ml_model").otherwise("rule_based").alias("model_used"),
    )


# ---- loss model ------------------------------------------------------------------------


def loss_history(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The loss model's features of every balanced hour, stored; ``complete`` marks those with full history.

    The balance is stored first, as the windows read it twice and would sum all meters each time.
    """
    balance = loss_plans.energy_balance(spark, root).select(
        *LOSS_KEY, "energy_supplied_kwh", "energy_consumed_kwh", "reported_loss_ratio"
    )
    balance = materialize(spark, balance, store, "energy_balance")
    return materialize(spark, bal.loss_features(balance, keep_incomplete=True), store, "loss_features")


def fit_loss_model(
    spark: SparkSession, root: str, store: str, history: DataFrame | None = None
) -> tuple[ForestModel, DataFrame]:
    """The fitted and saved model with its rows; ``history`` saves computing the features again."""
    history = loss_history(spark, root, store) if history is None else history
    rows = ml.stratified_split(history.where("complete").drop("complete"), "loss_label", LOSS_KEY)
    rows = materialize(spark, rows, store, "loss_training_rows")
    model = ml.fit_forest(rows.where(F.col("split") == "train"), ml.LOSS_FEATURES, "loss_label",
                          num_trees=200, max_depth=15)
    model.save(spark, os.path.join(store, "models", "loss_forest"))
    return model, rows


def train_loss_model(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fit the loss forest, report hold-out quality, save the model and append
    the hold-out predictions to the predictions table."""
    store = store or run_dir(spark, "loss-model")
    model, rows = fit_loss_model(spark, root, store)
    p = ml.prob_of()
    scored = model.transform(rows.where(F.col("split") == "test")).select(
        *LOSS_KEY, "loss_ratio", "loss_label", p.alias("theft_probability"),
        (p > 0.5).alias("theft_detected"), F.lit(LOSS_MODEL_VERSION).alias("model_version"),
    )
    path = os.path.join(store, "predictions")
    run = sinks.append_by_date(scored.withColumn("created_at", F.current_timestamp()), path)
    out = sinks.read_appended(spark, path, run).select(*scored.columns)
    _report(spark, "loss forest", out.withColumn("pred", F.col("theft_detected").cast("int")),
            "loss_label", "pred", _binary_classes(spark))
    return out


def predict_loss(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Model scores for hours with full 168-row history, the loss rule for the rest.

    Features keep their incomplete rows, and both the model and the rule score every
    row.  A model that is still to be fitted learns from the same stored features.
    """
    store = store or run_dir(spark, "loss-model")
    path = os.path.join(store, "models", "loss_forest")
    feats = loss_history(spark, root, store)
    if not sinks.exists(spark, path):
        fit_loss_model(spark, root, store, feats)
    model = ForestModel.load(spark, path)
    r = rules.loss_ratio("energy_supplied_kwh", "energy_consumed_kwh")
    feats = feats.withColumn("_r", r).withColumn("_rule_p", rules.loss_probability("_r"))
    p = ml.prob_of()
    use_model = F.col("complete")
    return model.transform(feats).select(
        *LOSS_KEY,
        F.round("_r", 4).alias("loss_ratio"),
        F.when(use_model, F.round(p, 3)).otherwise(F.round("_rule_p", 3)).alias("theft_probability"),
        F.when(use_model, p > 0.5).otherwise(F.col("_rule_p") > 0.6).alias("theft_detected"),
        F.when(use_model, "trained_random_forest").otherwise("rule_based_fallback").alias("model_used"),
    )


def model_roundtrip(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Score every loss feature row with the fitted model and with its reload;
    ``same`` says whether the probabilities agree.  Both score one stored copy
    of the rows, so a difference can only come from the model."""
    store = store or run_dir(spark, "loss-model")
    model, rows = fit_loss_model(spark, root, store)
    reloaded = ForestModel.load(spark, os.path.join(store, "models", "loss_forest"))
    before = model.transform(rows).select(*rows.columns, ml.prob_of().alias("probability_before"))
    after = reloaded.transform(before).select(*LOSS_KEY, "probability_before", ml.prob_of().alias("probability_after"))
    return after.withColumn("same", F.col("probability_before") == F.col("probability_after"))


# ---- behaviour model -----------------------------------------------------------------------


def behavior_history(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The behaviour features, stored; so is the telemetry before, which the windows read twice."""
    telemetry = materialize(spark, behavior_plans.telemetry(spark, root), store, "telemetry")
    features = bo.behavior_features(telemetry, Tables(spark, root).transformers)
    return materialize(spark, features, store, "behavior_features")


def behavior_training_rows(spark: SparkSession, features: DataFrame, store: str) -> DataFrame:
    rows = features.withColumn("anomaly_type", bo.anomaly_type())
    rows = ml.stratified_split(rows, "anomaly_type", LOSS_KEY)
    return materialize(spark, rows, store, "behavior_training_rows")


def train_behavior_model(
    spark: SparkSession, root: str, store: str | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Fit the behaviour forest, report on test rows, save it; ``history`` saves computing the features again."""
    store = store or run_dir(spark, "behavior-model")
    history = behavior_history(spark, root, store) if history is None else history
    rows = behavior_training_rows(spark, history, store)
    model = ml.fit_forest(rows.where(F.col("split") == "train"), ml.BEHAVIOR_ADVANCED,
                          "anomaly_type", num_trees=100, max_depth=15, min_instances=2,
                          string_label=True)
    model.save(spark, os.path.join(store, "models", "behavior_forest"))
    scored = model.transform(rows.where(F.col("split") == "test")).select(
        *LOSS_KEY, "anomaly_type",
        F.col("predicted_label").alias("predicted_type"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    scored = materialize(spark, scored, store, "behavior_test_scores")
    classes = rows.select(F.col("anomaly_type").alias("cls")).distinct()
    _report(spark, "behaviour forest", scored, "anomaly_type", "predicted_type", classes, model)
    return scored


def predict_behavior(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or run_dir(spark, "behavior-model")
    path = os.path.join(store, "models", "behavior_forest")
    features = behavior_history(spark, root, store)
    if not sinks.exists(spark, path):
        train_behavior_model(spark, root, store, features)
    model = ForestModel.load(spark, path)
    return model.transform(features).select(
        *LOSS_KEY,
        F.col("predicted_label").alias("predicted_type"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence_level"),
        bo.anomaly_score().alias("anomaly_score"),
    )


# ---- rule quality ---------------------------------------------------------------------------


def rule_verdict_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Loss label and rule verdict of every balanced hour, from one pass over the balance."""
    balance = loss_plans.energy_balance(spark, root)
    scored = bal.score_transformer_losses(balance.withColumn("actual", rules.loss_label("reported_loss_ratio")), keep=["actual"])
    return scored.select("actual", F.col("theft_detected").cast("int").alias("predicted"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ml.confusion_matrix(rule_verdict_pairs(spark, root), _binary_classes(spark))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the loss rule; the four counts are stored, as the report reads them several times."""
    matrix = materialize(spark, confusion_matrix(spark, root), run_dir(spark, "loss-rule"), "confusion_matrix")
    return ml.classification_report(matrix)


# ---- unsupervised --------------------------------------------------------------------------


def meter_isolation_forest(spark: SparkSession, root: str, store: str | None = None,
                           seed: int = 42) -> DataFrame:
    """Isolation-forest outlyingness of every meter feature row; the most
    isolated tenth is flagged."""
    from gridloss.operators import isolation

    store = store or run_dir(spark, "meter-isolation")
    filled = materialize(spark, impute_mean(spark, root), store, "filled_features")
    features = [c for c in ml.METER_ADVANCED]
    usable = filled.na.fill(0.0, subset=features)
    nodes = isolation.fit_isolation_forest(usable, features, METER_KEY, seed=seed)
    # scores are computed once in Python workers, written, then cut at the 90th percentile
    scored = materialize(
        spark, isolation.score_isolation(usable, nodes, features, METER_KEY), store, "scores"
    )
    return isolation.flag_outliers(scored)
