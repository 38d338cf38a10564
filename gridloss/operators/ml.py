"""Model preparation, training and scoring.

Preprocessing is fitted on training rows only and stored inside the model as SQL
(mean fill, then centring and scaling by the population standard deviation), so a
saved model carries its fill values, scaling and feature list, and scores identically
after a reload.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.operators import forest
from gridloss.operators.forest import ForestModel
from gridloss.operators.ranking import global_position

log = logging.getLogger(__name__)

# Named feature sets, in the order each model expects them.
LOSS_FEATURES = [
    "energy_supplied_kwh", "energy_consumed_kwh", "loss_ratio", "hour", "weekday",
    "is_peak_hour", "loss_ratio_24h_avg", "loss_ratio_7d_avg", "supply_24h_avg",
]
METER_BASIC = [
    "energy_consumed_kwh", "hour", "weekday", "is_peak_hour", "is_weekend",
    "consumption_24h_avg", "consumption_7d_avg", "consumption_change_1h", "consumption_change_24h",
]
METER_ADVANCED = METER_BASIC + [
    "consumption_stability_24h", "unusual_hour_consumption", "weekend_weekday_ratio",
]
METER_ELECTRICAL = [
    "energy_consumed_kwh", "voltage_v", "current_a", "power_factor", "apparent_power_va",
    "voltage_anomaly", "current_anomaly", "pf_anomaly",
]
METER_FULL = list(
    dict.fromkeys(
        METER_ADVANCED
        + ["consumption_deviation_pct", "deviation_24h_avg", "has_voltage_data",
           "has_current_data", "has_pf_data"]
        + METER_ELECTRICAL
    )
)
BEHAVIOR_BASIC = [
    "output_current_a", "output_voltage_v", "hour", "weekday", "current_24h_avg",
    "voltage_24h_avg", "current_deviation_pct", "voltage_deviation_pct",
]
BEHAVIOR_ADVANCED = BEHAVIOR_BASIC + [
    "is_peak_hour", "is_off_peak", "current_7d_avg", "voltage_7d_avg", "current_variance_24h",
    "voltage_variance_24h", "current_rate_of_change", "voltage_rate_of_change",
    "current_zscore", "voltage_zscore", "load_pattern_stability",
]
BEHAVIOR_FULL = BEHAVIOR_ADVANCED + [
    "capacity_kva", "current_per_unit", "load_percentage", "off_peak_current_ratio",
    "behavioral_change_score",
]
FEATURE_SETS = {
    "loss": LOSS_FEATURES,
    "meter_basic": METER_BASIC,
    "meter_advanced": METER_ADVANCED,
    "meter_electrical": METER_ELECTRICAL,
    "meter_full": METER_FULL,
    "behavior_basic": BEHAVIOR_BASIC,
    "behavior_advanced": BEHAVIOR_ADVANCED,
    "behavior_full": BEHAVIOR_FULL,
}


def available_features(df: DataFrame, set_name: str) -> list[str]:
    return [c for c in FEATURE_SETS[set_name] if c in df.columns]


def select_features(df: DataFrame, set_name: str, keys: list[str]) -> DataFrame:
    """Keys plus the columns of a named feature set that ``df`` has, in the set's order."""
    return df.select(*keys, *available_features(df, set_name))


# ---- statistics of the preparation steps ---------------------------------------


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, dict[str, float | None]]:
    """Mean of the non-NULL values, and the population standard deviation of
    the column after NULLs are filled with that mean, in one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.var_pop(x).alias(f"v_{c}"), F.count(x).alias(f"n_{c}")]
    row = df.agg(*aggs).first()
    stats = {}
    for c in cols:
        n, rows = row[f"n_{c}"], row["_rows"]
        mean = row[f"m_{c}"]
        var = row[f"v_{c}"]
        # filled values sit on the mean, so they add rows but no squared distance
        std = (var * n / rows) ** 0.5 if var is not None and rows else None
        stats[c] = {"mean": mean, "std": std}
    return stats


def _lit(v: float) -> str:
    return repr(float(v)) + "D"


def fill_sql(stats: dict, cols: list[str]) -> str:
    """SQL that fills each column's NULLs with its mean, as double."""
    parts = []
    for c in cols:
        m = stats[c]["mean"]
        expr = f"CAST(`{c}` AS DOUBLE)" if m is None else f"coalesce(CAST(`{c}` AS DOUBLE), {_lit(m)})"
        parts.append(f"{expr} AS `{c}`")
    return parts


def impute_mean(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Fill NULLs of ``cols`` with each column's mean over all rows; columns
    with no value at all stay NULL and are logged."""
    stats = column_stats(df, cols)
    empty = [c for c in cols if stats[c]["mean"] is None]
    if empty:
        log.warning("columns with no value to average stay NULL: %s", ", ".join(empty))
    exprs = [F.expr(e) for e in fill_sql(stats, cols)]
    return df.select(*keys, *exprs)


def standardize(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """(x - mean) / population std per column, NULLs filled with the mean first;
    a constant column uses std 1, one without any value stays NULL."""
    stats = column_stats(df, cols)
    out = []
    for c in cols:
        m, s = stats[c]["mean"], stats[c]["std"]
        if m is None:
            out.append(F.col(c).cast("double").alias(c))
            continue
        s = s if s else 1.0
        out.append(((F.coalesce(F.col(c).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*keys, *out)


def preparation_exprs(train: DataFrame, cols: list[str]) -> tuple[list[str], list[str]]:
    """SQL that fills with training means and scales with training statistics,
    and its columns; those without any training value are left out."""
    stats = column_stats(train, cols)
    kept = [c for c in cols if stats[c]["mean"] is not None]
    dropped = [c for c in cols if c not in kept]
    if dropped:
        log.warning("features without any training value are left out: %s", ", ".join(dropped))
    exprs = []
    for c in kept:
        m, s = stats[c]["mean"], stats[c]["std"] or 1.0
        exprs.append(
            f"(coalesce(CAST(`{c}` AS DOUBLE), {_lit(m)}) - {_lit(m)}) / {_lit(s)} AS `f_{c}`"
        )
    return exprs, kept


def preparation_stage(train: DataFrame, cols: list[str]) -> tuple[SQLTransformer, list[str]]:
    """The same as a step of a stored pipeline."""
    exprs, kept = preparation_exprs(train, cols)
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__"), kept


# ---- split and weights ------------------------------------------------------------


def stratified_split(
    df: DataFrame,
    label: str,
    keys: list[str],
    test_share: float = 0.2,
    seed: int = 42,
    buckets: int = 1 << 20,
) -> DataFrame:
    """Add ``split`` ('train' or 'test'): per label, the rows with the smallest
    seeded hash of their key go to test, ``round(share * rows)`` of them.

    The order is (bucket, hash, key).  Rows are counted per (label, bucket),
    a small table, to find the bucket where each label's cut falls.  Only the
    rows of that bucket are ranked, for the last one that goes to test; all
    rows are then compared with it, so none is shuffled.  ``df`` is read three
    times: store it first if it is costly.
    """
    key_cols = [F.col(k) for k in keys]
    df = df.withColumns(
        {
            "_b": F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(buckets)),
            "_h": F.xxhash64(F.lit(seed + 1), *key_cols),
        }
    )
    counts = df.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    by_bucket = Window.partitionBy(label).orderBy("_b")
    counts = counts.withColumns(
        {
            "_before": F.coalesce(
                F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_want": F.floor(F.sum("_n").over(Window.partitionBy(label)) * test_share + 0.5),
        }
    )
    # the bucket holding each label's cut; at most one row per label
    cut = counts.where(
        (F.col("_before") < F.col("_want")) & (F.col("_before") + F.col("_n") >= F.col("_want"))
    ).select(label, F.col("_b").alias("_cut"), (F.col("_want") - F.col("_before")).alias("_take"))
    place = F.struct("_b", "_h", *keys)
    in_order = Window.partitionBy(label).orderBy("_h", *keys)
    last = (
        df.join(F.broadcast(cut), label)
        .where(F.col("_b") == F.col("_cut"))
        .withColumn("_r", F.row_number().over(in_order))
        .where(F.col("_r") == F.col("_take"))
        .select(label, place.alias("_last"))
    )
    test = F.coalesce(place <= F.col("_last"), F.lit(False))
    return (
        df.join(F.broadcast(last), label, "left")
        .withColumn("split", F.when(test, "test").otherwise("train"))
        .drop("_b", "_h", "_last")
    )


def balanced_folds(items: DataFrame, label: str, key: str, k: int) -> DataFrame:
    """Deal items into folds 1 to ``k`` so that each label's items differ by at most one between folds.

    Items are numbered by label and then by a hash of their key, and take turns.
    """
    order = [F.col(label), F.xxhash64(F.lit("fold"), key), F.col(key)]
    numbered = global_position(items, order, "_n")
    return numbered.withColumn("fold", (F.pmod("_n", F.lit(k)) + 1).cast("int")).drop("_n")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label: row_count and weight = rows / (labels present * row_count)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy()
    return counts.select(
        label,
        "row_count",
        (F.sum("row_count").over(w) / (F.count(F.lit(1)).over(w) * F.col("row_count"))).alias("weight"),
    )


def with_class_weights(df: DataFrame, label: str, name: str = "weight") -> DataFrame:
    """Attach balanced class weights; one row per class is broadcast."""
    weights = class_weights(df, label).select(label, F.col("weight").alias(name))
    return df.join(F.broadcast(weights), label)


# ---- models -------------------------------------------------------------------------


def prob_of(col: str = "probability", index: int = 1) -> Column:
    return vector_to_array(F.col(col)).getItem(index)


def fit_forest(
    train: DataFrame,
    features: list[str],
    label: str,
    num_trees: int,
    max_depth: int,
    min_instances: int = 1,
    seed: int = 42,
    string_label: bool = False,
) -> ForestModel:
    """A weighted random forest, stored with the preparation of its features."""
    prepared, kept = preparation_exprs(train, features)
    if not kept:
        raise ValueError("no rows with features to train on")
    counts = {r[label]: r["weight"] for r in class_weights(train, label).collect()}
    labels = sorted(counts) if string_label else None
    classes = labels or range(max(2, 1 + max(counts)))
    weights = np.array([counts.get(c, 1.0) for c in classes], float)
    number = F.array_position(F.lit(labels), F.col(label)) - 1 if labels else F.col(label)
    names = [f"f_{c}" for c in kept]
    rows = train.select(*[F.expr(e) for e in prepared], number.cast("int").alias("_label"), F.xxhash64(*train.columns).alias("_row"))
    cuts = forest.find_cuts(rows, names)
    trees, importance = forest.grow(
        rows, names, "_label", "_row", weights, cuts, train.count(), num_trees, max_depth, min_instances, seed
    )
    return ForestModel(kept, prepared, cuts, trees, importance, max_depth, labels)


def fit_logistic(train: DataFrame, features: list[str], label: str, max_iter: int = 1000) -> PipelineModel:
    """Balanced L2 logistic regression on standardised features.

    Minimises the weighted sum of the rows' losses plus half the sum of squared
    coefficients.  MLlib averages the loss over the weights, which add up to the
    number of rows, so its ``regParam`` is one part in that number.
    """
    n = train.count()
    if n == 0:
        raise ValueError("no labelled rows to train on")
    prep, kept = preparation_stage(train, features)
    stages = [
        prep,
        VectorAssembler(inputCols=[f"f_{c}" for c in kept], outputCol="features"),
        LogisticRegression(
            featuresCol="features", labelCol=label, weightCol="_weight", maxIter=max_iter,
            regParam=1.0 / n, elasticNetParam=0.0, standardization=False, tol=1e-10,
        ),
    ]
    weighted = with_class_weights(train, label, "_weight").withColumn(label, F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(weighted)


# ---- quality reports --------------------------------------------------------------


def confusion_matrix(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Counts per (actual, predicted), every pair of ``classes`` included.

    ``pairs`` has columns actual and predicted; ``classes`` one column ``cls``.
    """
    # every (actual, predicted) pair of the few classes, from the one-row class list
    listed = classes.agg(F.array_sort(F.collect_set("cls")).alias("_all"))
    grid = listed.select(F.explode("_all").alias("actual"), "_all").select(
        "actual", F.explode("_all").alias("predicted")
    )
    counts = pairs.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def classification_report(matrix: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and the macro
    and weighted means; an undefined ratio is 0."""
    m = matrix
    tp = m.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("cls"), F.col("count").alias("tp"))
    actual = m.groupBy(F.col("actual").alias("cls")).agg(F.sum("count").alias("support"))
    predicted = m.groupBy(F.col("predicted").alias("cls")).agg(F.sum("count").alias("pred"))
    per = actual.join(predicted, "cls", "full_outer").join(tp, "cls", "left").select(
        "cls",
        F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("pred", F.lit(0)).alias("pred"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
    )
    p = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.withColumns({"precision": p, "recall": r}).withColumn(
        "f1_score",
        F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0),
    )
    rows = per.select(
        F.col("cls").cast("string").alias("class_label"), "precision", "recall", "f1_score",
        F.col("support").cast("long").alias("support"),
    )
    totals = per.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1_score") * F.col("support")).alias("wf"),
    )
    n = F.col("n")

    def share(x: str) -> Column:
        return F.when(n > 0, F.col(x) / n).otherwise(0.0)

    def row(name: str, p: Column, r: Column, f: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class_label"), p.alias("precision"), r.alias("recall"),
            f.alias("f1_score"), n.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    summary = totals.select(
        F.inline(
            F.array(
                row("accuracy", none, none, share("tp")),
                row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
                row("weighted avg", share("wp"), share("wr"), share("wf")),
            )
        )
    )
    return rows.unionByName(summary)


def fold_report(scored: DataFrame, items: DataFrame, folds: DataFrame) -> DataFrame:
    """Per fold: items by label, outcomes of its rows (``label``, ``detected``) and the scores that follow; 0 where undefined."""
    actual, detected = F.col("label") == 1, F.col("detected") == 1
    counts = ["positive_meters", "negative_meters", "true_positives", "false_positives", "false_negatives", "true_negatives"]
    outcomes = scored.groupBy("fold").agg(
        F.count_if(actual & detected).alias(counts[2]),
        F.count_if(~actual & detected).alias(counts[3]),
        F.count_if(actual & ~detected).alias(counts[4]),
        F.count_if(~actual & ~detected).alias(counts[5]),
    )
    sizes = items.groupBy("fold").agg(F.count_if(actual).alias(counts[0]), F.count_if(~actual).alias(counts[1]))
    all_counts = folds.join(sizes, "fold", "left").join(outcomes, "fold", "left").fillna(0, counts)
    tp, fp, fn, tn = (F.col(c) for c in counts[2:])

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    return all_counts.select(
        "fold",
        *counts,
        share(tp, tp + fp).alias("precision"),
        share(tp, tp + fn).alias("recall"),
        share(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        share(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


def feature_importance(model: ForestModel, spark, top: int = 10) -> DataFrame:
    """The ``top`` most important features of a fitted forest, ties by name."""
    rows = [(n, float(v)) for n, v in zip(model.features, model.importance)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    ranked = df.orderBy(F.desc("importance"), "feature").limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int").alias("rank"),
        "feature", "importance",
    )


def print_report(title: str, report: DataFrame, matrix: DataFrame | None = None,
                 importances: DataFrame | None = None) -> None:
    """Print hold-out quality the way a training job reports it."""
    print(f"== {title}: classification report")
    report.show(truncate=False)
    if matrix is not None:
        print(f"== {title}: confusion matrix")
        matrix.orderBy("actual", "predicted").show(truncate=False)
    if importances is not None:
        print(f"== {title}: ten most important features")
        importances.orderBy("rank").show(truncate=False)
