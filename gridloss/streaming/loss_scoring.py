"""Loss scoring of transformer telemetry as it arrives.

Per transformer, a ``applyInPandasWithState`` operator keeps the last 167
accepted rows as state (a bounded amount per transformer) and takes new rows in
the order they were stored, ties broken by their values, so that the result does not
depend on the order of files or rows.  A row whose timestamp is not after the
latest accepted one is late: it is scored by the rule and never enters the
history.  From its 168th accepted row on, a transformer's rows get the loss
model's features from that history; ``foreachBatch`` then scores those rows
with the stored model and every other row with the loss rule, and writes the
batch under its id, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from gridloss.config import DAY_ROWS, LOSS_RULE, WEEK_ROWS
from gridloss.functions import rules
from gridloss.functions.calendar import calendar_columns
from gridloss.operators import ml
from gridloss.operators.forest import ForestModel
from gridloss.sources.tables import nan_to_null
from gridloss.streaming.common import (
    read_batches,
    run_available,
    source_path,
    table_stream,
    write_batch,
)

STATE_SCHEMA = "losses array<double>, supplies array<double>, accepted bigint, last_time bigint"
ROW_SCHEMA = (
    "transformer_id string, timestamp timestamp, created_at timestamp, is_late boolean, "
    "history_rows bigint, eligible boolean, energy_supplied_kwh double, energy_consumed_kwh double, "
    "reported_loss_ratio double, loss_ratio_24h_avg double, loss_ratio_7d_avg double, "
    "supply_24h_avg double"
)
#: Rows are taken by these columns; among equally old ones the larger values go first.
ORDER = {"created_at": True, "timestamp": True, "energy_supplied_kwh": False, "total_meter_consumption_kwh": False, "loss_ratio": False}
OUTPUT_COLUMNS = [
    "transformer_id", "timestamp", "created_at", "is_late", "model_used", "loss_ratio",
    "theft_probability", "theft_detected",
]
HISTORY_COLUMNS = [
    "transformer_id", "timestamp", "created_at", "is_late", "history_rows", "model_used",
    "loss_ratio_24h_avg", "loss_ratio_7d_avg", "supply_24h_avg", "rule_probability", "rule_detected",
]
KEEP = WEEK_ROWS - 1


def _means(values: np.ndarray, n: int) -> np.ndarray:
    """For each value the mean of the last ``n``, NaN where there are fewer or one is missing."""
    return sliding_window_view(np.append(np.full(n - 1, np.nan), values), n).mean(1)


def track(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Order a transformer's new rows, mark late ones and add history features."""
    losses, supplies, accepted, last = state.get if state.exists else ([], [], 0, np.iinfo(np.int64).min)
    rows = pd.concat(list(batches), ignore_index=True)
    rows = rows.sort_values(list(ORDER), ascending=list(ORDER.values()), ignore_index=True)
    time = rows["timestamp"].astype("datetime64[us]").astype("int64").to_numpy()
    latest = np.maximum.accumulate(np.append(last, time))
    late = time <= latest[:-1]  # late rows never exceed the latest time, so they don't move it
    losses, supplies = (
        np.append(np.array(known, float), rows.loc[~late, c].astype(float))
        for known, c in ((losses, "loss_ratio"), (supplies, "energy_supplied_kwh"))
    )
    history = accepted + np.cumsum(~late)
    eligible = ~late & (history >= WEEK_ROWS)
    new = int((~late).sum())
    out = pd.DataFrame(
        {
            "transformer_id": key[0],
            "timestamp": rows["timestamp"],
            "created_at": rows["created_at"],
            "is_late": late,
            "history_rows": history,
            "eligible": eligible,
            "energy_supplied_kwh": rows["energy_supplied_kwh"],
            "energy_consumed_kwh": rows["total_meter_consumption_kwh"],
            "reported_loss_ratio": rows["loss_ratio"],
        }
    )
    for name, values, n in (
        ("loss_ratio_24h_avg", losses, DAY_ROWS),
        ("loss_ratio_7d_avg", losses, WEEK_ROWS),
        ("supply_24h_avg", supplies, DAY_ROWS),
    ):
        mean = np.full(len(rows), np.nan)
        mean[~late] = _means(values, n)[len(values) - new :]
        out[name] = np.where(eligible, mean, np.nan)
    state.update((losses[-KEEP:].tolist(), supplies[-KEEP:].tolist(), int(history[-1]), int(latest[-1])))
    yield out


def tracked(readings: DataFrame) -> DataFrame:
    """The stateful step: every input row, marked late or not, with history features."""
    rows = readings.select("transformer_id", *ORDER).groupBy("transformer_id").applyInPandasWithState(
        track, ROW_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return nan_to_null(rows)


def _rule() -> tuple[Column, Column]:
    """Loss ratio of the row itself and the loss rule's probability for it."""
    ratio = rules.loss_ratio("energy_supplied_kwh", "energy_consumed_kwh")
    return ratio, rules.loss_probability(ratio, "timestamp")


def _scorer() -> Column:
    return F.when(F.col("eligible"), "trained_random_forest").otherwise("rule_based_fallback").alias("model_used")


def rule_rows(rows: DataFrame) -> DataFrame:
    """Everything about tracked rows that needs no trained model."""
    _, p = _rule()
    scored = rows.withColumns({"rule_probability": F.round(p, 3), "rule_detected": p > LOSS_RULE.detect_above})
    return scored.withColumn("model_used", _scorer()).select(*HISTORY_COLUMNS)


def score_rows(rows: DataFrame, model: ForestModel) -> DataFrame:
    """Model scores for rows with full history, the loss rule for the rest.

    One pass: model and rule score every row, so the stateful step before it runs once.
    """
    cal = calendar_columns("timestamp")
    r, by_rule = _rule()
    base = rows.withColumns(
        {
            "hour": cal["hour"], "weekday": cal["weekday"], "is_peak_hour": cal["is_peak_hour"],
            "loss_ratio": F.col("reported_loss_ratio"), "_r": r, "_rule_p": by_rule,
        }
    )
    p, eligible = ml.prob_of(), F.col("eligible")
    return model.transform(base).select(
        "transformer_id", "timestamp", "created_at", "is_late",
        _scorer(),
        F.round("_r", 4).alias("loss_ratio"),
        F.round(F.when(eligible, p).otherwise(F.col("_rule_p")), 3).alias("theft_probability"),
        F.when(eligible, p > 0.5).otherwise(F.col("_rule_p") > LOSS_RULE.detect_above).alias("theft_detected"),
    ).select(*OUTPUT_COLUMNS)


def _paths(store: str) -> dict[str, str]:
    return {k: os.path.join(store, k) for k in ("predictions", "checkpoint")}


def run(spark: SparkSession, root: str, store: str, model_path: str | None = None,
        readings_path: str | None = None, files_per_trigger: int | None = 1) -> None:
    """Score every telemetry row available now; call again to continue after a stop.

    Without a model, rows are stored with their history and rule scores instead.
    """
    model = model_path and ForestModel.load(spark, model_path)  # loaded once for the whole job
    paths = _paths(store)
    stream = table_stream(
        spark, readings_path or source_path(root, "transformer_readings"), "transformer_readings",
        files_per_trigger,
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_rows(batch, model) if model else rule_rows(batch), paths["predictions"], batch_id)

    writer = (
        tracked(stream).writeStream.outputMode("append")
        .option("checkpointLocation", paths["checkpoint"])
        .foreachBatch(process)
    )
    run_available(writer)


def _schema(columns: str) -> StructType:
    return StructType.fromDDL("transformer_id string, timestamp timestamp, created_at timestamp, is_late boolean, " + columns)


def results(spark: SparkSession, store: str) -> DataFrame:
    schema = _schema("model_used string, loss_ratio double, theft_probability double, theft_detected boolean")
    return read_batches(spark, _paths(store)["predictions"], schema).select(*OUTPUT_COLUMNS)


def history(spark: SparkSession, store: str) -> DataFrame:
    """The rows that a run without a model stored."""
    schema = _schema(
        "history_rows bigint, model_used string, loss_ratio_24h_avg double, loss_ratio_7d_avg double, "
        "supply_24h_avg double, rule_probability double, rule_detected boolean"
    )
    return read_batches(spark, _paths(store)["predictions"], schema).select(*HISTORY_COLUMNS)
