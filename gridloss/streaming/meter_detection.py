"""Meter-reading detection over posts as they arrive.

A post is refused when its (meter, time) is taken.  Each batch is joined to the
stored readings; what earlier batches accepted is stream state, so no batch reads
their output.  One entry of the state holds a week of some of the meters: a visit
costs far more than a row, so meters share entries.  Readings of any age are
accepted, as a late-data cut-off would silently drop valid ones.

Each batch is written once with its verdicts, then scored, all under its batch
id.  A restarted stream replays at most the unfinished batch, which overwrites
its own output, so no post is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridloss.operators import ingest as ig
from gridloss.operators import meters as mo
from gridloss.sources.records import validate_records
from gridloss.sources.tables import Tables
from gridloss.streaming.common import (
    read_batch,
    read_batches,
    run_available,
    source_path,
    table_stream,
    write_batch,
)

OUTPUT_COLUMNS = [
    "post_id", "meter_id", "timestamp", "energy_consumed_kwh", "consumption_deviation",
    "deviation_percentage", "theft_probability", "theft_detected", "anomaly_detected", "model_used",
]
_WEEK = 7 * 86_400 * 1_000_000
_VERDICT = "post_id long, received_at timestamp, body string, refused string"
#: Meters are dealt over so many entries of state a week.
_ENTRIES = 256


def _paths(store: str) -> dict[str, str]:
    return {k: os.path.join(store, k) for k in ("screened", "accepted", "rejects", "alerts", "checkpoint")}


def _first_of_each(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Refuse the posts of some meters and one week whose time is taken, in the order they were received."""
    rows = pd.concat(list(frames), ignore_index=True)
    if key[0] >= 0:
        meters, times = state.get if state.exists else ([], [])
        rows = rows.sort_values(["received_at", "post_id"])
        taken = pd.DataFrame({"meter": pd.Series(meters, dtype=object), "time": pd.Series(times, dtype="int64")})
        every = pd.concat([taken, rows[["meter", "time"]]], ignore_index=True)
        again = every.duplicated().to_numpy()
        rows["refused"] = np.where(again[len(taken) :], "duplicate", None)
        state.update((every["meter"][~again].tolist(), every["time"][~again].tolist()))
    yield rows[["post_id", "received_at", "body", "refused"]]


def screened(posts: DataFrame, stored: DataFrame, meters: DataFrame) -> DataFrame:
    """Streamed posts with the reason they are ``refused`` for, NULL when accepted."""
    known = meters.select("meter_id", F.lit(True).alias("known"))
    taken = stored.select("meter_id", "timestamp").distinct().withColumn("stored", F.lit(True))
    checked = validate_records(posts, keep=("body",)).join(known, "meter_id", "left").join(taken, ["meter_id", "timestamp"], "left")
    refused = F.coalesce(
        "reject_reason", F.when(F.col("known").isNull(), "unknown_meter"), F.when(F.col("stored"), "duplicate")
    )
    time = F.unix_micros("timestamp")
    # refused posts need no state; they are dealt over groups of their own
    entry = F.when(refused.isNull(), F.pmod(F.xxhash64("meter_id"), F.lit(_ENTRIES))).otherwise(-1)
    week = F.when(refused.isNull(), F.floor(time / _WEEK)).otherwise(F.pmod("post_id", F.lit(256)))
    rows = checked.select(entry.alias("entry"), week.alias("week"), F.col("meter_id").alias("meter"),
                          F.coalesce(time, F.lit(0)).alias("time"), "post_id", "received_at", "body", refused.alias("refused"))
    return rows.groupBy("entry", "week").applyInPandasWithState(
        _first_of_each, _VERDICT, "meters array<string>, times array<long>", "append", GroupStateTimeout.NoTimeout
    )


def process_batch(spark: SparkSession, root: str, store: str, posts: DataFrame, batch_id: int) -> None:
    """Store one batch of screened posts, then its scored readings, alerts and rejects."""
    paths, meters = _paths(store), Tables(spark, root).meters
    write_batch(posts, paths["screened"], batch_id)
    posts = read_batch(spark, paths["screened"], posts.schema, batch_id)
    accepted = ig.score_accepted(validate_records(posts.where("refused is null")))
    write_batch(accepted, paths["accepted"], batch_id)
    rejects = posts.where("refused is not null")
    write_batch(rejects.select("post_id", F.col("refused").alias("reject_reason"), "body"), paths["rejects"], batch_id)
    scored = read_batch(spark, paths["accepted"], accepted.schema, batch_id)
    write_batch(mo.raise_meter_alerts(scored, meters), paths["alerts"], batch_id)


def run(spark: SparkSession, root: str, store: str, posts_path: str | None = None,
        files_per_trigger: int | None = 1) -> None:
    """Process every post available now; call again later to continue."""
    posts = table_stream(spark, posts_path or source_path(root, "reading_posts"), "reading_posts", files_per_trigger)
    tables = Tables(spark, root)
    writer = (
        screened(posts, tables.meter_readings, tables.meters)
        .writeStream.option("checkpointLocation", _paths(store)["checkpoint"])
        .foreachBatch(lambda df, bid: process_batch(spark, root, store, df, bid))
    )
    run_available(writer)


def results(spark: SparkSession, root: str, store: str) -> DataFrame:
    """All readings accepted so far, in the detection output layout."""
    schema = ig.score_accepted(validate_records(Tables(spark, root).reading_posts.limit(0))).schema
    return read_batches(spark, _paths(store)["accepted"], schema).select(*OUTPUT_COLUMNS)


def rejects(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(_paths(store)["rejects"]).drop("batch_id")
