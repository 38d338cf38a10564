"""Streaming jobs run over the stored tables as their source.

Each query runs its stream to the end of the available input
(``availableNow``) with a checkpoint in the job's folder and returns what
the stream wrote.  Micro-batches are cut by size, not by file, so that a table
stored as many small files doesn't visit the stream's state once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import os

from gridloss.plans.models import fit_loss_model
from gridloss.session import run_dir
from gridloss.sources import sinks
from gridloss.streaming import hotspots as hotspot_stream
from gridloss.streaming import loss_scoring, meter_detection


def stream_meter_detection(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or run_dir(spark, "meter-stream")
    meter_detection.run(spark, root, store, files_per_trigger=None)
    return meter_detection.results(spark, root, store)


def stream_hotspots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    store = store or run_dir(spark, "hotspot-stream")
    hotspot_stream.run(spark, root, store, files_per_trigger=None)
    return hotspot_stream.results(spark, root, store)


def stream_loss_scoring(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Train the loss model, then score the telemetry stream with it and the rule."""
    store = store or run_dir(spark, "loss-stream")
    model_path = os.path.join(store, "models", "loss_forest")
    if not sinks.exists(spark, model_path):
        fit_loss_model(spark, root, store)
    loss_scoring.run(spark, root, os.path.join(store, "stream"), model_path, files_per_trigger=None)
    return loss_scoring.results(spark, os.path.join(store, "stream"))


def streamed_loss_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """What streamed loss scoring knows of each row before any trained model: late or not, history, rule score."""
    store = store or run_dir(spark, "loss-history")
    loss_scoring.run(spark, root, store, files_per_trigger=None)
    return loss_scoring.history(spark, store)
