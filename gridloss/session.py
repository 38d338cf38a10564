"""Session settings the jobs rely on, and where they keep their own files."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC; calendar fields must be taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def hashed_lookups(spark: SparkSession) -> Iterator[None]:
    """Within this block, joins hold the smaller side in a hash table where each of its partitions is small.

    Spark would otherwise sort both sides of a join that is too big to broadcast, so a task that
    looks up a few keys in a large table takes memory for all rows of that table it is given.
    """
    limit = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
    try:
        yield
    finally:
        spark.conf.set(limit, before)


def builder(app: str = "gridloss", master: str | None = None, partitions: int = 8):
    """A session builder with the settings every job expects."""
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  A local session without one gets
    a fresh private folder; a cluster session without one is an error, because
    a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    found = (
        sc.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
    )
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="gridloss-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder for one job run's output."""
    path = os.path.join(checkpoint_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path
