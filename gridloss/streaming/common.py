"""Helpers shared by the streaming jobs: batch-keyed outputs and stream sources.

Each micro-batch writes its rows into a table partitioned by ``batch_id``
with dynamic partition overwrite, so a batch replayed after a restart
replaces exactly its own earlier output and nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloss.sources.sinks import exists
from gridloss.sources.tables import SCHEMAS, conform

#: Files taken by one micro-batch, in bytes, unless a number of files is given.
BATCH_BYTES = 1 << 30


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``base``, replacing that batch's earlier rows."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(base)
    )


def _batches(spark: SparkSession, base: str) -> list[int]:
    """Ids of the written batches, from the folder names alone."""
    if not exists(spark, base):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = (status.getPath().getName() for status in files.listStatus(folder))
    return sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))


def read_batch(spark: SparkSession, base: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one batch wrote, from its own folder; none if it wrote none."""
    path = os.path.join(base, f"batch_id={batch_id}")
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The rows of all written batches."""
    return spark.read.schema(schema).parquet(base) if _batches(spark, base) else spark.createDataFrame([], schema)


def latest_batch(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows of the highest batch id written so far (below ``before`` when given)."""
    earlier = [b for b in _batches(spark, base) if before is None or b < before]
    return read_batch(spark, base, schema, earlier[-1] if earlier else -1)


def table_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A stream of a stored table's files with its declared schema.

    Each micro-batch visits the state of every entity it has rows of, so a backlog is best
    taken in few of them: None takes files by their size, up to ``BATCH_BYTES`` at once.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return conform(reader.option(*limit).parquet(path), SCHEMAS[name])


def run_available(writer) -> None:
    """Start a query that processes everything available now, and wait for it."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def source_path(root: str, name: str) -> str:
    """Stream source path of a stored table.

    A file stream source needs a folder or a glob, while a table may be a
    single Parquet file; the bracketed glob matches exactly ``<name>.parquet``
    either way.
    """
    return os.path.join(root, f"{name}.[p]arquet")
