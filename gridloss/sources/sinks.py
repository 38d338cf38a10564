"""Writers of the tables the jobs produce.

Facts are appended in Parquet partitioned by calendar date, so later reads of
a time range prune whole folders.  Snapshots of changed tables always go to a
new folder; a job never overwrites a path that its own plan reads.

A job that adds to several tables marks its rows with one run id and finishes
with ``finish_run``.  Readers that go by finished runs never see half a job, and a
job that was stopped can simply be run again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def new_run() -> str:
    return uuid.uuid4().hex


def append_by_date(df: DataFrame, path: str, ts: str = "timestamp", run: str | None = None) -> str:
    """Append ``df`` under ``path``, partitioned by the UTC date of ``ts``.

    Returns the id of the run (a new one by default), by which ``read_appended``
    finds just its rows.
    """
    run = run or new_run()
    (
        df.withColumns({"date": F.to_date(ts), "run_id": F.lit(run)})
        .write.mode("append")
        .partitionBy("date")
        .parquet(path)
    )
    return run


def read_appended(spark: SparkSession, path: str, run: str | None = None, schema: StructType | None = None) -> DataFrame:
    """Read a date-partitioned fact table back, with ``run`` only the rows that run wrote.

    With ``schema``, the columns wanted, a table that has no rows yet can be read too.
    """
    rows = (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    return (rows if run is None else rows.where(F.col("run_id") == run)).drop("date", "run_id")


def add_rows(df: DataFrame, store: str, name: str, run: str) -> DataFrame:
    """Add the rows of one run to a table under ``store`` and read them back."""
    path = os.path.join(store, name, f"run_id={run}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finish_run(spark: SparkSession, store: str, run: str) -> None:
    """Make everything count that this run wrote under ``store``."""
    done = spark.range(1).select(F.lit(run).alias("run_id"), F.current_timestamp().alias("finished_at"))
    done.write.mode("append").parquet(os.path.join(store, "finished_runs"))


def finished_runs(spark: SparkSession, store: str) -> DataFrame:
    path, schema = os.path.join(store, "finished_runs"), "run_id string, finished_at timestamp"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def finished_rows(spark: SparkSession, store: str, name: str, schema: StructType, latest: bool = False) -> DataFrame:
    """What finished runs added to a table under ``store``; with ``latest`` only the last of them."""
    path = os.path.join(store, name)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    runs = finished_runs(spark, store)
    if latest:
        runs = runs.orderBy(F.desc("finished_at")).limit(1)
    columns = schema.fieldNames()
    marked = StructType([*schema.fields, StructField("run_id", StringType())])
    return spark.read.schema(marked).parquet(path).join(runs, "run_id", "left_semi").select(*columns)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new table version to a folder that must not exist yet."""
    if exists(df.sparkSession, path):
        raise FileExistsError(f"snapshot target {path} already exists")
    df.write.mode("errorifexists").parquet(path)
