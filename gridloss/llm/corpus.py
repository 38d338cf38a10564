"""Reading corpus tables and storing what several later steps read."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns (default: all) of one stored corpus table."""
    table = spark.read.parquet(f"{root}/{name}.parquet")
    return table.select(*columns) if columns else table


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Hold one session setting while the block runs."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the folder all executors share and read it back.

    Later steps then start from files, not from the plan that made them, so a
    lost executor costs one step.  The shuffle files behind it are dropped.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    with setting(spark, _CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))
