"""Readers for exported CSV files and database tables.

CSV exports of the grid tables carry a header row, but their column order is
not fixed, so columns are matched by name and cast to the declared types; a
value that does not parse becomes NULL instead of failing the job.  A missing
input is a clear error rather than an empty frame that fails later.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloss.session import use_utc
from gridloss.sources.tables import SCHEMAS, MissingInputError, nan_to_null

# Columns the energy-balance job needs from each CSV export.
CSV_SCHEMAS = {
    "meters": T.StructType([T.StructField("transformer_id", T.StringType())]),
    "meter_readings": T.StructType(
        [
            T.StructField("transformer_id", T.StringType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("energy_consumed_kwh", T.DoubleType()),
            T.StructField("energy_purchased_kwh", T.DoubleType()),
        ]
    ),
    "transformer_readings": T.StructType(
        [
            T.StructField("transformer_id", T.StringType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("energy_supplied_kwh", T.DoubleType()),
            T.StructField("loss_ratio", T.DoubleType()),
        ]
    ),
}


def by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name with a lenient cast; absent ones are NULL."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        col = F.col(f"`{src}`").try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(col.alias(f.name))
    return nan_to_null(df.select(*cols))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV file or folder and conform it to ``schema`` by column name."""
    use_utc(spark)
    try:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    except AnalysisException as exc:
        raise MissingInputError(f"CSV input not found at {path}") from exc
    return by_name(raw, schema)


def load_csv_inputs(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The three CSV exports of the energy-balance job, each conformed by name."""
    missing = [k for k in CSV_SCHEMAS if k not in paths]
    if missing:
        raise MissingInputError(f"CSV inputs not given: {', '.join(missing)}")
    return {k: read_csv(spark, paths[k], CSV_SCHEMAS[k]) for k in CSV_SCHEMAS}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a stored table from a database and conform it to its declared schema.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries instead of one connection.
    """
    use_utc(spark)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    return by_name(reader.load(), SCHEMAS[name])
