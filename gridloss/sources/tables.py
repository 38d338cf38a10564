"""Declared schemas of the stored tables and a reader that enforces them.

Tables are read by column name with these types, whatever order or extra
columns the files carry.  Floating-point NaN is turned into NULL on the way in
(unless asked not to), so every rule sees one kind of missing value.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloss.session import use_utc

S, D, L, B, TS, DT = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)
LAT = T.DecimalType(10, 8)
LNG = T.DecimalType(11, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "transformers": _schema(
        ("transformer_id", S), ("location", S), ("latitude", LAT), ("longitude", LNG),
        ("address", S), ("district", S), ("province", S), ("postal_code", S),
        ("capacity_kva", D), ("installation_date", DT), ("transformer_type", S),
        ("manufacturer", S), ("serial_number", S), ("status", S),
        ("created_at", TS), ("updated_at", TS),
    ),
    "meters": _schema(
        ("meter_id", S), ("transformer_id", S), ("installation_date", DT), ("is_active", B),
    ),
    "meter_readings": _schema(
        ("meter_id", S), ("timestamp", TS), ("energy_consumed_kwh", D),
        ("expected_consumption_kwh", D), ("voltage_v", D), ("current_a", D),
        ("power_factor", D), ("energy_purchased_kwh", D), ("reading_source", S),
        ("data_quality_flag", B), ("created_at", TS),
    ),
    "reading_posts": _schema(("post_id", L), ("received_at", TS), ("body", S)),
    "transformer_readings": _schema(
        ("transformer_id", S), ("timestamp", TS), ("energy_supplied_kwh", D),
        ("total_meter_consumption_kwh", D), ("output_current_a", D),
        ("output_voltage_v", D), ("power_factor", D), ("frequency_hz", D),
        ("loss_ratio", D), ("theft_flag", B), ("created_at", TS),
    ),
    "incident_reports": _schema(
        ("report_id", L), ("transformer_id", S), ("incident_date", TS), ("theft_type", S),
        ("detection_method", S), ("confidence_score", D), ("estimated_loss_kwh", D),
        ("estimated_loss_usd", D), ("investigation_notes", S), ("reported_at", TS),
    ),
    "hotspots": _schema(
        ("district", S), ("province", S), ("area_name", S), ("center_latitude", LAT),
        ("center_longitude", LNG), ("radius_km", D), ("total_incidents", L),
        ("incidents_last_30_days", L), ("incidents_last_90_days", L), ("risk_level", S),
        ("total_estimated_loss_usd", D), ("average_loss_per_incident", D),
        ("last_incident_date", TS), ("created_at", TS), ("updated_at", TS),
    ),
    "alert_resolutions": _schema(
        ("request_id", L), ("meter_id", S), ("reading_timestamp", TS),
        ("resolution_notes", S), ("requested_at", TS),
    ),
}


class MissingInputError(FileNotFoundError):
    """A table a job needs is not where it was told to look."""


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def conform(df: DataFrame, schema: T.StructType, nan_as_null: bool = True) -> DataFrame:
    """Select the schema's columns by name and cast them; absent ones become typed NULLs."""
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    out = df.select(*cols)
    return nan_to_null(out) if nan_as_null else out


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(
    spark: SparkSession, root: str, name: str, nan_as_null: bool = True
) -> DataFrame:
    """Read one stored table from ``root`` with its declared schema."""
    use_utc(spark)
    schema = SCHEMAS[name]
    path = table_path(root, name)
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        raise MissingInputError(f"input table {name!r} not found at {path}") from exc
    return conform(df, schema, nan_as_null)


class Tables:
    """Lazy access to the stored tables of one folder: ``Tables(spark, root).meters``."""

    def __init__(self, spark: SparkSession, root: str, nan_as_null: bool = True):
        self.spark = spark
        self.root = root
        self.nan_as_null = nan_as_null

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.nan_as_null)
