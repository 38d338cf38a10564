"""Clean transformer telemetry: one row per transformer and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["transformer_id", "timestamp"]


def collapse_telemetry(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one row per (transformer_id, timestamp): the latest ``created_at``,
    then the largest ``energy_supplied_kwh``.

    Repeated rows and later restatements of an hour collapse into the one that
    wins.  This is a ``max(struct(...))`` hash aggregate, so each task combines
    its own rows before the shuffle and a busy transformer never has to be
    sorted whole.  Remaining columns break exact ties deterministically.
    ``columns`` limits the carried columns to those a caller needs, so the
    scan reads only them.
    """
    lead = ["created_at", "energy_supplied_kwh"]
    if columns is not None:
        keep = KEY + lead + [c for c in columns if c not in KEY + lead]
        readings = readings.select(*keep)
    rest = [c for c in readings.columns if c not in KEY + lead]
    best = F.max(F.struct(*lead, *rest)).alias("_best")
    collapsed = readings.groupBy(*KEY).agg(best)
    return collapsed.select(*KEY, *[F.col(f"_best.{c}").alias(c) for c in lead + rest]).select(
        *readings.columns
    )
