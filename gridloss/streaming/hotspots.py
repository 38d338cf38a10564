"""District hotspots kept current while incident reports stream in.

The stream is joined to the (static) transformer table and triaged as the
batch job does; which reports were accepted earlier is kept as stream state.
Each batch's outcome is written once under its id and read from there.

From batch to batch two small tables are carried: totals per district (count,
loss, latest date, first site) and counts per district and day, from which the
30- and 90-day counts are summed at each batch's ``as_of``.  A batch reads
these counters and its own rows, however long the stream has run, and totals
over any batching equal those of one batch.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridloss.config import AS_OF
from gridloss.operators import incidents as inc
from gridloss.sources.tables import Tables
from gridloss.streaming.common import (
    latest_batch,
    read_batch,
    run_available,
    source_path,
    table_stream,
    write_batch,
)

OUTPUT_COLUMNS = [
    "district", "province", "area_name", "total_incidents", "incidents_last_30_days",
    "incidents_last_90_days", "risk_level", "total_estimated_loss_usd",
    "average_loss_per_incident", "last_incident_date",
]


def _paths(store: str) -> dict[str, str]:
    names = ("triage", "incidents", "rejects", "totals", "days", "hotspots", "checkpoint")
    return {k: os.path.join(store, k) for k in names}


def process_batch(spark: SparkSession, root: str, store: str, triaged: DataFrame, batch_id: int,
                  as_of: datetime = AS_OF) -> None:
    """Add one batch of triaged reports to the counters and write the batch's hotspot snapshot."""
    paths = _paths(store)
    write_batch(triaged, paths["triage"], batch_id)
    triaged = read_batch(spark, paths["triage"], triaged.schema, batch_id)
    accepted = inc.accepted_incidents(triaged)
    write_batch(accepted, paths["incidents"], batch_id)
    write_batch(inc.rejected_reports(triaged), paths["rejects"], batch_id)

    def carried(name: str, new: DataFrame, merge) -> DataFrame:
        before = latest_batch(spark, paths[name], new.schema, batch_id)
        write_batch(merge(before, new), paths[name], batch_id)
        return read_batch(spark, paths[name], new.schema, batch_id)

    totals = carried("totals", inc.district_totals(accepted), inc.merge_totals)
    days = carried("days", inc.day_counts(accepted), lambda a, b: inc.merge_days(a, b, as_of))
    counts = inc.with_recent(totals, inc.recent_counts(days, as_of))
    hotspots = Tables(spark, root).hotspots
    write_batch(inc.apply_counts(hotspots, counts, as_of), paths["hotspots"], batch_id)


def run(spark: SparkSession, root: str, store: str, reports_path: str | None = None,
        files_per_trigger: int | None = 1, as_of: datetime = AS_OF) -> None:
    paths = _paths(store)
    stream = table_stream(
        spark, reports_path or source_path(root, "incident_reports"), "incident_reports",
        files_per_trigger,
    )
    # a rejected report may come again and be accepted; an accepted one counts once
    triaged = inc.judged_reports(stream, Tables(spark, root).transformers).dropDuplicates(["report_id", "reject_reason"])
    writer = (
        triaged.writeStream.option("checkpointLocation", paths["checkpoint"])
        .foreachBatch(lambda df, bid: process_batch(spark, root, store, df, bid, as_of))
    )
    run_available(writer)


def results(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The hotspot table after the latest batch."""
    t = Tables(spark, root)
    none = inc.accepted_incidents(inc.triage_reports(t.incident_reports.limit(0), t.transformers))
    schema = inc.update_hotspots(t.hotspots.limit(0), none).schema
    return latest_batch(spark, _paths(store)["hotspots"], schema).select(*OUTPUT_COLUMNS)
