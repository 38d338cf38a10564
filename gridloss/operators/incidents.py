"""Field theft reports, district centroids and district hotspot counters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloss.config import AS_OF
from gridloss.functions.labels import has_coordinates

REQUIRED = ["transformer_id", "incident_date", "theft_type", "detection_method", "confidence_score"]
LOCATION = ["latitude", "longitude", "address", "district", "province"]
INCIDENT_COLUMNS = [
    "report_id", "transformer_id", "incident_date", "theft_type", "detection_method",
    "confidence_score", "estimated_loss_kwh", "estimated_loss_usd", "latitude", "longitude",
    "address", "district", "province", "status", "investigation_notes", "created_at",
]
HOTSPOT_COLUMNS = [
    "district", "province", "area_name", "center_latitude", "center_longitude", "radius_km",
    "total_incidents", "incidents_last_30_days", "incidents_last_90_days", "risk_level",
    "total_estimated_loss_usd", "average_loss_per_incident", "last_incident_date",
    "created_at", "updated_at",
]
LAT_T, LNG_T = T.DecimalType(10, 8), T.DecimalType(11, 8)


def triage_reports(reports: DataFrame, transformers: DataFrame) -> DataFrame:
    """Every distinct report with its ``reject_reason`` (NULL when accepted) and
    the reporting transformer's location copied in.

    A report_id seen twice counts once.  Reasons, first failure wins:
    ``missing_field:<column>`` for a NULL required field, then
    ``unknown_transformer`` when no transformer matches exactly.
    """
    return judged_reports(reports.dropDuplicates(["report_id"]), transformers)


def judged_reports(reports: DataFrame, transformers: DataFrame) -> DataFrame:
    """``triage_reports`` for reports among which repeats were, or will be, told apart."""
    sites = transformers.select(
        "transformer_id", *LOCATION, F.lit(True).alias("_known")
    )
    joined = reports.join(sites, "transformer_id", "left")
    reason = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        reason = F.when(cond, f"missing_field:{c}") if reason is None else reason.when(
            cond, f"missing_field:{c}"
        )
    reason = reason.when(F.col("_known").isNull(), "unknown_transformer")
    return joined.withColumns(
        {"reject_reason": reason, "status": F.lit("reported"), "created_at": F.col("reported_at")}
    ).drop("_known")


def accepted_incidents(triaged: DataFrame) -> DataFrame:
    return triaged.where(F.col("reject_reason").isNull()).select(*INCIDENT_COLUMNS)


def rejected_reports(triaged: DataFrame) -> DataFrame:
    return triaged.where(F.col("reject_reason").isNotNull()).select("report_id", "reject_reason")


def risk_level(n30: str | Column = "incidents_last_30_days") -> Column:
    n = F.col(n30) if isinstance(n30, str) else n30
    return (
        F.when(n >= 10, "critical").when(n >= 5, "high").when(n >= 2, "medium").otherwise("low")
    )


def _named(district: str = "district", province: str = "province") -> Column:
    d, p = F.col(district), F.col(province)
    return d.isNotNull() & (d != "") & p.isNotNull() & (p != "")


def _since(as_of: datetime, days: int) -> Column:
    return F.lit(as_of - timedelta(days=days))


def district_centroids(transformers: DataFrame) -> DataFrame:
    """Mean position of each named district's located transformers (8 decimals, half up)."""
    located = has_coordinates()
    return (
        transformers.where(_named())
        .groupBy("district", "province")
        .agg(
            F.avg(F.when(located, F.col("latitude"))).alias("_lat"),
            F.avg(F.when(located, F.col("longitude"))).alias("_lng"),
            F.count(F.lit(1)).alias("transformer_count"),
            F.count_if(located).alias("located_count"),
        )
        .select(
            "district",
            "province",
            F.round("_lat", 8).cast(LAT_T).alias("center_latitude"),
            F.round("_lng", 8).cast(LNG_T).alias("center_longitude"),
            "transformer_count",
            "located_count",
        )
    )


def district_totals(incidents: DataFrame) -> DataFrame:
    """Per named district: incident count, loss (NULL counts 0), latest date and
    the first incident's site - all of them sums, maxima or minima, so totals of
    separate batches merge exactly with ``merge_totals``."""
    d = F.col("incident_date")
    return (
        incidents.where(_named())
        .groupBy("district", "province")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.coalesce(F.col("estimated_loss_usd"), F.lit(0.0))).alias("_loss"),
            F.max(d).alias("_last"),
            F.min(
                F.struct(
                    F.col("created_at"), F.col("report_id"),
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                )
            ).alias("_first"),
        )
    )


def merge_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Running district totals of two disjoint sets of incidents."""
    keys = ["district", "province"]
    j = a.alias("a").join(b.alias("b"), keys, "full_outer")

    def both(c: str, how) -> F.Column:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        return F.when(x.isNull(), y).when(y.isNull(), x).otherwise(how(x, y)).alias(c)

    return j.select(
        *keys,
        both("_n", lambda x, y: x + y),
        both("_loss", lambda x, y: x + y),
        both("_last", F.greatest),
        both("_first", F.least),
    )


def day_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per named district and calendar day; counts of separate batches add up."""
    return incidents.where(_named()).groupBy("district", "province", F.to_date("incident_date").alias("day")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def merge_days(a: DataFrame, b: DataFrame, as_of: datetime) -> DataFrame:
    """Daily counts of two disjoint sets of incidents, without days too old to count at ``as_of``."""
    both = a.unionByName(b).where(F.col("day") >= F.to_date(_since(as_of, 90)))
    return both.groupBy("district", "province", "day").agg(F.sum("incidents").alias("incidents"))


def recent_counts(days: DataFrame, as_of: datetime) -> DataFrame:
    """Per named district: incidents within 30 and 90 days of ``as_of``, summed from daily counts."""
    if as_of.timestamp() % 86_400:
        raise ValueError("daily counts can only be summed up to a midnight in UTC")
    since = lambda n: F.col("day") >= F.to_date(_since(as_of, n))
    return days.groupBy("district", "province").agg(
        F.coalesce(F.sum(F.when(since(30), F.col("incidents"))), F.lit(0)).alias("_n30"),
        F.coalesce(F.sum(F.when(since(90), F.col("incidents"))), F.lit(0)).alias("_n90"),
    )


def with_recent(totals: DataFrame, recent: DataFrame) -> DataFrame:
    """Totals with their 30/90-day counts (0 where a district has no recent incident)."""
    return totals.join(recent, ["district", "province"], "left").withColumns(
        {
            "_n30": F.coalesce(F.col("_n30"), F.lit(0)).cast("long"),
            "_n90": F.coalesce(F.col("_n90"), F.lit(0)).cast("long"),
        }
    )


def _batch_counts(incidents: DataFrame, as_of: datetime) -> DataFrame:
    """Per named district: counts over all time, 30 and 90 days, losses and latest date."""
    d = F.col("incident_date")
    return (
        incidents.where(_named())
        .groupBy("district", "province")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(d >= _since(as_of, 30)).alias("_n30"),
            F.count_if(d >= _since(as_of, 90)).alias("_n90"),
            F.sum(F.coalesce(F.col("estimated_loss_usd"), F.lit(0.0))).alias("_loss"),
            F.max(d).alias("_last"),
            F.min(
                F.struct(
                    F.col("created_at"), F.col("report_id"),
                    F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                )
            ).alias("_first"),
        )
    )


def build_hotspots(
    incidents: DataFrame, transformers: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """District hotspots recomputed from all accepted incidents."""
    counts = _batch_counts(incidents, as_of)
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    loss = F.coalesce(F.col("_loss"), F.lit(0.0))
    return (
        district_centroids(transformers)
        .join(counts, ["district", "province"], "left")
        .select(
            "district",
            "province",
            F.concat(F.col("district"), F.lit(" Area")).alias("area_name"),
            "center_latitude",
            "center_longitude",
            F.lit(None).cast("double").alias("radius_km"),
            n.alias("total_incidents"),
            F.coalesce(F.col("_n30"), F.lit(0)).cast("long").alias("incidents_last_30_days"),
            F.coalesce(F.col("_n90"), F.lit(0)).cast("long").alias("incidents_last_90_days"),
            risk_level(F.coalesce(F.col("_n30"), F.lit(0))).alias("risk_level"),
            loss.alias("total_estimated_loss_usd"),
            F.when(n > 0, loss / n).otherwise(F.lit(0.0)).alias("average_loss_per_incident"),
            F.col("_last").alias("last_incident_date"),
        )
    )


def update_hotspots(
    hotspots: DataFrame, incidents: DataFrame, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert stored hotspot counters with a batch of accepted incidents.

    Stored rows the batch does not touch stay as they are.  Touched rows add
    the batch to their totals, take the batch's 30/90-day counts and the later
    last date; districts without a row get a new one centred on their first
    incident.
    """
    return apply_counts(hotspots, _batch_counts(incidents, as_of), as_of)


def apply_counts(hotspots: DataFrame, counts: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Upsert stored hotspots with per-district counts (``_n``, ``_n30``,
    ``_n90``, ``_loss``, ``_last``, ``_first``) of a set of incidents."""
    counts = counts.withColumn("area_name", F.concat(F.col("district"), F.lit(" Area")))
    stored = hotspots.select(*HOTSPOT_COLUMNS).withColumn("_stored", F.lit(True))
    keys = ["district", "province", "area_name"]
    j = stored.join(counts, keys, "full_outer")
    touched = F.col("_n").isNotNull()
    new = F.col("_stored").isNull()
    total = (F.coalesce(F.col("total_incidents"), F.lit(0)) + F.col("_n")).cast("long")
    loss = F.coalesce(F.col("total_estimated_loss_usd"), F.lit(0.0)) + F.col("_loss")
    now = F.lit(as_of)

    def pick(changed: Column, stored_value: str) -> Column:
        return F.when(touched, changed).otherwise(F.col(stored_value))

    return j.select(
        *keys,
        F.when(new, F.col("_first.lat").cast(LAT_T)).otherwise(F.col("center_latitude")).alias("center_latitude"),
        F.when(new, F.col("_first.lng").cast(LNG_T)).otherwise(F.col("center_longitude")).alias("center_longitude"),
        F.when(new, F.lit(None).cast("double")).otherwise(F.col("radius_km")).alias("radius_km"),
        pick(total, "total_incidents").alias("total_incidents"),
        pick(F.col("_n30").cast("long"), "incidents_last_30_days").alias("incidents_last_30_days"),
        pick(F.col("_n90").cast("long"), "incidents_last_90_days").alias("incidents_last_90_days"),
        pick(risk_level(F.col("_n30")), "risk_level").alias("risk_level"),
        pick(loss, "total_estimated_loss_usd").alias("total_estimated_loss_usd"),
        pick(loss / total, "average_loss_per_incident").alias("average_loss_per_incident"),
        pick(F.greatest(F.col("last_incident_date"), F.col("_last")), "last_incident_date").alias(
            "last_incident_date"
        ),
        F.when(new, now).otherwise(F.col("created_at")).alias("created_at"),
        pick(now, "updated_at").alias("updated_at"),
    )


def hotspot_risk(hotspots: DataFrame) -> DataFrame:
    return hotspots.select(
        "district", "province", "area_name", "incidents_last_30_days",
        F.col("risk_level").alias("stored_risk_level"),
        risk_level().alias("risk_level"),
    )
