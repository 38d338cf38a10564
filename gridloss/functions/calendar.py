"""Calendar fields of a UTC timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloss.config import OFF_PEAK_HOURS, PEAK_HOURS, WEEKEND_DAYS


def calendar_columns(ts: str | Column = "timestamp") -> dict[str, Column]:
    """hour, day, weekday (Monday 0) and 0/1 weekend, peak and off-peak flags."""
    t = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(t)
    weekday = F.weekday(t)
    return {
        "hour": hour,
        "day": F.dayofmonth(t),
        "weekday": weekday,
        "is_weekend": weekday.isin(*WEEKEND_DAYS).cast("int"),
        "is_peak_hour": hour.between(*PEAK_HOURS).cast("int"),
        "is_off_peak": hour.between(*OFF_PEAK_HOURS).cast("int"),
    }


def is_peak(ts: str | Column = "timestamp") -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(t).between(*PEAK_HOURS)


def is_off_peak(ts: str | Column = "timestamp") -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(t).between(*OFF_PEAK_HOURS)
