"""Rolling statistics over the last n rows of an ordered per-entity window.

A statistic counts only when its frame holds n non-NULL values; a partial
frame at the start of a series, or one that holds a NULL, gives NULL.  All
frames built from the same ordered window share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from gridloss.config import DAY_ROWS, WEEK_ROWS


def last_rows(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), Window.currentRow)


def _full(stat, x: Column, w: WindowSpec, n: int) -> Column:
    frame = last_rows(w, n)
    return F.when(F.count(x).over(frame) == n, stat(x).over(frame))


def full_mean(x: str | Column, w: WindowSpec, n: int) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return _full(F.avg, c, w, n)


def week_mean(day_mean: str, w: WindowSpec) -> Column:
    """Mean of the last 168 rows from the column of 24-row means, as the mean of seven.

    Adding up 168 values anew for every row costs several times as much.  Needs
    ``day_mean`` to be a column already, so it belongs to a later stage than that.
    """
    days = [F.lag(day_mean, i * DAY_ROWS).over(w) for i in range(1, WEEK_ROWS // DAY_ROWS)]
    return sum(days, F.col(day_mean)) / (WEEK_ROWS // DAY_ROWS)


def full_var(x: str | Column, w: WindowSpec, n: int) -> Column:
    """Sample variance (divisor n - 1)."""
    c = F.col(x) if isinstance(x, str) else x
    return _full(F.var_samp, c, w, n)


def full_std(x: str | Column, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation (divisor n - 1)."""
    c = F.col(x) if isinstance(x, str) else x
    return _full(F.stddev_samp, c, w, n)
