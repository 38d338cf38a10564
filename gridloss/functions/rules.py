"""The fixed, explainable scoring rules as column expressions.

Each rule is an ordered list of conditions where the first match wins.  The
expressions are plain Catalyst CASE chains, so they run inside generated code
and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloss.config import LOSS_RULE, METER_LIMITS, LossRule, MeterLimits
from gridloss.functions.calendar import is_peak


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def loss_ratio(supplied: str | Column, consumed: str | Column) -> Column:
    """(supplied - consumed) / supplied when supplied > 0, else 0; may be negative."""
    s, c = _c(supplied), _c(consumed)
    return F.when(s > 0, (s - c) / s).otherwise(F.lit(0.0))


def excess_loss(ratio: str | Column, rule: LossRule = LOSS_RULE) -> Column:
    """Share of supply lost above the technical allowance, never below 0."""
    return F.greatest(F.lit(0.0), _c(ratio) - F.lit(rule.technical_loss))


def loss_probability(
    ratio: str | Column, ts: str | Column = "timestamp", rule: LossRule = LOSS_RULE
) -> Column:
    """Theft probability of a loss share, with the evening-peak uplift (unrounded)."""
    r = _c(ratio)
    x = excess_loss(r, rule)
    base = (
        F.when(r <= rule.normal_max, F.lit(0.0))
        .when(r <= rule.monitor_max, x * 3.0)
        .when(r <= rule.suspicious_max, F.lit(0.3) + x * 4.0)
        .otherwise(F.least(F.lit(0.7) + x * 2.0, F.lit(1.0)))
    )
    uplift = is_peak(ts) & (r > rule.peak_uplift_above)
    return F.when(uplift, F.least(base + F.lit(rule.peak_uplift), F.lit(1.0))).otherwise(base)


def loss_risk_band(ratio: str | Column, rule: LossRule = LOSS_RULE) -> Column:
    r = _c(ratio)
    return (
        F.when(r <= rule.normal_max, "Normal")
        .when(r <= rule.monitor_max, "Monitor")
        .when(r <= rule.suspicious_max, "Suspicious")
        .otherwise("High Risk")
    )


def loss_label(ratio: str | Column, rule: LossRule = LOSS_RULE) -> Column:
    """1 when the loss share is above the theft threshold, else 0 (NULL gives 0)."""
    return F.when(_c(ratio) > rule.label_above, 1).otherwise(0).cast("int")


def meter_shortfall_pct(kwh: str | Column, expected: str | Column) -> Column:
    """Signed shortfall against expected consumption in percent; NULL unless expected > 0."""
    k, e = _c(kwh), _c(expected)
    return F.when(e > 0, (e - k) / e * 100.0)


def meter_rule(
    kwh: str | Column,
    expected: str | Column,
    voltage: str | Column,
    current: str | Column,
    limits: MeterLimits = METER_LIMITS,
) -> Column:
    """First-match meter theft rule as a struct of
    (theft_probability, theft_detected, anomaly_detected)."""
    k, v, i = _c(kwh), _c(voltage), _c(current)
    d = meter_shortfall_pct(k, expected)
    both = v.isNotNull() & i.isNotNull()
    conds = [
        (k <= limits.zero_kwh, F.lit(0.8), F.lit(True), F.lit(True)),
        (d > 50, F.least(F.lit(0.7) + (d - 50) * 0.01, F.lit(1.0)), F.lit(True), F.lit(True)),
        (d > 20, F.lit(0.3) + (d - 20) * 0.02, d > 40, F.lit(True)),
        (both & ((v < limits.voltage_low) | (v > limits.voltage_high)), F.lit(0.4), F.lit(False), F.lit(True)),
        (both & (i < limits.current_low), F.lit(0.6), F.lit(True), F.lit(True)),
    ]
    fallback = (F.lit(0.1), F.lit(False), F.lit(False))
    out = []
    for pos in range(3):
        expr = None
        for cond, *vals in conds:
            expr = F.when(cond, vals[pos]) if expr is None else expr.when(cond, vals[pos])
        out.append(expr.otherwise(fallback[pos]))
    return F.struct(
        out[0].alias("theft_probability"),
        out[1].alias("theft_detected"),
        out[2].alias("anomaly_detected"),
    )
