"""Thresholds and defaults shared by the operators.

Every rule threshold is a field of a frozen dataclass so a job can override one
value without touching the operator code.  Defaults are the rule values the
detection service has always used.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Reference time of the stored tables: look-back windows end here unless a job
# passes its own ``as_of``.
AS_OF = datetime(2025, 4, 1, 0, 0, 0, tzinfo=timezone.utc)

# Rows stored from here on are new to the stored loss scores.
REFRESH_SINCE = datetime(2025, 3, 25, 0, 0, 0, tzinfo=timezone.utc)

# Calendar bands, hours inclusive.
PEAK_HOURS = (18, 22)
OFF_PEAK_HOURS = (0, 6)
WEEKEND_DAYS = (5, 6)  # weekday(): Monday is 0

# Rolling window lengths, counted in rows of hourly series.
DAY_ROWS = 24
WEEK_ROWS = 168


@dataclass(frozen=True)
class LossRule:
    """Energy-balance loss rule: bands of the loss share and the probability curve."""

    technical_loss: float = 0.08
    normal_max: float = 0.10
    monitor_max: float = 0.15
    suspicious_max: float = 0.25
    peak_uplift: float = 0.1
    peak_uplift_above: float = 0.12
    detect_above: float = 0.6
    label_above: float = 0.15


@dataclass(frozen=True)
class MeterLimits:
    """Electrical plausibility ranges of a customer meter reading."""

    voltage_low: float = 200.0
    voltage_high: float = 250.0
    current_low: float = 0.1
    current_high: float = 100.0
    pf_low: float = 0.7
    pf_high: float = 1.0
    zero_kwh: float = 0.01


@dataclass(frozen=True)
class FindingThresholds:
    """When a meter's feature history turns into a finding."""

    zero_min_count: int = 6
    zero_high_count: int = 12
    deviation_pct: float = 50.0
    deviation_high_pct: float = 80.0
    sudden_drop: float = -0.8


@dataclass(frozen=True)
class FindingWeights:
    """Weights of each finding in a meter's theft score, added in this order."""

    zero_high: float = 0.4
    zero_medium: float = 0.2
    deviation_high: float = 0.3
    deviation_medium: float = 0.15
    voltage: float = 0.1
    sudden_drop: float = 0.35
    label_above: float = 0.5


@dataclass(frozen=True)
class AlertBands:
    """Severity of a meter theft alert from its probability."""

    high_above: float = 0.7


LOSS_RULE = LossRule()
METER_LIMITS = MeterLimits()
FINDING_THRESHOLDS = FindingThresholds()
FINDING_WEIGHTS = FindingWeights()
ALERT_BANDS = AlertBands()
