import os

import pytest

from gridloss.operators.ingest import append_readings
from gridloss.plans import ingest, monitoring
from gridloss.sources.tables import Tables

PURE = [
    (ingest, "validate_records"), (monitoring, "dashboard_stats"),
    (monitoring, "search_predictions"), (monitoring, "transformer_status"),
    (monitoring, "high_risk_alerts"), (monitoring, "meter_status"),
    (monitoring, "search_meter_alerts"), (monitoring, "search_transformer_readings"),
]


def test_appending_does_not_shuffle_the_stored_readings(spark, sf01):
    stored = Tables(spark, sf01).meter_readings
    plan = append_readings(stored, stored.limit(0))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Join" not in plan


def test_meter_history_requires_meter(spark, sf01):
    with pytest.raises(ValueError):
        monitoring.meter_history(spark, sf01)
    rows = monitoring.meter_history(spark, sf01, meter_id="CPM-BULK-0001", limit=7).collect()
    assert [r["rank"] for r in rows] == list(range(1, 8))
    assert all(a["timestamp"] > b["timestamp"] for a, b in zip(rows, rows[1:]))
