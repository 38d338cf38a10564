"""Hand-worked cases at and beside every rule threshold, on small built rows."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridloss.functions import labels
from gridloss.operators import balance as bal
from gridloss.operators import behavior as bo
from gridloss.operators import geo
from gridloss.operators import incidents as inc
from gridloss.operators import meters as mo

UTC = timezone.utc


def ts(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


LOSS_CASES = [
    # supplied, consumed, time, loss ratio, probability, detected, band
    (100.5, 85.2, ts(3, 10, 30), 0.1522, 0.589, False, "Suspicious"),
    (100.5, 85.2, ts(3, 19), 0.1522, 0.689, True, "Suspicious"),
    (100.0, 90.0, ts(3, 10), 0.1, 0.0, False, "Normal"),
    (100.0, 87.0, ts(3, 22, 59), 0.13, 0.25, False, "Monitor"),
    (100.0, 87.0, ts(3, 23), 0.13, 0.15, False, "Monitor"),
    (100.0, 85.0, ts(3, 10), 0.15, 0.21, False, "Monitor"),
    (100.0, 75.0, ts(3, 10), 0.25, 0.98, True, "Suspicious"),
    (100.0, 74.0, ts(3, 10), 0.26, 1.0, True, "High Risk"),
    (0.0, 5.0, ts(3, 10), 0.0, 0.0, False, "Normal"),
    (100.0, 110.0, ts(3, 10), -0.1, 0.0, False, "Normal"),
]


def test_loss_rule_cases(spark):
    rows = [("T", t, s, c) for s, c, t, *_ in LOSS_CASES]
    df = spark.createDataFrame(rows, "transformer_id string, timestamp timestamp, energy_supplied_kwh double, energy_consumed_kwh double")
    balanced = bal.loss_metrics(df)
    out = bal.score_transformer_losses(balanced).collect()
    by_time_and_input = {(r["timestamp"], r["energy_consumed_kwh"], r["energy_supplied_kwh"]): r for r in out}
    for s, c, t, ratio, p, detected, band in LOSS_CASES:
        r = by_time_and_input[(t.replace(tzinfo=None), c, s)]
        assert r["loss_ratio"] == pytest.approx(ratio, abs=1e-4)
        assert r["theft_probability"] == pytest.approx(p, abs=1e-9)
        assert r["theft_detected"] is detected
        assert r["risk_assessment"] == band


METER_CASES = [
    # kwh, expected, V, I, probability, theft, anomaly, alert
    (45.2, 50.0, 230.5, 20.3, 0.1, False, False, None),
    (0.0, 45.5, None, None, 0.8, True, True, ("zero_consumption", "high")),
    (20.0, 50.0, None, None, 0.8, True, True, ("consumption_anomaly", "high")),
    (25.0, 50.0, None, None, 0.9, True, True, ("consumption_anomaly", "high")),
    (30.0, 50.0, None, None, 0.7, False, True, None),
    (100.0, 50.0, None, None, 0.1, False, False, None),
    (10.0, None, 190.0, 0.05, 0.4, False, True, None),
    (10.0, None, 230.0, 0.05, 0.6, True, True, ("consumption_anomaly", "medium")),
    (10.0, None, 190.0, None, 0.1, False, False, None),
]


def test_meter_rule_and_alert_cases(spark):
    rows = [(f"M{i}", ts(3, 10), k, e, v, c) for i, (k, e, v, c, *_) in enumerate(METER_CASES)]
    df = spark.createDataFrame(
        rows,
        "meter_id string, timestamp timestamp, energy_consumed_kwh double, expected_consumption_kwh double, voltage_v double, current_a double",
    )
    scored = {r["meter_id"]: r for r in mo.meter_rule_score(df).collect()}
    meters = spark.createDataFrame([("M0", "T")], "meter_id string, transformer_id string")
    alerts = {r["meter_id"]: r for r in mo.raise_meter_alerts(mo.rule_scored_readings(df), meters).collect()}
    for i, (_, _, _, _, p, theft, anomaly, alert) in enumerate(METER_CASES):
        r = scored[f"M{i}"]
        assert r["theft_probability"] == pytest.approx(p, abs=1e-9)
        assert r["theft_detected"] is theft and r["anomaly_detected"] is anomaly
        if alert is None:
            assert f"M{i}" not in alerts
        else:
            a = alerts[f"M{i}"]
            assert (a["alert_type"], a["severity"]) == alert
            assert a["description"] == f"Theft detected: {alert[0]} with probability {p:.2f}"
            assert a["transformer_id"] is None


def test_meter_rule_curve_is_not_monotonic(spark):
    df = spark.createDataFrame(
        [("A", ts(3, 1), 50.0, 100.0, None, None), ("B", ts(3, 1), 49.0, 100.0, None, None)],
        "meter_id string, timestamp timestamp, energy_consumed_kwh double, expected_consumption_kwh double, voltage_v double, current_a double",
    )
    p = {r["meter_id"]: r["theft_probability"] for r in mo.meter_rule_score(df).collect()}
    assert p["A"] == pytest.approx(0.9) and p["B"] == pytest.approx(0.71)


def _series(spark, n, values=None, meter="M"):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    vals = values or [1.0] * n
    rows = [(meter, start + timedelta(hours=i), vals[i], 4.0, 230.0, 5.0, 0.9, 0.0, "manual", True, start)
            for i in range(n)]
    return spark.createDataFrame(
        rows,
        "meter_id string, timestamp timestamp, energy_consumed_kwh double, expected_consumption_kwh double, "
        "voltage_v double, current_a double, power_factor double, energy_purchased_kwh double, "
        "reading_source string, data_quality_flag boolean, created_at timestamp",
    )


@pytest.mark.parametrize("n,kept", [(23, 0), (24, 1), (167, 144), (168, 145)])
def test_meter_feature_warm_up(spark, n, kept):
    assert mo.meter_features(_series(spark, n)).count() == kept


@pytest.mark.parametrize("n,kept", [(23, 0), (24, 0), (167, 0), (168, 1)])
def test_loss_feature_warm_up(spark, n, kept):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [("T", start + timedelta(hours=i), 100.0, 90.0, 0.1) for i in range(n)]
    df = spark.createDataFrame(rows, "transformer_id string, timestamp timestamp, energy_supplied_kwh double, energy_consumed_kwh double, reported_loss_ratio double")
    assert bal.loss_features(df).count() == kept


def test_values_one_to_24_give_mean_and_variance(spark):
    df = _series(spark, 24, [float(v) for v in range(1, 25)])
    last = mo.consumption_baselines(df).orderBy(F.desc("timestamp")).first()
    assert last["consumption_24h_avg"] == pytest.approx(12.5)
    assert last["consumption_stability_24h"] ** 2 == pytest.approx(50.0)


def test_one_null_blanks_the_next_24_means(spark):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [("T", start + timedelta(hours=i), None if i == 29 else 100.0, 230.0) for i in range(80)]
    df = spark.createDataFrame(rows, "transformer_id string, timestamp timestamp, output_current_a double, output_voltage_v double")
    out = bo.electrical_series(df).orderBy("timestamp").collect()
    blank = [i for i, r in enumerate(out) if r["current_24h_avg"] is None]
    assert blank == list(range(0, 23)) + list(range(29, 53))


def test_constant_current_and_voltage_is_normal(spark):
    start = datetime(2025, 3, 1, tzinfo=UTC)
    rows = [("T", start + timedelta(hours=i), 100.0, 230.0) for i in range(200)]
    tel = spark.createDataFrame(rows, "transformer_id string, timestamp timestamp, output_current_a double, output_voltage_v double")
    cap = spark.createDataFrame([("T", 100.0)], "transformer_id string, capacity_kva double")
    feats = bo.behavior_features(tel, cap)
    alerts = bo.detect_behavior_anomalies(feats).orderBy("timestamp").collect()
    assert {a["anomaly_type"] for a in alerts} == {"normal"}
    assert {a["anomaly_score"] for a in alerts} == {0.0}
    conf = [a["confidence_level"] for a in alerts]
    assert conf[0] == pytest.approx(0.45) and conf[-1] == pytest.approx(0.6)
    assert conf.index(pytest.approx(0.6)) == 167 - 23


@pytest.mark.parametrize("zeros,expected", [(5, None), (6, "medium"), (11, "medium"), (12, "high")])
def test_zero_consumption_findings(spark, zeros, expected):
    vals = [1.0] * 30 + [0.0] * zeros + [1.0] * 5
    feats = mo.meter_features(_series(spark, len(vals), vals))
    found = {r["anomaly_type"]: r for r in mo.meter_findings(feats).collect()}
    if expected is None:
        assert "zero_consumption" not in found
    else:
        assert found["zero_consumption"]["severity"] == expected
        assert found["zero_consumption"]["count"] == zeros


def test_consumption_change_from_zero(spark):
    df = _series(spark, 4, [0.0, 0.0, 2.0, 0.0])
    out = [r["consumption_change_1h"] for r in mo.consumption_change(df).orderBy("timestamp").collect()]
    assert out == [0.0, 0.0, None, -1.0]


def test_weak_labels_need_a_score_above_one_half(spark):
    # made-up meters: two whose findings add up to just 0.5, one above it
    scores = spark.createDataFrame(
        [("a", 0.4, 0.1), ("b", 0.15, 0.35), ("c", 0.4, 0.15)], "meter_id string, x double, y double"
    ).select("meter_id", (F.col("x") + F.col("y")).alias("theft_score"))
    rows = scores.select("meter_id", F.lit("2025-03-01").cast("timestamp").alias("timestamp"))
    labels = {r["meter_id"]: r["label"] for r in mo.meter_weak_labels(rows, scores).collect()}
    assert labels == {"a": 0, "b": 0, "c": 1}


@pytest.mark.parametrize("n,level", [(1, "low"), (2, "medium"), (4, "medium"), (5, "high"), (9, "high"), (10, "critical")])
def test_hotspot_risk_levels(spark, n, level):
    df = spark.createDataFrame([(n,)], "incidents_last_30_days bigint")
    assert df.select(inc.risk_level().alias("r")).first()["r"] == level


def test_hotspot_loss_average_counts_every_incident(spark):
    now = datetime(2025, 4, 1, tzinfo=UTC)
    rows = [(1, "D", "P", now - timedelta(days=1), 100.0, now, None, None),
            (2, "D", "P", now - timedelta(days=2), None, now, None, None)]
    incidents = spark.createDataFrame(
        rows,
        "report_id bigint, district string, province string, incident_date timestamp, "
        "estimated_loss_usd double, created_at timestamp, latitude decimal(10,8), longitude decimal(11,8)",
    )
    empty = spark.createDataFrame([], "district string, province string, area_name string, center_latitude decimal(10,8), center_longitude decimal(11,8), radius_km double, total_incidents bigint, incidents_last_30_days bigint, incidents_last_90_days bigint, risk_level string, total_estimated_loss_usd double, average_loss_per_incident double, last_incident_date timestamp, created_at timestamp, updated_at timestamp")
    out = inc.update_hotspots(empty, incidents, now).first()
    assert out["total_estimated_loss_usd"] == 100.0 and out["average_loss_per_incident"] == 50.0
    assert out["area_name"] == "D Area" and out["risk_level"] == "medium"


def test_location_labels(spark):
    long_address = "x" * 51
    rows = [
        ("A", None, None, "North"),           # province only
        ("B", long_address, None, None),      # long address only
        ("C", "1 Main St", "Galdin", "North"),
        ("D", "", "", ""),
        ("E", "1 Main St", "Galdin ", ""),
    ]
    df = spark.createDataFrame(rows, "id string, address string, district string, province string")
    out = {r["id"]: r for r in df.select(
        "id", labels.full_location().alias("f"), labels.location_summary().alias("s")).collect()}
    assert (out["A"]["f"], out["A"]["s"]) == ("North", "Location not specified")
    assert out["B"]["s"] == "x" * 50 + "..."
    assert (out["C"]["f"], out["C"]["s"]) == ("1 Main St, Galdin, North", "Galdin, North")
    assert (out["D"]["f"], out["D"]["s"]) == ("Location not specified", "Location not specified")
    assert out["E"]["s"] == "Galdin "


def test_search_box_needs_all_four_bounds(spark, sf01):
    from gridloss.sources.tables import Tables

    t = Tables(spark, sf01).transformers
    all_located = geo.search_transformers(t).count()
    three = geo.search_transformers(t, lat_min=-90.0, lat_max=-89.0, lng_min=0.0).count()
    four = geo.search_transformers(t, lat_min=-90.0, lat_max=-89.0, lng_min=0.0, lng_max=1.0).count()
    assert three == all_located and four == 0
    narrowed = geo.search_transformers(t, district="a").count()
    assert narrowed <= all_located


def test_repeated_meter_and_time_keeps_the_first_post(spark):
    from gridloss.operators import ingest as ig
    from gridloss.sources.records import validate_records

    # made-up posted records for the test: the same reading twice, then a new one
    body = '{"meter_id": "M1", "energy_consumed_kwh": 1.5, "timestamp": "2025-03-29T14:00:00Z"}'
    other = '{"meter_id": "M1", "energy_consumed_kwh": "2", "timestamp": "2025-03-29 15:00:00"}'
    posts = spark.createDataFrame(
        [(2, ts(29, 16), body), (1, ts(29, 16), body), (3, ts(29, 17), other), (4, ts(29, 18), "{oops")],
        "post_id bigint, received_at timestamp, body string",
    )
    meters = spark.createDataFrame([("M1",)], "meter_id string")
    stored = spark.createDataFrame([], "meter_id string, timestamp timestamp")
    out = {r["post_id"]: r["reject_reason"] for r in ig.screen_posts(validate_records(posts), meters, stored).collect()}
    assert out == {1: None, 2: "duplicate", 3: None, 4: "invalid_json"}
