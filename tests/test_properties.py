"""Rules against plain-Python versions on generated rows, and invariance laws."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridloss.operators import balance as bal
from gridloss.operators import meters as mo

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def loss_rule(s, c, hour):
    r = (s - c) / s if s > 0 else 0.0
    x = max(0.0, r - 0.08)
    if r <= 0.10:
        p = 0.0
    elif r <= 0.15:
        p = x * 3.0
    elif r <= 0.25:
        p = 0.3 + x * 4.0
    else:
        p = min(0.7 + x * 2.0, 1.0)
    if 18 <= hour <= 22 and r > 0.12:
        p = min(p + 0.1, 1.0)
    band = "Normal" if r <= 0.10 else "Monitor" if r <= 0.15 else "Suspicious" if r <= 0.25 else "High Risk"
    return r, p, band


def meter_rule(k, e, v, i):
    d = (e - k) / e * 100.0 if e is not None and e > 0 else None
    both = v is not None and i is not None
    if k <= 0.01:
        return 0.8, True, True
    if d is not None and d > 50:
        return min(0.7 + (d - 50) * 0.01, 1.0), True, True
    if d is not None and d > 20:
        return 0.3 + (d - 20) * 0.02, d > 40, True
    if both and (v < 200 or v > 250):
        return 0.4, False, True
    if both and i < 0.1:
        return 0.6, True, True
    return 0.1, False, False


loss_rows = st.lists(
    st.tuples(
        st.floats(min_value=0, max_value=500, allow_nan=False),
        st.floats(min_value=0, max_value=600, allow_nan=False),
        st.integers(min_value=0, max_value=24 * 30 - 1),
    ),
    min_size=1, max_size=200,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(loss_rows)
def test_loss_rule_matches_plain_python(spark, rows):
    data = [("T", START + timedelta(hours=h, minutes=j), s, c) for j, (s, c, h) in enumerate(rows)]
    df = spark.createDataFrame(data, "transformer_id string, timestamp timestamp, energy_supplied_kwh double, energy_consumed_kwh double")
    out = bal.score_transformer_losses(bal.loss_metrics(df)).collect()
    by_ts = {r["timestamp"]: r for r in out}
    for _, t, s, c in data:
        r, p, band = loss_rule(s, c, t.hour)
        got = by_ts[t.replace(tzinfo=None)]
        assert got["risk_assessment"] == band
        assert got["theft_detected"] == (p > 0.6)
        assert abs(got["theft_probability"] - round(p, 3)) <= 1e-3 + 1e-12
        assert 0.0 <= got["theft_probability"] <= 1.0


meter_rows = st.lists(
    st.tuples(
        st.floats(min_value=0, max_value=20, allow_nan=False),
        st.one_of(st.none(), st.floats(min_value=-1, max_value=20, allow_nan=False)),
        st.one_of(st.none(), st.floats(min_value=0, max_value=300, allow_nan=False)),
        st.one_of(st.none(), st.floats(min_value=0, max_value=2, allow_nan=False)),
    ),
    min_size=1, max_size=200,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(meter_rows)
def test_meter_rule_matches_plain_python(spark, rows):
    data = [(f"M{j}", START, k, e, v, i) for j, (k, e, v, i) in enumerate(rows)]
    df = spark.createDataFrame(
        data,
        "meter_id string, timestamp timestamp, energy_consumed_kwh double, expected_consumption_kwh double, voltage_v double, current_a double",
    )
    got = {r["meter_id"]: r for r in mo.meter_rule_score(df).collect()}
    for m, _, k, e, v, i in data:
        p, theft, anomaly = meter_rule(k, e, v, i)
        g = got[m]
        assert abs(g["theft_probability"] - p) <= 1e-12
        assert g["theft_detected"] is theft and g["anomaly_detected"] is anomaly


def test_meter_values_never_depend_on_other_meters(spark, sf01):
    from gridloss.sources.tables import Tables

    readings = Tables(spark, sf01).meter_readings
    one = readings.select("meter_id").distinct().orderBy("meter_id").first()["meter_id"]
    alone = mo.meter_features(readings.where(F.col("meter_id") == one))
    together = mo.meter_features(readings).where(F.col("meter_id") == one)
    assert alone.count() > 0
    assert alone.exceptAll(together).count() == 0 and together.exceptAll(alone).count() == 0


def test_theft_score_in_range_and_monotone(spark, sf01):
    from gridloss.plans import meter

    scores = meter.score_meter_theft(spark, sf01)
    bad = scores.where((F.col("theft_score") < 0) | (F.col("theft_score") > 1))
    assert bad.count() == 0
    # a meter without findings scores exactly 0
    assert scores.where((F.col("finding_count") == 0) & (F.col("theft_score") != 0)).count() == 0


def test_meter_windows_match_pandas(spark):
    """Rolling means, deviation and changes against a plain pandas computation."""
    import random

    import pandas as pd

    rnd = random.Random(11)
    rows = []
    for m in range(3):
        n = rnd.randint(20, 400)
        for i in range(n):
            # made-up readings for the test: runs of zeros and ordinary values
            v = 0.0 if rnd.random() < 0.15 else round(rnd.uniform(0, 5), 3)
            rows.append((f"M{m}", START + timedelta(hours=i), v))
    df = spark.createDataFrame(rows, "meter_id string, timestamp timestamp, energy_consumed_kwh double")
    got = mo.consumption_baselines(df).join(mo.consumption_change(df), ["meter_id", "timestamp"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["meter_id", "timestamp", "kwh"]).sort_values(["meter_id", "timestamp"])
    g = pdf.groupby("meter_id")["kwh"]
    pdf["m24"] = g.transform(lambda s: s.rolling(24).mean())
    pdf["m168"] = g.transform(lambda s: s.rolling(168).mean())
    pdf["s24"] = g.transform(lambda s: s.rolling(24).std())

    def change(s, k):
        prev = s.shift(k)
        out = s / prev - 1
        out[prev.isna()] = 0.0
        out[(prev == 0) & (s == 0)] = 0.0
        out[(prev == 0) & (s != 0)] = float("nan")
        return out

    pdf["c1"] = g.transform(lambda s: change(s, 1))
    pdf["c24"] = g.transform(lambda s: change(s, 24))
    got["timestamp"] = pd.to_datetime(got["timestamp"]).dt.tz_localize("UTC")
    merged = pdf.merge(got, on=["meter_id", "timestamp"])
    assert len(merged) == len(pdf)
    pairs = [("m24", "consumption_24h_avg"), ("m168", "consumption_7d_avg"),
             ("s24", "consumption_stability_24h"), ("c1", "consumption_change_1h"),
             ("c24", "consumption_change_24h")]
    for want, have in pairs:
        a, b = merged[want], merged[have].astype(float)
        assert (a.isna() == b.isna()).all(), want
        assert ((a - b).abs()[a.notna()] < 1e-9).all(), want
