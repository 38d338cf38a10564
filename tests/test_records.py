"""Validation of posted meter-reading records on small built posts."""

from datetime import datetime, timezone

from gridloss.sources.records import validate_records

# made-up posted bodies for the test, each exercising one check
BODIES = {
    1: '{"meter_id": "M1", "energy_consumed_kwh": 1.5, "timestamp": "2025-03-29T14:00:00Z"}',
    2: '{"meter_id": "M1", "energy_consumed_kwh": "2.000", "timestamp": "2025-03-29 14:00:00", "reading_source": "SCADA"}',
    3: '{"meter_id": "M1", "energy_consumed_kwh": 1, "timestamp": "2025-03-29T16:00:00+02:00"}',
    4: '{"meter_id": "M1", "energy_consumed_kwh": 1, "timestamp": "2025-03-29T14:00:00.123Z"}',
    5: '{"meter_id": "M1", "energy_consumed_kwh": 1, "timestamp": "29/03/2025 14:00"}',
    6: '{"meter_id": "M1", "energy_consumed_kwh": "n/a", "timestamp": "2025-03-29T14:00:00Z"}',
    7: '{"meter_id": "M1", "energy_consumed_kwh": null, "timestamp": "2025-03-29T14:00:00Z"}',
    8: '{"energy_consumed_kwh": 1, "timestamp": "2025-03-29T14:00:00Z"}',
    9: '{"meter_id": "M1", "energy_consumed_kwh": 1}',
    10: '{"meter_id": "M1", "energy_consumed_kwh": 1, "timestamp": "2025-03-29T14:00:00Z", "voltage_v": "", "current_a": 0, "power_factor": null, "firmware": "x"}',
    11: '{"meter_id": "M1", "energy_consumed_kwh": 1, "timestamp": "2025-03-29T14:00:00Z", "voltage_v": "high"}',
    12: "null",
    13: "",
    14: '{"meter_id": "M1", "energy_con',
    15: "<html>502 Bad Gateway</html>",
    16: '[1, 2]',
    17: '{"meter_id": " m1 ", "energy_consumed_kwh": " 3.5 ", "timestamp": "2025-03-29T14:00:00Z", "expected_consumption_kwh": "4"}',
}


def test_validation(spark):
    posts = spark.createDataFrame(
        [(k, datetime(2025, 3, 30, tzinfo=timezone.utc), v) for k, v in BODIES.items()],
        "post_id bigint, received_at timestamp, body string",
    )
    out = {r["post_id"]: r for r in validate_records(posts).collect()}
    reasons = {k: r["reject_reason"] for k, r in out.items()}
    assert reasons == {
        1: None, 2: None, 3: None, 4: None, 5: "invalid_timestamp",
        6: "invalid_number:energy_consumed_kwh", 7: "missing_field:energy_consumed_kwh",
        8: "missing_field:meter_id", 9: "missing_field:timestamp", 10: None,
        11: "invalid_number:voltage_v", 12: "invalid_json", 13: "invalid_json", 14: "invalid_json",
        15: "invalid_json", 16: "invalid_json", 17: None,
    }
    utc_14 = datetime(2025, 3, 29, 14, 0)
    assert out[1]["timestamp"] == utc_14 and out[2]["timestamp"] == utc_14
    assert out[3]["timestamp"] == utc_14
    assert out[4]["timestamp"] == datetime(2025, 3, 29, 14, 0, 0, 123000)
    assert out[2]["energy_consumed_kwh"] == 2.0 and out[2]["reading_source"] == "SCADA"
    assert out[1]["reading_source"] == "manual"
    assert out[10]["voltage_v"] is None and out[10]["current_a"] == 0.0 and out[10]["power_factor"] is None
    assert out[17]["meter_id"] == " m1 " and out[17]["energy_consumed_kwh"] == 3.5
    assert out[17]["expected_consumption_kwh"] == 4.0
    assert all(out[k]["meter_id"] is None for k in (5, 6, 11, 12))
