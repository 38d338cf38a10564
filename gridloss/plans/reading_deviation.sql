-- Signed shortfall of each stored reading against expected consumption, and as a percentage.
SELECT meter_id, "timestamp",
  expected_consumption_kwh - energy_consumed_kwh AS consumption_deviation,
  CASE WHEN expected_consumption_kwh > 0
       THEN (expected_consumption_kwh - energy_consumed_kwh) / expected_consumption_kwh * 100.0e0 END
    AS deviation_percentage
FROM meter_readings
