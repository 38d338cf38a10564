-- Near-zero readings and consumption in the off-peak night hours.
SELECT meter_id, "timestamp",
  (CASE WHEN energy_consumed_kwh <= 0.01e0 THEN 1 ELSE 0 END)::INTEGER AS is_zero_consumption,
  (CASE WHEN energy_consumed_kwh > 0 AND hour("timestamp" AT TIME ZONE 'UTC') BETWEEN 0 AND 6 THEN 1 ELSE 0 END)::INTEGER AS unusual_hour_consumption
FROM meter_readings
