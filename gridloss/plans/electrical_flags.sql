-- Apparent power and voltage, current and power-factor range flags of every stored reading.
SELECT meter_id, "timestamp", voltage_v * current_a AS apparent_power_va,
  (CASE WHEN voltage_v < 200 OR voltage_v > 250 THEN 1 ELSE 0 END)::INTEGER AS voltage_anomaly,
  (CASE WHEN current_a < 0.1e0 OR current_a > 100 THEN 1 ELSE 0 END)::INTEGER AS current_anomaly,
  (CASE WHEN power_factor < 0.7e0 OR power_factor > 1.0e0 THEN 1 ELSE 0 END)::INTEGER AS pf_anomaly
FROM meter_readings
