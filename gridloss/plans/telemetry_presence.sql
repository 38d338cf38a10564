-- Which electrical measurements each stored reading carries.
SELECT meter_id, "timestamp",
  (voltage_v IS NOT NULL)::INTEGER AS has_voltage_data,
  (current_a IS NOT NULL)::INTEGER AS has_current_data,
  (power_factor IS NOT NULL)::INTEGER AS has_pf_data
FROM meter_readings
