-- Every stored telemetry row, unfiltered, as stored.
SELECT transformer_id, "timestamp", energy_supplied_kwh, total_meter_consumption_kwh, output_current_a, output_voltage_v,
  loss_ratio, theft_flag, created_at
FROM transformer_readings
