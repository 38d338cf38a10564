-- The newest 100 stored readings of every meter.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp" DESC)::INT AS rank FROM meter_readings)
SELECT rank, meter_id, "timestamp", energy_consumed_kwh, expected_consumption_kwh, voltage_v, current_a, power_factor, reading_source
FROM r WHERE rank <= 100
