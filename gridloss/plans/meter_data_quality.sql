-- Doubtful readings and the longest gap of every meter that is listed or has readings.
WITH r AS (
  SELECT meter_id, "timestamp", reading_source, energy_consumed_kwh AS kwh,
         CASE WHEN isnan(voltage_v) THEN NULL ELSE voltage_v END AS v,
         CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS i,
         CASE WHEN isnan(power_factor) THEN NULL ELSE power_factor END AS pf,
         "timestamp" - lag("timestamp") OVER (PARTITION BY meter_id ORDER BY "timestamp") AS gap
  FROM meter_readings
), sums AS (
  SELECT meter_id, count(*) AS reading_count, count(*) FILTER (reading_source = 'manual') AS manual_readings,
         count(*) FILTER (v < 200 OR v > 250) AS unrealistic_voltage,
         count(*) FILTER (kwh > 0.01 AND i < 0.1) AS inconsistent_current,
         count(*) FILTER (pf < 0.7 OR pf > 1.0) AS unusual_power_factor,
         count(*) FILTER (v IS NULL OR i IS NULL OR pf IS NULL) AS missing_measurements,
         epoch_us(max(gap)) / 3600000000.0 AS longest_gap_hours
  FROM r GROUP BY meter_id
)
SELECT coalesce(m.meter_id, s.meter_id) AS meter_id, m.meter_id IS NOT NULL AS is_known,
       coalesce(reading_count, 0) AS reading_count, coalesce(manual_readings, 0) AS manual_readings,
       coalesce(unrealistic_voltage, 0) AS unrealistic_voltage, coalesce(inconsistent_current, 0) AS inconsistent_current,
       coalesce(unusual_power_factor, 0) AS unusual_power_factor, coalesce(missing_measurements, 0) AS missing_measurements,
       longest_gap_hours::DOUBLE AS longest_gap_hours
FROM meters m FULL JOIN sums s ON m.meter_id = s.meter_id
