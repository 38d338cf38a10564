-- Each meter's mean weekend consumption over its mean weekday consumption; 1.0 when undefined.
WITH a AS (
  SELECT meter_id,
    avg(CASE WHEN isodow("timestamp" AT TIME ZONE 'UTC') IN (6, 7) THEN energy_consumed_kwh END) AS we,
    avg(CASE WHEN isodow("timestamp" AT TIME ZONE 'UTC') NOT IN (6, 7) THEN energy_consumed_kwh END) AS wd
  FROM meter_readings GROUP BY meter_id
)
SELECT meter_id, CASE WHEN we IS NOT NULL AND wd IS NOT NULL AND wd <> 0 THEN we / wd ELSE 1.0e0 END AS weekend_weekday_ratio
FROM a
