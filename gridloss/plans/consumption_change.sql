-- Fractional change of each reading against the reading 1 and 24 rows earlier of the same meter.
WITH l AS (
  SELECT meter_id, "timestamp", energy_consumed_kwh AS k,
    lag(energy_consumed_kwh, 1) OVER w AS p1, lag(energy_consumed_kwh, 24) OVER w AS p24
  FROM meter_readings WINDOW w AS (PARTITION BY meter_id ORDER BY "timestamp")
)
SELECT meter_id, "timestamp",
  CASE WHEN p1 IS NULL THEN 0.0e0 WHEN p1 = 0 THEN (CASE WHEN k = 0 THEN 0.0e0 END) ELSE k / p1 - 1.0e0 END AS consumption_change_1h,
  CASE WHEN p24 IS NULL THEN 0.0e0 WHEN p24 = 0 THEN (CASE WHEN k = 0 THEN 0.0e0 END) ELSE k / p24 - 1.0e0 END AS consumption_change_24h
FROM l
