-- Calendar fields of every stored meter reading, in UTC.
SELECT meter_id, "timestamp",
  hour(t)::INTEGER AS hour, day(t)::INTEGER AS day, (isodow(t) - 1)::INTEGER AS weekday,
  (CASE WHEN isodow(t) IN (6, 7) THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
  (CASE WHEN hour(t) BETWEEN 18 AND 22 THEN 1 ELSE 0 END)::INTEGER AS is_peak_hour,
  (CASE WHEN hour(t) BETWEEN 0 AND 6 THEN 1 ELSE 0 END)::INTEGER AS is_off_peak
FROM (SELECT *, "timestamp" AT TIME ZONE 'UTC' AS t FROM meter_readings)
