-- Absolute deviation from expected consumption, its percentage and that percentage's 24-reading mean.
WITH d AS (
  SELECT meter_id, "timestamp",
    abs(expected_consumption_kwh - energy_consumed_kwh) AS consumption_deviation_abs,
    coalesce(CASE WHEN expected_consumption_kwh <> 0
                  THEN abs(expected_consumption_kwh - energy_consumed_kwh) / expected_consumption_kwh * 100.0e0 END,
             0.0e0) AS consumption_deviation_pct
  FROM meter_readings
)
SELECT *,
  CASE WHEN count(consumption_deviation_pct) OVER w24 = 24 THEN avg(consumption_deviation_pct) OVER w24 END AS deviation_24h_avg
FROM d
WINDOW w24 AS (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
