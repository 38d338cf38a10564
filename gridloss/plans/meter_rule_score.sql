-- Each stored reading scored by the first-match meter theft rule.
WITH r AS (
  SELECT meter_id, "timestamp", energy_consumed_kwh AS k, voltage_v AS v, current_a AS i,
    CASE WHEN expected_consumption_kwh > 0
         THEN (expected_consumption_kwh - energy_consumed_kwh) / expected_consumption_kwh * 100.0e0 END AS d
  FROM meter_readings
)
SELECT meter_id, "timestamp",
  CASE WHEN k <= 0.01e0 THEN 0.8e0
       WHEN d > 50 THEN least(0.7e0 + (d - 50) * 0.01e0, 1.0e0)
       WHEN d > 20 THEN 0.3e0 + (d - 20) * 0.02e0
       WHEN v IS NOT NULL AND i IS NOT NULL AND (v < 200 OR v > 250) THEN 0.4e0
       WHEN v IS NOT NULL AND i IS NOT NULL AND i < 0.1e0 THEN 0.6e0
       ELSE 0.1e0 END AS theft_probability,
  CASE WHEN k <= 0.01e0 THEN true WHEN d > 50 THEN true WHEN d > 20 THEN d > 40
       WHEN v IS NOT NULL AND i IS NOT NULL AND (v < 200 OR v > 250) THEN false
       WHEN v IS NOT NULL AND i IS NOT NULL AND i < 0.1e0 THEN true ELSE false END AS theft_detected,
  CASE WHEN k <= 0.01e0 OR d > 20 OR (v IS NOT NULL AND i IS NOT NULL AND (v < 200 OR v > 250 OR i < 0.1e0))
       THEN true ELSE false END AS anomaly_detected
FROM r
