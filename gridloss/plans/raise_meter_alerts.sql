-- One theft alert per stored reading the meter rule marks as theft.
WITH r AS (
  SELECT meter_id, "timestamp", energy_consumed_kwh AS k, voltage_v AS v, current_a AS i,
    CASE WHEN expected_consumption_kwh > 0
         THEN (expected_consumption_kwh - energy_consumed_kwh) / expected_consumption_kwh * 100.0e0 END AS d
  FROM meter_readings
), s AS (
  SELECT *,
    CASE WHEN k <= 0.01e0 THEN 0.8e0
         WHEN d > 50 THEN least(0.7e0 + (d - 50) * 0.01e0, 1.0e0)
         WHEN d > 20 THEN 0.3e0 + (d - 20) * 0.02e0
         WHEN v IS NOT NULL AND i IS NOT NULL AND (v < 200 OR v > 250) THEN 0.4e0
         WHEN v IS NOT NULL AND i IS NOT NULL AND i < 0.1e0 THEN 0.6e0
         ELSE 0.1e0 END AS p,
    CASE WHEN k <= 0.01e0 THEN true WHEN d > 50 THEN true WHEN d > 20 THEN d > 40
         WHEN v IS NOT NULL AND i IS NOT NULL AND (v < 200 OR v > 250) THEN false
         WHEN v IS NOT NULL AND i IS NOT NULL AND i < 0.1e0 THEN true ELSE false END AS detected
  FROM r
)
SELECT s.meter_id, s."timestamp", m.transformer_id,
  CASE WHEN k <= 0.01e0 THEN 'zero_consumption' ELSE 'consumption_anomaly' END AS alert_type,
  CASE WHEN p > 0.7e0 THEN 'high' ELSE 'medium' END AS severity,
  p AS confidence_score,
  printf('Theft detected: %s with probability %.2f',
         CASE WHEN k <= 0.01e0 THEN 'zero_consumption' ELSE 'consumption_anomaly' END, round(p::VARCHAR::DECIMAL(38, 18), 2)) AS description,
  false AS is_resolved, NULL::TIMESTAMPTZ AS resolved_at, NULL::VARCHAR AS resolution_notes
FROM s LEFT JOIN meters m ON s.meter_id = m.meter_id
WHERE detected
