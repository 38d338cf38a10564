-- Every meter with its latest stored reading and its count of unresolved alerts.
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
), alerts AS (
  SELECT meter_id, "timestamp", CASE WHEN k <= 0.01e0 THEN 'zero_consumption' ELSE 'consumption_anomaly' END AS alert_type,
    CASE WHEN p > 0.7e0 THEN 'high' ELSE 'medium' END AS severity, p AS confidence_score
  FROM s WHERE detected
), latest AS (
  SELECT meter_id, reading_timestamp, arg_max(requested_at, (requested_at, request_id)) AS resolved_at,
    arg_max(coalesce(resolution_notes, ''), (requested_at, request_id)) AS notes
  FROM alert_resolutions GROUP BY meter_id, reading_timestamp
), resolved AS (
  SELECT a.meter_id, a."timestamp", alert_type, severity, confidence_score, l.meter_id IS NOT NULL AS is_resolved,
    l.resolved_at, l.notes AS resolution_notes
  FROM alerts a LEFT JOIN latest l ON a.meter_id = l.meter_id AND a."timestamp" = l.reading_timestamp
)
, lr AS (
  SELECT meter_id, max("timestamp") AS ts, arg_max({'k': energy_consumed_kwh, 'v': voltage_v}, "timestamp") AS lv
  FROM meter_readings GROUP BY meter_id
), ua AS (SELECT meter_id, count_if(NOT is_resolved) AS n FROM resolved GROUP BY meter_id)
SELECT m.meter_id, m.transformer_id, m.is_active, lr.ts AS latest_timestamp, lr.lv.k AS latest_consumption_kwh,
  lr.lv.v AS latest_voltage_v, coalesce(ua.n, 0)::BIGINT AS unresolved_alerts
FROM meters m LEFT JOIN lr ON m.meter_id = lr.meter_id LEFT JOIN ua ON m.meter_id = ua.meter_id
