-- Hours with rows stored since 25 March, scored from all rows and from the earlier ones alone.
WITH affected AS (
  SELECT transformer_id, "timestamp" FROM transformer_readings WHERE created_at >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
  UNION
  SELECT m.transformer_id, r."timestamp" FROM meter_readings r JOIN meters m ON r.meter_id = m.meter_id
  WHERE r.created_at >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
), now_scored AS (
  SELECT * FROM {{score_transformer_losses}}
), before_scored AS (
  WITH transformer_readings AS (
    SELECT * FROM main.transformer_readings WHERE created_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'
  ), meter_readings AS (
    SELECT * FROM main.meter_readings WHERE created_at < TIMESTAMPTZ '2025-03-25 00:00:00+00'
  )
  SELECT * FROM {{score_transformer_losses}}
)
SELECT n.transformer_id, n."timestamp", n.energy_supplied_kwh, n.energy_consumed_kwh, n.theft_probability,
       n.theft_detected, n.risk_assessment,
       b.energy_supplied_kwh AS old_energy_supplied_kwh, b.energy_consumed_kwh AS old_energy_consumed_kwh,
       b.theft_probability AS old_theft_probability, b.theft_detected AS old_theft_detected,
       b.risk_assessment AS old_risk_assessment
FROM now_scored n JOIN affected a ON n.transformer_id = a.transformer_id AND n."timestamp" = a."timestamp"
LEFT JOIN before_scored b ON n.transformer_id = b.transformer_id AND n."timestamp" = b."timestamp"
