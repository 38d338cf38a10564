-- One-row monitoring summary over the rule-scored transformer hours.
WITH preds AS (
WITH tr AS (
  SELECT transformer_id, "timestamp", supplied AS energy_supplied_kwh
  FROM (
    SELECT transformer_id, "timestamp",
           CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END AS supplied,
           row_number() OVER (PARTITION BY transformer_id, "timestamp"
                              ORDER BY created_at DESC,
                                       CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END DESC NULLS LAST) AS rn
    FROM transformer_readings) WHERE rn = 1
), roll AS (
  SELECT m.transformer_id, r."timestamp",
         coalesce(sum(CASE WHEN isnan(r.energy_consumed_kwh) THEN NULL ELSE r.energy_consumed_kwh END), 0.0)::DOUBLE AS energy_consumed_kwh
  FROM meter_readings r JOIN meters m ON r.meter_id = m.meter_id
  WHERE m.transformer_id IS NOT NULL
  GROUP BY m.transformer_id, r."timestamp"
), j AS (
  SELECT tr.transformer_id, tr."timestamp", tr.energy_supplied_kwh, roll.energy_consumed_kwh,
         tr.energy_supplied_kwh - roll.energy_consumed_kwh AS loss_kwh,
         CASE WHEN tr.energy_supplied_kwh > 0
              THEN (tr.energy_supplied_kwh - roll.energy_consumed_kwh) / tr.energy_supplied_kwh
              ELSE 0.0e0 END AS r
  FROM tr JOIN roll ON tr.transformer_id = roll.transformer_id AND tr."timestamp" = roll."timestamp"
), x AS (
  SELECT *, CASE WHEN r - 0.08e0 > 0.0e0 THEN r - 0.08e0 ELSE 0.0e0 END AS x FROM j
), p AS (
  SELECT *, CASE WHEN r <= 0.10e0 THEN 0.0e0
                 WHEN r <= 0.15e0 THEN x * 3.0e0
                 WHEN r <= 0.25e0 THEN 0.3e0 + x * 4.0e0
                 ELSE least(0.7e0 + x * 2.0e0, 1.0e0) END AS base
  FROM x
), q AS (
  SELECT *, CASE WHEN hour("timestamp" AT TIME ZONE 'UTC') BETWEEN 18 AND 22 AND r > 0.12e0
                 THEN least(base + 0.1e0, 1.0e0) ELSE base END AS p
  FROM p
)
SELECT transformer_id, "timestamp", energy_supplied_kwh, energy_consumed_kwh, loss_kwh,
       round(r, 4) AS loss_ratio, round(x, 4) AS excess_loss_ratio,
       round(p, 3) AS theft_probability, p > 0.6e0 AS theft_detected,
       CASE WHEN r <= 0.10e0 THEN 'Normal' WHEN r <= 0.15e0 THEN 'Monitor'
            WHEN r <= 0.25e0 THEN 'Suspicious' ELSE 'High Risk' END AS risk_assessment
FROM q
)
SELECT (SELECT count(*) FROM transformers)::BIGINT AS total_transformers, count(*)::BIGINT AS total_predictions,
  count_if(theft_detected AND "timestamp" >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 7 DAY)::BIGINT AS recent_thefts,
  count_if(theft_probability >= 0.8e0 AND "timestamp" >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 1 DAY)::BIGINT AS high_risk_transformers
FROM preds
