-- Every collapsed telemetry row scored by the loss rule on telemetry's own consumption figure.
WITH tr AS (
  SELECT transformer_id, "timestamp", s, c
  FROM (
    SELECT transformer_id, "timestamp",
           CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END AS s,
           CASE WHEN isnan(total_meter_consumption_kwh) THEN NULL ELSE total_meter_consumption_kwh END AS c,
           row_number() OVER (PARTITION BY transformer_id, "timestamp"
                              ORDER BY created_at DESC,
                                       CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END DESC NULLS LAST) AS rn
    FROM transformer_readings) WHERE rn = 1
), r AS (
  SELECT transformer_id, "timestamp", CASE WHEN s > 0 THEN (s - c) / s ELSE 0.0e0 END AS r FROM tr
), x AS (
  SELECT *, CASE WHEN r - 0.08e0 > 0.0e0 THEN r - 0.08e0 ELSE 0.0e0 END AS x FROM r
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
SELECT transformer_id, "timestamp", round(r, 4) AS loss_ratio, round(x, 4) AS excess_loss_ratio,
       round(p, 3) AS theft_probability, p > 0.6e0 AS theft_detected,
       CASE WHEN r <= 0.10e0 THEN 'Normal' WHEN r <= 0.15e0 THEN 'Monitor'
            WHEN r <= 0.25e0 THEN 'Suspicious' ELSE 'High Risk' END AS risk_assessment
FROM q
