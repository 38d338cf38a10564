-- Telemetry in the order it was stored: late rows, means over the rows that were not late, and the loss rule.
WITH r AS (
  SELECT transformer_id, "timestamp", created_at, energy_supplied_kwh AS s, total_meter_consumption_kwh AS c, loss_ratio AS l,
         row_number() OVER (PARTITION BY transformer_id
                            ORDER BY created_at, "timestamp", energy_supplied_kwh DESC, total_meter_consumption_kwh DESC, loss_ratio DESC) AS n
  FROM transformer_readings
), late AS (
  SELECT *, coalesce("timestamp" <= max("timestamp") OVER (PARTITION BY transformer_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
  FROM r
), counted AS (
  SELECT *, count(*) FILTER (NOT is_late) OVER (PARTITION BY transformer_id ORDER BY n) AS history_rows,
         avg(l) OVER (PARTITION BY transformer_id, is_late ORDER BY n ROWS 23 PRECEDING) AS l24,
         avg(l) OVER (PARTITION BY transformer_id, is_late ORDER BY n ROWS 167 PRECEDING) AS l168,
         avg(s) OVER (PARTITION BY transformer_id, is_late ORDER BY n ROWS 23 PRECEDING) AS s24,
         CASE WHEN s > 0 THEN (s - c) / s ELSE 0.0e0 END AS ratio
  FROM late
), ruled AS (
  SELECT *, NOT is_late AND history_rows >= 168 AS eligible, greatest(ratio - 0.08e0, 0.0e0) AS x,
         CASE WHEN ratio <= 0.10e0 THEN 0.0e0 WHEN ratio <= 0.15e0 THEN x * 3.0e0
              WHEN ratio <= 0.25e0 THEN 0.3e0 + x * 4.0e0 ELSE least(0.7e0 + x * 2.0e0, 1.0e0) END AS base,
         CASE WHEN hour("timestamp" AT TIME ZONE 'UTC') BETWEEN 18 AND 22 AND ratio > 0.12e0
              THEN least(base + 0.1e0, 1.0e0) ELSE base END AS p
  FROM counted
)
SELECT transformer_id, "timestamp", created_at, is_late, history_rows,
       CASE WHEN eligible THEN 'trained_random_forest' ELSE 'rule_based_fallback' END AS model_used,
       CASE WHEN eligible THEN l24 END AS loss_ratio_24h_avg, CASE WHEN eligible THEN l168 END AS loss_ratio_7d_avg,
       CASE WHEN eligible THEN s24 END AS supply_24h_avg, round(p, 3) AS rule_probability, p > 0.6e0 AS rule_detected
FROM ruled
