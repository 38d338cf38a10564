-- Three detectors against field-confirmed theft at every alarm threshold.
WITH latest AS (
  SELECT *, max(created_at) OVER (PARTITION BY transformer_id, "timestamp") AS last FROM transformer_readings
), hours AS (
  SELECT transformer_id, "timestamp", bool_or(theft_flag AND created_at = last) AS confirmed FROM latest GROUP BY ALL
), scores AS (
  SELECT 'energy_balance' AS detector, transformer_id, "timestamp", theft_probability AS score FROM {{score_transformer_losses}}
  UNION ALL SELECT 'telemetry', transformer_id, "timestamp", theft_probability FROM {{loss_rule_score}}
  UNION ALL SELECT 'behavior', transformer_id, "timestamp", anomaly_score / 100 FROM {{detect_behavior_anomalies}}
), grid AS (
  SELECT detector, threshold FROM (VALUES ('energy_balance'), ('telemetry'), ('behavior')) d(detector), range(101) t(threshold)
), counts AS (
  SELECT detector, threshold, count(s.score) AS flagged, count(*) FILTER (s.score IS NOT NULL AND h.confirmed) AS hit,
         (SELECT count(*) FROM hours WHERE confirmed) AS confirmed
  FROM grid LEFT JOIN scores s USING (detector) LEFT JOIN hours h ON s.transformer_id = h.transformer_id AND s."timestamp" = h."timestamp"
  WHERE s.score >= threshold / 100 GROUP BY detector, threshold
)
SELECT detector, threshold::INT AS threshold, coalesce(flagged, 0) AS flagged_hours, coalesce(hit, 0) AS true_positives,
       (SELECT count(*) FROM hours WHERE confirmed) - coalesce(hit, 0) AS missed_hours,
       coalesce(hit / nullif(flagged, 0), 0)::DOUBLE AS precision, coalesce(hit / nullif(confirmed, 0), 0)::DOUBLE AS recall,
       coalesce(2 * hit / nullif(flagged + confirmed, 0), 0)::DOUBLE AS f1_score
FROM grid LEFT JOIN counts USING (detector, threshold)
