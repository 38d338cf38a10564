-- Lost energy, alerts and incidents per day and district.
WITH evidence AS (
  SELECT transformer_id, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, energy_supplied_kwh AS supplied, loss_kwh AS lost,
         theft_detected::INT AS theft, 0 AS anomalous, 0 AS alert, 0 AS incident
  FROM {{score_transformer_losses}}
  UNION ALL
  SELECT transformer_id, ("timestamp" AT TIME ZONE 'UTC')::DATE, 0, 0, 0, (anomaly_type <> 'normal')::INT, 0, 0 FROM {{detect_behavior_anomalies}}
  UNION ALL
  SELECT transformer_id, ("timestamp" AT TIME ZONE 'UTC')::DATE, 0, 0, 0, 0, 1, 0 FROM {{raise_meter_alerts}}
  UNION ALL
  SELECT transformer_id, (incident_date AT TIME ZONE 'UTC')::DATE, 0, 0, 0, 0, 0, 1 FROM {{report_incidents}}
)
SELECT day, province, district, sum(supplied)::DOUBLE AS energy_supplied_kwh, sum(lost)::DOUBLE AS lost_kwh,
       CASE WHEN sum(supplied) > 0 THEN sum(lost) / sum(supplied) ELSE 0 END::DOUBLE AS loss_ratio,
       sum(theft)::BIGINT AS theft_hours, sum(anomalous)::BIGINT AS anomalous_hours, sum(alert)::BIGINT AS meter_alerts,
       sum(incident)::BIGINT AS incident_count
FROM evidence e LEFT JOIN transformers t ON e.transformer_id = t.transformer_id
GROUP BY day, province, district
